"""Strict parsing of extract lines, and the lossless CSV round trip."""

import datetime
import os
import tempfile

import pytest
from kcloak.sources.csv_lines import HEADER_NAMES, ingest_lines, strict_scan

HEADER = ",".join(HEADER_NAMES)
GOOD = "39,State,77516,Bachelor,13,Single,Clerical,Not-In-Family,White,Male,2174,0,40,United-States,<=50K"


def _lines(spark, files):
    rows = []
    for fid, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((fid, f"f{fid}.csv", i, line))
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, line string")


@pytest.fixture(scope="module")
def extracts(spark):
    # Made-up extract files exercising each rule.
    return _lines(spark, {
        1: ["\ufeff" + HEADER, GOOD, "", '40,Private,1,Master,14,Single,"Trades, Skilled",Husband,White,Male,0,0,,Peru,>50K'],
        2: [HEADER.replace(",", ", ") + "\r", GOOD.replace(",", ", ") + "\r"],
        3: [HEADER, GOOD, GOOD + ",extra"],
        4: [HEADER, GOOD.replace("39,", "abc,", 1)],
        5: [HEADER, '40,"Private,1,Master,14,Single,Trades,Husband,White,Male,0,0,5,Peru,>50K'],
        6: ["age,workclass", GOOD],
    })


def test_ingest_types_and_quarantines(extracts):
    typed, quarantine = ingest_lines(extracts)
    rows = {(r["file_id"], r["line_no"]): r for r in typed.collect()}
    assert set(rows) == {(1, 2), (1, 4), (2, 2), (3, 2)}
    assert rows[(1, 4)]["occupation"] == "Trades, Skilled" and rows[(1, 4)]["hours_per_week"] is None
    assert rows[(2, 2)]["workclass"] == " State" and rows[(2, 2)]["age"] == 39 and rows[(2, 2)]["income"] == " <=50K"
    bad = {(r["file_id"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert bad == {(3, 3): "field_count", (4, 2): "bad_number", (5, 2): "unclosed_quote", (6, 2): "bad_header"}


def test_strict_scan_rejects_whole_files(extracts):
    rows, rejected = strict_scan(extracts)
    assert {r["file_id"] for r in rows.collect()} == {1, 2}
    rej = {r["file_id"]: (r["first_bad_line"], r["reason"]) for r in rejected.collect()}
    assert rej == {3: (3, "field_count"), 4: (2, "bad_number"), 5: (2, "unclosed_quote"), 6: (1, "bad_header")}


def schema_of(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def test_fields_of_any_length_and_one_carriage_return(spark):
    # Lines made up for the test, some deliberately broken.
    def line(first, last="<=50K"):
        return ",".join(["39", first, "77516", "Bachelors", "13", *["x"] * 5, "0", "0", "40", "y", last])

    lines = [",".join(HEADER_NAMES), line('"' + "a," * 50_000 + '"'), line('"' + "b" * 100_000), "," * 50_000, line("c", "<=50K\r\r")]
    df = spark.createDataFrame([(1, "f", n + 1, text) for n, text in enumerate(lines)],
                               "file_id long, file_name string, line_no int, line string")
    typed, quarantine = ingest_lines(df)
    rows = {r.line_no: r for r in typed.collect()}
    assert rows[2].workclass == "a," * 50_000 and rows[5].income == "<=50K\r"
    assert {r.line_no: r.reason for r in quarantine.collect()} == {3: "unclosed_quote", 4: "field_count"}


@pytest.mark.parametrize("age", ["39\r", "3 9", "39\n", "\r39", "39.0", "+", "99999999999"])
def test_numbers_are_digits_once_spaces_are_trimmed(spark, age):
    # The fields are damaged on purpose.
    typed, quarantine = ingest_lines(_lines(spark, {1: [HEADER, GOOD.replace("39,", f"{age},", 1), GOOD.replace("39,", " +39 ,", 1)]}))
    assert [r.age for r in typed.collect()] == [39]
    assert [r.reason for r in quarantine.collect()] == ["bad_number"]


def test_strict_scan_parses_every_line_once(extracts):
    rows, _ = strict_scan(extracts)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan and "regexp" not in plan
