"""Folders of CSV files: columns by name, malformed records, inferred types; all files are made up for the tests."""

import os

import pytest
from kcloak.plans.anonymization import anonymize_table
from kcloak.sources import csv_folder
from kcloak.sources.csv_folder import read_csv_folder


def written(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return str(folder)


def test_columns_are_found_by_name_in_every_file(spark, tmp_path):
    path = written(tmp_path / "in", {
        "a 1.csv": '\ufeffn,text,other,far\n1, padded ,x,9999999999\n,"",y,1\n', "b.csv": 'other,far,"text",n\r\n"z, z",-5,"say ""hi""\nthere",07\r\n', "c.csv": "far,n,text\n"})
    df = read_csv_folder(spark, path, ["text", "n", "far"])
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "int", "bigint"]
    assert sorted(map(tuple, df.collect())) == sorted([(" padded ", 1, 9999999999), ("", None, 1), ('say "hi"\nthere', 7, -5)])


def test_missing_and_repeated_columns(spark, tmp_path):
    for n, header in enumerate(("a,b", "a,c,c", "")):
        with pytest.raises(ValueError, match="once|no CSV"):
            read_csv_folder(spark, written(tmp_path / str(n), {"x.csv": header + "\n1,2\n" if header else ""}), ["a", "c"])


def test_words_are_told_from_numbers(spark):
    texts = ["1", " 2.5\t", "-.5", "+1e3", "NaN", "nan", "+Infinity", "inf", "7d", "Never", "India", "-", "", " ", "0x1p3", "1,5", "\x7f5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for kind in csv_folder.NUMBER_TYPES:
        assert df.filter(csv_folder.fits(df.t, kind) != (df.t.isNull() | df.t.try_cast(kind).isNotNull())).count() == 0
