"""Sliding windows and identifying column sets against plain loops; small tables are made up for the tests."""

import datetime
import os
import random
from collections import Counter

import pytest
from kcloak.functions.joins import StoredTable
from kcloak.streaming import windows


def test_windows_over_batches_and_a_restart(spark, tmp_path):
    draw = random.Random(7)
    rows = []
    for n in range(900):
        interview = datetime.date(2026, 1, 1) + datetime.timedelta(days=n // 3)
        late = draw.choice([0, 1, 3, 50, 70, 100, 300] if n % 5 == 0 else [0, 2])
        received = datetime.datetime.combine(interview, datetime.time(23, 59)) + datetime.timedelta(days=late)
        rows.append((interview, received, draw.choice(["a", " b", "?"]), draw.choice(["x", "x", None])))
    rows.sort(key=lambda r: r[1])
    schema = "interview_date date, received_at timestamp_ntz, q string, s string"
    labels = StoredTable(spark.createDataFrame([("q", "a", "A"), ("q", "b", "B")], "attribute string, node string, label string"))

    def expected(rows):
        found = {}
        for interview, received, q, s in rows:
            monday = interview - datetime.timedelta(days=interview.weekday())
            for week in range(4):
                start = monday - datetime.timedelta(days=7 * week)
                if (received.date() - start).days <= 27 + 60:
                    label = {"a": "A", "b": "B"}.get(q.strip())
                    found.setdefault(start, []).append(label if s else None)
        return {start: (len(v), sum(x is not None for x in v), min(Counter(x for x in v if x).values(), default=None)) for start, v in found.items()}

    done = 0
    for upto in (400, 900):  # the second call goes on where the first one stopped
        for n in range(done, upto, 100):
            spark.createDataFrame(rows[n : n + 100], schema).coalesce(1).write.parquet(f"{tmp_path}/in/{n:04d}")
        done = upto
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(f"{tmp_path}/in")
        got = windows.window_k(spark, stream, labels, f"{tmp_path}/out", ["q"], "s").collect()
        assert {r.window_start: (r.rows, r.complete_rows, r.k) for r in got} == expected(rows[:upto])
        assert all((r.window_end - r.window_start).days == 27 and r.window_start.weekday() == 0 for r in got)


def test_census_windows(spark, data_root):
    got = windows.stream_window_k(spark, os.path.join(data_root, "sf0.001"))
    assert got.count() > 40 and got.filter("complete_rows > rows or k > complete_rows").isEmpty()
