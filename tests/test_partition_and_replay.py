"""Local recoding and replayed requests against plain loops; small tables are made up for the tests."""

import datetime
import os
import random

import pytest
from kcloak.operators.partition import as_ranges, partitioned
from kcloak.operators.search import InfeasibleError
from kcloak.plans import releases
from kcloak.plans.census import current_census
from kcloak.plans.workspace import current_report, input_key, job_folder
from pyspark.sql import functions as F


def plain_parts(rows, k):
    """Parts by recursion over rows of (a, b, answer)."""
    widths = [max(r[c] for r in rows) - min(r[c] for r in rows) for c in (0, 1)]

    def cut(part):
        options = []
        for c in (0, 1):
            values = sorted(r[c] for r in part)
            median = values[(len(values) + 1) // 2 - 1]
            low = [r for r in part if r[c] <= median]
            if min(len(low), len(part) - len(low)) >= k:
                options.append(((values[-1] - values[0]) / widths[c], -c, low, [r for r in part if r[c] > median]))
        return [part] if not options else [p for side in max(options)[2:] for p in cut(side)]

    found = []
    for part in cut(rows):
        ends = [f(r[c] for r in part) for c in (0, 1) for f in (min, max)]
        found += [(*ends, s, sum(r[2] == s for r in part)) for s in {r[2] for r in part}]
    return sorted(found)


@pytest.mark.parametrize("k", [3, 20, 400])
def test_parts_equal_plain_recursion(spark, k):
    draw = random.Random(k)
    rows = [(draw.choice([0, 0, 0, draw.randint(-5, 90)]), draw.randint(1, 12), draw.choice("xy")) for _ in range(400)]
    df = spark.createDataFrame([*rows, (None, 1, "x"), (1, 1, None)], "a int, b int, s string").repartition(3)
    assert sorted(map(tuple, as_ranges(partitioned(df, ["a", "b"], "s", k), ["a", "b"], "s").collect())) == plain_parts(rows, k)
    with pytest.raises(InfeasibleError):
        partitioned(df, ["a", "b"], "s", 401)


def test_parts_of_counted_rows(spark):
    counted = spark.createDataFrame([(1, "x", 3), (2, "x", 2), (9, "y", 4), (None, "y", 7)], "a int, s string, n long")
    found = as_ranges(partitioned(counted, ["a"], "s", 4, weight="n"), ["a"], "s").collect()
    assert sorted(map(tuple, found)) == [(1, 2, "x", 5), (9, 9, "y", 4)]


def test_census_interval_release(spark, small_dir):
    release = releases.census_interval_release(spark, small_dir)
    sizes = release.groupBy(*release.columns[:8]).agg(F.sum("row_count").alias("n"))
    report = current_report(spark, job_folder(spark, "interval_release", input_key(small_dir))).first()
    assert sizes.agg(F.min("n")).first()[0] == report.smallest_part >= 100 and sizes.count() == report.parts > 3
    assert release.agg(F.sum("row_count")).first()[0] + report.suppressed_rows == current_census(spark, small_dir).count()
