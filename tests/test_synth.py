"""Synthetic rows: ranges, consistency rules, exact counts, independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from kcloak.operators.synth import EDUCATION_BY_CODE, RANGES, expand, synthetic_rows

# Value lists made up for the test.
LISTS = {
    "workclass": ["Private", "State", "null"],
    "marital_status": ["Single", "Divorced"],
    "occupation": ["Sales", "Trades"],
    "relationship": ["Wife", "Husband", "Child"],
    "race": ["White", "Black"],
    "native_country": ["Peru", "null"],
}


@pytest.fixture(scope="module")
def rows(spark):
    return synthetic_rows(spark, 5000, 42, LISTS).cache()


def test_exact_count_and_no_nulls(rows):
    assert rows.count() == 5000
    assert rows.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in rows.columns]).first().asDict() == {c: 0 for c in rows.columns}


def test_ranges_and_rules(rows):
    for col, (lo, hi) in RANGES.items():
        mn, mx = rows.agg(F.min(col), F.max(col)).first()
        assert lo <= mn and mx <= hi
    assert rows.filter((F.col("relationship") == "Wife") & (F.col("sex") != "Female")).count() == 0
    assert rows.filter((F.col("relationship") == "Husband") & (F.col("sex") != "Male")).count() == 0
    assert rows.filter((F.col("age") < 27) & (F.col("education_num") > 12)).count() == 0
    labels = F.array(*[F.lit(v) for v in EDUCATION_BY_CODE])
    assert rows.filter(F.element_at(labels, F.col("education_num")) != F.col("education")).count() == 0
    assert {r[0] for r in rows.select("workclass").distinct().collect()} == set(LISTS["workclass"])


def test_same_rows_whatever_the_partitioning(spark, rows):
    again = synthetic_rows(spark, 5000, 42, LISTS).repartition(13)
    assert sorted(again.collect()) == sorted(rows.collect())
    other_seed = synthetic_rows(spark, 5000, 7, LISTS)
    assert sorted(other_seed.collect()) != sorted(rows.collect())


def test_expand_hits_the_target_and_keeps_input(spark, rows):
    base = rows.drop("id").limit(34).cache()
    out = expand(base, 100, 42, LISTS)
    assert out.count() == 100
    assert out.exceptAll(base).count() == 66
    assert expand(base, 10, 42, LISTS).count() == 34
