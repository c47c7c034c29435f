"""Hard negatives against plain multiplication; all vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from kcloak.llm import negatives
from pyspark.sql import functions as F


def plain(rows, is_anchor, positives, count, low, scale):
    usable = [(i, label, [math.floor(x * scale) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, vector in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in usable if i != anchor)
            for best, positive, _ in [s for s in scored if s[2] == own][:positives]:
                fit = [(i, -s) for s, i, label in scored if label != own and low * -best <= 100 * -s <= 100 * -best]
                out += [(anchor, positive, n + 1, i, -best, s) for n, (i, s) in enumerate(fit[:count])]
    return sorted(out)


@pytest.mark.parametrize("largest", [1, 3000])
def test_scores_by_tables_equal_multiplication(largest):
    draw = np.random.default_rng(largest)
    a, b = (draw.integers(-largest, largest + 1, (n, 24)) << (20 if largest > 1 else 0) for n in (5, 3000))
    assert (negatives.scores(negatives.subset_sums(a), negatives.bit_planes(b)) == b @ a.T).all()


def test_negatives_equal_plain_scoring(spark, monkeypatch):
    draw = random.Random(5)
    # Few different components, so that many scores tie; a third of the rows share one label.
    rows = [(i, draw.choice([0, 0, 1, 2, None]), [draw.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(draw.choice([11, 11, 11, 9, 0]))]) for i in range(400)]
    rows += [(1000, 1, None), (1010, 1, [0.5, None]), (1020, 1, [float("nan")]), (1030, 2, [float("-inf")]), (None, 1, [1.0]), (1040, 77, [0.5] * 11)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("positives", F.lit(1)).repartition(3)
    got = negatives.hard_negatives(df, F.col("id") % 10 == 0, positives=3, negatives=4, low=60)
    expected = plain([(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows],
                     lambda i: i % 10 == 0, 3, 4, 60, 256)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100


def test_tables_without_rows_or_anchors(spark):
    df = spark.createDataFrame([(1, 1, [0.5])], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(df, F.col("id") == 0).count() == negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(df, F.lit(True)).count() == 0
