"""How much of the income signal a release keeps: majority-label classifiers.

A class (combination of published labels) predicts its most frequent income
among training rows; unseen classes fall back to the overall most frequent
training income.  Training rows have an even record_id, test rows an odd one.
Rows are counted by their hierarchy nodes, income and that mark in one pass;
the search and both models work on these counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize
from kcloak.operators.measure import complete, compress
from kcloak.operators.recode import identity_labels, recode
from kcloak.operators.search import SearchSpace
from kcloak.plans.census import CENSUS_QIDS, RELEASE_K, SENSITIVE, census, standard_edges


def _majority(counts: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """keys + prediction: most frequent label per key combination, ties to the smaller label."""
    best = compress(counts, [*keys, label], weight="w", out="n").groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(label).alias("v"))).alias("b"))
    return best.select(*keys, F.col("b.v").alias("prediction"))


def majority_accuracy(counts: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """train_rows, test_rows, accuracy, baseline_accuracy of a per-class majority vote.

    ``counts`` has ``w`` equal rows in each row, and ``train`` tells training rows from test rows.
    """
    per_class = _majority(counts.filter("train"), keys, label)
    overall = _majority(counts.filter("train").withColumn("__all", F.lit(1)), ["__all"], label).select("prediction").scalar()
    pred = F.coalesce(F.col("prediction"), overall)

    def rows(which):
        return F.coalesce(F.sum(F.when(which, F.col("w"))), F.lit(0)).cast("long")

    test = ~F.col("train")
    return counts.join(per_class, list(keys), "left").agg(
        rows(F.col("train")).alias("train_rows"),
        rows(test).alias("test_rows"),
        F.try_divide(rows(test & (F.col(label) == pred)), rows(test)).alias("accuracy"),
        F.try_divide(rows(test & (F.col(label) == overall)), rows(test)).alias("baseline_accuracy"),
    )


def _published_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Counts (``w``) of the rows that the k = 100 release publishes, by published labels and by the values' own nodes."""
    edges = standard_edges(spark, data_dir)
    rows = census(spark, data_dir).select(*CENSUS_QIDS, SENSITIVE, (F.col("record_id") % 2 == 0).alias("train"))
    keys = rows.columns
    raw = materialize(compress(recode(rows, identity_labels(edges), CENSUS_QIDS), keys, out="w"))
    with closing(SearchSpace(raw, edges, CENSUS_QIDS, SENSITIVE, weight="w", matched=True)) as space:
        labels = space.cut_label_table(space.search(RELEASE_K).accepted_steps)
    raw = raw.filter(complete([*CENSUS_QIDS, SENSITIVE]))
    return materialize(compress(recode(raw, labels, CENSUS_QIDS), keys, weight="w", out="w")), raw


def class_majority_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting income from the k = 100 release's classes (even ids train, odd test)."""
    return majority_accuracy(_published_counts(spark, data_dir)[0], CENSUS_QIDS, SENSITIVE)


def release_classification_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """model, train_rows, test_rows, error: released labels against the raw (trimmed) values.

    Both models see the same published rows; the raw model keys on each
    value's own hierarchy node, the release model on its published label.
    The gap is the classification cost of generalization.
    """
    out = []
    for name, counts in zip(("release", "raw"), _published_counts(spark, data_dir)):
        m = majority_accuracy(counts, CENSUS_QIDS, SENSITIVE)
        out.append(m.select(F.lit(name).alias("model"), "train_rows", "test_rows", (1 - F.col("accuracy")).alias("error")))
    return out[0].unionByName(out[1])
