"""Data-quality audits of quasi-identifier values against their hierarchies.

Each audit first aggregates the data to (attribute, raw value, rows) with a
map-side partial aggregation (a few thousand distinct values, however many
rows), and only that small table meets the hierarchy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.functions.text import trim_controls


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """attribute, value (raw, may be null), rows: one row per column and distinct value."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("c")
    return df.select(cells).select("c.attribute", "c.value").groupBy("attribute", "value").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def _matched(counts: DataFrame, edges: DataFrame) -> DataFrame:
    """Adds ``node``: the non-top node the trimmed value names exactly, else null."""
    nodes = StoredTable(edges.filter(F.col("depth") > 0).select(F.col("attribute").alias("__a"), F.col("node")))
    c = counts.withColumn("trimmed", trim_controls("value"))
    j = c.join(nodes.df, (F.col("attribute") == F.col("__a")) & (F.col("trimmed") == F.col("node")), "left")
    return j.drop("__a")


def qid_profile(df: DataFrame, edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """attribute, distinct_values, null_rows, unknown_rows, padded_rows, rows per column."""
    m = _matched(value_counts(df, columns), edges)
    present = F.col("value").isNotNull()
    return m.groupBy("attribute").agg(
        F.count(F.when(present, F.lit(1))).cast("long").alias("distinct_values"),
        F.coalesce(F.sum(F.when(~present, F.col("rows"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(present & F.col("node").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("unknown_rows"),
        F.coalesce(F.sum(F.when(present & (F.col("value") != F.col("trimmed")), F.col("rows"))), F.lit(0)).cast("long").alias("padded_rows"),
        F.sum("rows").cast("long").alias("rows"),
    )


def coverage_gaps(df: DataFrame, edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """attribute, value, rows, case_match for non-null values that match no node (or the top node)."""
    m = _matched(value_counts(df, columns), edges).filter(F.col("value").isNotNull() & F.col("node").isNull())
    lower = StoredTable(edges.select(F.col("attribute").alias("__a"), F.lower("node").alias("__l")).distinct())
    j = m.join(lower.df, (F.col("attribute") == F.col("__a")) & (F.lower("trimmed") == F.col("__l")), "left")
    return j.select("attribute", "value", "rows", F.col("__l").isNotNull().alias("case_match"))


def padded_matches(df: DataFrame, edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """attribute, value, label, rows for padded values whose trimmed form is a node label."""
    labels = StoredTable(edges.select(F.col("attribute").alias("__a"), F.col("node").alias("label")))
    c = value_counts(df, columns).filter(F.col("value").isNotNull()).withColumn("trimmed", trim_controls("value"))
    c = c.filter(F.col("value") != F.col("trimmed"))
    j = c.join(labels.df, (F.col("attribute") == F.col("__a")) & (F.col("trimmed") == F.col("label")))
    return j.select("attribute", "value", "label", "rows")


def suppression_reasons(nodes: DataFrame, qids: Sequence[str], sensitive: str) -> DataFrame:
    """reason, attribute, rows for rows that cannot be published.

    ``nodes`` has, per quasi-identifier, the raw value in ``<q>`` and the
    matched node in ``<q>__node``.  The first quasi-identifier (in order) that
    is null gives ``null_value``, or unknown gives ``unknown_value``; failing
    that a null sensitive value gives ``null_class`` with a null attribute.
    """
    reason: Column = F.lit(None).cast("string")
    attribute: Column = F.lit(None).cast("string")
    for q in reversed(list(qids)):
        is_null = F.col(q).isNull()
        unknown = F.col(f"{q}__node").isNull()
        reason = F.when(is_null, F.lit("null_value")).when(unknown, F.lit("unknown_value")).otherwise(reason)
        attribute = F.when(is_null | unknown, F.lit(q)).otherwise(attribute)
    reason = F.coalesce(reason, F.when(F.col(sensitive).isNull(), F.lit("null_class")))
    return nodes.select(reason.alias("reason"), attribute.alias("attribute")).filter(F.col("reason").isNotNull()).groupBy(
        "reason", "attribute"
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def rule_violations(df: DataFrame, education_labels: Sequence[str], young_age: int = 27, young_max_code: int = 12) -> DataFrame:
    """rule, rows: rows breaking each census consistency rule (all four rules listed).

    Text is compared after control-trimming, case-sensitive; a rule does not
    apply when a value it reads is null.
    """
    rel, sex, edu = trim_controls("relationship"), trim_controls("sex"), trim_controls("education")
    code = F.col("education_num")
    labels = F.array(*[F.lit(v) for v in education_labels])
    in_range = (code >= 1) & (code <= len(education_labels))
    expected = F.when(in_range, F.element_at(labels, F.when(in_range, code).otherwise(F.lit(1))))
    rules = {
        "wife_sex": (rel == "Wife") & (sex != "Female"),
        "husband_sex": (rel == "Husband") & (sex != "Male"),
        "young_education": (F.col("age") < young_age) & (code > young_max_code),
        "education_label": edu.isNotNull() & code.isNotNull() & (~in_range | (edu != expected)),
    }
    sums = df.agg(*[F.count(F.when(cond, F.lit(1))).cast("long").alias(name) for name, cond in rules.items()])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in rules
    ])).alias("r")).select("r.rule", "r.rows")


def duplicate_deliveries(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key`` columns and copies for each group of identical deliveries with more than one row."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).cast("long").alias("copies")).filter(F.col("copies") > 1)
