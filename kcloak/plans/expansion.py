"""Synthetic census rows sized by the census table, and padding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kcloak.operators.synth import (
    CENSUS_COLUMNS, append_after, dependent_columns, expand, independent_columns, synthetic_rows, value_lists,
)
from kcloak.plans.census import census, standard_edges

SEED = 42


def _lists(spark, data_dir):
    return value_lists(standard_edges(spark, data_dir))


def independent_synthetic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per census row id with the independently drawn columns (seed 42)."""
    n = census(spark, data_dir).count()
    return independent_columns(spark.range(0, n), SEED, _lists(spark, data_dir))


def dependent_synthetic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, age, relationship and the derived education_num, education and sex."""
    rows = dependent_columns(independent_synthetic_columns(spark, data_dir), SEED)
    return rows.select("id", "age", "relationship", "education_num", "education", "sex")


def synthetic_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many typed synthetic census rows as census_records holds."""
    n = census(spark, data_dir).count()
    return synthetic_rows(spark, n, SEED, _lists(spark, data_dir))


def synthetic_then_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic rows followed by the census rows, matched by position."""
    original = census(spark, data_dir).select(*CENSUS_COLUMNS)
    return append_after(synthetic_census(spark, data_dir).drop("id"), original)


def census_tripled(spark: SparkSession, data_dir: str) -> DataFrame:
    """census_records padded with synthetic rows to exactly three times its count."""
    original = census(spark, data_dir).select(*CENSUS_COLUMNS)
    return expand(original, 3 * original.count(), SEED, _lists(spark, data_dir))
