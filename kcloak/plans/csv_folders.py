"""Anonymizing and padding CSV files that are only known by their path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kcloak.functions.lineage import materialize
from kcloak.operators.search import SearchSpace
from kcloak.operators.synth import CENSUS_COLUMNS, expand, value_lists
from kcloak.plans.census import CENSUS_QIDS, SENSITIVE
from kcloak.plans.releases import publish_search
from kcloak.sources.csv_folder import read_csv_folder
from kcloak.sources.csv_io import write_one_csv


def release_csv_folder(spark: SparkSession, path: str, edges: DataFrame, k: int, out_dir: str) -> DataFrame:
    """Anonymize the CSV files below ``path`` to ``k`` and publish release and report in ``out_dir``.

    All records are checked before anything is written; one malformed record fails the run.
    """
    columns = [*CENSUS_QIDS, SENSITIVE]
    rows = read_csv_folder(spark, path, columns)
    return publish_search(SearchSpace(rows.select(*[rows[c].cast("string").alias(c) for c in columns]), edges, CENSUS_QIDS, SENSITIVE), k, out_dir)


def expand_csv_folder(spark: SparkSession, path: str, out_path: str, target: int, edges: DataFrame, seed: int = 42) -> DataFrame:
    """Pad the CSV files below ``path`` with synthetic census rows to ``target`` rows and write one CSV file.

    ``out_path`` must not exist.  The rows are returned as they were made, in parallel, not read from the one file.
    """
    rows = materialize(read_csv_folder(spark, path, CENSUS_COLUMNS))  # parsed once for counting, writing and returning
    expanded = expand(rows, target, seed, value_lists(edges))
    write_one_csv(expanded, out_path)
    return expanded
