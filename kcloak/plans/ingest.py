"""Census extract ingest, CSV output and the CSV-fed release and expansion jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kcloak.functions.lineage import materialize
from kcloak.operators.synth import CENSUS_COLUMNS, expand, value_lists
from kcloak.plans.anonymization import release_census
from kcloak.plans.census import RELEASE_K, census, standard_edges
from kcloak.plans.workspace import fresh_folder, input_key, job_folder
from kcloak.sources.csv_io import read_csv, write_csv, write_one_csv
from kcloak.sources.csv_lines import judge_lines, split_judged, strict_scan
from kcloak.sources.tables import read_table

EXPANSION_SEED = 42


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_csv_lines")


def strict_census_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every extract file that parses cleanly; files with any bad line give none.

    Rejected files, with their first malformed line and its reason, are
    written to the job's ``rejected_files`` table (replaced on every run).
    """
    rows, rejected = strict_scan(extract_lines(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{job_folder(spark, 'csv_scan_strict', input_key(data_dir))}/rejected_files")
    return rows


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_id, file_name, first_bad_line, reason for each file the strict scan rejects."""
    return strict_scan(extract_lines(spark, data_dir))[1]


def ingest_extracts(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write typed lines to ``out_dir/typed`` and malformed ones to ``out_dir/quarantine``.

    A rerun replaces both tables, so no line is ever written twice.  Returns
    the typed table read back.
    """
    judged = judge_lines(lines).persist(StorageLevel.DISK_ONLY)  # parsed once for both tables
    typed, quarantine = split_judged(judged)
    typed.write.mode("overwrite").parquet(f"{out_dir}/typed")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    judged.unpersist()
    return spark.read.parquet(f"{out_dir}/typed")


def census_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed well-formed extract lines (malformed ones go to the quarantine table)."""
    return ingest_extracts(spark, extract_lines(spark, data_dir), job_folder(spark, "census_csv_ingest", input_key(data_dir)))


def census_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """census_records written as CSV to a new folder and read back with its schema."""
    rows = census(spark, data_dir)
    path = f"{fresh_folder(spark, 'census_csv_sink')}/census_records"
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def csv_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly read extract files, anonymize at k = 100 and write the weighted release and report."""
    out = job_folder(spark, "csv_release", input_key(data_dir))
    rows, rejected = strict_scan(extract_lines(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    return release_census(spark, rows.select(*CENSUS_COLUMNS), standard_edges(spark, data_dir), out, RELEASE_K)


def csv_expansion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly read extract files, pad to twice their count and write one CSV file."""
    rows, rejected = strict_scan(extract_lines(spark, data_dir))
    out = fresh_folder(spark, "csv_expansion")
    rejected.write.parquet(f"{out}/rejected_files")
    # Parsed once for counting, writing and returning.
    return write_expansion(spark, materialize(rows.select(*CENSUS_COLUMNS)), standard_edges(spark, data_dir), out)


def write_expansion(spark: SparkSession, rows: DataFrame, edges: DataFrame, out: str, factor: int = 2) -> DataFrame:
    """Expand ``rows`` to ``factor`` times their count and write it as a single CSV file under ``out``.

    Returns the expanded rows, which are drawn again in parallel rather than read from the one file.
    """
    target = factor * rows.count()
    expanded = expand(rows, target, EXPANSION_SEED, value_lists(edges))
    write_one_csv(expanded, f"{out}/expanded")
    return expanded


def census_expansion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad census_records (15 census columns) to twice its count and write one CSV file."""
    rows = census(spark, data_dir).select(*CENSUS_COLUMNS)
    return write_expansion(spark, rows, standard_edges(spark, data_dir), fresh_folder(spark, "census_expansion"))
