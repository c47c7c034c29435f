"""Census inputs shared by the jobs: column roles, hierarchies, current rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators.hierarchy import edge_list_hierarchy, named_hierarchy
from kcloak.operators.upsert import latest_per_key
from kcloak.sources.tables import read_table

# Quasi-identifiers of the census, in the order the search lists them.
CENSUS_QIDS = [
    "education", "marital_status", "occupation", "native_country",
    "workclass", "relationship", "race", "sex",
]
SENSITIVE = "income"
# The 15 census answer columns, in file order.
CENSUS_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
    "native_country", "income",
]
STANDARD_HIERARCHY = "census-standard"
RELEASE_K = 100


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_records")


def current_census(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The latest delivery of every record_id (re-deliveries count once).

    With ``columns`` only those (plus record_id and received_at) are carried
    through the shuffle; rows equal in record_id and received_at are equal
    throughout, so projecting first picks the same version.
    """
    rows = census(spark, data_dir)
    if columns is not None:
        rows = rows.select("record_id", "received_at", *[c for c in columns if c not in ("record_id", "received_at")])
    return latest_per_key(rows, "record_id", "received_at")


# Parsed hierarchies per session and source file, reused while the file is unchanged.
_PARSED: dict = {}


def _source_stamp(spark: SparkSession, path: str):
    """Path, modification time and size of every file behind a table (Spark's file metadata column)."""
    meta = spark.read.parquet(path).select(
        F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"), F.col("_metadata.file_size")
    ).distinct()
    return tuple(sorted(tuple(r) for r in meta.collect()))


def source_key(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A short name for the present state of some tables: it changes with the folder and with any of their files."""
    stamps = [_source_stamp(spark, f"{data_dir.rstrip('/')}/{table}.parquet") for table in tables]
    return hashlib.sha1(repr(stamps).encode()).hexdigest()[:16]


def _parsed(spark: SparkSession, data_dir: str, table: str, build):
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    key = (id(spark), table, path)
    stamp = _source_stamp(spark, path)
    hit = _PARSED.get(key)
    if hit is None or hit[0] != stamp:
        hit = (stamp, build())
        _PARSED[key] = hit
    return hit[1]


def standard_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated edges of the latest standard hierarchy document (parsed once per unchanged source)."""
    return _parsed(spark, data_dir, "taxonomy_docs",
                   lambda: named_hierarchy(read_table(spark, data_dir, "taxonomy_docs"), STANDARD_HIERARCHY))


def district_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated district hierarchy (attribute ``district``) from its edge list (parsed once per unchanged source)."""
    return _parsed(spark, data_dir, "district_edges",
                   lambda: edge_list_hierarchy(read_table(spark, data_dir, "district_edges")))


def with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard hierarchies plus the district tree, as one edge table."""
    std = standard_edges(spark, data_dir).filter(F.col("attribute") != "district")
    return StoredTable(std.unionByName(district_edges(spark, data_dir))).df
