"""CSV files as other people leave them: many files with a header each, columns in any order, no schema.

Columns are found by name in the header of every file.  Before any row is handed
out, all records of all files are read once in full width: a record with more or
fewer fields than its header fails the read, and the same pass tells which columns
hold whole numbers only.  Nothing downstream has started by then.

Files with the same header are read together.  Quoted values may hold commas,
quotes and line breaks; an empty quoted value is empty text, an empty unquoted one
null.  Since a line break may be part of a value, a file is read by one task, and
parallelism comes from the number of files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kcloak.functions.text import trim_controls
from kcloak.sources.csv_io import READ_OPTIONS, restored

# From narrow to wide; text is what remains.
NUMBER_TYPES = ["int", "bigint", "double"]


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by their header's column names.

    The driver learns one header line per distinct header, and the names of the files.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    found = defaultdict(list)
    for row in first.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect():
        names = tuple(name.strip() for name in next(csv.reader([row["header"].removeprefix("\ufeff")]), ()))
        found[names] += [unquote(f) for f in row["files"]]
    return dict(found)


def fits(text: Column, kind: str) -> Column:
    """Whether ``text`` is null or a number of type ``kind``.

    Failing to read a word as a number is slow, so only text that begins like a number, or names one, is tried.
    """
    bare = trim_controls(text)
    likely = F.substring(bare, 1, 1).isin(*"0123456789+-.\x7f") | F.lower(bare).isin("nan", "inf", "infinity")
    return text.isNull() | F.when(likely, text.try_cast(kind)).isNotNull()


def read_csv_folder(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of all records below ``path``, typed by their values.

    Raises ``ValueError`` if a file lacks a column or has it twice, or if there is no file.  A malformed record
    raises Spark's own error.  A column without any value is text.
    """
    headers = file_headers(spark, path)
    if not headers:
        raise ValueError(f"no CSV file with a header in {path}")
    parts, checks = [], []
    for names, files in sorted(headers.items()):
        for column in columns:
            if names.count(column) != 1:
                raise ValueError(f"{min(files)} must have the column {column!r} once, but its header is {', '.join(names)}")
        # Fields are named by place, so that columns nobody asked for may have any name.
        schema = StructType([StructField(f"c{n}", StringType()) for n in range(len(names))])
        rows = spark.read.options(**READ_OPTIONS, enforceSchema=True).schema(schema).csv(files)
        parts.append(rows.select(*[restored(F.col(f"c{names.index(c)}")).alias(c) for c in columns]))
        # One row for each value: a single expression over all columns would be too long for Java to compile.
        values = rows.select(F.xxhash64("*").alias("read"), F.posexplode(F.array(*[F.col(f"c{names.index(c)}") for c in columns])).alias("column", "value"))
        checks.append(values.groupBy("column").agg(
            F.array(*[F.bool_and(fits(F.col("value"), t)) for t in NUMBER_TYPES]).alias("fits"), (F.count("value") > 0).alias("filled"), F.max("read").alias("read")))
    verdicts = defaultdict(list)
    for v in reduce(DataFrame.union, checks).collect():
        verdicts[v["column"]].append(v)
    typed = []
    for n, column in enumerate(columns):
        fitting = [t for m, t in enumerate(NUMBER_TYPES) if all(v["fits"][m] for v in verdicts[n])]
        filled = any(v["filled"] for v in verdicts[n])
        typed.append(F.col(column).cast(fitting[0]).alias(column) if fitting and filled else F.col(column))
    return reduce(DataFrame.union, parts).select(*typed)
