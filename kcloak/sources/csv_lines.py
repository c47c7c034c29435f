"""Strict parsing of census extract files stored one row per physical line.

Input rows are (file_id, file_name, line_no, line).  Parsing is pure column
expressions (regular expressions, ``try_cast``), so it runs in generated JVM
code, partitioned like the input; the only shuffle is the per-file verdict
(header check, first malformed line) joined back to the lines.

Rules:

* each line loses one trailing carriage return; line 1 also loses a leading
  byte-order mark and is the header: split on commas and trimmed of spaces it
  must list the 15 census names in order;
* blank data lines are skipped;
* fields split on commas; a field whose first character is a double quote is
  quoted, may hold commas, and must close right before a comma or the end of
  the line;
* a data line is malformed with reason ``field_count`` (not exactly 15
  fields), ``unclosed_quote`` or ``bad_number`` (a non-empty numeric field
  that is not an integer once spaces are trimmed);
* numbers are trimmed and typed, empty ones null; text is kept as written,
  quotes removed; hyphens in names become underscores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.functions.lineage import materialize

# Header names as the extract files write them, in file order.
HEADER_NAMES = [
    "age", "workclass", "fnlwgt", "education", "education-num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital-gain", "capital-loss", "hours-per-week",
    "native_country", "income",
]
COLUMN_NAMES = [h.replace("-", "_") for h in HEADER_NAMES]
NUMERIC_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

# One field followed by its comma (a comma is appended to every line): a quoted
# field runs to the first quote that is followed by a comma; an unquoted one
# cannot start with a quote.
# Possessive repeats never back up, so a field of any length needs no stack.
_FIELD = r'("(?:[^"]++|"(?!,))*+"|[^",][^,]*+|),'
_WHOLE_LINE = r"\A(?:" + _FIELD + r")++\z"
_INTEGER = r"\A[+-]?[0-9]+\z"

TYPED_COLUMNS = ["file_id", "line_no"] + COLUMN_NAMES
QUARANTINE_COLUMNS = ["file_id", "line_no", "line", "reason"]


def _clean(line: Column, line_no: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _header_ok(clean: Column) -> Column:
    names = F.transform(F.split(clean, ",", -1), lambda x: F.trim(x))
    return names == F.array(*[F.lit(h) for h in HEADER_NAMES])


def _unquoted(field: Column) -> Column:
    quoted = field.startswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Judge every non-blank data line (line_no > 1).

    Returns file_id, line_no, line, ``reason`` (null when well-formed), the
    typed census columns (null unless the line has 15 fields) and
    ``header_ok``, the verdict on the file's line 1 (false when missing).
    """
    l = lines.select("file_id", "line_no", "line", _clean(F.col("line"), F.col("line_no")).alias("clean"))
    headers = StoredTable(l.filter(F.col("line_no") == 1).select("file_id", _header_ok(F.col("clean")).alias("header_ok"))).df
    data = l.filter((F.col("line_no") != 1) & (F.col("clean") != ""))
    terminated = F.concat(F.col("clean"), F.lit(","))
    # Without quotes every comma ends a field.
    plain = ~F.col("clean").contains('"')
    fields = F.when(plain, F.split("clean", ",", -1)).otherwise(F.regexp_extract_all(terminated, F.lit(_FIELD), 1))
    # Exploding an array of one keeps filters on the fields above this step; below it, Spark would cut the line anew
    # for every field that a filter reads.
    parsed = data.select(
        "file_id", "line_no", "line",
        F.explode(F.array(F.struct(plain.alias("plain"), (plain | terminated.rlike(_WHOLE_LINE)).alias("tokenized"), fields.alias("fields")))).alias("cut"),
    ).select("file_id", "line_no", "line", "cut.*")
    # An unclosed quote is the only way a line fails to tokenize.
    shaped = F.col("tokenized") & (F.size("fields") == len(COLUMN_NAMES))
    # Quotes are removed from all fields at once, in the few lines that have any: done column by column, this makes
    # more code than the JVM compiles, and all lines are parsed several times slower.
    texts = F.when(F.col("plain"), F.col("fields")).otherwise(F.transform("fields", _unquoted))
    parsed = parsed.withColumns({"texts": F.when(shaped, texts), "numbers": F.when(shaped, F.col("fields"))})
    cols = []
    bad_number = F.lit(False)
    for i, name in enumerate(COLUMN_NAMES):
        if name in NUMERIC_COLUMNS:
            t = F.trim(F.get("numbers", F.lit(i)))
            as_int = t.try_cast("int")
            bad_number = bad_number | ((t != "") & ~(t.rlike(_INTEGER) & as_int.isNotNull()))
            cols.append(as_int.alias(name))
        else:
            cols.append(F.get("texts", F.lit(i)).alias(name))
    reason = (
        F.when(~F.col("tokenized"), F.lit("unclosed_quote"))
        .when(F.size("fields") != len(COLUMN_NAMES), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )
    judged = parsed.select("file_id", "line_no", "line", reason.alias("reason"), *cols)
    return judged.join(headers, "file_id", "left").withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and ``reason``, ``bad_header`` for all lines of a file with a wrong header."""
    reason = F.when(~F.col("header_ok"), F.lit("bad_header")).otherwise(F.col("reason"))
    return classify_lines(lines).withColumn("reason", reason)


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine): well-formed data lines typed, malformed ones with a reason."""
    typed = judged.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantine = judged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return typed, quarantine


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, quarantine) straight from the lines."""
    return split_judged(judge_lines(lines))


def header_rejects(lines: DataFrame) -> DataFrame:
    """file_id, line_no=1, line, reason='bad_header' for files whose header is wrong."""
    l = lines.filter(F.col("line_no") == 1).select(
        "file_id", "line_no", "line", _clean(F.col("line"), F.col("line_no")).alias("clean")
    )
    return l.filter(~_header_ok(F.col("clean"))).select("file_id", "line_no", "line", F.lit("bad_header").alias("reason"))


def strict_scan(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected_files): a file with a bad header or any malformed line contributes no rows.

    ``rejected_files`` has file_id, file_name, first_bad_line (1 for a bad
    header) and reason.
    """
    # Parsed once: the verdict on a file needs all its lines before the first of them can be returned.
    judged = materialize(classify_lines(lines).drop("line"))
    bad = judged.filter(F.col("reason").isNotNull() | ~F.col("header_ok")).select(
        "file_id", F.when(~F.col("header_ok"), F.lit(1)).otherwise(F.col("line_no")).alias("bad_line"),
        F.when(~F.col("header_ok"), F.lit("bad_header")).otherwise(F.col("reason")).alias("reason"),
    )
    # A header-only file with a bad header has no data line to carry the verdict.
    bad = bad.unionByName(header_rejects(lines).select("file_id", F.col("line_no").alias("bad_line"), "reason"))
    names = lines.select("file_id", "file_name").distinct().dropDuplicates(["file_id"])
    rejected = bad.groupBy("file_id").agg(F.min_by("reason", "bad_line").alias("reason"), F.min("bad_line").alias("first_bad_line"))
    rejected = StoredTable(rejected.join(names, "file_id", "left").select("file_id", "file_name", "first_bad_line", "reason")).df
    rows = judged.filter(F.col("reason").isNull() & F.col("header_ok")).join(
        rejected.select("file_id"), "file_id", "left_anti"
    ).select(*TYPED_COLUMNS)
    return rows, rejected
