"""Exact copies of whole texts, found by merging sorted runs of digests in a tree.

Texts leave their partition only as digests.  The input's partitions are the
first of ``2**order`` ranks, and each rank reduces its rows to a sorted run: one
entry per text, with the number of rows and the identifier that stays.  Ranks
then exchange runs in binomial rounds.  In a round, ranks whose numbers differ
in a few bits (a binomial tree of them) deal their entries among themselves by
the same bits of the digest, and each merges what it gets from all the others.
After the last round an entry lies at the rank that its digest names, and no
rank ever holds more than its share.

Runs are ordered by a 64-bit digest.  Entries are merged only if their SHA-256
and length agree too, at every level, so texts that share the short digest by
chance stay apart.

A text that a third of all rows have costs each rank one entry.  Answers go back
the same way: to the ranks that asked, then to their rows.

Nulls count as empty texts.  A null id ranks below every other, so such a row
stays only if no copy has an id.  Of rows that share both text and the id that
stays, one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize

# Bits of the rank settled in one round: each rank merges the runs of eight.
ROUND_BITS = 3
_TEXT = ["short", "sha256", "n_bytes"]


def _digests(docs: DataFrame, id_col: str, text_col: str, order: int, keep: str) -> DataFrame:
    """One narrow row per document; ``holder`` sorts highest for the row that stays."""
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    preference = F.col("doc_id") if keep == "largest" else F.bitwise_not("doc_id")
    return rows.select("doc_id", F.struct(preference.alias("preference"), "row").alias("holder"),
                       F.pmod(F.spark_partition_id(), F.lit(1 << order)).alias("rank"),
                       F.xxhash64("text").alias("short"), F.unhex(F.sha2("text", 256)).alias("sha256"),
                       F.length("text").cast("long").alias("n_bytes"))


def _merged(runs: DataFrame) -> DataFrame:
    """Sorted runs that arrive at the same rank become one; equal, verified entries are added up."""
    return runs.groupBy("rank", *_TEXT).agg(F.max("holder").alias("holder"), F.sum("rows").alias("rows"))


def _exchanged(runs: DataFrame, low: int, bits: int) -> DataFrame:
    """Entries move to the rank whose ``bits`` bits from ``low`` are those of their digest."""
    mask = ((1 << bits) - 1) << low
    rank = F.col("rank").bitwiseAND(F.lit(~mask)).bitwiseOR(F.col("short").bitwiseAND(F.lit(mask)).cast("int"))
    return runs.withColumn("rank", rank)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                order: int | None = None) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    ``keep`` says whether the ``smallest`` or the ``largest`` id of equal texts stays.  There are
    ``2**order`` ranks, by default at least one per shuffle partition.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    if order is None:
        order = (int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    rows = materialize(_digests(docs, id_col, text_col, order, keep))
    first = materialize(_merged(rows.withColumn("rows", F.lit(1).cast("long"))))
    runs = first
    for low in range(0, order, ROUND_BITS):
        runs = _merged(_exchanged(runs, low, min(ROUND_BITS, order - low)))
    settled = runs.select(*_TEXT, F.col("holder").alias("stays"), F.col("rows").alias("group_size"))
    answers = first.select("rank", *_TEXT).join(settled, _TEXT)
    chosen = F.col("stays.preference") if keep == "largest" else F.bitwise_not("stays.preference")
    return rows.join(answers, ["rank", *_TEXT]).select(
        "doc_id", chosen.alias("keep_id"), "group_size", (F.col("holder.row") == F.col("stays.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each text, all columns as they were."""
    kept = find_copies(docs, id_col, text_col, keep).filter("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    rows = docs.select(F.struct("*").alias("document"), docs[id_col].cast("long").alias("row_id"),
                       F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256).alias("row_sha256"))
    found = rows.join(kept, (F.col("row_sha256") == F.col("text_sha256")) & F.col("row_id").eqNullSafe(F.col("kept_id")))
    # Only rows that repeat both id and text are left to drop.
    return found.dropDuplicates(["text_sha256"]).select("document.*")
