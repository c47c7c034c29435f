"""Fixed-length training windows that keep a target mixture of sources.

Documents wait in one queue per source.  Deficit round robin visits the queues
in turn: a visit credits the source with its share of a window, and once the
credit covers a useful piece, that many tokens move into the open window.
Credit that is not yet used, or was overdrawn, stays with the source for the
next windows, and what a partition leaves over is the opening credit of the
next one, so the mixture holds over the whole run.  Documents are cut where a
window or a credit ends; no token is dropped or repeated.

By default the target of a source is its share of all tokens, with which every
queue lasts to the end.  Windows hold exactly ``window`` tokens; what remains
at the end of a partition is cut into sequences whose lengths are powers of
two, so nothing needs padding.

A null text counts as empty and still gets its end id; a null source is a
source of its own; repeated rows are packed each by itself.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize
from kcloak.llm.pieces import text_encoder

# Tokens that one task packs, and the shortest piece cut for the mixture's sake.
LANE_TOKENS = 8_000_000
LEAST_PIECE = 256

PIECES = ("doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def encode_documents(df: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids`` (packed, 16 bits each if the vocabulary allows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        wide = encode.size > 1 << 16
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            ids = [np.frombuffer(encode(t.as_py() or "") + end, "<u4") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.astype("<u4" if wide else "<u2").tobytes() for i in ids], pa.binary())],
                names=["doc_id", "source", "n_tokens", "ids"])

    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), text_col) \
        .mapInArrow(run, "doc_id long, source string, n_tokens long, ids binary")


def sequence_lengths(tokens: int, window: int) -> list[int]:
    """Whole windows, then the rest as descending powers of two."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def deal(queues: dict[str, list[int]], credit: dict[str, float], share: dict[str, float], window: int,
         least: int = LEAST_PIECE) -> Iterator[tuple[str, int, int, int, int, int]]:
    """Deficit round robin over queues of document lengths.

    Yields pieces in packed order: source, document, start in it, length, sequence, offset in that sequence.
    """
    lengths = sequence_lengths(sum(map(sum, queues.values())), window)
    sequence, used = 0, 0
    at = {s: (0, 0) for s in queues if queues[s]}
    while at:
        total = sum(share[s] for s in at)
        for s in list(at):
            # Once a source has run dry, the others divide its share.
            credit[s] += window * (share[s] / total if total else 1 / len(at))
            while s in at:
                doc, start = at[s]
                left = queues[s][doc] - start
                if credit[s] < min(least, left):
                    break
                n = min(left, lengths[sequence] - used, int(credit[s]))
                yield s, doc, start, n, sequence, used
                credit[s] -= n
                used += n
                if used == lengths[sequence]:
                    sequence, used = sequence + 1, 0
                at[s] = (doc, start + n) if n < left else (doc + 1, 0)
                if at[s][0] == len(queues[s]):
                    del at[s]


def pack(documents: DataFrame, window: int = 2048, targets: DataFrame | None = None,
         lane_tokens: int = LANE_TOKENS) -> DataFrame:
    """Cut and place every encoded document (see ``encode_documents``); one row per piece.

    ``targets`` has one row per ``source`` with its ``share`` of the tokens; sources that it leaves out have
    a share of 0 and come in once the others run dry.
    """
    held = materialize(documents.withColumn("row_no", F.monotonically_increasing_id()))
    lanes = -(-(held.agg(F.sum("n_tokens")).first()[0] or 1) // lane_tokens)
    # Rows are dealt by their number, so neither a hot source nor a repeated id fills one lane.
    rows = held.withColumn("lane", F.expr(f"cast(pmod(xxhash64(row_no), {lanes}) as int)")).drop("row_no")
    counts = rows.groupBy("lane", "source").agg(F.sum("n_tokens").alias("n"))
    openings = _opening_credits(counts, targets)

    def packed(found: pa.Table, opening: pa.Table) -> pa.Table:
        lane = opening.column("lane_no")[0].as_py()
        share = dict(zip(opening.column("source").to_pylist(), opening.column("share").to_pylist()))
        credit = dict(zip(opening.column("source").to_pylist(), opening.column("credit").to_pylist()))
        found = found.combine_chunks()
        members, queues = defaultdict(list), defaultdict(list)
        lengths, ids = found.column("n_tokens").to_pylist(), found.column("ids")
        for row, source in enumerate(found.column("source").to_pylist()):
            members[source].append(row)
            queues[source].append(lengths[row])
        out, open_ids = [], {}
        for source, doc, start, n, sequence, offset in deal(queues, credit, share, window):
            row = members[source][doc]
            if start == 0:
                raw = ids[row].as_buffer()
                open_ids[source] = memoryview(np.frombuffer(raw, f"<u{len(raw) // lengths[row]}").astype("<u4").tobytes())
            out.append((row, start, n, zlib.crc32(open_ids[source][4 * start : 4 * (start + n)]), (lane << 32) + sequence, offset))
        row, start, n, crc, sequence, offset = np.array(out, np.int64).reshape(-1, 6).T
        source = found.select(["doc_id", "source", "n_tokens"]).take(pa.array(row))
        return pa.table({"doc_id": source.column(0), "source": source.column(1), "start": start, "length": n,
                         "ids_crc32": crc, "doc_tokens": source.column(2), "sequence_id": sequence, "offset": offset})

    return rows.groupBy("lane").cogroup(openings.groupBy("lane_no")).applyInArrow(packed, PIECES)


def _opening_credits(counts: DataFrame, targets: DataFrame | None) -> DataFrame:
    """``lane_no``, ``source``, ``share``, and ``credit``: what the lanes before it owe the source.

    The tables here have a row per lane and source at most.
    """
    lanes = counts.groupBy("lane").agg(F.sum("n").alias("lane_n"))
    before = Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("lane", F.coalesce(F.sum("lane_n").over(before), F.lit(0)).alias("all_before"))
    own_before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    own = counts.withColumn("own_before", F.coalesce(F.sum("n").over(own_before), F.lit(0)))
    if targets is None:
        whole = counts.agg(F.sum("n")).first()[0] or 1
        targets = counts.groupBy("source").agg((F.sum("n") / F.lit(whole)).alias("share"))
    target = targets.select(F.col("source").alias("target"), "share")
    known = own.join(target, F.col("source").eqNullSafe(F.col("target")), "left").join(lanes, "lane")
    share = F.coalesce(F.col("share").cast("double"), F.lit(0.0))
    return known.select(F.col("lane").alias("lane_no"), F.col("source").alias("source"), share.alias("share"), (share * F.col("all_before") - F.col("own_before")).alias("credit"))
