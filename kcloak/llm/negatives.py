"""Hard negatives for contrastive training: rows of other labels that score close below a positive.

Scores are integer inner products.  Components are scaled and rounded down, and
all scores are exact and complete: every anchor is scored against every row.

No multiplication takes place per pair.  Eight dimensions of an anchor have 256
subset sums, kept in one table per group of eight (the "Four Russians" idea).  A
candidate's components are cut into bit planes, and the eight bits that a plane
has for a group are packed into one byte.  That byte picks the subset sum which
this plane adds to the score; planes are added from the highest down, doubling
in between, and the highest counts as negative (two's complement).

Anchors are written to the checkpoint folder in blocks.  Each task packs its own
share of the candidates and goes through the blocks one at a time, so memory
depends on the size of a partition and of a block only, candidates never move,
and a lost task is simply done again.  A task hands on no more than the best few
rows for each anchor (or positive).

Rows without an id, a label or a vector, or with a null or non-finite component,
take no part.  Repeated rows are candidates of their own, but anchors with the
same id are one (that with the least label and vector).  Vectors may differ in
length: missing components count as zero.  A hundred times a score must fit 64
bits.  An empty table, or one without anchors, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize, scratch_path
from kcloak.llm.storage import new_name, open_new, open_seekable

# Anchors that are scored together, and candidates whose scores are held at a time.
ANCHORS = 64
_ROWS = 1 << 16
_TILE = 2048


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` (scaled components, rounded down) of the rows that take part."""
    rows = df.select(df[id_col].cast("long").alias("id"), df[label_col].cast("string").alias("label"),
                     df[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    return rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))) \
        .select("id", "label", whole.alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of components; shorter vectors are filled up with zeros, and the width is a multiple of eight."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), -(-int(sizes.max(initial=1)) // 8) * 8 or 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the components whose bits are set."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), np.int64)
    for bit in range(8):
        # The leftmost bit stands for the first dimension, as np.packbits has it.
        width = 1 << bit
        sums[:, width : 2 * width] = sums[:, :width] + groups[:, :, 7 - bit].T[:, None]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """Packed bits of every component, by plane (highest first), group of eight dimensions and candidate."""
    largest = int(max(candidates.max(initial=0), -(candidates.min(initial=0) + 1)))
    return np.stack([np.packbits((candidates >> plane & 1).astype(np.uint8), axis=1).T for plane in range(largest.bit_length(), -1, -1)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    # A score is at most the sum of all absolute components times the weight of the planes.
    bound = int(np.abs(sums).max(axis=1).sum(axis=0).max(initial=0)) << len(planes)
    sums = sums.astype(np.int32) if bound < 1 << 31 else sums
    out = np.empty((planes.shape[2], sums.shape[2]), sums.dtype)
    for at in range(0, len(out), _TILE):
        tile = out[at : at + _TILE]
        tile[:] = 0
        for number, plane in enumerate(planes[:, :, at : at + _TILE]):
            tile += tile
            for table, byte in zip(sums, plane):
                (np.subtract if number == 0 else np.add)(tile, table[byte], out=tile)
    return out


def _write_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Anchors in blocks, each a row group of one file per task; hands on the file's name."""
    path, writer = new_name(folder, "anchors", ".parquet"), None
    for batch in batches:
        if batch.num_rows:
            if writer is None:
                sink = open_new(path)
                writer = pq.ParquetWriter(sink, batch.schema)
            writer.write_table(pa.Table.from_batches([batch]), row_group_size=ANCHORS)
    if writer is not None:
        writer.close()
        sink.close()
        yield pa.RecordBatch.from_pydict({"path": [path]})


def _stored_blocks(anchors: DataFrame) -> list[str]:
    """Write anchors so that tasks can go through them block by block; returns the files, one per partition."""
    folder = scratch_path(anchors)
    return sorted(r.path for r in anchors.mapInArrow(lambda batches: _write_blocks(batches, folder), "path string").collect())


def _blocks(paths: list[str]) -> Iterator[pa.Table]:
    for path in paths:
        with open_seekable(path) as source:
            blocks = pq.ParquetFile(source)
            for number in range(blocks.num_row_groups):
                yield blocks.read_row_group(number).combine_chunks()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and bit planes, in order of id, of as many rows as are scored together."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= _ROWS:
            yield _packed(held)
            held, size = [], 0
    if size:
        yield _packed(held)


def _packed(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks().sort_by("id")
    return (table["id"].to_numpy(), np.array(table["label"].to_pylist(), object),
            bit_planes(matrix(table["vector"].combine_chunks())))


def _against_anchors(anchors: pa.Table, planes: np.ndarray) -> np.ndarray:
    own = matrix(anchors["vector"].combine_chunks())
    groups = max(own.shape[1] // 8, planes.shape[1])
    wide = np.zeros((len(own), groups * 8), np.int64)
    wide[:, : own.shape[1]] = own
    return scores(subset_sums(wide), np.pad(planes, ((0, 0), (0, groups - planes.shape[1]), (0, 0)))).astype(np.int64)


def _ranked(found: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the allowed rows, best first; rows come in order of id, which settles ties."""
    at = np.flatnonzero(allowed)
    at = at[np.argsort(-found[at], kind="stable")]
    return at, found[at]


def _positives(batches: Iterator[pa.RecordBatch], paths: list[str], count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's own label among a task's candidates."""
    for ids, labels, planes in _candidates(batches):
        for anchors in _blocks(paths):
            rows = []
            found = _against_anchors(anchors, planes)
            for n, (anchor, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
                own = (labels == label) & (ids != anchor)
                if own.sum() > count:
                    own &= found[:, n] >= np.partition(found[own, n], -count)[-count]
                at, value = _ranked(found[:, n], own)
                rows += [(anchor, i, s) for i, s in zip(ids[at[:count]].tolist(), value[:count].tolist())]
            yield _rows(rows, ["anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch], paths: list[str], count: int, low: int) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels between ``low`` percent of each positive's score and that score."""
    for ids, labels, planes in _candidates(batches):
        for anchors in _blocks(paths):
            rows = []
            found = _against_anchors(anchors, planes)
            for n, (anchor, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")))):
                asked = [p["positive_score"] for p in positives]
                at, value = _ranked(found[:, n], (labels != label) & (found[:, n] <= max(asked)) & (100 * found[:, n] >= low * min(asked)))
                for positive, score in zip(positives, asked):
                    # Scores fall, so those that are allowed stand side by side.
                    first = int(np.searchsorted(-value, -score))
                    rows += [(anchor, positive["positive_id"], score, i, s)
                             for i, s in zip(ids[at[first : first + count]].tolist(), value[first : first + count].tolist()) if 100 * s >= low * score]
            yield _rows(rows, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _first(df: DataFrame, keys: list[str], score: str, id_col: str, count: int) -> DataFrame:
    """``df`` with ``rank``, up to ``count``, among equal ``keys``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id_col)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, low: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` tells by the column ``id`` which rows are anchors.  An anchor's positives are its
    best-scoring other rows with the same label.  For each, the result lists the best rows of other labels
    that score between ``low`` percent of the positive's score and that score itself.  Ties go to smaller ids.
    """
    rows = materialize(usable_vectors(df, id_col, vector_col, label_col, scale))
    anchors = rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    schema = "anchor_id long, positive_id long, positive_score long"
    every = _stored_blocks(anchors)
    near = rows.mapInArrow(lambda batches: _positives(batches, every, positives), schema)
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = _stored_blocks(anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id"))
    found = rows.mapInArrow(lambda batches: _negatives(batches, asking, negatives, low), f"{schema}, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
