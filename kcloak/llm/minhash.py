"""MinHash fingerprints of texts, their likeness, and near copies found through signature bands.

A text is the set of its runs of five words (a shorter text is one run; a text
without words is the empty set).  Each of 128 universal hash functions keeps
its smallest value over the set; two texts agree on one of these values with
the probability of their Jaccard similarity.  A fingerprint is the 128 values,
16 bits of each, in hexadecimal digits.

Null texts count as empty.  Two texts without words are alike (1); a text
without words is unlike every other (0).  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
FUNCTIONS = 128
# Bands of four values: two texts with a similarity of 0.8 share a band but for one pair in ten million.
BAND = 4

_DRAW = np.random.Generator(np.random.PCG64(20_240_229))
_MULTIPLY = _DRAW.integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _DRAW.integers(0, 1 << 63, FUNCTIONS, np.uint64)
_BYTE = _DRAW.integers(1, 1 << 63, 256, np.uint64)
_PLACE = _DRAW.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

# Bytes hashed in one go, so that the arrays stay in the processor's cache.
_STRETCH = 1 << 17


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(_STRETCH, base, np.uint64)])


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from running sums of a polynomial over the bytes."""
    edge = np.flatnonzero(np.diff(np.r_[True, _SPACE[raw], True].astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    found, done = [], 0
    while done < len(starts):
        # Whole words up to a stretch; a longer word is hashed by itself, with powers of its own.
        last = max(int(np.searchsorted(ends, starts[done] + _STRETCH, "right")), done + 1)
        lo, hi = starts[done], ends[last - 1]
        size = hi - lo
        up, down = (_UP, _DOWN) if size <= _STRETCH else (
            np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)]), _DOWN)
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE[raw[lo:hi]] * up[:size])]
        a, b = starts[done:last] - lo, ends[done:last] - lo
        found.append(_mixed((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)))
        done = last
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Hashes of the text's word runs, repeats included."""
    words = _word_hashes(np.frombuffer((text or "").encode(), np.uint8))
    size = min(SHINGLE, len(words))
    runs = len(words) - size + 1 if size else 0
    return _mixed(sum((words[i : i + runs] * _PLACE[i] for i in range(size)), np.zeros(runs, np.uint64)))


def signature(text: str | None) -> np.ndarray:
    """The smallest value of each hash function, 16 bits each."""
    hashes = shingle_hashes(text)
    if not len(hashes):
        return np.full(FUNCTIONS, 0xFFFF, np.uint16)
    least = np.full(FUNCTIONS, ~np.uint64(0), np.uint64)
    for at in range(0, len(hashes), 2048):
        part = hashes[at : at + 2048] * _MULTIPLY[:, None]
        part += _ADD[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    # The low bits of a minimum still vary; the high bits are small in every long text.
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16) & np.uint16(0xFFFE)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values: an estimate of the Jaccard similarity."""
    return float(np.mean(a == b))


def as_text(found: np.ndarray) -> str:
    return found.astype(">u2").tobytes().hex()


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [as_text(signature(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return df.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, fingerprint string")


def near_copies(df: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of different texts whose shingle sets have a Jaccard similarity of ``least`` or more.

    Equal texts are one class, named by its smallest id (classes without any id are left out), so copies
    never multiply the pairs.  Columns ``a`` < ``b`` (class ids) and ``similarity``, computed on the whole sets.
    """
    classes = df.groupBy(F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("content")) \
        .agg(F.min(F.col(id_col).cast("long")).alias("doc_id"), F.min(F.coalesce(text_col, F.lit(""))).alias("text")) \
        .filter("doc_id is not null").select("doc_id", "text")

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                bands = signature(text.as_py()).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()] * len(bands), pa.int64()), pa.array(np.arange(len(bands), dtype=np.int32)),
                     pa.array(bands)], names=["doc_id", "band", "value"])

    bands = classes.mapInArrow(banded, "doc_id long, band int, value long")
    other = bands.select(F.col("doc_id").alias("b"), "band", "value")
    pairs = bands.withColumnRenamed("doc_id", "a").join(other, ["band", "value"]).filter("a < b").select("a", "b").distinct()

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.unique(shingle_hashes(x.as_py())), np.unique(shingle_hashes(y.as_py()))
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(common / max(1, len(x) + len(y) - common))
            out = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                             names=["a", "b", "similarity"])
            yield out.filter(pa.array([f >= least for f in found], pa.bool_()))

    texts = pairs.join(classes.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a") \
        .join(classes.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
    return texts.select("a", "b", "x", "y").mapInArrow(verified, "a long, b long, similarity double")
