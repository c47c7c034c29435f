"""Removal of passages that another document already has, exact to the byte.

A byte is removed if it lies in a string of 50 bytes that also starts in a
document with a smaller id.  Matches never cross documents, overlapping
strings count, and all strings are judged on the texts as they came.

Texts are compared by suffix arrays, but only where that can matter.  Of the
24-byte strings inside any 50 bytes, the one with the smallest hash is the same
in every copy of those 50 bytes.  These anchors come first:

1.  Whole texts that a smaller id has are done with: they lose everything, and
    whatever they could take from others the smaller id takes too.
2.  Each other document lists its anchors; those that no other document has are
    done with, which is nearly all of an ordinary text.
3.  Around each remaining anchor, the document hands over the bytes of all its
    50-byte strings that have this anchor.  Each stretch is cut down to what it
    has in common with another.  Equal stretches are one, with the smallest id
    that holds them; every other holder loses the whole stretch.
4.  Stretches around the same anchor that still differ are sorted into one
    suffix array (the anchor counts as a single symbol there).  Equal strings of
    50 bytes are neighbours in it, and all but those of the smallest id go.
5.  Anchors of very many texts, as at the edge of a common line, would bring
    too many different stretches together.  Their stretches are handed over as
    single 50-byte strings, dealt by the string instead of the anchor.

Before each shuffle, what a task has seen twice is handed on once, so a passage
that a third of all documents share costs one row per task.

A null text counts as empty.  A null id counts as larger than every other.
Rows with the same id never remove anything from each other; if their texts
differ, each is judged by itself.
"""

from __future__ import annotations

import gc
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize
from kcloak.llm.suffix_array import suffix_array

LENGTH = 50
ANCHOR = 24
_SPAN = LENGTH - ANCHOR + 1  # places of an anchor in a string, and symbols of a string with its anchor as one
_NO_ID = (1 << 63) - 1
# Bytes of an anchor's hash that documents ask by.  Anchors that share them by chance are told apart later, by their own bytes.
_HASH_BYTES = 6
# A document is told these bytes of its shared anchors; if another of its anchors has them too, that one is compared in vain.
_ANSWER_BYTES = 4
_NOTHING = np.zeros(0, np.uint64), np.zeros(0, np.int64)

# An anchor is common if it occurs this often in one of so many texts.  Of those, each partition allows for so many:
# what an anchor beyond that number brings together is a small part of a partition.
_COMMON = 64
_SAMPLE = 32
_COMMON_PER_PART = 64

# Texts hashed in one go, and symbols in one suffix array (the stretches around one anchor stay together).
_STRETCH = 1 << 18
_BLOCK = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(_STRETCH, base, np.uint64)])


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _anchor_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of every 24-byte string, from running sums of a polynomial."""
    found = []
    for at in range(0, len(raw) - ANCHOR + 1, _STRETCH - ANCHOR):
        part = raw[at : at + _STRETCH - 1]
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE[part] * _UP[: len(part)])]
        x = (sums[ANCHOR:] - sums[:-ANCHOR]) * _DOWN[: len(part) - ANCHOR + 1]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        found.append((x ^ (x >> np.uint64(32)))[: _STRETCH - ANCHOR])
    return np.concatenate(found)


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with the same anchor.

    Returns the hashes of all 24-byte strings; and for each run the anchor's hash, the first and the last
    string's start.
    """
    if len(raw) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, width = every, _ = _anchor_hashes(raw), 1
    while width * 2 <= _SPAN:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < _SPAN:
        least = np.minimum(least[: width - _SPAN], least[_SPAN - width :])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return every, least[first], first, np.r_[first[1:], len(least)] - 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Document id and bytes of each row."""
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        yield doc, np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _own_anchors(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Anchors by slot, packed; an anchor that several documents of a batch have is known to be shared."""
    for batch in batches:
        docs, keys = [], []
        for doc, raw in _texts(batch):
            key = np.unique(anchors(raw)[1])
            keys.append(key)
            docs.append(np.full(len(key), doc, np.int64))
        if not docs:
            continue
        key, doc = np.concatenate(keys), np.concatenate(docs)
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        first, shared = _shared(key, doc)
        # The first holder asks on behalf of all; the others need no answer.
        yield from _packed(key[first], doc[first], (key[first] % np.uint64(slots)).astype(np.int32), False)
        yield from _packed(key[shared], doc[shared], (doc[shared] % slots).astype(np.int32), True)


def _shared(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key and document: each key's first row, and all rows of keys with several documents."""
    if not len(key):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[first, len(key)])
    return first, np.repeat(doc[first] != doc[first + sizes - 1], sizes)


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each number, all lowest bytes first: like bytes side by side compress well."""
    return numbers.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(packed: pa.Scalar, width: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(width, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :width] = planes.T
    return whole.view(kind).ravel()


def _packed(key: np.ndarray, doc: np.ndarray, slot: np.ndarray, known: bool, width: int = _HASH_BYTES) -> Iterator[pa.RecordBatch]:
    """One row for each slot."""
    order = np.lexsort((doc, slot))
    key, doc, slot = key[order], doc[order], slot[order]
    first = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(slot)].astype(np.int64)
    yield pa.RecordBatch.from_pydict({
        "slot": pa.array(slot[first], pa.int32()), "known": pa.array([known] * len(first), pa.bool_()),
        "anchors": pa.array([_planes(key[a:b], width) for a, b in zip(first, last)], pa.binary()),
        "docs": pa.array([_planes(doc[a:b], 8) for a, b in zip(first, last)], pa.binary())})


def _shared_anchors(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Anchors that several documents have, packed by slots of documents."""
    asked, told = [_NOTHING], [_NOTHING]
    for batch in batches:
        for known, key, doc in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
            (told if known else asked).append((_from_planes(key, _HASH_BYTES, np.uint64), _from_planes(doc, 8, np.int64)))
    key, doc = (np.concatenate(x) for x in zip(*asked))
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    shared = _shared(key, doc)[1]
    key, doc = (np.concatenate(x) for x in zip((key[shared], doc[shared]), *told))
    yield from _packed(key, doc, (doc % slots).astype(np.int32), True, _ANSWER_BYTES)


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a slot, with the low bytes of its shared anchors."""
    held = [_NOTHING]
    for batch in batches:
        held += [(_from_planes(key, _ANSWER_BYTES, np.uint64), _from_planes(doc, 8, np.int64)) for key, doc in zip(batch.column(2), batch.column(3))]
    key, doc = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(doc, kind="stable")
    key, doc = key[order].astype(np.uint32), doc[order]
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(doc)].astype(np.int64)
    yield pa.RecordBatch.from_pydict({
        "doc": pa.array(doc[first], pa.int64()), "anchors": pa.array([key[a:b].tobytes() for a, b in zip(first, last)], pa.binary())})


def _counted_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *(anchors(raw)[1] for _, raw in _texts(batch))]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"anchor": pa.array(key.view(np.int64)), "times": pa.array(times, pa.int64())})


def common_anchors(texts: DataFrame, parts: int) -> np.ndarray:
    """Anchors that occur thousands of times, as a sample of the texts tells.

    The choice only decides how strings are dealt to tasks, never which are found.
    """
    found = texts.filter(F.xxhash64("doc", "text") % _SAMPLE == 0).mapInArrow(_counted_anchors, "anchor long, times long") \
        .groupBy("anchor").agg(F.sum("times").alias("times")).filter(F.col("times") >= _COMMON) \
        .orderBy(F.desc("times"), "anchor").limit(_COMMON_PER_PART * parts).collect()
    return np.array([r.anchor for r in found], np.int64).view(np.uint64)


def _one_by_one(key: np.ndarray, first: np.ndarray, last: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last starts of runs, with those of common anchors split into single strings, and which are such strings."""
    split = np.isin(key, common)
    sizes = np.where(split, last - first + 1, 1)
    run = np.repeat(np.arange(len(key)), sizes)
    start = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    split = split[run]
    return start, np.where(split, start, last[run]), split


_STRETCHES = "doc long, content int, start int, length int, bytes binary, place int"
_SPANS = "doc long, content int, start int, length int"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _stretches(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bytes around each shared anchor; copies of a stretch within a batch are settled here, without bytes.

    ``place`` is where the anchor stands in them, or -1 for a single string of 50 bytes.
    ``length`` exceeds that of the bytes where a single string follows itself at once, as in a line of dashes.
    """
    for batch in batches:
        rows, seen = [], {}
        content, whole_text, shared, copied = (batch.column(c).to_pylist() for c in (2, 3, 4, 5))
        texts = list(_texts(batch))
        for n in sorted(range(len(texts)), key=lambda n: texts[n][0]):
            doc, raw = texts[n]
            if whole_text[n] in copied[n]:
                if len(raw) >= LENGTH:
                    rows.append((doc, content[n], 0, len(raw), None, 0))
                continue
            if not shared[n]:
                continue
            every, key, first, last = anchors(raw)
            mine = np.concatenate([np.frombuffer(s, np.uint32) for s in shared[n]])
            picked = np.isin(key.astype(np.uint32), mine, kind="sort")
            if not picked.any():
                continue
            first, last, split = _one_by_one(key[picked], first[picked], last[picked], common)
            place = np.where(split, -1, last - first + np.lib.stride_tricks.sliding_window_view(every, _SPAN)[last].argmin(axis=1))
            whole, begin, end, latest = raw.tobytes(), 0, 0, {}
            for a, b, at in zip(first.tolist(), (last + LENGTH).tolist(), place.tolist()):
                piece = whole[a:b]
                if seen.setdefault(piece, doc) == doc:
                    row = latest.get(piece) if at < 0 else None
                    if row is not None and a <= rows[row][2] + rows[row][3]:
                        rows[row] = (*rows[row][:3], b - rows[row][2], piece, at)
                        continue
                    if at < 0:
                        latest[piece] = len(rows)
                    rows.append((doc, content[n], a, b - a, piece, at))
                elif a <= end:
                    end = b
                else:
                    if end:
                        rows.append((doc, content[n], begin, end - begin, None, 0))
                    begin, end = a, b
            if end:
                rows.append((doc, content[n], begin, end - begin, None, 0))
        yield _batch(rows, _STRETCHES)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each document loses: spans of its bytes."""
    gc.disable()  # millions of small tuples, none in a cycle
    asked = defaultdict(lambda: defaultdict(list))
    for batch in batches:
        settled = pa.compute.is_null(batch.column(4))
        yield batch.filter(settled).select(["doc", "content", "start", "length"])
        for doc, content, start, length, piece, place in zip(*(c.to_pylist() for c in batch.filter(pa.compute.invert(settled)).columns)):
            asked[piece if place < 0 else piece[place : place + ANCHOR]][piece, place].append((doc, content, start, length))
    rows, once, plain = [], _Block(_SPAN), _Block(LENGTH)
    while asked:
        anchor, stretches = asked.popitem()
        owned = _owned([(piece, place, holders) for (piece, place), holders in stretches.items()], rows)
        if len(owned) > 1:
            # An anchor can stand for one symbol if it occurs once in each stretch.
            single = all(piece.find(anchor) == at and piece.find(anchor, at + 1) < 0 for piece, at, _, _ in owned)
            (once if single else plain).add(_cores(owned, rows) if single else owned, single)
        for block in (once, plain):
            if block.size > _BLOCK:
                rows += block.spans()
        if len(rows) > 100_000:
            yield _batch(rows, _SPANS)
            rows = []
    gc.enable()
    yield _batch(rows + once.spans() + plain.spans(), _SPANS)


def _owned(stretches: list[tuple], rows: list[tuple]) -> list[tuple]:
    """Different stretches with their smallest id and its spans; the spans of all other ids are lost and go to ``rows``."""
    owned = []
    for piece, place, holders in stretches:
        least = holders[0][0]
        if len(holders) > 1:
            least = min(holders)[0]
            rows += [h for h in holders if h[0] > least]
            holders = [h for h in holders if h[0] == least]
        owned.append((piece, place, least, holders))
    return owned


def _alike(a: bytes, b: bytes, order: str) -> int:
    """Equal bytes at the start (``big``) or the end (``little``) of both."""
    size = min(len(a), len(b))
    if order == "big":
        a, b = a[:size], b[:size]
    else:
        a, b = a[len(a) - size :], b[len(b) - size :]
    return size - (((int.from_bytes(a, order) ^ int.from_bytes(b, order)).bit_length() + 7) >> 3)


def _most_alike(sides: list[bytes], order: str) -> list[int]:
    """For each side, the most bytes it has in common with another; neighbours in sorted order tell."""
    if len(sides) == 2:
        return [_alike(*sides, order)] * 2
    ranked = sorted(range(len(sides)), key=sides.__getitem__ if order == "big" else lambda n: sides[n][::-1])
    found = [0] * len(sides)
    for a, b in zip(ranked, ranked[1:]):
        same = _alike(sides[a], sides[b], order)
        found[a], found[b] = max(found[a], same), max(found[b], same)
    return found


def _cores(owned: list[tuple], rows: list[tuple]) -> list[tuple]:
    """Stretches cut down to what they have in common with others around their anchor.

    Stretches that only differ at their ends become equal by this and are settled as one; the rest is cut again.
    """
    while len(owned) > 1:
        left = _most_alike([piece[:at] for piece, at, _, _ in owned], "little")
        right = _most_alike([piece[at + ANCHOR :] for piece, at, _, _ in owned], "big")
        cores = defaultdict(list)
        for (piece, at, _, holders), a, b in zip(owned, left, right):
            if a + ANCHOR + b >= LENGTH:
                cores[piece[at - a : at + ANCHOR + b], a] += [(doc, content, start + at - a, a + ANCHOR + b) for doc, content, start, _ in holders]
        before, owned = len(owned), _owned([(piece, at, holders) for (piece, at), holders in cores.items()], rows)
        if len(owned) == before:
            break
    return owned


class _Block:
    """Stretches that are sorted in one suffix array; ``width`` is the length of a 50-byte string in symbols."""

    def __init__(self, width: int):
        self.width = width
        self.clear()

    def clear(self) -> None:
        self.symbols, self.owned, self.size, self.groups = [], [], 0, 0

    def add(self, owned: list[tuple], single: bool) -> None:
        # Symbols: 0 ends the text, 1 ends a stretch, 2 to 257 are bytes, each anchor has one of its own.
        self.groups += 1
        for piece, at, least, holders in owned if len(owned) > 1 else ():
            symbols = np.frombuffer(piece, np.uint8).astype(np.int64) + 2
            if single:
                symbols = np.r_[symbols[:at], 257 + self.groups, symbols[at + ANCHOR :]]
            self.symbols.append(np.r_[symbols, 1])
            self.owned.append((least, holders))
            self.size += len(symbols) + 1

    def spans(self) -> list[tuple]:
        if not self.symbols:
            return []
        text, sizes = np.concatenate([*self.symbols, [0]]), np.array([len(s) for s in self.symbols])
        ends = np.cumsum(sizes)
        number = np.repeat(np.arange(len(sizes)), sizes)
        order = suffix_array(text)
        order = order[order < len(number)]
        order = order[order + self.width < ends[number[order]]]  # strings that end within their stretch
        owner, holders = np.array([least for least, _ in self.owned]), [h for _, h in self.owned]
        rows = []
        if len(order):
            strings = np.lib.stride_tricks.sliding_window_view(text, self.width)
            first = np.ones(len(order), bool)
            for at in range(1, len(order), _BLOCK):
                part = strings[order[at - 1 : at + _BLOCK]]
                first[at : at + _BLOCK] = (part[1:] != part[:-1]).any(axis=1)
            first = np.flatnonzero(first)
            least = np.repeat(np.minimum.reduceat(owner[number[order]], first), np.diff(np.r_[first, len(order)]))
            lost = np.sort(order[least < owner[number[order]]])
            cut = np.flatnonzero(np.r_[True, np.diff(lost) > 1]) if len(lost) else lost
            for a, b in zip(lost[cut].tolist(), lost[np.r_[cut[1:], len(lost)] - 1].tolist() if len(lost) else ()):
                n = number[a]
                at = a - int(ends[n] - sizes[n])
                rows += [(doc, content, start + at, b - a + LENGTH) for doc, content, start, _ in holders[n]]
        self.clear()
        return rows


def _document(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc")


def _group() -> Column:
    """What stretches are dealt by: their anchor, the single string, or the document of what is settled."""
    anchor = F.substring("bytes", F.col("place") + 1, F.lit(ANCHOR))
    return F.when(F.col("bytes").isNull(), F.xxhash64("doc")).otherwise(F.xxhash64(F.when(F.col("place") < 0, F.col("bytes")).otherwise(anchor)))


def _copies(texts: DataFrame) -> DataFrame:
    """``doc`` and ``copied``, a hash of its text, for texts that a document with a smaller id has as a whole."""
    known = texts.select("doc", F.xxhash64("text").alias("copied"), F.crc32(F.col("text").cast("binary")).alias("check"))
    first = known.groupBy("copied", "check").agg(F.min("doc").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return known.join(first, ["copied", "check"]).filter("doc > first").select("doc", "copied")


def stretches(texts: DataFrame, copies: DataFrame, parts: int) -> DataFrame:
    """What documents have around the anchors that they share, to be compared within each group (see :func:`_group`)."""
    common = common_anchors(texts, parts)
    # By document alone, so that this join too can read the exchange of the texts.
    held = copies.groupBy(F.col("doc").alias("holder")).agg(F.collect_set("copied").alias("copied"))
    others = texts.join(held, (F.col("doc") == F.col("holder")) & F.array_contains("copied", F.xxhash64("text")), "left_anti")
    shared = others.mapInArrow(lambda batches: _own_anchors(batches, 4 * parts), "slot int, known boolean, anchors binary, docs binary") \
        .repartition(parts, "slot").mapInArrow(lambda batches: _shared_anchors(batches, parts), "slot int, known boolean, anchors binary, docs binary") \
        .repartition(parts, "slot").mapInArrow(_by_document, "doc long, anchors binary") \
        .withColumn("copied", F.lit(None).cast("long")).unionByName(copies, allowMissingColumns=True) \
        .groupBy("doc").agg(F.collect_list("anchors").alias("shared"), F.collect_set("copied").alias("copied")) \
        .withColumnRenamed("doc", "holder")
    return texts.join(shared, F.col("doc") == F.col("holder")) \
        .select("doc", "text", F.hash("text").alias("content"), F.xxhash64("text").alias("whole"), "shared", "copied") \
        .mapInArrow(lambda batches: _stretches(batches, common), _STRETCHES)


def with_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its ``text`` and ``repeats``, the spans of bytes to remove.

    A span has ``content`` (a hash of the text it belongs to), ``start`` and ``length``; spans may overlap.
    Besides, the result has ``doc`` (the id, or a number above all ids for null) and the remaining columns of
    ``docs``, in their order, as ``c0``, ``c1``, ..., so that no name can clash.
    """
    rest = [docs[c].alias(f"c{n}") for n, c in enumerate(c for c in docs.columns if c not in (id_col, text_col))]
    # With no remaining columns, both joins below read the same exchange of the texts.
    whole = docs.select(_document(id_col), docs[text_col].alias("text"), *rest)
    texts = whole.select("doc", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = materialize(_copies(texts))
    spans = stretches(texts, copies, parts) \
        .repartition(parts, _group()).mapInArrow(_repeats, _SPANS) \
        .groupBy("doc").agg(F.collect_list(F.struct("content", "start", "length")).alias("repeats")).withColumnRenamed("doc", "loser")
    found = whole.join(spans, F.col("doc") == F.col("loser"), "left").drop("loser")
    return found.withColumn("repeats", F.filter("repeats", lambda r: r["content"] == F.hash("text")))


def id_of(docs: DataFrame, id_col: str = "doc_id") -> Column:
    """The id that ``doc`` stands for."""
    return F.when(F.col("doc") != _NO_ID, F.col("doc")).cast(docs.schema[id_col].dataType).alias(id_col)


def removed_bytes(size: int, repeats: list[dict] | None) -> np.ndarray:
    """True for each byte that some span covers."""
    edge = np.zeros(size + 1, np.int64)
    for r in repeats or ():
        edge[r["start"]] += 1
        edge[r["start"] + r["length"]] -= 1
    return np.cumsum(edge)[:-1] > 0


def without_repeats(text: str | None, repeats: list[dict] | None) -> str | None:
    """The text without its repeated passages; a character goes only if all its bytes do."""
    if not repeats:
        return text
    raw = np.frombuffer(text.encode(), np.uint8)
    lead = np.flatnonzero((raw & 0xC0) != 0x80)
    keep = np.repeat(~np.logical_and.reduceat(removed_bytes(len(raw), repeats), lead), np.diff(np.r_[lead, len(raw)]))
    return raw[keep].tobytes().decode()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the text column; all rows and columns stay."""
    found = with_repeats(docs, id_col, text_col)
    rest = [c for c in found.columns if c not in ("text", "repeats")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [without_repeats(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(kept, pa.string())], names=[*rest, "kept"])

    schema = ", ".join(f"{c} {found.schema[c].dataType.simpleString()}" for c in rest)
    cut = found.mapInArrow(run, f"{schema}, kept string")
    others = iter(F.col(c) for c in rest if c != "doc")
    return cut.select([F.col("kept").alias(c) if c == text_col else id_of(docs, id_col) if c == id_col else next(others).alias(c)
                       for c in docs.columns])
