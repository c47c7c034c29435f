"""Near copies by SimHash: fingerprints, links within a few bits, and groups of linked documents.

A text's words are runs of characters other than ASCII white space, in lower
case for A-Z.  Every run of three words, repeats included, is hashed (XXH64,
seed 42) and each bit of the fingerprint is the majority over those hashes.  A
text of one or two words is hashed whole; a null text counts as empty, and the
fingerprint of a text without words is zero, which links like any other.

Links are found by a binary trie that is joined with itself: pairs of nodes
are followed down together, their differing bits are added up, and a pair is
given up as soon as it differs in more bits than allowed.  Fingerprints within
``d`` bits agree wholly on one of any ``d + 1`` blocks of bits, so each block value
is a trie of its own and the tries are spread over the cluster.  A block value
shared by very many fingerprints is dealt out further, by pairs of nodes eight
bits down.  Equal fingerprints are one leaf, and a trie reports a spanning
forest of its links instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize
from kcloak.llm.components import connected_components

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

# Fingerprints in one trie before it is dealt out by node pairs.
TRIE_SIZE = 200_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    whole = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(whole, 42)]
    else:
        ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
        starts = [0, *(e + 1 for e in ends)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(whole[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and ``fingerprint`` (a long holding the 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))],
                                             names=["doc_id", "content", "fingerprint"])

    return df.select(F.col(id_col).cast("long").alias("doc_id"), text_col, F.xxhash64(text_col).alias("content")) \
        .mapInArrow(run, "doc_id long, content long, fingerprint long")


def _join_tries(keys: np.ndarray, group: np.ndarray, half: np.ndarray, depth: np.ndarray, most: int) -> np.ndarray:
    """Follow node pairs down the tries; return for each key the position of its linked set's first key.

    ``keys`` are sorted within each ``group``.  ``half`` is 0 in a trie joined with itself; where two
    nodes are joined with each other it is 1 and 2.  ``depth`` is the number of leading bits already compared
    as equal (self joins) or to be compared from (node pairs start with their differing bits counted).
    """
    label = np.arange(len(keys))
    starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (half[1:] != half[:-1])]) if len(keys) else label
    ends = np.r_[starts[1:], len(keys)]
    own = half[starts] == 0
    left = np.flatnonzero((half[starts][:-1] == 1) & (half[starts][1:] == 2) & (group[starts][:-1] == group[starts][1:]))
    apart = np.bitwise_count((keys[starts[left]] ^ keys[starts[left + 1]]) >> np.uint64(64 - 24)).astype(np.int64)
    frontier = [np.concatenate(x) for x in (
        (starts[own], starts[left]), (ends[own], ends[left]), (starts[own], starts[left + 1]), (ends[own], ends[left + 1]),
        (np.zeros(own.sum(), np.int64), apart), (depth[starts[own]], np.full(len(left), 24)))]
    stack = [frontier]
    while stack:
        part = stack.pop()
        if len(part[0]) > 1 << 20:
            cut = len(part[0]) // 2
            stack += [[x[:cut] for x in part], [x[cut:] for x in part]]
            continue
        a0, a1, b0, b1, differ, at = part
        same = a0 == b0
        # A single leaf beside a single leaf is compared at once; a leaf beside itself is done.
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single & ~same], b0[single & ~same]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= most
        _unite(label, i[near], j[near])
        a0, a1, b0, b1, differ, at, same = (x[~single] for x in (a0, a1, b0, b1, differ, at, same))
        if not len(a0):
            continue
        shift = (63 - at).astype(np.uint64)
        am, bm = _middle(keys, a0, a1, shift), _middle(keys, b0, b1, shift)
        other = ~same
        children = [np.concatenate(x) for x in (
            (a0, am, a0, am[other]), (am, a1, am, a1[other]),
            (b0, bm, bm, b0[other]), (bm, b1, b1, bm[other]),
            (differ, differ, differ + 1, differ[other] + 1), (at + 1, at + 1, at + 1, at[other] + 1))]
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= most)
        if alive.any():
            stack.append([x[alive] for x in children])
    return label


def _middle(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """First position in each sorted node whose next bit is 1, by bisection over all nodes at once."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = (keys[np.minimum(mid, len(keys) - 1)] >> shift & np.uint64(1)).astype(bool)
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def _unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions the label of the smallest position that they reach."""
    while (apart := (a := label[i]) != (b := label[j])).any():
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up


def links(distinct: DataFrame, most: int = 3, trie_size: int = TRIE_SIZE) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly the fingerprints linked through at most ``most`` differing bits.

    ``distinct`` has one row per ``fingerprint``.  ``most`` may be 0 to 7.
    """
    blocks = max(4, most + 1)
    width = 64 // blocks
    # Each block in turn is rotated to the front; its value names the trie.
    turned = distinct.select("fingerprint", F.explode(F.array(*[F.lit(b) for b in range(blocks)])).alias("block")) \
        .withColumn("key", F.expr(f"shiftleft(fingerprint, block * {width}) | "
                                  f"if(block = 0, 0L, shiftrightunsigned(fingerprint, 64 - block * {width}))")) \
        .withColumn("value", F.expr(f"shiftrightunsigned(key, {64 - width})"))
    # A block has at most 16 bits, so there are at most 65,536 tries a block, whatever the number of documents.
    large = F.broadcast(turned.groupBy("block", "value").count().filter(F.col("count") > trie_size)
                        .select("block", "value", F.lit(True).alias("large")))
    near = [[q for q in range(256) if (p ^ q).bit_count() <= most] for p in range(256)]
    partners = F.from_json(F.lit(str(near)), "array<array<int>>")
    node = F.expr(f"cast(shiftrightunsigned(key, {64 - 24}) & 255 as int)") if width == 16 else F.lit(0)
    dealt = turned.join(large, ["block", "value"], "left").withColumn("node", node).withColumn(
        "partner", F.explode(F.when(F.col("large") & F.lit(width == 16), partners[F.col("node")]).otherwise(F.array(F.lit(-1)))))
    dealt = dealt.select(
        "fingerprint", "key", F.expr("cast(block * 65536L + value as long)").alias("trie"),
        F.when(F.col("partner") < 0, -1).otherwise(F.least("node", "partner") * 256 + F.greatest("node", "partner")).alias("pair"),
        F.when(F.col("partner").isin(-1) | (F.col("partner") == F.col("node")), 0)
        .when(F.col("node") < F.col("partner"), 1).otherwise(2).alias("half"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[np.asarray(c) for c in b.columns] for b in batches if b.num_rows]
        if not held:
            return
        plain, key, trie, pair, half = (np.concatenate(x) for x in zip(*held))
        key = key.view(np.uint64)
        order = np.lexsort((key, half, pair, trie))
        plain, key, trie, pair, half = (x[order] for x in (plain, key, trie, pair, half))
        group = np.cumsum(np.r_[0, (trie[1:] != trie[:-1]) | (pair[1:] != pair[:-1])])
        label = _join_tries(key, group, half.astype(np.int64), np.where(pair < 0, width, 24), most)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(plain[linked]), pa.array(plain[label[linked]])], names=["a", "b"])

    return dealt.repartition("trie", "pair").mapInArrow(run, "a long, b long")


def near_copy_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     most: int = 3) -> DataFrame:
    """``doc_id``, ``content``, ``fingerprint``, ``group_key`` (never null, one per group) and ``component_id`` for every row.

    ``component_id`` is the smallest id in the group, null where the group has no row with an id.
    """
    found = materialize(fingerprints(df, id_col, text_col, shingle))
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(distinct.select("fingerprint"), most))
    member = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group_key"))
    least = member.groupBy("group_key").agg(F.min("first").alias("component_id"))
    return found.join(member.join(least, "group_key").drop("first"), "fingerprint")


def one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, most: int = 3) -> DataFrame:
    """The row with the smallest id of each group of near copies, with its own columns.

    Of rows that share that id, one stays; a group without ids keeps one of its rows.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "content")
    chosen = near_copy_groups(df, id_col, text_col, shingle, most).groupBy("group_key").agg(F.min(order).alias("row")) \
        .select("group_key", "row.doc_id", "row.content")
    rows = df.select(F.struct("*").alias("document"), F.col(id_col).cast("long").alias("row_id"), F.xxhash64(text_col).alias("row_content"))
    kept = rows.join(chosen, (F.col("row_content") == F.col("content")) & F.col("row_id").eqNullSafe(F.col("doc_id")))
    return kept.dropDuplicates(["group_key"]).select("document.*")
