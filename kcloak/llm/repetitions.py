"""Periodic runs of words: stretches that repeat themselves at least three times.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p``
apart are the same) that is at least ``3 * p`` and ``shortest`` words long and
that neither neighbour extends.  Loops of a crawler or of a language model look
like this; all but the first ``p`` words of a run can go.

For a period ``p``, a run is a stretch of places whose word recurs ``p`` words
later, and that stretch has a known smallest length.  It therefore covers one of
the grid points that lie this length apart.  Over all periods, the grids have
about ``n log n`` points (a harmonic sum).  From each point that matches, two
longest common extensions, ahead and back, give the whole stretch.

Extensions are answered by a difference cover: residues modulo 31 such that any
two places come to lie on covered residues after the same few steps.  Only the
suffixes at covered places are sorted.  A query compares words up to the next
such pair of places, and then takes the smallest common prefix between the two in
sorted order from a sparse table.

Documents of a batch are searched together, in blocks of bounded size; each block
costs time in proportion to its words times the logarithm of its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = 3
SHORTEST = 24

# Residues modulo 31 whose differences take every value.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

# Words searched together (longer texts are a block of their own), and grid points tried at a time.
_BLOCK = 1 << 18
_POINTS = 1 << 20
# Words that a stretch must share, ahead or back of a grid point, before extensions are asked for.
_GLANCE = 8


def _steps_to_cover() -> np.ndarray:
    """[i mod 31, (j - i) mod 31]: the least number of steps after which i and j are both covered."""
    covered = np.isin(np.arange(MODULUS), COVER)
    i, apart, step = np.ogrid[:MODULUS, :MODULUS, :MODULUS]
    both = covered[(i + step) % MODULUS] & covered[(i + apart + step) % MODULUS]
    return both.argmax(axis=2)


_STEPS = _steps_to_cover()


class CommonPrefixes:
    """Lengths of the longest common prefixes of suffixes of ``text``, a sequence of non-negative numbers.

    The last number must occur nowhere else.
    """

    def __init__(self, text: np.ndarray):
        self.text = np.r_[text.astype(np.int32), np.full(2 * MODULUS, -1, np.int32)]
        blocks = -(-len(text) // MODULUS)
        # Covered places, residue by residue, so that the place one period ahead is the next entry.
        places = (COVER[:, None] + np.arange(blocks) * MODULUS).ravel()
        self.blocks, inside = blocks, places < len(text)
        windows = np.lib.stride_tricks.sliding_window_view(self.text, MODULUS)
        rank = np.zeros(len(places), np.int64)
        # Big-endian bytes compare like the numbers themselves; 0 stands for the end.
        keys = np.ascontiguousarray(windows[places[inside]] + 1).astype(">u4").view(f"S{4 * MODULUS}").ravel()
        rank[inside] = np.unique(keys, return_inverse=True)[1] + 1
        levels = [rank]
        while (1 << len(levels) - 1) < blocks and len(np.unique(rank[inside])) < inside.sum():
            ahead = self._ahead(rank, 1 << len(levels) - 1)
            rank = np.unique(rank * (len(places) + 1) + ahead, return_inverse=True)[1]
            levels.append(rank)
        self.order = np.argsort(rank, kind="stable")
        self.rank = np.empty(len(places), np.int64)
        self.rank[self.order] = np.arange(len(places))
        self.table = self._sparse(self._neighbours(levels, places))

    def _ahead(self, rank: np.ndarray, step: int) -> np.ndarray:
        """The ranks ``step`` blocks later; 0 beyond the end."""
        rows = np.zeros((len(COVER), self.blocks), np.int64)
        rows[:, : self.blocks - step] = rank.reshape(len(COVER), -1)[:, step:]
        return rows.ravel()

    def _neighbours(self, levels: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Common prefix of each covered suffix and the one before it in sorted order."""
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        row_a, row_b = a // self.blocks, b // self.blocks
        whole = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            step = 1 << level
            fits = (a + step <= (row_a + 1) * self.blocks - 1) & (b + step <= (row_b + 1) * self.blocks - 1)
            same = fits & (levels[level][a] == levels[level][b])
            a, b, whole = a + step * same, b + step * same, whole + step * same
        ends = len(self.text) - MODULUS
        return whole * MODULUS + self._compare(np.minimum(places[a], ends), np.minimum(places[b], ends), np.full(len(a), MODULUS))

    def _sparse(self, least: np.ndarray) -> list[np.ndarray]:
        table = [least.astype(np.int32)]
        while 2 << len(table) - 1 <= len(least):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, one by one, up to ``most``."""
        found, going = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(int(most.max(initial=0))):
            going = going[most[going] > step]
            going = going[self.text[i[going] + step] == self.text[j[going] + step]]
            if not len(going):
                break
            found[going] += 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The common prefix of the suffixes from i and from j; i and j differ and lie in the text."""
        steps = _STEPS[i % MODULUS, (j - i) % MODULUS]
        found = self._compare(i, j, steps)
        on = np.flatnonzero(found == steps)
        a, b = (self.rank[self._entry(x[on] + steps[on])] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for n in np.unique(level):
            at = level == n
            row = self.table[n]
            found[on[at]] += np.minimum(row[low[at]], row[high[at] - (1 << n)])
        return found

    def _entry(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(COVER, place % MODULUS) * self.blocks + place // MODULUS


def _grid(sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points of texts that stand one after the other: places and periods, some at a time."""
    most = sizes // COPIES
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    apart = np.maximum(shortest - period, (COPIES - 1) * period)
    points = np.where(sizes[text] - period >= apart, (sizes[text] - period - 1) // apart + 1, 0)
    first = (np.cumsum(sizes) - sizes)[text]
    ends = np.cumsum(points)
    at = 0
    while at < len(points):
        to = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _POINTS, "right")), at + 1)
        rows = np.repeat(np.arange(at, to), points[at:to])
        number = np.arange(len(rows)) - np.repeat(ends[at:to] - points[at:to] - (ends[at - 1] if at else 0), points[at:to])
        yield first[rows] + number * apart[rows], period[rows]
        at = to


def _glanced(text: np.ndarray, i: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which points may lie in a run: so many places in a row match, from the point ahead or up to it."""
    hit = np.flatnonzero(text[i] == text[i + period])
    sides = []
    for way in (1, -1):
        on = hit
        for step in range(1, _GLANCE):
            place = i[on] + way * step
            on = on[(place >= 0) & (place + period[on] < len(text))]
            place = i[on] + way * step
            on = on[text[place] == text[place + period[on]]]
        sides.append(on)
    return np.union1d(*sides)


def find_runs(texts: list[np.ndarray], shortest: int = SHORTEST) -> list[np.ndarray]:
    """For each text (numbers that stand for words), rows of start, length and period, by start and period.

    ``shortest`` must be at least 24: then one of the sides of every grid point in a run has eight matching places.
    """
    if shortest < 24:
        raise ValueError("shortest must be at least 24")
    # Each text ends with a number of its own, so that nothing matches across texts.
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    top = max((int(t.max(initial=-1)) for t in texts), default=-1) + 1
    joined = np.concatenate([np.r_[t, top + n] for n, t in enumerate(texts)]) if texts else np.zeros(0, np.int64)
    tried = [(i[on], p[on]) for i, p in _grid(sizes, shortest) if len(on := _glanced(joined, i, p))]
    if not tried:
        return [np.zeros((0, 3), np.int64) for _ in texts]
    place, period = (np.concatenate(x) for x in zip(*tried))
    owner = np.searchsorted(ends, place, "right")
    # Sort suffixes only of texts that may hold a run, in both directions.
    chosen = np.unique(owner)
    shift = np.zeros(len(texts), np.int64)
    shift[chosen] = (ends - sizes)[chosen] - (np.cumsum(sizes[chosen]) - sizes[chosen])
    few = np.concatenate([joined[ends[n] - sizes[n] : ends[n]] for n in chosen])
    i = place - shift[owner]
    ahead = CommonPrefixes(few)(i, i + period)
    back = CommonPrefixes(np.r_[few[::-1], few.max() + 1])(len(few) - 1 - i, len(few) - 1 - i - period)
    start, length = place - back + 1, ahead + back - 1 + period
    long = length >= np.maximum(shortest, COPIES * period)
    rows = np.stack([owner, start - (ends - sizes)[owner], length, period], axis=1)[long]
    # A run also recurs at multiples of its period.
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]] if len(rows) else rows
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    cuts = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
    return [rows[a:b, 1:] for a, b in zip(cuts, cuts[1:])]


class _Numbers(dict):
    """A number for each word, in order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that follow the first period of a run."""
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[n] for n in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
    return b" ".join(words)


def _blocks(column: pa.Array) -> Iterator[tuple[list[list[bytes]], list[np.ndarray]]]:
    """Words and their numbers of some texts at a time."""
    words, texts, numbers, size = [], [], _Numbers(), 0
    for text in column:
        found = (text.as_py() or "").encode().split()
        words.append(found)
        texts.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        size += len(found)
        if size >= _BLOCK:
            yield words, texts
            words, texts, numbers, size = [], [], _Numbers(), 0
    if words:
        yield words, texts


_RUN = "struct<start:bigint,length:bigint,period:bigint>"


def with_runs(df: DataFrame, text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``df`` with a column ``periodic``: ``runs`` (start, length and period in words) and the text ``collapsed``.

    Words are runs of characters other than ASCII white space.  ``collapsed`` joins by single spaces the words
    that remain once each run is cut to its first period.  A null text has no words.  A column of ``df`` that is
    called ``periodic`` is replaced.
    """
    rest = [F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(df.columns)]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for words, texts in _blocks(batch.column(0)):
                for own, found in zip(words, find_runs(texts, shortest)):
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                    collapsed.append(_collapsed(own, found).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                             names=[*batch.schema.names[1:], "runs", "collapsed"])

    schema = ", ".join(f"c{n} {f.dataType.simpleString()}" for n, f in enumerate(df.schema))
    found = df.select(F.col(f"`{text_col}`").alias("text"), *rest).mapInArrow(run, f"{schema}, runs array<{_RUN}>, collapsed string")
    own = [F.col(f"c{n}").alias(c) for n, c in enumerate(df.columns) if c != "periodic"]
    return found.select(*own, F.struct("runs", "collapsed").alias("periodic"))


def summary(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: number of runs, the run that repeats most often, digests of all runs and of the text without them.

    Of runs that repeat equally often, the first counts, then the one with the shorter period.
    """
    found = with_runs(df.select(df[id_col].alias("doc_id"), df[text_col].alias("text")))
    runs = F.col("periodic.runs")

    def ahead(a, b):
        # Fractions are compared by cross-multiplication, which is exact.
        one, other = a["length"] * b["period"], b["length"] * a["period"]
        return (one > other) | ((one == other) & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])))

    best = F.aggregate(runs, F.lit(None).cast(_RUN), lambda a, b: F.when(a.isNull() | ahead(b, a), b).otherwise(a))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("periodic.collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
