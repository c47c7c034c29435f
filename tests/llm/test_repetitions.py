"""Periodic runs and common prefixes against plain loops; all texts are made up for the tests."""

import hashlib
import random

import numpy as np
from kcloak.llm import repetitions


def plain_runs(words, shortest=24):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - at + p >= max(shortest, 3 * p):
                found.setdefault((at, end - at + p), p)
            at = end + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def made_up(draw, size, letters):
    words = [draw.randrange(letters) for _ in range(size)]
    for _ in range(draw.randrange(4)):
        a, p = draw.randrange(max(size, 1)), draw.randint(1, 40)
        for i in range(a + p, min(size, a + p * draw.randint(2, 9) + draw.randrange(p))):
            words[i] = words[i - p]
    return words


def test_residues_cover_every_difference():
    assert {(a - b) % repetitions.MODULUS for a in repetitions.COVER for b in repetitions.COVER} == set(range(repetitions.MODULUS))


def test_common_prefixes():
    draw = random.Random(1)
    for size in (1, 2, 30, 31, 32, 700, 2000):
        text = made_up(draw, size - 1, 2) + [2]
        lce = repetitions.CommonPrefixes(np.array(text))
        pairs = [(i, j) for i, j in ((draw.randrange(size), draw.randrange(size)) for _ in range(3000)) if i != j]
        expected = []
        for i, j in pairs:
            n = 0
            while max(i, j) + n < size and text[i + n] == text[j + n]:
                n += 1
            expected.append(n)
        if pairs:
            assert lce(*np.array(pairs).T).tolist() == expected


def test_runs_equal_a_plain_search():
    draw = random.Random(2)
    texts = [made_up(draw, draw.choice([0, 1, 23, 24, 25, 90, 400]), draw.choice([1, 2, 3, 50])) for _ in range(1500)]
    texts += [[0] * 3000, [0, 1] * 12, [0] * 23, [0] * 24, list(range(20)) * 3]
    found = repetitions.find_runs([np.array(t, np.int64) for t in texts])
    assert [list(map(tuple, f.tolist())) for f in found] == [plain_runs(t) for t in texts]
    assert repetitions.find_runs([]) == [] and sum(map(len, found)) > 300


def test_summary_of_a_table(spark, documents):
    loop = "a b c d e f g h i j "
    rows = [(1, None), (2, ""), (3, "no run here"), (4, "x " + loop * 5 + "y"), (5, "z\t" * 30 + loop * 3), (6, "long words " * 40_000), (6, "one two")]
    got = sorted(map(tuple, repetitions.summary(documents(rows).repartition(2)).collect()), key=str)
    expected = []
    for i, text in rows:
        words = (text or "").split(" ") if i == 3 else (text or "").split()
        runs = [(0, 80_000, 2)] if i == 6 and len(words) > 9 else plain_runs(words)
        gone = {n for a, size, p in runs for n in range(a + p, a + size)}
        a, size, p = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        digests = ("".join(f"{x},{y},{z}\n" for x, y, z in runs), " ".join(w for n, w in enumerate(words) if n not in gone))
        expected.append((i, len(runs), a, size, p, p and size * 1000 // p, *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    assert got == sorted(expected, key=str)
    assert repetitions.summary(documents(rows).limit(0)).count() == 0


def test_columns_stay(spark, documents):
    df = documents([(1, "a " * 30)]).withColumnRenamed("lang", "runs").withColumnRenamed("source", "c.0")
    row = repetitions.with_runs(df).first()
    assert row.periodic.collapsed == "a" and row.runs == "en" and [tuple(r) for r in row.periodic.runs] == [(0, 30, 1)]
    assert repetitions.with_runs(df).columns == [*df.columns, "periodic"]
