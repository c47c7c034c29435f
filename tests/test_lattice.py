"""The most detailed hierarchy levels against a search through all combinations; the small table is made up for the test."""

import random
from collections import Counter
from functools import reduce
from itertools import product

import pytest
from kcloak.operators.hierarchy import edge_list_hierarchy
from kcloak.operators.lattice import most_detailed_levels
from kcloak.plans import releases
from kcloak.plans.anonymization import generalize_census_to_level
from kcloak.plans.census import CENSUS_QIDS
from pyspark.sql import DataFrame

# Trees of different depths; "lone" is a leaf high up in a deep tree.
PARENTS = {
    "x": {"Any": None, "l": "Any", "r": "Any", "lone": "Any", "l1": "l", "l2": "l", "r1": "r", "r2": "r", "l11": "l1", "l12": "l1"},
    "y": {"Any": None, "a": "Any", "b": "Any"},
    "z": {"Any": None, "p": "Any", "q": "Any", "p1": "p", "p2": "p", "q1": "q"},
}


def ancestor(column, value, level):
    path = []
    while value is not None:
        path.insert(0, value)
        value = PARENTS[column][value]
    return path[min(level, len(path) - 1)]


@pytest.fixture(scope="module")
def edges(spark):
    trees = [edge_list_hierarchy(spark.createDataFrame([(c, node, parent, n) for n, (node, parent) in enumerate(tree.items())],
                                                       "attribute string, node string, parent string, ordinal int"))
             for c, tree in PARENTS.items()]
    return reduce(DataFrame.unionByName, trees)


@pytest.mark.parametrize("k", [1, 4, 12, 40, 1000])
def test_levels_equal_brute_force(spark, edges, k, monkeypatch):
    monkeypatch.setattr("kcloak.operators.lattice.COMBINATIONS_PER_JOB", 3)
    draw = random.Random(3)
    values = {c: [v for v in tree if v != "Any"] for c, tree in PARENTS.items()}
    rows = [tuple(draw.choice(values[c][-n:]) for c, n in zip("xyz", (9, 2, draw.choice([1, 5])))) + ("s",) for _ in range(400)]
    odd = [(None, "a", "p", "s"), ("Any", "a", "p", "s"), ("L", "a", "p", "s"), ("l", "a", "p", None)]
    padded = [(f" {x}\t", y, z, s) for x, y, z, s in rows[:50]]
    df = spark.createDataFrame(rows[50:] + padded + odd, "x string, y string, z string, s string")

    found = {}
    for levels in product(range(4), range(2), range(3)):
        sizes = Counter(tuple(ancestor(c, v, n) for c, v, n in zip("xyz", row, levels)) for row in rows)
        if min(sizes.values()) >= k:
            found[levels] = min(sizes.values()), len(sizes)
    most = {(*a, *found[a]) for a in found if not any(a != b and all(m <= n for m, n in zip(a, b)) for b in found)}
    assert set(map(tuple, most_detailed_levels(df, edges, ["x", "y", "z"], "s", k).collect())) == most
    assert most_detailed_levels(df.limit(0), edges, ["x", "y", "z"], "s", k).count() == 0


def test_census_levels(spark, small_dir):
    found = releases.full_domain_search(spark, small_dir).collect()
    assert found and all(r.k >= 100 for r in found)
    levels = [tuple(r[q] for q in CENSUS_QIDS) for r in found]
    assert not any(a != b and all(m <= n for m, n in zip(a, b)) for a in levels for b in levels)
    # Recount one of them on rows that are generalized column by column.
    best = max(found, key=lambda r: r.classes)
    by_level = {n: generalize_census_to_level(spark, small_dir, n) for n in {best[q] for q in CENSUS_QIDS}}
    rows = {n: [r for r in df.orderBy("record_id", "received_at").collect()] for n, df in by_level.items()}
    sizes = Counter()
    for same in zip(*[rows[best[q]] for q in CENSUS_QIDS]):
        labels = tuple(r[q] for q, r in zip(CENSUS_QIDS, same))
        if None not in labels and same[0]["income"] is not None:
            sizes[labels] += 1
    assert (min(sizes.values()), len(sizes)) == (best.k, best.classes)
