"""Subtrees, levels lost, diversity, request k, resumed searches and merged records, with answers worked out by hand."""

import tempfile

import pytest
from kcloak.functions.joins import StoredTable
from kcloak.operators.hierarchy import edge_list_hierarchy, subtree_path_table
from kcloak.operators.recode import recode, subtree_labels
from kcloak.operators.search import SearchSpace
from kcloak.plans import  resume
from kcloak.plans.measures import answer_diversity
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def edges(spark):
    # A small tree made up for the test, used by two columns.
    rows = [("Any", None, 0), ("Up", "Any", 0), ("Down", "Any", 1), ("u1", "Up", 0), ("u2", "Up", 1), ("d1", "Down", 0), ("d2", "d1", 0)]
    tree = edge_list_hierarchy(spark.createDataFrame([("x", *r) for r in rows], "attribute string, node string, parent string, ordinal int"))
    return tree.unionByName(tree.withColumn("attribute", F.lit("y")))


@pytest.fixture(scope="module")
def table(spark):
    rows = [("u1", "u1", "a")] * 4 + [("u2", "u1", "b")] * 4 + [("d1", "d2", "a.")] * 3 + [("d2", "d2", " a")] * 3 + [(None, "u1", "a")]
    return spark.createDataFrame(rows, "x string, y string, s string")


def test_paths_within_subtrees(edges):
    found = {(r.start, r.node): (r.path, r.depth) for r in subtree_path_table(edges).filter("attribute = 'x'").collect()}
    assert found["Down", "d2"] == (["Down", "d1", "d2"], 2) and found["Any", "u1"] == (["Any", "Up", "u1"], 2)
    assert len(found) == 2 * 1 + 3 * 2 + 3 and ("u1", "u1") not in found


@pytest.mark.parametrize(("level", "expected"), [(0, ["Down", "Down", None]), (1, ["d1", "d1", None]), (2, ["d1", "d2", None])])
def test_labels_within_a_subtree(spark, edges, level, expected):
    df = spark.createDataFrame([(0, "d1"), (1, " d2"), (2, "Down")], "n int, x string")
    labels = StoredTable(subtree_labels(edges, {"x": "Down"}, level))
    assert [r.x for r in recode(df, labels, ["x"]).orderBy("n").collect()] == expected


def test_k_after_every_step_equals_separate_probes(edges, table):
    together, alone = (SearchSpace(table, edges, ["x", "y"], "s") for _ in range(2))
    steps = [s.step for s in together.order()]
    assert together.k_at_steps([0, *steps]) == {n: alone.k_at(n) for n in [0, *steps]}
    assert together.k_at(0) == 14


def test_levels_lost_and_sensitive_column_among_the_quasi_identifiers(edges, table):
    space = SearchSpace(table, edges, ["x", "y"], "x")
    assert space.release(0).columns == ["x", "y", "sensitive_x", "row_count"]
    assert {r.attribute: (r.published_rows, r.levels_lost) for r in space.levels_lost(0).collect()} == {
        "x": (14, 4 * 2 + 4 * 2 + 3 * 2 + 3 * 3), "y": (14, 8 * 2 + 6 * 3)}


def test_diversity(table):
    release = table.filter("x is not null").groupBy("y", "s").agg(F.count("*").alias("row_count"))
    found = {r.y: (r.class_size, r.answers, r.top_share) for r in answer_diversity(release, ["y"], "s").collect()}
    assert found == {"u1": (8, 2, 0.5), "d2": (6, 1, 1.0)}


def test_stopped_search_continues_in_the_next_call(edges, table):
    folder = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(resume.Interrupted):
        resume.resumable_search(SearchSpace(table, edges, ["x", "y"], "s"), 3, folder, stop_after=1)
    space = SearchSpace(table, edges, ["x", "y"], "s")
    assert len(resume.read_trace(space.spark, folder)) == 1
    continued = [(s.step, s.node, s.k, s.accepted) for s in resume.resumable_search(space, 3, folder)]
    assert continued == [(s.step, s.node, s.k, s.accepted) for s in space.search(3).steps]
