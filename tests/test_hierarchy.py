"""Hierarchy documents and edge lists: flattening, validation, paths."""

import json

import pytest

from kcloak.operators import hierarchy as H

# Hierarchy documents below are made up for the test.
GOOD = {
    "sex": {"parent": "Any", "leaves": [{"parent": "Male", "leaves": []}, {"parent": "Female", "leaves": []}]},
    "race": {"parent": "Any", "leaves": [
        {"parent": " Padded ", "leaves": []},
        {"parent": "Chain", "leaves": [{"parent": "Link", "leaves": [{"parent": "End", "leaves": []}]}]},
    ]},
}
DUPLICATE = {"sex": {"parent": "Any", "leaves": [{"parent": "Male", "leaves": []}, {"parent": "Male", "leaves": []}]}}
# The same label in two different trees is allowed.
SHARED = {"a": {"parent": "Any", "leaves": [{"parent": "Other", "leaves": []}]},
          "b": {"parent": "Any", "leaves": [{"parent": "Other", "leaves": [{"parent": "X", "leaves": []}]}]}}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, json.dumps(GOOD, indent=3)),
        (2, json.dumps(DUPLICATE)),
        (3, json.dumps(GOOD)[:40]),  # deliberately truncated, made up for the test
        (4, json.dumps(SHARED)),
        (5, '{"sex": {"parent": "Any", "leaves": ["Male"]}}'),
        (6, "[1, 2]"),
    ]
    return spark.createDataFrame(rows, "doc_id long, body string")


def test_validation_report(docs):
    flat = H.flatten_documents(docs)
    got = {r["doc_id"]: (r["valid"], r["reason"], r["attributes"], r["nodes"]) for r in H.document_status(docs, flat).collect()}
    assert got[1] == (True, None, 2, 8)
    assert got[2] == (False, "duplicate_label", 1, 3)
    assert got[3] == (False, "unparseable", None, None)
    assert got[4] == (True, None, 2, 5)
    assert got[5][1] == "unparseable"
    assert got[6][1] == "unparseable"


def test_edges_keep_labels_exactly(docs):
    edges = H.document_hierarchy(docs.filter("doc_id = 1"))
    rows = {(r["attribute"], r["node"]): r for r in edges.collect()}
    assert (" Padded ", "race") == (rows[("race", " Padded ")]["node"], "race")
    end = rows[("race", "End")]
    assert end["depth"] == 3 and list(end["path"]) == ["Any", "Chain", "Link", "End"]
    assert end["parent"] == "Link" and end["ordinal"] == 0
    assert rows[("race", "Chain")]["ordinal"] == 1
    assert rows[("sex", "Any")]["parent"] is None and rows[("sex", "Any")]["n_children"] == 2


def test_invalid_documents_are_rejected(docs):
    for doc in (2, 3, 5):
        with pytest.raises(H.HierarchyError):
            H.document_hierarchy(docs.filter(f"doc_id = {doc}"))


def test_latest_version_is_used(spark):
    docs = spark.createDataFrame(
        [(1, "s", 1, json.dumps(DUPLICATE)), (2, "s", 2, json.dumps(GOOD)), (3, "t", 9, json.dumps(SHARED))],
        "doc_id long, name string, version int, body string",
    )
    edges = H.named_hierarchy(docs, "s")
    assert edges.count() == 8


def _edge_list(spark, rows):
    return spark.createDataFrame(rows, "node string, parent string, ordinal int")


def test_edge_list_paths(spark):
    e = H.edge_list_hierarchy(_edge_list(spark, [("Any", None, 0), ("P", "Any", 0), ("C1", "P", 0), ("C2", "P", 1), ("Q", "Any", 1)]), "district")
    got = {r["node"]: (list(r["path"]), r["depth"], r["n_children"]) for r in e.collect()}
    assert got["C2"] == (["Any", "P", "C2"], 2, 0)
    assert got["P"][2] == 2
    leaves = {r["node"]: r["n_leaves"] for r in H.leaf_counts(e).collect()}
    assert leaves == {"Any": 3, "P": 2, "C1": 1, "C2": 1, "Q": 1}


@pytest.mark.parametrize("rows", [
    [("Any", None, 0), ("B", None, 0)],                       # two roots
    [("Any", None, 0), ("A", "Any", 0), ("A", "Any", 1)],     # node twice
    [("Any", None, 0), ("A", "Missing", 0)],                  # orphan
    [("Any", None, 0), ("A", "B", 0), ("B", "A", 0)],         # cycle
])
def test_edge_list_rejects_non_trees(spark, rows):
    with pytest.raises(H.HierarchyError):
        H.edge_list_hierarchy(_edge_list(spark, rows), "district")


# Bodies that some parsers accept although they are not one JSON object of trees; made up for the test.
TREE = '{"parent": "Any", "leaves": []}'


@pytest.mark.parametrize("body", [
    "{'sex': {'parent': 'Any', 'leaves': []}}", f'{{"sex": {TREE}}} more', f'{{"sex": {TREE}}}{{"race": {TREE}}}', f'{{"sex": {TREE}}}, {{"race": {TREE}}}',
    f'{{"sex": {TREE}}}] x', f'{{"sex": {TREE}}}}} x', '{"sex": {"parent": 5, "leaves": []}}', '{"sex": {"parent": null, "leaves": []}}', "", "null"])
def test_what_only_looks_like_a_document(spark, body):
    df = spark.createDataFrame([(1, body)], "doc_id long, body string")
    status = H.document_status(df, H.flatten_documents(df)).first()
    assert (status.valid, status.reason, status.nodes) == (False, "unparseable", None)
    with pytest.raises(H.HierarchyError):
        H.document_hierarchy(df)


def test_space_around_a_document(spark):
    df = spark.createDataFrame([(1, f'\n {{"sex": {TREE}}} \n')], "doc_id long, body string")
    assert H.document_hierarchy(df).count() == 1
