"""The small census fixture: lookups, k, the education root's score and the search outcome by target."""

import json

import pytest
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators.hierarchy import document_hierarchy
from kcloak.operators.measure import k_anonymity
from kcloak.operators.recode import level_labels, recode
from kcloak.operators.search import InfeasibleError, SearchSpace

# Education hierarchy of the shared example, children in document order.
EDUCATION_TREE = ("Any", [
    ("Without-Post-Secondary", [
        ("Preschool", []),
        ("Elementary", [("1st-4th", []), ("5th-6th", []), ("7th-8th", [])]),
        ("Secondary", [
            ("Junior-Secondary", [("9th", []), ("10th", [])]),
            ("Senior-Secondary", [("11th", []), ("12th", []), ("HS-grad", [])]),
        ]),
    ]),
    ("Post-secondary", [
        ("Some-college", []),
        ("Assoc", [("Assoc-acdm", []), ("Assoc-voc", [])]),
        ("University", [("Bachelors", []), ("Prof-school", []), ("Post-grad", [("Masters", []), ("Doctorate", [])])]),
    ]),
])

# Small census table of the shared example:
# (education, sex, work_hrs, rows with >50K, rows with <=50K), 34 rows in all.
FIXTURE = [
    ("9th", "M", 30, 0, 3), ("10th", "M", 32, 0, 4), ("11th", "M", 35, 2, 3), ("12th", "F", 37, 3, 1),
    ("Bachelors", "F", 42, 4, 2), ("Bachelors", "F", 44, 4, 0), ("Masters", "M", 44, 4, 0),
    ("Masters", "F", 44, 3, 0), ("Doctorate", "F", 44, 1, 0),
]


def _node(t):
    label, kids = t
    return {"parent": label, "leaves": [_node(k) for k in kids]}


@pytest.fixture(scope="module")
def edges(spark):
    body = json.dumps({"education": _node(EDUCATION_TREE)}, indent=2)
    return document_hierarchy(spark.createDataFrame([(1, body)], "doc_id long, body string"))


@pytest.fixture(scope="module")
def table(spark):
    rows = []
    for edu, sex, hrs, high, low in FIXTURE:
        rows += [(edu, sex, hrs, ">50K")] * high + [(edu, sex, hrs, "<=50K")] * low
    return spark.createDataFrame(rows, "education string, sex string, work_hrs int, income string")


@pytest.fixture(scope="module")
def space(table, edges):
    return SearchSpace(table, edges, ["education"], "income")


def test_fixture_has_34_rows(table):
    assert table.count() == 34


def test_k_over_raw_columns(table):
    assert k_anonymity(table, ["sex", "work_hrs"]) == 3


def test_level_zero_lookups(spark, edges):
    labels = StoredTable(level_labels(edges, 0))
    values = ["5th-6th", "Masters", "Elementary", "Bachelors ", "\tDoctorate", "Male", None, "Any"]
    df = spark.createDataFrame([(v,) for v in values], "education string")
    got = {r["v"]: r["education"] for r in recode(df.withColumn("v", F.col("education")), labels, ["education"]).collect()}
    assert got["5th-6th"] == "Any"
    assert got["Masters"] == "Any"
    assert got["Elementary"] == "Any"
    assert got["Bachelors "] == "Any"
    assert got["\tDoctorate"] == "Any"
    assert got["Male"] is None
    assert got[None] is None
    assert got["Any"] is None


def test_level_past_a_leaf_is_the_value(spark, edges):
    labels = StoredTable(level_labels(edges, 4))
    df = spark.createDataFrame([("Preschool",), ("Masters",)], "education string")
    got = sorted(r["education"] for r in recode(df, labels, ["education"]).collect())
    assert got == ["Masters", "Preschool"]


def test_education_root_score(space):
    scores = {(r["attribute"], r["node"]): r for r in space.counts.specialization_scores().collect()}
    root = scores[("education", "Any")]
    assert root["score"] == pytest.approx(0.0151, abs=0.001)
    assert root["loss"] == 18
    assert root["gain"] == pytest.approx(0.271591, abs=1e-6)
    assert scores[("education", "University")]["score"] == pytest.approx(0.010219, abs=1e-6)
    assert scores[("education", "Post-grad")]["score"] == 0.0


def test_candidates_are_non_empty_interior_nodes(space):
    nodes = {(r["attribute"], r["node"]) for r in space.counts.specialization_scores().collect()}
    assert ("education", "Bachelors") not in nodes
    assert ("education", "Assoc") not in nodes


@pytest.mark.parametrize("target,expected_k", [(1, 1), (2, 8), (5, 8), (8, 8), (9, 16), (16, 16), (17, 34), (20, 34), (33, 34), (34, 34)])
def test_outcome_by_target(space, target, expected_k):
    outcome = space.search(target)
    release = space.release(outcome.accepted_steps)
    sizes = [r["s"] for r in release.groupBy("education").agg(F.sum("row_count").alias("s")).collect()]
    assert min(sizes) == expected_k
    assert sum(sizes) == 34


def test_target_above_rows_is_infeasible(space):
    with pytest.raises(InfeasibleError):
        space.search(35)


def test_first_step_violation_returns_roots(space):
    outcome = space.search(20)
    assert outcome.accepted_steps == 0
    assert [s.accepted for s in outcome.steps] == [False]
    assert outcome.steps[0].k == 16


def test_stepwise_equals_batched_search(space):
    order = space.order()
    ks = [space.k_at(s.step) for s in order]
    assert ks == sorted(ks, reverse=True)
    for target in (2, 5, 9, 17):
        first = next((i + 1 for i, k in enumerate(ks) if k <= target), len(ks))
        outcome = space.search(target)
        assert len(outcome.steps) == first
