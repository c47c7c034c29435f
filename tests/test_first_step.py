"""Candidate counts and the first step of the search against numbers worked out by hand; the tables are made up for the test."""

import json
import math

import pytest
from kcloak.plans import anonymization
from kcloak.plans.census import CENSUS_QIDS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Six people who differ by sex only; the four men earn more than the two women."""
    path = str(tmp_path_factory.mktemp("census"))
    leaves = {q: ["m", "f"] if q == "sex" else ["same"] for q in CENSUS_QIDS}
    trees = {q: {"parent": "Any", "leaves": [{"parent": v, "leaves": []} for v in values]} for q, values in leaves.items()}
    spark.createDataFrame([(1, "census-standard", 1, json.dumps(trees))], "doc_id long, name string, version int, body string") \
        .write.parquet(f"{path}/taxonomy_docs.parquet")
    rows = [tuple("same" for _ in CENSUS_QIDS[:-1]) + (sex, income) for sex, income in [("m", "high")] * 4 + [("f", "low")] * 2]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*CENSUS_QIDS, "income"])).write.parquet(f"{path}/census_records.parquet")
    return path


def test_best_candidate_and_its_step(spark, folder):
    entropy = -(4 / 6 * math.log2(4 / 6) + 2 / 6 * math.log2(2 / 6))
    best = anonymization.best_specialization(spark, folder).collect()
    assert [(r.attribute, r.node) for r in best] == [("sex", "Any")] and best[0].score == pytest.approx(entropy / 4, abs=1e-12)
    assert list(map(tuple, anonymization.specialization_step(spark, folder).collect())) == [("sex", "Any", 6, 2)]


def test_candidate_counts(spark, folder):
    found = {tuple(r) for r in anonymization.candidate_stats(spark, folder).filter("attribute = 'sex'").collect()}
    assert found == {
        ("node", "sex", "Any", None, None, 6), ("node", "sex", "m", None, None, 4), ("node", "sex", "f", None, None, 2),
        ("node_class", "sex", "Any", None, "high", 4), ("node_class", "sex", "Any", None, "low", 2),
        ("node_class", "sex", "m", None, "high", 4), ("node_class", "sex", "f", None, "low", 2),
        ("child", "sex", "Any", "m", None, 4), ("child", "sex", "Any", "f", None, 2),
        ("child_class", "sex", "Any", "m", "high", 4), ("child_class", "sex", "Any", "m", "low", 0),
        ("child_class", "sex", "Any", "f", "high", 0), ("child_class", "sex", "Any", "f", "low", 2)}


def test_sweep_over_targets(spark, folder):
    found = {r.requested_k: tuple(r)[1:] for r in anonymization.k_by_target_sweep(spark, folder, [1, 2, 3, 6, 7]).collect()}
    # The other columns have one value only, so all their steps keep k, and they come after sex.
    assert found[7] == ("infeasible", None, None) and found[6] == ("done", 0, 6) and found[3] == ("done", 0, 6) and found[2] == ("done", 1, 2)
    assert found[1] == ("done", 8, 2)
