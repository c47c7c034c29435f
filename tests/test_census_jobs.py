"""Census jobs against DuckDB statements and against laws the results must obey."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators.hierarchy import HierarchyError
from kcloak.operators.measure import equivalence_classes, k_summary
from kcloak.operators.recode import cut_labels, recode
from kcloak.operators.search import initial_cut, specialize, tree_shapes
from kcloak.plans import anonymization, reference_sql
from kcloak.plans.census import CENSUS_QIDS, census, standard_edges

TABLES = ["census_records", "census_csv_lines", "taxonomy_docs", "district_edges", "release_requests"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def space(spark, small_dir):
    return anonymization.census_space(spark, small_dir)


def test_k_after_every_step_matches_direct_recoding(spark, small_dir, space):
    edges = standard_edges(spark, small_dir)
    order = space.order()
    roots, children = tree_shapes(edges, CENSUS_QIDS)
    cut = initial_cut(roots, CENSUS_QIDS)
    rows = census(spark, small_dir).select(*CENSUS_QIDS, "income")
    probe = [1, len(order) // 2, len(order)]
    want = {}
    for s in order:
        cut = specialize(cut, children, s.attribute, s.node)
        if s.step in probe:
            frame = spark.createDataFrame(cut, "attribute string, node string")
            labels = StoredTable(cut_labels(edges, frame))
            want[s.step] = k_summary(equivalence_classes(recode(rows, labels, CENSUS_QIDS), CENSUS_QIDS, "income")).first()["k"]
    assert space.k_at_steps(probe) == want


def test_greedy_order_laws(space):
    trace = space.trace_all()
    ks = [s.k for s in trace]
    assert ks == sorted(ks, reverse=True)
    nodes = [(s.attribute, s.node) for s in trace]
    assert len(nodes) == len(set(nodes))
    scored = {(r["attribute"], r["node"]) for r in space.counts.specialization_scores().collect()}
    assert set(nodes) == scored


@pytest.mark.parametrize("target", [5, 50, 100])
def test_release_laws(spark, small_dir, space, target):
    outcome = space.search(target)
    release = space.release(outcome.accepted_steps)
    sizes = release.groupBy(*CENSUS_QIDS).agg(F.sum("row_count").alias("s"))
    assert sizes.agg(F.min("s")).first()[0] >= target
    report = space.report(outcome, release).first()
    assert report["published_rows"] == space.complete_rows
    assert report["published_rows"] + report["suppressed_rows"] == census(spark, small_dir).count()


def test_labels_are_the_value_or_an_ancestor(spark, small_dir, space):
    outcome = space.search(100)
    rows = space.release_rows(census(spark, small_dir), outcome.accepted_steps, ["record_id", "received_at"])
    raw = census(spark, small_dir).select("record_id", "received_at", *[F.col(q).alias(f"raw_{q}") for q in CENSUS_QIDS]).distinct()
    paths = standard_edges(spark, small_dir).select("attribute", "node", "path")
    joined = rows.join(raw, ["record_id", "received_at"])
    for q in CENSUS_QIDS:
        p = paths.filter(F.col("attribute") == q).select(F.col("node").alias("__n"), F.col("path").alias("__p"))
        bad = joined.join(p, F.regexp_replace(F.col(f"raw_{q}"), r"^[\x00-\x20]+|[\x00-\x20]+$", "") == F.col("__n"), "left")
        assert bad.filter(~F.array_contains("__p", F.col(q))).count() == 0


def test_row_ids_are_unique_and_rows_kept(spark, small_dir):
    out = anonymization.rebalanced_tuples(spark, small_dir)
    stats = out.agg(F.count("*").alias("n"), F.countDistinct("row_id").alias("ids"), F.sum("row_count").alias("rows")).first()
    assert stats["n"] == stats["ids"] == anonymization.compressed_census(spark, small_dir).count()
    assert stats["rows"] == census(spark, small_dir).count()


def test_search_does_not_depend_on_partitioning(spark, small_dir):
    from kcloak.operators.search import SearchSpace

    edges = standard_edges(spark, small_dir)
    traces = []
    for parts in (3, 11):
        space = SearchSpace(census(spark, small_dir).repartition(parts), edges, CENSUS_QIDS, "income")
        traces.append([(s.step, s.attribute, s.node, s.k, s.accepted) for s in space.search(20).steps])
        space.close()
    assert traces[0] == traces[1]


MEASURE_JOBS = {
    "node_entropy": anonymization.node_entropy,
    "split_entropy": anonymization.split_entropy,
    "information_gain": anonymization.information_gain,
    "anonymity_loss": anonymization.anonymity_loss,
    "specialization_score": anonymization.specialization_score,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.APPROXIMATE_QUERIES))
def test_measure_matches_statement(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = {tuple(r[:2]): tuple(r[2:]) for r in MEASURE_JOBS[name](spark, path).collect()}
    ref = {tuple(r[:2]): tuple(r[2:]) for r in _duck(path).execute(reference_sql.APPROXIMATE_QUERIES[name]).fetchall()}
    assert set(got) == set(ref)
    for key, values in ref.items():
        for a, b in zip(got[key], values):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-15), key
                if b == 0.0:
                    assert a == 0.0, key
            else:
                assert a == b, key


def test_district_release_laws(spark, small_dir):
    from kcloak.plans.census import with_district

    out = anonymization.anonymize_with_district(spark, small_dir)
    qids = CENSUS_QIDS + ["district"]
    sizes = out.groupBy(*qids).agg(F.sum("row_count").alias("s"))
    assert sizes.agg(F.min("s")).first()[0] >= 100
    labels = StoredTable(identity_labels_for(with_district(spark, small_dir)))
    nodes = recode(census(spark, small_dir).select(*qids, "income"), labels, qids)
    complete_rows = nodes.dropna(subset=qids + ["income"]).count()
    assert out.agg(F.sum("row_count")).first()[0] == complete_rows


def identity_labels_for(edges):
    from kcloak.operators.recode import identity_labels

    return identity_labels(edges)
