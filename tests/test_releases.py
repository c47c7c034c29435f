"""Releases bounded by people or diversity and releases with intervals, against plain recounts; small tables are made up for the tests."""

import os

import pytest
from kcloak.operators.diversity import DiverseSpace
from kcloak.operators.hierarchy import edge_list_hierarchy
from kcloak.operators.intervals import as_leaves, interval_edges, interval_tree
from kcloak.operators.people import PeopleSpace
from kcloak.operators.search import InfeasibleError, SearchSpace, Step
from kcloak.plans import releases
from kcloak.plans.census import CENSUS_QIDS, SENSITIVE, census, current_census
from kcloak.plans.workspace import current_report, input_key, job_folder
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def edges(spark):
    rows = [("Any", None, 0), ("Up", "Any", 0), ("Down", "Any", 1), ("u1", "Up", 0), ("u2", "Up", 1), ("d1", "Down", 0), ("d2", "Down", 1)]
    tree = edge_list_hierarchy(spark.createDataFrame([("x", *r) for r in rows], "attribute string, node string, parent string, ordinal int"))
    return tree.unionByName(tree.withColumn("attribute", F.lit("y")))


@pytest.fixture(scope="module")
def visits(spark):
    """Rows of (x, y, answer, person): some people come back, in the same class or in another."""
    rows = [("u1", "d1", "a", p) for p in (1, 1, 1, 2, 3)] + [("u2", "d1", "b", p) for p in (1, 4, 5)] + [("d1", "d2", "a", p) for p in (1, 6, 6, 7)]
    rows += [("d2", "u1", "a.", p) for p in (8, 9, None, None)] + [(" u1", "d1", " a", 3), (None, "d1", "a", 11), ("u1", "d1", None, 12)]
    return spark.createDataFrame(rows, "x string, y string, s string, who int")


PARENT = {"u1": "Up", "u2": "Up", "d1": "Down", "d2": "Down", "Up": "Any", "Down": "Any"}


def classes(space, step, visits):
    """Rows of each class after ``step``, found by walking up the tree from every value."""
    cut = {q: {"Any"} for q in "xy"}
    for s in space.order()[:step]:
        cut[s.attribute].remove(s.node)
        cut[s.attribute] |= {node for node, parent in PARENT.items() if parent == s.node}
    found = {}
    for r in visits.collect():
        if None not in (r.x, r.y, r.s):
            labels = []
            for q, value in (("x", r.x.strip()), ("y", r.y.strip())):
                while value not in cut[q]:
                    value = PARENT[value]
                labels.append(value)
            found.setdefault(tuple(labels), []).append((r.s, r.who))
    return found


def test_k_in_people_after_every_step(visits, edges):
    space = PeopleSpace(visits, edges, ["x", "y"], "s", "who")
    steps = range(len(space.order()) + 1)
    expected = {n: min(len({who for _, who in rows}) for rows in classes(space, n, visits).values()) for n in steps}
    assert space.k_at_steps(steps) == expected and space.initial_k == expected[0] == 10
    for n in steps:
        plain = classes(space, n, visits)
        got = {(r.x, r.y, r.s): (r.row_count, r.people, r.class_people) for r in space.release(n).collect()}
        assert got == {(*labels, s): (sum(a == s for a, _ in rows), len({w for a, w in rows if a == s}), len({w for _, w in rows}))
                       for labels, rows in plain.items() for s in {a for a, _ in rows}}
    for k in range(1, 11):
        first = next((n for n in steps if expected[n] <= k), steps[-1])
        assert space.search(k).accepted_steps == (first - 1 if expected[first] < k else first)
    with pytest.raises(InfeasibleError):
        space.search(11)


def test_a_search_for_people_measures_few_steps(spark, monkeypatch):
    order = [Step(n, "x", str(n), 1.0) for n in range(1, 1001)]
    space = PeopleSpace.__new__(PeopleSpace)
    space._people, space._order, space._k, asked = 5000, order, {}, []
    monkeypatch.setattr(space, "k_at", lambda step: asked.append(step) or 2000 - 2 * step)
    assert [space.search(k).accepted_steps for k in (101, 100)] == [949, 950]
    assert len(asked) < 60


@pytest.mark.parametrize("most", [50, 85, 95, 100])
def test_cuts_that_give_an_answer_away_do_not_count(visits, edges, most):
    space = DiverseSpace(visits, edges, ["x", "y"], "s", most)
    for n in range(len(space.order()) + 1):
        found = [[s.strip().removesuffix(".") for s, _ in rows] for rows in classes(space, n, visits).values()]
        fits = all(100 * max(map(a.count, a)) <= most * len(a) for a in found)
        assert space.k_at(n) == (min(map(len, found)) if fits else 0)
    if most == 50:
        with pytest.raises(InfeasibleError):
            space.search(1)
    else:
        last = space.search(1).steps[-1]
        assert last.accepted == (last.k >= 1)


def test_intervals_split_at_the_median():
    nodes = {r[1]: r for r in interval_tree("n", [(-3, 1), (1, 1), (2, 1), (9, 10)])}
    assert nodes["Any"][6] == 2 and nodes["9-9"][2:6] == ("Any", 1, 1, ["Any", "9-9"]) and nodes["-3-2"][6] == 2
    assert nodes["-3-1"][2] == "-3-2" and len(nodes) == 7
    assert [r[1] for r in interval_tree("n", [(4, 7)])] == ["Any", "4-4"] and len(interval_tree("n", [])) == 1


def test_intervals_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(n * n % 31,) for n in range(200)] + [(None,)], "n int")
    one, many = (sorted(map(str, interval_edges(d, ["n"]).collect())) for d in (df.coalesce(1), df.repartition(9)))
    assert one == many
    assert as_leaves(df, ["n"]).filter("n = '25-25'").count() == df.filter("n = 25").count() > 0
    assert as_leaves(df, ["n"]).filter("n is null").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_census_people_release(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    first = releases.census_people_release(spark, path)
    rows = first.collect()
    assert min(r.class_people for r in rows) >= 100 and all(r.people <= min(r.row_count, r.class_people) for r in rows)
    report = current_report(spark, job_folder(spark, "people_release", input_key(path))).first()
    assert report.final_k == min(r.class_people for r in rows)
    assert sum(r.row_count for r in rows) + report.suppressed_rows == current_census(spark, path).count()
    assert sorted(map(str, releases.census_people_release(spark, path).collect())) == sorted(map(str, rows))
    again = current_report(spark, job_folder(spark, "people_release", input_key(path))).first()
    assert again.version > report.version and spark.read.parquet(again.location).count() == len(rows)


def test_census_diverse_release(spark, small_dir):
    release = releases.census_diverse_release(spark, small_dir)
    answer = F.regexp_replace(F.trim("income"), r"\.$", "")
    sizes = release.groupBy(*CENSUS_QIDS, answer.alias("a")).agg(F.sum("row_count").alias("n")).groupBy(*CENSUS_QIDS).agg(
        F.sum("n").alias("size"), F.max("n").alias("top"))
    assert sizes.filter("size < 100 or 100 * top > 95 * size").isEmpty() and not sizes.isEmpty()


def test_release_with_numbers_holds_every_number(spark, small_dir):
    release = releases.anonymize_with_numbers(spark, small_dir)
    assert release.columns == [*CENSUS_QIDS, "age", "hours_per_week", SENSITIVE, "row_count"]
    assert release.groupBy(*release.columns[:10]).agg(F.sum("row_count").alias("n")).filter("n < 100").isEmpty()
    most = census(spark, small_dir).agg(F.count("age")).first()[0]
    assert 0 < release.agg(F.sum("row_count")).first()[0] <= most
