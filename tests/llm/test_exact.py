"""Exact copies against a plain grouping of the texts; all rows are made up for the tests."""

import hashlib
import random

import pytest
from kcloak.llm import exact


def plain(rows, keep):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    best = {t: (max if keep == "largest" else min)([i for i in ids if i is not None], default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows), key=str)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()), key=str)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("order", [0, 1, 5, None])
def test_groups_equal_a_plain_grouping(spark, documents, keep, order):
    draw = random.Random(3)
    texts = ["", None, "a", "a ", "A", "é", "é", "long " * 9000, *(f"text {n}" for n in range(40))]
    rows = [(i, "everywhere" if i % 3 == 0 else draw.choice(texts)) for i in draw.sample(range(-500, 500), 600)]
    rows += [(None, "everywhere"), (None, "alone without id"), (None, "alone without id"), (7000, "a"), (7000, "a"), (-(1 << 63), "b"), ((1 << 63) - 1, "b")]
    got = exact.find_copies(documents(rows).repartition(7), keep=keep, order=order)
    assert found(got) == plain(rows, keep)
    kept = got.filter("kept").collect()
    assert len(kept) == len({r.text_sha256 for r in kept}) == len({t or "" for _, t in rows})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_text_stays_with_its_columns(spark, documents):
    rows = [(5, "x"), (3, "x"), (3, "x"), (None, "x"), (None, "y"), (None, "y"), (9, None), (8, "")]
    df = documents(rows).withColumnsRenamed({"lang": "rank", "source": "holder"})
    kept = exact.without_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "y"), (3, "x"), (8, "")]
    assert exact.without_copies(df.limit(0)).count() == exact.find_copies(df.limit(0)).count() == 0


def test_work_stays_in_the_engine(spark, documents):
    plan = exact.find_copies(documents([(1, "x")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
