"""Repeated passages against a byte-by-byte search, on small random texts made up for the test."""

import random

import numpy as np
from kcloak.llm import substrings
from kcloak.llm.suffix_array import suffix_array
from pyspark.sql import functions as F


def expected(rows):
    """Text left of each row when every 50-byte string is looked up in all rows with smaller ids."""
    left = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = set()
        others = [(t or "").encode() for d, t in rows if (d is not None and (doc is None or d < doc))]
        for at in range(len(raw) - 49):
            if any(raw[at : at + 50] in other for other in others):
                gone.update(range(at, at + 50))
        left.append((doc, bytes(b for n, b in enumerate(raw) if n not in gone)))
    return left


def found(df):
    rows = substrings.with_repeats(df).select(substrings.id_of(df), "text", "repeats").collect()
    out = []
    for row in rows:
        raw = np.frombuffer((row.text or "").encode(), np.uint8)
        out.append((row.doc_id, raw[~substrings.removed_bytes(len(raw), row.repeats)].tobytes()))
    return out


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_suffix_array_equals_sorting():
    draw = random.Random(3)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 40))] + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_passages_equal_brute_force(spark, documents):
    draw = random.Random(5)
    words = ["alpha", "bé", "gamma", "of", "the", "δ"]
    passages = [" ".join(draw.choices(words, k=draw.randint(8, 40))) for _ in range(6)]
    rows = [(n, " ".join(draw.choice(passages) if draw.random() < 0.4 else " ".join(draw.choices(words, k=5)) for _ in range(6)))
            for n in range(60)]
    rows += [(100, None), (101, ""), (102, "a" * 500), (103, "b" + "a" * 300), (104, "ab" * 100), (105, "ba" * 90),
             (7, rows[7][1]), (None, rows[3][1]), (None, passages[0])]
    assert in_order(found(documents(rows).repartition(5))) == in_order(expected(rows))


def test_removal_keeps_rows_columns_and_whole_characters(spark, documents):
    shared = "é" * 30
    df = documents([(1, "x" + shared), (2, shared + "yé"), (3, None)])
    kept = substrings.remove_repeats(df)
    assert kept.columns == df.columns
    assert {(r.doc_id, r.text, r.content) for r in kept.collect()} == {(1, "x" + shared, 0), (2, "yé", 1), (3, None, 2)}


def test_empty_table(spark, documents):
    assert substrings.remove_repeats(documents([(1, "a")]).limit(0)).count() == 0


def test_overlapping_cores_around_one_anchor(spark, documents):
    draw = random.Random(9)

    def noise(size):
        return "".join(draw.choices("abcdefghijklmnop ", k=size))

    middle, left, right = noise(30), [noise(40) for _ in range(3)], [noise(40) for _ in range(3)]
    # Texts share the middle with ever other parts of the sides, so that no two stretches need be equal.
    rows = [(n, noise(20) + draw.choice(left)[draw.randint(0, 39):] + middle + draw.choice(right)[:draw.randint(1, 40)] + noise(20)) for n in range(150)]
    assert in_order(found(documents(rows).repartition(4))) == in_order(expected(rows))


def test_common_line_is_dealt_to_many_tasks(spark, documents):
    draw = random.Random(8)

    def noise(size):
        return "".join(draw.choices("abcdefghijklmnop ", k=size))

    line, dashes = "this notice stands in every one of the texts made up here", "-" * 90
    edges = [noise(30) for _ in range(40)]
    rows = [(n, noise(40) + (draw.choice(edges) if n % 4 == 0 else noise(30)) + line + noise(40) + dashes[draw.randint(0, 40):] + noise(5))
            for n in range(6000)]
    df = documents(rows)
    texts = df.select(F.col("doc_id").alias("doc"), "text")
    dealt = substrings.stretches(texts, substrings._copies(texts), 8).filter("bytes is not null")
    assert dealt.groupBy(substrings._group()).count().agg(F.max("count")).first()[0] < 1.5 * substrings._COMMON * substrings._SAMPLE

    least = {}
    for doc, text in rows:
        for at in range(len(text) - 49):
            least.setdefault(text[at : at + 50], doc)
    left = []
    for doc, text in rows:
        gone = {b for at in range(len(text) - 49) if least[text[at : at + 50]] < doc for b in range(at, at + 50)}
        left.append((doc, "".join(c for n, c in enumerate(text) if n not in gone).encode()))
    assert in_order(found(df)) == in_order(left)
