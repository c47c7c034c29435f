"""SimHash fingerprints and groups against plain loops."""

import random

import numpy as np
import xxhash
from kcloak.llm import simhash
from kcloak.llm.components import connected_components


def plain_groups(values, most):
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= most:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(values))]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  THREE four\tfive one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42)


def check_links(spark, trie_size):
    draw = random.Random(trie_size)
    values = [draw.getrandbits(64) for _ in range(40)] + [0, 1, 3, 7, 15]
    for _ in range(300):
        value = draw.choice(values)
        for bit in draw.sample(range(64), draw.randint(1, 4)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, trie_size)
    component = {r.node: r.component for r in connected_components(edges).collect()}
    expected = {}
    for value, root in zip(signed, plain_groups(values, 3)):
        expected.setdefault(root, set()).add(value)
    got = {}
    for value in signed:
        got.setdefault(component.get(value, value), set()).add(value)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_links_equal_all_pairs(spark):
    check_links(spark, simhash.TRIE_SIZE)


def test_links_of_tries_that_are_dealt_out(spark):
    check_links(spark, 2)


def test_one_of_each_group(spark, documents):
    text = "a b c d e f g"
    df = documents([(5, text), (3, text), (3, text), (None, text), (8, None), (None, ""), (9, "quite other words here")])
    kept = simhash.one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in kept.select("doc_id", "text").collect()) == [(3, text), (8, None), (9, "quite other words here")]
    groups = simhash.near_copy_groups(df).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(5, 3), (3, 3), (None, 3), (8, 8), (None, 8), (9, 9)}
    assert simhash.near_copy_groups(df.limit(0)).count() == 0
