"""Archives, conversations, quality rules, licence notices and MinHash against plain code; all texts are made up."""

import random
import re
import tempfile

import pytest
from kcloak.llm import chat, licenses, minhash, neighbours, quality, warc
from pyspark.sql import functions as F


def test_archives_give_every_page_back(spark):
    page = "<html>" + "some common words " * 30
    rows = [(n, f"http://a/{n} ü\r\nX: y", page + str(n % 40)) for n in range(120)]
    rows += [(200, None, None), (201, "u", ""), (None, "u", page + "0"), (3, "u", page + "3"), (300, "u", "ü" * 3_000_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    manifest = warc.archive_pages(df, tempfile.mkdtemp(prefix="run-"))
    found = warc.read_archives(manifest).collect()
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = page_id is None or page_id > first[html or ""]
        expected.append((page_id, len(payload), warc.payload_digest(payload), "revisit" if revisit else "response",
                         first[html or ""] if revisit else None))
    key = str
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=key) == sorted(expected, key=key)
    whole = warc.archive_pages(df.filter("page_id < 50"), tempfile.mkdtemp(prefix="run-"), least_revisit=10**6)
    assert warc.read_archives(whole).filter("record_type = 'revisit'").count() == 0
    assert warc.read_archives(warc.archive_pages(df.limit(0), tempfile.mkdtemp(prefix="run-"))).count() == 0


def test_conversation_events_fold_into_final_turns(spark):
    tricky = r"a\ <|im_end|> </s>[INST] <|im_sep|>\\ <<SYS>> <"
    log = [(1, 1, 0, "delta", "user", "hel"), (1, 2, 0, "delta", "user", "lo"), (1, 3, 1, "delta", "assistant", "bad"),
           (1, 4, 2, "delta", "user", "why?"), (1, 5, 3, "delta", "assistant", "gone"), (1, 6, 1, "regenerate", "assistant", None),
           (1, 7, 1, "delta", "assistant", tricky), (1, 8, 2, "delta", "user", "th"), (1, 9, 2, "edit", "user", "thanks"),
           (None, 1, 0, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string").repartition(4)
    rebuilt = chat.rebuild(events)
    turns = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in rebuilt.collect()}
    assert turns == {1: [("user", "hello"), ("assistant", tricky), ("user", "thanks")], None: [("", "")]}
    rendered = chat.render(rebuilt)
    back = rendered.select("conv_id", chat.formatted(F.col("parts")).alias("text")).select("conv_id", chat.read_back(F.col("text")).alias("turns"))
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in back.collect()} == turns
    assert {r.conv_id: r.loss_chars for r in chat.digests(rendered).collect()} == {1: len(tricky), None: 0}
    assert chat.digests(chat.render(chat.rebuild(events.limit(0)))).count() == 0


def test_quality_counts_and_verdicts(spark, documents):
    draw = random.Random(1)
    plain = [" ".join(draw.choices("the of and river stone walks slowly home again tonight".split(), k=60)) + "." for _ in range(60)]
    junk = ["$$$ ".join(draw.choices(["buy", "now", "click"], k=60)) for _ in range(20)]
    run = "one two three four five six seven eight"
    rows = [*enumerate(plain + junk), (90, None), (91, ""), (92, f"{run} x {run}\n{run}\n\n$ \n$ "), (93, "few words")]
    df = documents(rows)
    weights = quality.bucket_weights(df, df.filter("doc_id < 40"))
    found = {r.document.doc_id: r for r in quality.assess(df, weights).collect()}
    assert found[92].n_words == 27 and found[92].n_repeat_words == 24 and found[92].n_dup_lines == 1 and found[92].n_symbols == 2
    assert found[90].base_failed and found[91].base_failed and found[93].base_failed and found[92].base_failed
    assert not any(found[n].kept for n in range(60, 80))
    assert all(found[n].score > found[60].score for n in range(60))
    kept = quality.keep_good(df, weights)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, r in found.items() if r.kept}
    assert quality.bucket_weights(df, df.limit(0)) == [0.0] * quality.BUCKETS


def test_licence_rules_suppress_what_lies_within(spark, documents):
    df = documents([
        (1, "Released under the GNU Lesser General Public License. All rights, reserved!"), (2, None), (3, "mit dem Hund"),
        (4, "Licensed under the Apache License, Version 2.0; see CC-BY and cc by"), (5, "SPDX-License-Identifier: MIT"), (6, "ccKby by")])
    found = {r.doc_id: r for r in licenses.summary(licenses.scan(df)).collect()}
    assert (found[1].base_labels, found[1].labels, found[1].n_base, found[1].first_word, found[1].last_word) == ("gpl,reserved", "gpl,lgpl,reserved", 2, 5, 8)
    assert (found[2].n_words, found[2].labels, found[2].score, found[2].first_word) == (0, "", 0.0, None)
    assert found[3].labels == "" and found[5].labels == "mit" and found[5].score == 1.0
    assert (found[4].labels, found[4].n_base, found[4].last_word) == ("apache-2.0,cc-by", 2, 12)
    assert found[6].n_base == 0
    spans = {r.doc_id: r.detections for r in licenses.scan(df).collect()}
    assert [(d.start, d.end, d.label) for d in spans[4]] == [(0, 8, "apache-2.0")]
    assert len(licenses.rules()) > 200


def shortest_mention(pattern):
    """A text that a licence pattern matches, without its optional parts."""
    text = pattern.removesuffix("(?= )")
    while (shorter := re.sub(r"\(\?:([^()|]*)[^()]*\)([?+]?)", lambda m: "" if m[2] == "?" else m[1], text)) != text:
        text = shorter
    return re.sub(r".\?", "", re.sub(r"\[(.)[^]]*\]", r"\1", text))


def test_every_licence_rule_fires_on_its_own_mention(spark, documents):
    rules = licenses.rules()
    mentions = [shortest_mention(r["pattern"]) for r in rules]
    assert all(re.fullmatch(r["pattern"] + " ", m + " ") for r, m in zip(rules, mentions))
    found = {r.doc_id: r for r in licenses.summary(licenses.scan(documents(list(enumerate(mentions))))).collect()}
    silent = [m for n, (r, m) in enumerate(zip(rules, mentions)) if r["label"] not in found[n].labels.split(",") or found[n].score < r["confidence"]]
    assert silent == []


def test_licence_mentions_without_the_usual_words(spark, documents):
    mentions = {"Released under MIT.": "mit", "MIT Expat License": "mit", "https://opensource.org/licenses/MIT": "mit",
                "https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0", "http://creativecommons.org/licenses/by/4.0/": "cc-attribution",
                "https://creativecommons.org/publicdomain/zero/1.0/": "cc0", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0",
                "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "GPLv3": "gpl-3.0", "LGPL": "lgpl",
                "Permission is hereby granted, free of charge, to": "mit", "Redistribution and use in source and binary forms, with": "bsd",
                "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit", "SPDX-License-Identifier: (ISC AND Zlib) OR Ruby": "isc,ruby,zlib",
                "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT": "gpl-2.0,mit",
                "SPDX-License-Identifier: MIT. Documentation and Ruby code": "mit", "Python or Ruby and MIT": "",
                "published by MIT Press": ""}
    found = {r.doc_id: r.labels for r in licenses.summary(licenses.scan(documents(list(enumerate(mentions))))).collect()}
    assert [found[n] for n in range(len(mentions))] == list(mentions.values())


def test_minhash_estimates_and_finds_near_copies(spark, documents):
    draw = random.Random(4)
    texts = [[draw.choice("abcdefgh") * draw.randint(1, 9) for _ in range(300)] for _ in range(12)]
    rows = [(n, " ".join(t)) for n, t in enumerate(texts)]
    rows += [(20 + n, " ".join(t[:295] + ["changed"] * 5)) for n, t in enumerate(texts)] + [(50, rows[0][1]), (60, None), (61, ""), (None, "x")]

    def jaccard(x, y):
        x, y = ({tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (x, y))
        return len(x & y) / len(x | y)

    pairs = {(r.a, r.b): r.similarity for r in minhash.near_copies(documents(rows)).collect()}
    expected = {(a, b): jaccard(x, y) for a, x in rows[:24] for b, y in rows[:24] if a < b and jaccard(x, y) >= 0.8}
    assert pairs == pytest.approx(expected)
    for a, b in expected:
        near = minhash.likeness(minhash.signature(dict(rows)[a]), minhash.signature(dict(rows)[b]))
        assert abs(near - expected[a, b]) < 0.15
    prints = {r.doc_id: r.fingerprint for r in minhash.fingerprints(documents(rows)).collect()}
    assert prints[0] == prints[50] and prints[60] == prints[61] != prints[0]
    assert minhash.near_copies(documents(rows).limit(0)).count() == 0


def test_every_row_meets_the_next(spark):
    draw = random.Random(6)
    ids = draw.sample(range(-(10**9), 10**9), 500)
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long").repartition(7)
    parts = neighbours.beside_next(df, "doc_id", 4).select("*", F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("n"))
    rows = sorted(parts.collect(), key=lambda r: r.n)
    pairs = {a.doc_id: b.doc_id for a, b in zip(rows, rows[1:]) if a.range_no == b.range_no and not a.is_guest}
    order = sorted(ids)
    assert pairs == dict(zip(order, order[1:] + order[:1]))


def test_licence_detections_in_very_many_places(spark, documents):
    draw = random.Random(2)
    notices = ["Licensed under the MIT License.", "GNU Lesser General Public License", "SPDX-License-Identifier: Apache-2.0", "all rights reserved", "words of no licence"]
    texts = [" ".join(draw.choices(notices, k=n)) for n in (1, 2, 127, 128, 129, 300)]
    for text, row in zip(texts, licenses.scan(documents(list(enumerate(texts)))).orderBy("doc_id").collect()):
        words = " " + " ".join(re.findall("[a-z0-9]+", text.lower())) + " "
        found = {(words[: m.start()].count(" "), words[: m.start()].count(" ") + m[0].count(" "), r["priority"], r["label"], r["confidence"])
                 for r in licenses.rules() if f" {r['keyword']}" in words for m in re.finditer(r["pattern"], words)}
        standing = [d for d in found if not any(e[0] <= d[0] and e[1] >= d[1] and (e[2] < d[2] or e[2] == d[2] and e[1] - e[0] > d[1] - d[0]) for e in found)]
        assert sorted(map(tuple, row.detections)) == sorted(standing)
