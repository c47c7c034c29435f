"""Every column that the corpus jobs return, against plain code over one small folder of made-up tables."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash
from kcloak.functions.lineage import materialize
from kcloak.llm import jobs
from tiktoken.load import load_tiktoken_bpe

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha256(raw):
    return hashlib.sha256(raw).hexdigest()


def made_up_texts():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(900)] + ["Ünï", "東京", "🙂", "C++;", "42"]
    plain = [" ".join(draw.choices(vocabulary, k=draw.randint(30, 160))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts = plain + [None, "", " \n\t ", "one", "One two", "a\x0bb\x1cc d"]
    texts += [plain[0], plain[0], plain[1] + " end", "", plain[2].upper()]
    texts += [f"{p[:150]} {passage} {p[150:]}" for p in plain[3:9]]
    texts += ["x" * 70_000, " ".join(draw.choices(vocabulary, k=9000)), "ab " * 400, "line one\nline two\nline one\n\n\n" * 9]
    texts += ["All rights, reserved. CC-BY and the GNU General Public License", "cc by cc by all rights reserved", "<|endoftext|> </s> [PAD]"]
    draw.shuffle(texts)
    return {3 * n + 1: t for n, t in enumerate(texts)}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, f"http://a/{i}", t) for i, t in texts.items()], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(df, *columns, key="doc_id"):
    rows = df.collect()
    found = {r[key]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def library_encoder(tokenizer_dir, name):
    model = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    model.encode_special_tokens = True  # their strings in a text are ordinary text
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def test_page_archive(spark, folder, texts):
    first = {}
    for i, t in sorted(texts.items()):
        first.setdefault(t or "", i)
    expected = {}
    for i, t in texts.items():
        raw, response = (t or "").encode(), first[t or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected[i] = (len(raw), digest, "response", None) if response == i else (len(raw), digest, "revisit", response)
    assert by_id(jobs.page_archive(spark, folder), "payload_bytes", "payload_digest", "record_type", "refers_to", key="page_id") == expected


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        strings = [raw[n : n + 50] for n in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for n, s in enumerate(strings):
            if s in seen:
                gone[n : n + 50] = True
        seen.update(strings)
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        expected[i] = len(raw), int(gone.sum()), runs, sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes())
    assert sum(e[1] > 0 for e in expected.values()) > 8
    assert by_id(jobs.repeated_passages(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_document_quality(spark, folder, texts):
    expected = {}
    for i, t in texts.items():
        words, lines = WORDS.findall(t or ""), [x for x in (t or "").split("\n") if WORDS.search(x)]
        places = defaultdict(list)
        for n in range(len(words) - 7):
            places[tuple(words[n : n + 8])].append(n)
        repeated = {n + m for found in places.values() if len(found) > 1 for n in found for m in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[i] = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated), failed
    found = by_id(jobs.document_quality(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: f[:-1] for i, f in found.items()} == expected
    assert any(f[-1] for f in found.values()) and not any(f[-1] and f[-2] for f in found.values())


def test_license_notices(spark, folder, texts):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or ""))
        places = [(n, label) for n in range(len(words)) for p, label in phrases.items() if words[n : n + len(p.split())] == p.split()]
        starts = [n for n, _ in places] or [None]
        expected[i] = len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places}))
    found = jobs.license_notices(spark, folder)
    assert by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for row in found.collect():
        labels = row.labels.split(",") if row.labels else []
        assert labels == sorted(set(labels)) and {*row.base_labels.split(",")} - {""} <= {*labels} and 0 <= row.score <= 1


def checked_pieces(pieces, ids_of):
    """Pieces hold every id of every document once, and fill their windows from the start without gaps."""
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.array(ids_of[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.doc_tokens, p.length, p.ids_crc32) == (len(ids_of[p.doc_id]), len(ids), zlib.crc32(ids.tobytes())) and p.length > 0
        by_doc[p.doc_id].append((p.start, p.length))
        by_window[p.sequence_id].append((p.offset, p.length))
    for spans, full in [(by_doc, {i: len(ids) for i, ids in ids_of.items()}), (by_window, None)]:
        for key, found in spans.items():
            at = 0
            for start, length in sorted(found):
                assert start == at
                at += length
            assert at == full[key] if full else at <= 2048
    assert set(by_doc) == set(ids_of)
    return len(by_window)


def test_packed_documents(spark, folder, texts, tokenizer_dir):
    encode = library_encoder(tokenizer_dir, "word_bpe_49k.json")
    ids_of = {i: [*encode(t), 1] for i, t in texts.items()}
    windows = checked_pieces(jobs.packed_documents(spark, folder).collect(), ids_of)
    assert windows <= sum(map(len, ids_of.values())) // 2048 + 4


def test_byte_bpe_roundtrip(spark, folder, texts, tokenizer_dir):
    model = tiktoken.Encoding("own", pat_str=jobs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=load_tiktoken_bpe(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")))
    expected = {}
    for i, t in texts.items():
        ids = model.encode_ordinary(t or "")
        expected[i] = len(ids), sha256(" ".join(map(str, ids)).encode()), sha256((t or "").encode())
    assert by_id(jobs.byte_bpe_roundtrip(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def shingles(text, size):
    words = WORDS.findall(text)
    return [" ".join(words[n : n + size]) for n in range(max(1, len(words) - size + 1))] if words else []


def test_edited_fingerprints(spark, folder, texts):
    def jaccard(x, y):
        x, y = set(shingles(x, 5)), set(shingles(y, 5))
        return len(x & y) / len(x | y) if x or y else 1.0

    ids, fingerprint_of = sorted(texts), {}
    found = by_id(jobs.edited_fingerprints(spark, folder), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    assert sorted(found) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, guest = texts[i] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + guest[:cut]
        n_chars, digest, own, changed, near_edited, near_next = found[i]
        assert (n_chars, digest) == (len(text), sha256(edited.encode()))
        assert fingerprint_of.setdefault(text, own) == own and fingerprint_of.setdefault(edited, changed) == changed
        # With 128 hash functions, an estimate is rarely off by 0.15 and never by 0.25.
        assert near_edited == pytest.approx(jaccard(text, edited), abs=0.25) and near_next == pytest.approx(jaccard(text, guest), abs=0.25)


def test_token_files(spark, folder, texts, tokenizer_dir):
    encode = library_encoder(tokenizer_dir, "byte_bpe_50k.json")
    at, expected = 0, {}
    for i, t in sorted(texts.items()):
        ids = np.array([*encode(t), 0], "<u4")
        expected[i] = at, len(ids), zlib.crc32(ids.tobytes())
        at += len(ids)
    assert by_id(jobs.token_files(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_near_copy_components(spark, folder, texts):
    bits = {}
    for i, t in texts.items():
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles(lowered(t or ""), 3)]
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in bits}
    for _ in bits:  # the smallest id spreads along links until nothing changes
        spread = {i: min(component[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
        if spread == component:
            break
        component = spread
    assert by_id(jobs.near_copy_components(spark, folder), "fingerprint", "component_id") == {i: (f"{bits[i]:016x}", component[i]) for i in bits}


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), sha256(t.encode())) for t, ids in groups.items() for i in ids}
    assert by_id(jobs.exact_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_pipeline_stages(spark, folder, texts, tokenizer_dir):
    # Like a run, every stage reads what the one before it has written.
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id", "text", "lang", "source", "n_chars"]
    good = materialize(corpus_pipeline.good_documents(spark, docs, folder))
    kept = {i for i, (stays,) in by_id(jobs.document_quality(spark, folder), "kept").items() if stays}
    assert good.columns == columns and set(by_id(good, "text")) == kept
    single = materialize(corpus_pipeline.without_near_copies(spark, good, folder))
    components = by_id(jobs.near_copy_components(spark, folder), "component_id")
    left = by_id(single, "text")
    assert single.columns == columns and set(left) <= kept and {components[i] for i in left} == {components[i] for i in kept}
    cut = materialize(corpus_pipeline.without_repeated_passages(spark, single, folder))
    assert cut.columns == columns and set(by_id(cut, "text")) == set(left)
    encode = library_encoder(tokenizer_dir, "word_bpe_49k.json")
    ids_of = {r.doc_id: [*encode(r.text), 1] for r in cut.collect()}
    checked_pieces(corpus_pipeline.run(spark, folder).collect(), ids_of)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near copies", "repeated passages", "packing"]
