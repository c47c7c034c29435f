"""Encoders, token files and packing: equal to the tokenizer libraries, and exact round trips."""

import base64
import os
import random
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from kcloak.llm import byte_bpe, jobs, packing, records
from kcloak.llm.pieces import text_encoder
from tokenizers import Tokenizer

# Odd texts made up for the test.
TEXTS = ["", " ", "  ", "a\0 b  c \n d", "it's I'M  don't <|endoftext|> x", "é É  b ̈ x  yY's", "A  \t B\r\n\r\n  C ",
         "1234 ab12 x_y A,. b.,c D!! e$$$", "İstanbul ΑΣ ΣΑΣ 漢字 👩‍👩‍👧 \x85 ŉ", "word " * 3000, "x" * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for text in TEXTS:
        assert np.frombuffer(text_encoder(path)(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_ranked_bpe_equals_tiktoken_and_decodes(tokenizer_dir, spark, documents):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=jobs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = documents([*enumerate(TEXTS), (99, None)])
    encoded = byte_bpe.encode_texts(df, path, jobs.SPLIT_PATTERN)
    for row in encoded.collect():
        text = TEXTS[row.doc_id] if row.doc_id < 99 else ""
        assert row.ids == library.encode_ordinary(text)
        assert all(0 <= a < b <= len(text) for a, b in zip(row.starts, row.ends))
    decoded = {r.doc_id: bytes(r.content).decode() for r in byte_bpe.decode_ids(encoded, path, jobs.SPLIT_PATTERN).collect()}
    assert decoded == dict(enumerate(TEXTS)) | {99: ""}


def test_token_files_round_trip(tokenizer_dir, spark, documents):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "same id"), (50, None)]
    manifest = records.write_token_files(documents(rows).repartition(3), path, tempfile.mkdtemp(prefix="run-"), end_id=0)
    found = sorted(records.read_token_files(manifest).collect(), key=lambda r: r.start)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert [r.doc_id for r in found] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d or 0))
    assert [r.start for r in found] == [sum(map(len, ids[:n])) for n in range(len(ids))]
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    assert sorted(ids) == sorted(library.encode(t or "", add_special_tokens=False).ids + [0] for _, t in rows)
    first = manifest.filter("documents > 1").first()
    assert len(records.read_at(first.path, first.documents - 1)[1]) > 0


def test_damaged_record_is_noticed(tmp_path):
    data = bytearray(records.frame(b"some payload"))
    data[15] ^= 1
    (tmp_path / "x").write_bytes(data)
    with open(tmp_path / "x", "rb") as f, pytest.raises(ValueError):
        records.read_frame(f)


def test_every_token_is_packed_once_without_padding(tokenizer_dir, spark, documents):
    draw = random.Random(2)
    rows = [(n, "word " * draw.randint(0, 900)) for n in range(60)] + [(7, None), (None, "no id")]
    encoded = packing.encode_documents(documents(rows), os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=1)
    texts = defaultdict(list)
    for r in encoded.collect():
        texts[r.doc_id].append(np.frombuffer(r.ids, "<u2").astype("<u4"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packing.pack(encoded, window=256, lane_tokens=5000).collect():
        pieces[r.doc_id, r.doc_tokens].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
        assert any(zlib.crc32(t[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for t in texts[r.doc_id])
    assert sum(r.length for found in pieces.values() for r in found) == sum(len(t) for ts in texts.values() for t in ts)
    for found in filled.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_windows_keep_the_target_mixture():
    queues = {"a": [700] * 600, "b": [90] * 1500, "c": [20_000] * 3}
    total = sum(map(sum, queues.values()))
    share = {s: sum(q) / total for s, q in queues.items()}
    counts = defaultdict(lambda: defaultdict(int))
    for source, _, _, n, sequence, _ in packing.deal(queues, dict.fromkeys(queues, 0.0), share, 2048):
        counts[sequence // 8][source] += n
    for found in list(counts.values())[:-2]:
        for source in queues:
            assert abs(found[source] - share[source] * 2048 * 8) <= 2 * packing.LEAST_PIECE


def test_empty_tables(tokenizer_dir, spark, documents):
    none = documents([(1, "a")]).limit(0)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert packing.pack(packing.encode_documents(none, path, 1)).count() == 0
    assert records.read_token_files(records.write_token_files(none, path, tempfile.mkdtemp(prefix="run-"), 0)).count() == 0
