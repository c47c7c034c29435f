"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a row per document, page
or conversation with digests of what the operator made of it, so that two runs
or two versions can be compared without moving the texts.  Tokenizer files are
looked up in ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.llm import byte_bpe, exact, licenses, minhash, packing, quality, records, simhash, substrings, warc
from kcloak.llm.neighbours import beside_next
from kcloak.plans.workspace import fresh_folder
from kcloak.sources.tables import read_table

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back: length, digest and record type of each page."""
    manifest = warc.archive_pages(read_table(spark, data_dir, "pages"), fresh_folder(spark, "page_archive"))
    return warc.read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training windows of 2,048 tokens; one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoded = packing.encode_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return packing.pack(encoded, window=2048).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def byte_bpe_roundtrip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by ranks and decode the ids: digests of the ids and of the decoded bytes."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.ranked_bpe(path, SPLIT_PATTERN)
        decimal = {i: str(i) for i in bpe.bytes_of}
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare it with that and with the next document.

    The edit replaces the last quarter of the characters by as many from the start of the next document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, number, guest in zip(*(c.to_pylist() for c in batch.columns)):
                own = minhash.signature(text)
                if last and last[2] == number and not last[3]:
                    before_id, before, _, _, before_own = last
                    cut = len(before) // 4
                    edited = before[: len(before) - cut] + text[:cut]
                    changed = minhash.signature(edited)
                    rows.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), minhash.as_text(before_own),
                                 minhash.as_text(changed), minhash.likeness(before_own, changed), minhash.likeness(before_own, own)))
                last = doc_id, text, number, guest, own
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(
                [(n, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[part.split()[1]])
                 for n, part in zip(names, schema.split(", "))]))

    return beside_next(docs, "doc_id", parts).select("doc_id", "text", "range_no", "is_guest").mapInArrow(run, schema)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records in order of id, read the files back: position and checksum of each."""
    manifest = records.write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        fresh_folder(spark, "token_files"), end_id=0)
    return records.read_token_checksums(manifest)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    found = simhash.near_copy_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all equal texts (the largest id) and the size of its group."""
    return exact.find_copies(read_table(spark, data_dir, "documents"), keep="largest")


def quality_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> list[float]:
    """Bucket weights of the quality rules, learnt from the documents labelled as good."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return quality.bucket_weights(docs, good)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document, learnt from the labelled good ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.assess(docs, quality_weights(spark, docs, data_dir)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and signatures found in every document."""
    return licenses.summary(licenses.scan(read_table(spark, data_dir, "documents")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages that earlier documents have are removed."""
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, digests = [], [], [], []
            for text, repeats in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = substrings.removed_bytes(len(raw), repeats)
                sizes.append(len(raw))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum()))
                digests.append(hashlib.sha256(raw[~gone].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in (sizes, removed, runs)], pa.array(digests, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.with_repeats(docs).select(substrings.id_of(docs), "text", "repeats").mapInArrow(run, schema)
