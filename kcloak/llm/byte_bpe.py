"""Byte-level BPE from a file of ranks: texts to token ids with offsets, and ids back to bytes.

A rank file lists byte strings in the order in which they were learnt.  The
tokenizers library wants printable characters and merge pairs instead, so both
are derived from the ranks: each byte gets a printable stand-in, and the two
parts of a token are what the lower ranks leave of it.  Encoding and decoding
run over Arrow batches; a batch holds whole rows, and nothing is kept between
rows except a bounded memory of words already encoded.

Nulls and empty texts have no ids.  Repeated rows are encoded alike.  Other
columns pass through unread.  A character that is cut by a token boundary is
covered by each of its tokens in the offsets, and decoding joins the bytes of
all tokens before reading characters, so it comes back whole.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import models

from kcloak.llm.pieces import Remembered, byte_characters


class RankedBpe:
    """Encoder and decoder for one rank file and split pattern."""

    def __init__(self, path: str, pattern: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())}
        shown = byte_characters()
        self.characters = str.maketrans({chr(b): c for b, c in shown.items()})
        self.pattern = regex.compile(pattern)
        self.bytes_of = {r: t for t, r in ranks.items()}
        text = {t: t.decode("latin-1").translate(self.characters) for t in ranks}
        merges = [tuple(text[part] for part in _parts(t, ranks)) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        # A word that is a token itself keeps that token, whatever its merges say.
        self.model = models.BPE(vocab={text[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        self.remembered = Remembered(self._word)

    def _word(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; each match of the pattern is encoded by itself."""
        return np.frombuffer(b"".join(map(self.remembered.__getitem__, self.pattern.findall(text or ""))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last character of each token; a split character belongs to all its tokens."""
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(np.fromiter((len(self.bytes_of[i]) for i in ids.tolist()), np.int64, len(ids)))
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        return (character[starts], character[ends - 1] + 1) if len(ends) else (ends, ends)


def _parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens that join into ``token``: merge its bytes by the ranks below its own."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        i = joined.index(min(joined))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@functools.lru_cache(maxsize=2)
def ranked_bpe(path: str, pattern: str) -> RankedBpe:
    return RankedBpe(path, pattern)


def encode_texts(df: DataFrame, path: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id, token ids, and each token's first and past-the-last character."""
    many = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("doc_id", df.schema[id_col].dataType), T.StructField("ids", many),
                           T.StructField("starts", many), T.StructField("ends", many)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ranked_bpe(path, pattern)
        for batch in batches:
            rows = [(ids := bpe.encode(text), *bpe.offsets(text or "", ids)) for text in batch.column(1).to_pylist()]
            lists = [pa.array([row[k].astype(np.int32) for row in rows], pa.list_(pa.int32())) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["doc_id", "ids", "starts", "ends"])

    return df.select(id_col, text_col).mapInArrow(run, schema)


def decode_ids(df: DataFrame, path: str, pattern: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per id list: the bytes that its tokens stand for."""
    schema = T.StructType([T.StructField("doc_id", df.schema[id_col].dataType), T.StructField("content", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ranked_bpe(path, pattern)
        for batch in batches:
            content = [bpe.decode(np.asarray(ids or [], np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(content, pa.binary())], names=["doc_id", "content"])

    return df.select(id_col, ids_col).mapInArrow(run, schema)
