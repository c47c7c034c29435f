"""Token ids in length-delimited binary files with a separate offset index.

A record is: payload length (8 bytes), its masked checksum (4), the payload,
its masked checksum (4); all numbers are little-endian.  The payload is one
byte for the width of an id, one that is 1 if the document has an id and 0 if
not, the document id (8 bytes), then the ids at that width.  A mask keeps
checksums of data that itself holds checksums from cancelling out.  The index
beside each file lists where every record starts, so that training can read
records in any order.

Documents are written in ascending order of id: nulls first, equal ids in any
order.  A null text counts as empty and still gets its end id.  Every file
covers one range of ids; the manifest, one row per finished file, says which
files belong to a run, so files that failed attempts leave are never read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kcloak.llm import storage
from kcloak.llm.pieces import text_encoder

_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
_DOC = struct.Struct("<BBq")

MANIFEST = "file_order int, path string, documents long, ids long, bytes long"


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked_checksum(length)) + payload + _CHECK.pack(masked_checksum(payload))


def read_frame(stream) -> bytes | None:
    """The next payload, or None at the end of the stream."""
    head = stream.read(_HEAD.size)
    if not head:
        return None
    length, check = _HEAD.unpack(head)
    if masked_checksum(head[:8]) != check:
        raise ValueError("damaged record length")
    payload = stream.read(length)
    if masked_checksum(payload) != _CHECK.unpack(stream.read(_CHECK.size))[0]:
        raise ValueError("damaged record")
    return payload


def read_at(path: str, record: int) -> tuple[int | None, np.ndarray]:
    """One record of a file by its number, through the index: document id and token ids."""
    with storage.open_seekable(path + ".index") as index:
        index.seek(8 * record)
        offset = struct.unpack("<Q", index.read(8))[0]
    with storage.open_seekable(path) as f:
        f.seek(offset)
        return _document(read_frame(f))


def document_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return frame(_DOC.pack(width, doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes())


def _document(payload: bytes) -> tuple[int | None, np.ndarray]:
    width, known, doc_id = _DOC.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_DOC.size)
    return doc_id if known else None, ids


def write_token_files(df: DataFrame, tokenizer: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, write the record files; return the manifest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        order = TaskContext.get().partitionId()
        path = storage.new_name(folder, f"tokens-{order:06d}", ".rec")
        end = np.uint32(end_id).tobytes()
        offsets, ids = [0], 0
        with storage.open_new(path) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                    record = document_record(doc_id, found)
                    out.write(record)
                    offsets.append(offsets[-1] + len(record))
                    ids += len(found)
        with storage.open_new(path + ".index") as out:
            out.write(np.array(offsets[:-1], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "file_order": pa.array([order], pa.int32()), "path": [path], "documents": [len(offsets) - 1],
            "ids": [ids], "bytes": [offsets[-1]]})

    ordered = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = f"{folder.rstrip('/')}/manifest"
    ordered.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return df.sparkSession.read.parquet(manifest)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, packed."""
    return _read(manifest, "doc_id long, start long, ids binary",
                 lambda ids: pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), "ids")


def read_token_checksums(manifest: DataFrame) -> DataFrame:
    """As ``read_token_files``, with ``n_tokens`` and ``ids_crc32`` computed where the files are read."""

    def summed(ids: list[np.ndarray]) -> pa.Array:
        return pa.array([{"n": len(i), "crc": zlib.crc32(i.astype("<u4").tobytes())} for i in ids],
                        pa.struct([("n", pa.int64()), ("crc", pa.int64())]))

    found = _read(manifest, "doc_id long, start long, of struct<n: long, crc: long>", summed, "of")
    return found.select("doc_id", "start", F.col("of.n").alias("n_tokens"), F.col("of.crc").alias("ids_crc32"))


def _read(manifest: DataFrame, schema: str, column, name: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with storage.open_stream(path) as f:
                    done = False
                    while not done:
                        docs, starts, ids, held = [], [], [], 0
                        while held < 1 << 22 and not (done := (payload := read_frame(f)) is None):
                            doc_id, found = _document(payload)
                            docs.append(doc_id)
                            starts.append(start)
                            ids.append(found)
                            start += len(found)
                            held += len(found)
                        if docs:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), column(ids)],
                                names=["doc_id", "start", name])

    # One row per file: the running total passes through one task, the reading is spread over all.
    before = F.sum("ids").over(Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    return files.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(run, schema)
