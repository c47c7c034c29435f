"""Web archives (WARC 1.1) compressed record by record with a dictionary of their own.

Most records of a crawl are small and alike, which compression of single
records misses.  Each archive therefore starts with a Zstandard dictionary
built from its own records, in a skippable frame that ordinary readers step
over; every record follows as a frame of its own, so any record can be read
alone once the dictionary is loaded.

Of pages with equal payloads, the one with the smallest id is archived as a
response and the others as revisits that refer to it.  Payloads smaller than
``least_revisit`` bytes are always archived whole.

A null page counts as an empty payload; a null address stays empty.  Rows
without an id are archived, never referred to.  Rows that repeat the smallest
id of their payload are responses too.  Addresses are percent-encoded, so that
no value can break a header.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcloak.llm import storage

# Magic numbers of the skippable frame that holds a dictionary, and of a data frame.
DICTIONARY_FRAME = 0x184D2A5D

# Payload bytes gathered before an archive is written; a larger record has an archive of its own.
ARCHIVE_BYTES = 24 << 20
DICTIONARY_BYTES = 64 << 10
# Record bytes a dictionary is built from, spread evenly over its archive: a hundred times its size.
SAMPLE_BYTES = 100 * DICTIONARY_BYTES

MANIFEST = "path string, records long, bytes long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record: an HTTP response with its payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe='%:/?#[]@!$&()*+,;=~-._')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(path: str, records: list[bytes]) -> int:
    """Write one archive; return its size."""
    step = max(1, -(-sum(map(len, records)) // SAMPLE_BYTES))
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=512, d=8)
    except zstandard.ZstdError:
        pass  # Too few or too short records to find anything common: the archive goes without.
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True, write_content_size=True)
    size = 0
    with storage.open_new(path) as out:
        if dictionary:
            content = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            size += 8 + len(content)
        for record in records:
            frame = compressor.compress(record)
            out.write(frame)
            size += len(frame)
    return size


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, one at a time."""
    with storage.open_stream(path) as f:
        start = f.read(8)
        dictionary = None
        if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(f.read(struct.unpack("<I", start[4:])[0]))
            start = b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while start or (start := f.read(1 << 16)):
            record, frame = [], decompressor.decompressobj()
            while not frame.eof:
                record.append(frame.decompress(start))
                start = frame.unused_data if frame.eof else f.read(1 << 16)
                if not frame.eof and not start:
                    raise ValueError(f"{path} ends within a record")
            head, _, block = b"".join(record).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[: int(fields["Content-Length"])]


def archive_pages(df: DataFrame, folder: str, least_revisit: int = 0, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Write every page to archives under ``folder``; return the manifest, one row per archive."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = df.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                      F.sha1(html.cast("binary")).alias("digest"))
    # Only payloads that occur more than once have a row here.
    first = pages.filter(F.octet_length("html") >= least_revisit).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    placed = pages.join(first, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") < F.coalesce("page_id", F.lit(2**63 - 1)), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def written() -> pa.RecordBatch:
            path = storage.new_name(folder, "pages", ".warc.zst")
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(held)], "bytes": [write_archive(path, held)]})

        for batch in batches:
            for page_id, url, page, refers_to in zip(*batch.columns):
                record = record_bytes(page_id.as_py(), url.as_py(), page.as_py().encode(), refers_to.as_py(), date)
                if held and size + len(record) > ARCHIVE_BYTES:
                    yield written()
                    held, size = [], 0
                held.append(record)
                size += len(record)
        if held:
            yield written()

    manifest = f"{folder.rstrip('/')}/manifest"
    placed.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return df.sparkSession.read.parquet(manifest)


def read_archives(manifest: DataFrame) -> DataFrame:
    """What the archives say of each page; digest and length are those of the full payload, also for revisits.

    A response whose payload doesn't match its digest stops the run.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, warc_date string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for fields, block in read_archive(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in {path}")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    number = [int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")]
                    rows.append((number[0], fields["WARC-Target-URI"], length, digest, kind, number[1], fields["WARC-Date"]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return manifest.select("path").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(run, schema)
