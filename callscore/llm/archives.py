"""Writes pages as WARC files compressed record by record with a shared dictionary, and reads them.

Each file starts with a skippable frame that holds a Zstandard dictionary
built from its first records; every record is a frame of its own, so any one
can be read without the others.  A page whose payload an earlier page has is
written as a revisit record without the payload.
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
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscore.llm.storage import new_folder, stored
from callscore.sources.tables import read_table

SKIPPABLE = 0x184D2A5D
#: Uncompressed size at which a file ends, of the records a dictionary is built from, and of the dictionary.
FILE_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 64 << 20, 4 << 20, 64 << 10
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` is the page that a revisit refers to."""
    name = f"urn:page:{page}" if page is not None else f"urn:uuid:{uuid.uuid4()}"
    block = HTTP + payload if first is None else HTTP
    fields = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127))).replace("%", "")),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": str(len(payload)),
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>", "WARC-Profile": None if first is None else PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from whole records; too few to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write_file(folder: str, records: Iterator[bytes], first: bytes) -> tuple[str, int]:
    """Writes records until the file is full; returns its path and how many it holds."""
    samples, size = [first], len(first)
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = _dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True)
    system, place = FileSystem.from_uri(folder)
    system.create_dir(place, recursive=True)
    place, count = f"{place}/{uuid.uuid4().hex}.warc.zst", 0
    with system.open_output_stream(place, compression=None) as out:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", SKIPPABLE, len(content)) + content)
        for record in samples:
            out.write(compressor.compress(record))
            count += 1
        while size < FILE_BYTES and (record := next(records, None)) is not None:
            out.write(compressor.compress(record))
            size, count = size + len(record), count + 1
    return f"{folder}/{place.rsplit('/', 1)[1]}", count


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Writes a record for each row of ``pages`` below ``folder`` and returns the files, ``path`` and ``records``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored and a null html counts as empty.  Of pages with equal payloads of
    at least ``least_revisit`` bytes, the one with the smallest id is a
    response, as are rows that repeat its id; the others revisit it.  Rows
    without an id revisit a page that has one and are responses otherwise.
    ``folder`` must be reachable from all executors.  A task that runs again
    writes new files; only those listed in the result count.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    own = own.withColumn("sha", F.sha1("html"))
    firsts = own.where(F.octet_length("html") >= least_revisit).groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    own = own.join(firsts.where("copies > 1").drop("copies"), "sha", "left")
    own = own.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, url, html.encode(), first, date)
                   for batch in batches for start in range(0, batch.num_rows, 64)
                   for page, url, html, first in zip(*(column.to_pylist() for column in batch.slice(start, 64).columns)))
        for record in records:
            path, count = _write_file(folder, records, record)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stored(own.mapInArrow(run, "path string, records long"), "archives")


def _frames(data: pa.Buffer) -> Iterator[bytes]:
    """The records of one archive file."""
    data = memoryview(data)
    magic, size = struct.unpack("<II", data[:8])
    if magic != SKIPPABLE:
        raise ValueError("the file doesn't start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(bytes(data[8 : 8 + size]))
    decompressor, place = zstandard.ZstdDecompressor(dict_data=dictionary), 8 + size
    while place < len(data):
        frame = decompressor.decompressobj()
        parts, chunk = [], 1 << 16
        while not frame.eof:
            parts.append(frame.decompress(data[place : place + chunk]))
            place += len(data[place : place + chunk])
        place -= len(frame.unused_data)
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    page, refers = (fields.get(name, "").strip("<>").removeprefix("urn:page:") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return (int(page) if not page.startswith("urn") else None, fields.get("WARC-Target-URI"), kind, int(refers) if refers else None,
            int(fields["X-Payload-Length"]), digest, payload if kind == "response" else None)


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archive files in column ``path``, a row each; a revisit has no payload of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, place = FileSystem.from_uri(path)
            with system.open_input_stream(place, compression=None) as file:
                data = file.read_buffer()
            rows = []
            for record in _frames(data):
                rows.append(_parse(record))
                if len(rows) == 256:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return files.select("path").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives the pages table and describes each page's record as read back from the files."""
    files = write_archives(read_table(spark, base_dir, "pages"), new_folder(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
