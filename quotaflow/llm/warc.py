"""Writing and reading of Zstandard-compressed WARC archives.

An archive opens with a skippable frame that holds its dictionary; then each
record is a frame of its own. Archives are read as streams, one record at a
time, wherever the session's storage is. Of records with equal payloads one
is a response and the others are revisits that refer to it; a revisit keeps
the HTTP header, which tells the length of the payload.

Defined results: a missing payload is an empty one; a missing address leaves
its header out; small payloads are always stored; an empty table gives no
archives and no records; extra columns are ignored. Reading fails, naming the
archive and the record, where a header, a length or a digest is wrong.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import join_groups, new_folder, table, whole_text, written

# The skippable frame that holds an archive's dictionary, and the frame of a
# dictionary that is itself compressed.
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"

DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 4 << 20  # payloads from which a dictionary is trained, at most
# Bytes of the segments and of the strings that make up a dictionary. Stated,
# because training would else search for the best ones, in five times the time.
SEGMENT_BYTES = 1000
STRING_BYTES = 8
ARCHIVE_BYTES = 512 << 20
SMALLEST_REVISIT = 1000
READ_BYTES = 1 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records long, bytes long"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
           "payload_digest string")


def dictionary_of(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the payloads, or none if they are too few."""
    sample, total = [], 0
    for payload in payloads:
        if total < SAMPLE_BYTES:
            sample.append(payload[:SAMPLE_BYTES])
            total += len(payload)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=SEGMENT_BYTES, d=STRING_BYTES)
    except zstandard.ZstdError:
        return None


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, length: int, refers_to: str | None,
                 date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}"}
    if uri is not None:
        headers["WARC-Target-URI"] = quote(uri, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` below ``path``, one archive or more for each task.

    ``records`` has record_id, target_uri, payload (binary), payload_digest,
    payload_bytes and refers_to. An archive gets its name when it is whole, so
    a repeated task replaces its archives. Returns path, records and bytes of
    each one; nothing is written before the result is read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        files, folder = fs.FileSystem.from_uri(path)
        files.create_dir(folder, recursive=True)
        part, number, out = TaskContext.get().partitionId(), 0, None

        def close():
            out.close()
            files.move(draft, name)
            return pa.RecordBatch.from_pydict({"path": [name], "records": [written], "bytes": [size]})

        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if out is None:
                    name = f"{folder}/part-{part:06d}-{number:04d}.warc.zst"
                    draft = f"{name}.{uuid.uuid4().hex}"
                    out = files.open_output_stream(draft, compression=None)
                    dictionary = dictionary_of([r["payload"] or b"" for r in rows])
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
                    written = size = 0
                    if dictionary:
                        content = dictionary.as_bytes()
                        size = out.write(DICTIONARY_FRAME + struct.pack("<I", len(content)) + content)
                size += out.write(compressor.compress(record_bytes(
                    row["record_id"], row["target_uri"], row["payload"] or b"", row["payload_digest"],
                    row["payload_bytes"], row["refers_to"], date)))
                written += 1
                if size >= archive_bytes:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    columns = ("record_id", "target_uri", "payload", "payload_digest", "payload_bytes", "refers_to")
    return records.select(*columns).mapInArrow(run, ARCHIVES)


def frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive after its dictionary."""
    data = stream.read(8)
    dictionary = None
    if data[:4] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<I", data[4:])[0])
        if content[:4] == ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = b""
        data = frame.unused_data
        yield b"".join(parts)


def parsed_record(record: bytes) -> dict:
    """The fields of a record, after its headers and lengths were checked."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if not gap or not version.startswith("WARC/1.") or missing:
        raise ValueError(f"no valid WARC header; missing: {sorted(missing)}")
    block = rest[:-4]
    if rest[-4:] != b"\r\n\r\n" or int(headers["content-length"]) != len(block):
        raise ValueError(f"{headers['warc-record-id']}: the block has {len(block)} bytes, "
                         f"not {headers['content-length']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next((int(line.split(b":")[1]) for line in http.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")), len(payload))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response":
        found = hashlib.sha1(payload).hexdigest()
        if length != len(payload) or digest not in ("", found):
            raise ValueError(f"{headers['warc-record-id']}: the payload isn't the one that its headers describe")
        digest = found
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
            "target_uri": headers.get("warc-target-uri"), "payload_bytes": length, "payload_digest": digest,
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "payload": payload}


def read_archives(archives: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records of the archives in column ``path``, with their payloads if
    wanted. ``folder`` is an address on the storage that holds them."""
    names = [field.split()[0] for field in RECORDS.split(", ")] + ["payload"] * payloads

    def run(batches):
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size, number = [], 0, 0
                with files.open_input_stream(path, compression=None) as stream:
                    try:
                        for record in frames(stream):
                            rows.append(parsed_record(record))
                            number += 1
                            size += len(record) if payloads else 100
                            if size >= READ_BYTES:
                                yield batch_of(rows)
                                rows, size = [], 0
                    except (ValueError, zstandard.ZstdError) as error:
                        raise ValueError(f"{path}, record {number}: {error}") from error
                yield batch_of(rows)

    def batch_of(rows):
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], types.get(n, pa.string()))
                                           for n in names], names)

    return archives.select("path").mapInArrow(run, RECORDS + ", payload binary" * payloads)


def as_records(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html",
               smallest_revisit: int = SMALLEST_REVISIT) -> DataFrame:
    """Pages as WARC records. Of equal payloads that are not small, the page
    with the largest id is stored and the others refer to it."""
    html = whole_text(html_col)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(uri_col).cast("string").alias("target_uri"),
                        F.encode(html, "UTF-8").alias("payload"), F.sha1(html).alias("payload_digest"),
                        F.octet_length(html).cast("long").alias("payload_bytes"))
    # Which page refers to which is decided without the payloads.
    digests = written(rows.where(F.col("payload_bytes") >= smallest_revisit).select("page_id", "payload_digest"), "digests")
    repeated = written(digests.groupBy("payload_digest").agg(
        F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "payloads")
    revisits = (join_groups(digests, repeated, "payload_digest", "copies").where("page_id != stored_id")
                .select("page_id", "payload_digest", "stored_id").distinct())
    urn = "urn:page:"
    refers = F.concat(F.lit(urn), F.col("stored_id"))
    return rows.join(revisits, ["page_id", "payload_digest"], "left").select(
        F.concat(F.lit(urn), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown"))).alias("record_id"),
        "target_uri", "payload", "payload_digest", "payload_bytes", refers.alias("refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and return the index of the archives as read back."""
    folder = new_folder(spark, "archives")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    names = [(row.path,) for row in write_archives(as_records(table(spark, data_dir, "pages")), folder).collect()]
    archives = spark.createDataFrame(names, "path string").repartition(max(1, len(names)))

    def page(column: str):
        return F.regexp_extract(column, "[0-9-]+$", 0).cast("long")

    return read_archives(archives, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri")


ship_by_value(__name__)
