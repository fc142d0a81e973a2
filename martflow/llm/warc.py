"""WARC archives compressed with a Zstandard dictionary, and their reader.

Each task writes one archive: a dictionary trained on the first records of that
archive comes first, in a skippable frame, and every record is a Zstandard frame of
its own, so a reader can start at any record. Pages whose payload was archived
before are ``revisit`` records without a body.

An archive gets a new name on every attempt and counts only once its name is in the
written list of archives, so a task that is repeated after a lost executor leaves
nothing that a reader would see. Archives are written through ``pyarrow.fs``, which
takes local, HDFS and object-store folders.

Defined cases: a NULL html is an empty payload; a NULL url has no target header; of
equal payloads long enough to be shared, the smallest ``page_id`` is the response,
also where several rows carry it, and a NULL ``page_id`` is a revisit; an empty
table gives no archives and no rows.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import bound_batches
from martflow.session import materialize, work_dir

#: Frame type that marks a dictionary at the start of a compressed archive.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20
LEVEL = 3
MIN_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
               "payload_bytes bigint, html string")


def with_record_types(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url`` and payload of every page, with digest, length and ``refers_to`` of repeated payloads."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    shared = (keyed.where(F.col("payload_bytes") >= min_shared_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written, so that the join below is one that Spark can split where a page has very many copies.
    shared = materialize(shared, "shared")
    revisits = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return (keyed.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(revisits, F.col("first_page"))).drop("first_page"))


def _record(page: dict, date: str) -> bytes:
    name = lambda page_id: f"<urn:page:{'' if page_id is None else page_id}>"
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["html"].encode()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page["page_id"]),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
              "Payload-Length": page["payload_bytes"], "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(head) + len(payload)}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = quote(page["url"], safe="!#$&'()*+,/:;=?@[]~%")
    if revisit:
        fields |= {"WARC-Refers-To": name(page["refers_to"]), "WARC-Profile": REVISIT_PROFILE}
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in fields.items()]]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + head + payload + b"\r\n\r\n"


def _train(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few records for statistics: their own bytes are the dictionary
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (see :func:`with_record_types`) as archives in ``folder``; the list of them: path, records, bytes."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, date) for batch in batches for page in batch.to_pylist())
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= TRAINING_BYTES:
                break
        if not first:
            return
        dictionary = _train(first)
        content = dictionary.as_bytes()
        compress = zstandard.ZstdCompressor(LEVEL, dict_data=dictionary).compress
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        count, written = 0, 8 + len(content)
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for record in chain(first, records):
                frame = compress(record)
                out.write(frame)
                count, written = count + 1, written + len(frame)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count], "bytes": [written]})

    bound_batches(pages.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return materialize(pages.mapInArrow(run, "path string, records bigint, bytes bigint"), "archives")


def archive_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of one archive, read as a stream."""
    kind, size = struct.unpack("<II", file.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        file, read_across_frames=True), 1 << 20)
    while plain.readline():
        fields = {}
        while line := plain.readline().rstrip(b"\r\n"):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        block = plain.read(int(fields["Content-Length"]))
        plain.read(4)
        yield fields, block


def _page(fields: dict[str, str], block: bytes) -> dict:
    number = lambda name: int(digits) if (digits := fields.get(name, "")[len("<urn:page:"):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    payload = block.partition(b"\r\n\r\n")[2]
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(fields["Payload-Length"]) if revisit else len(payload),
            "html": None if revisit else payload.decode()}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in column ``path``; the html of a revisit is NULL."""
    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string())
                        for name, kind in (field.split(" ") for field in READ_SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch.column("path").to_pylist() for batch in batches):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name) as file:
                for record in archive_records(file):
                    rows.append(_page(*record))
                    size += len(record[1])
                    if size >= TRAINING_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    count = archives.count()
    return archives.select("path").repartition(max(1, count)).mapInArrow(run, READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back: what was stored of each page, and where it refers to."""
    pages = with_record_types(spark.read.parquet(f"{folder}/pages.parquet"))
    records = read_archives(write_archives(pages, f"{work_dir(spark, 'warc')}/archives"))
    digest = F.when(F.col("record_type") == "response", F.sha2("html", 256)).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
