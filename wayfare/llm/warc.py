"""Web archives (WARC 1.1): written by tasks, indexed, and read back by byte ranges.

Every record is a gzip member of its own, so it can be read without the rest of
its file.  The index has one row per record; readers sort the records they want by
file and offset and fetch neighbours in one read.

Archive files go through Arrow's file systems (local or mounted folders, HDFS, S3, GCS).
A task that is repeated writes a new file, and the index names only files of tasks that ended well.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.scratch import keep, new_folder

#: Records that lie closer than this are fetched in one read, of up to READ bytes.
GAP, READ = 1 << 16, 1 << 23
#: Size at which a task starts the next archive file.
FILE = 1 << 30

_INDEX = "page_id long, url string, record_type string, digest string, file string, offset long, length long"
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _target(url: str | None) -> str:
    """The URL as a header value; line breaks would end the header."""
    return "".join(url.split()) if url else "about:blank"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """A response record, or a revisit of an equal payload in the record of page ``refers_to``; and the payload's digest."""
    digest = payload_digest(payload)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    name = uuid.uuid4().urn if page_id is None else f"{_ID}{page_id}"
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date, "WARC-Target-URI": _target(url), "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        return _record(headers, http + payload), digest
    revisit = {"WARC-Type": "revisit", "WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return _record(headers | revisit, http), digest


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the block of one gzip member."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def revisits(pages: DataFrame, least: int = 0) -> DataFrame:
    """``(page_id, refers_to)`` of the pages whose payload, of at least ``least`` bytes, a page of larger id has too."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [x.as_py() or b"" for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([payload_digest(x) for x in payloads]), pa.array([len(x) for x in payloads], pa.int64())], names=["page_id", "digest", "bytes"])

    digests = pages.where("page_id is not null").select("page_id", F.col("html").cast("binary")).mapInArrow(task, "page_id long, digest string, bytes long")
    digests = keep(digests.where(F.col("bytes") >= least).drop("bytes"), "digests")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keep(digests.join(last, "digest").where("page_id <> refers_to").groupBy("page_id").agg(F.max("refers_to").alias("refers_to")), "revisits")


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) into archives below ``folder`` and return their index.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id holds the payload and the others
    refer to it.  Null html is an empty payload.  Pages without an id hold their payload themselves.  Repeated rows are
    written as often as they come.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        system.create_dir(root, recursive=True)
        name, out, offset = "", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*batch.columns):
                if out is None or offset > FILE:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    info = _record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                    out.write(info)
                    offset = len(info)
                page, link, target = page_id.as_py(), url.as_py(), refers_to.as_py()
                member, digest = page_record(page, link, (html.as_py() or "").encode(), target, date)
                out.write(member)
                rows.append((page, link, "response" if target is None else "revisit", digest, name, offset, len(member)))
                offset += len(member)
            types = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in _INDEX.split(", ")])
        if out is not None:
            out.close()

    # Spark broadcasts the revisits only if their file is small; else it joins by shuffle.
    marked = pages.join(revisits(pages, least), "page_id", "left").select("page_id", "url", "html", "refers_to")
    return keep(marked.mapInArrow(task, _INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch and check the records that ``index``, whole or filtered, names: page, type, payload size, digest and reference.

    A revisit has no payload; its size is null here.  A payload that does not have its digest fails the job.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            out, at = [], 0
            while at < len(places):
                name, begin, length = places[at]
                stop, end = at + 1, begin + length
                while stop < len(places) and places[stop][0] == name and places[stop][1] - end <= GAP and places[stop][1] + places[stop][2] - begin <= READ:
                    end = places[stop][1] + places[stop][2]
                    stop += 1
                with system.open_input_file(f"{root}/{name}") as file:
                    data = file.read_at(end - begin, begin)
                for _, offset, size in places[at:stop]:
                    headers, block = parse_record(data[offset - begin : offset - begin + size])
                    payload, digest = block.partition(b"\r\n\r\n")[2], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if response and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record at {offset} of {name}")
                    ids = [headers.get(h, "").strip("<>") for h in ("WARC-Record-ID", "WARC-Refers-To")]
                    page, refers_to = (int(i.removeprefix(_ID)) if i.startswith(_ID) else None for i in ids)
                    out.append((page, len(payload) if response else None, digest, headers["WARC-Type"], refers_to))
                at = stop
            columns = list(zip(*out)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    places = index.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / (4 * READ))).sortWithinPartitions("file", "offset")
    return places.mapInArrow(task, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back: its payload's size and digest, and where equal payloads are kept."""
    archives = new_folder(spark, "warc")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    records = keep(read_records(index, archives), "records")
    targets = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct()
    sizes = records.where("record_type = 'response'").join(targets, "page_id").groupBy("page_id", "payload_digest").agg(F.max("payload_bytes").alias("size"))
    sizes = sizes.select(F.col("page_id").alias("refers_to"), "payload_digest", "size")
    full = records.join(sizes, ["refers_to", "payload_digest"], "left")
    return full.select("page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
