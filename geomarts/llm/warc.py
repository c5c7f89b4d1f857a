"""Web archives: writing, normalising, indexing and reading WARC files.

``write_archives`` writes records as text, so each file is one gzip stream, as
many tools leave it: a reader must inflate it from the start to reach a record.
``normalise`` inflates every such file once, as a stream, writes each record
again as a gzip member of its own and puts an index of offsets beside it.
``read_archives`` then reads any range of records directly.

Pages with equal payloads are archived once: the page with the largest id is
the response, the others are revisits that refer to it and carry only their
HTTP headers.  Short payloads are always archived.

Archives are opened through Arrow's file systems, so they may lie in any
storage Arrow knows (Spark's ``s3a`` paths too), and are streamed with one record in memory.  A repeated
task writes new files; only those of finished tasks enter the manifest.

Defined results: a null page is an empty payload; a null URL has no header, and
line breaks in one are percent-encoded; rows that repeat id and payload are
records alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.plans.workspace import fresh_dir, materialize
from geomarts.sources.versioned import qualified

#: Payloads below so many bytes are never replaced by a revisit.
LEAST_REVISIT = 1000

#: Records that one task reads back, about.
RECORDS_PER_TASK = 2000

_ID = "urn:page:"
_END = "\r\n\r\n"
_RECORD = "record_id string, record_type string, refers_to string, target_uri string, digest string, full_length long, payload binary"


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One WARC record per page as text, without its final line breaks: ``record``."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    payload = F.col("html").cast("binary")
    rows = rows.withColumns({"sha1": F.sha1(payload), "sha256": F.sha2(payload, 256), "size": F.octet_length("html")})
    groups = rows.where(F.col("size") >= LEAST_REVISIT).groupBy("sha256").agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n"))
    groups = materialize(groups.where("n > 1").drop("n"), "equal_pages")
    rows = rows.join(groups, "sha256", "left")
    revisit = F.col("response").isNotNull() & ~F.col("id").eqNullSafe(F.col("response"))

    def header(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def text(value) -> Column:
        return F.coalesce(value.cast("string"), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), header("Content-Length", text(F.col("size"))), F.lit("\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return rows.select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            header("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), text(F.col("id")), F.lit(">"))),
            F.when(revisit, header("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), text(F.col("response")), F.lit(">")))).otherwise(""),
            F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
            header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            F.coalesce(header("WARC-Target-URI", url), F.lit("")),
            header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
            F.lit("Content-Type: application/http; msgtype=response\r\n"),
            header("Content-Length", text(F.octet_length(body))),
            F.lit("\r\n"),
            body,
        ).alias("record")
    )


def write_archives(records: DataFrame, records_per_file: int = 100_000) -> str:
    """Write ``record`` texts to new gzip files; returns their folder."""
    out = fresh_dir(records.sparkSession, "warc_written")
    writer = records.write.option("compression", "gzip").option("lineSep", _END)
    writer.option("maxRecordsPerFile", records_per_file).text(out)
    return out


def arrow_uri(path: str) -> str:
    """A qualified path, as Spark writes it, in the form that Arrow opens."""
    return re.sub(r"^(\w+):/(?!/)", r"\1:///", re.sub(r"^s3[an]:", "s3:", path))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def inflated(chunks: Iterator[bytes], most: int = 1 << 24) -> Iterator[bytes]:
    """The content of a gzip stream of one or more members, at most ``most`` bytes at a time."""
    gzip = zlib.decompressobj(31)
    for data in chunks:
        while data:
            yield gzip.decompress(data, most)
            data = gzip.unconsumed_tail
            if gzip.eof:
                data, gzip = gzip.unused_data, zlib.decompressobj(31)


def split_records(content: Iterator[bytes]) -> Iterator[bytes]:
    """Each WARC record of a stream, with its final line breaks."""
    buffer = bytearray()
    need = 0
    for data in content:
        buffer += data
        while True:
            if not need:
                head = buffer.find(_END.encode())
                if head < 0:
                    break
                length = re.search(rb"\r\nContent-Length: *(\d+)", buffer[:head], re.IGNORECASE)
                need = head + 4 + int(length[1]) + 4
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer.strip():
        raise ValueError("the archive ends inside a record")


def _chunks(stream, size: int = 1 << 20) -> Iterator[bytes]:
    while data := stream.read(size):
        yield data


def normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the gzip archives of ``folder`` with a member for each record.

    Returns the manifest, stored: ``archive, index`` (paths) ``, records, parts``.
    An index has a line ``offset, length, record id`` (tab-separated) per record;
    ``parts`` tells where every ``RECORDS_PER_TASK`` lines of it stand.
    """
    out = qualified(spark, fresh_dir(spark, "warc"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    files = files.repartition(max(1, len(files.inputFiles())))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for path in batch["path"].to_pylist():
                name = f"{out}/{uuid.uuid4().hex}.warc.gz"
                target, to = _open(name)
                target.create_dir(to.rpartition("/")[0], recursive=True)
                source, at = _open(path)
                offset, lines = 0, []
                with source.open_input_file(at) as stream, target.open_output_stream(to, compression=None) as archive:
                    for record in split_records(inflated(_chunks(stream))):
                        gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = gzip.compress(record) + gzip.flush()
                        archive.write(member)
                        key = re.search(rb"\r\nWARC-Record-ID: *<?([^>\r]*)", record, re.IGNORECASE)
                        lines.append(b"%d\t%d\t%s\n" % (offset, len(member), key[1] if key else b""))
                        offset += len(member)
                parts = []
                with target.open_output_stream(f"{to}.idx", compression=None) as index:
                    for i in range(0, len(lines), RECORDS_PER_TASK):
                        part = b"".join(lines[i : i + RECORDS_PER_TASK])
                        parts.append({"start": index.tell(), "length": len(part)})
                        index.write(part)
                done.append({"archive": name, "index": f"{name}.idx", "records": len(lines), "parts": parts})
            yield pa.RecordBatch.from_pylist(done, _MANIFEST)

    schema = "archive string, index string, records long, parts array<struct<start: long, length: long>>"
    return materialize(files.mapInArrow(rewrite, schema), "warc_manifest")


_PARTS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
_MANIFEST = pa.schema([("archive", pa.string()), ("index", pa.string()), ("records", pa.int64()), ("parts", _PARTS)])
_FIELDS = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "refers_to", "target_uri", "digest")]
    + [("full_length", pa.int64()), ("payload", pa.binary())]
)


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``full_length`` is the payload's, also where a revisit leaves it out."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    length = re.search(rb"\r\nContent-Length: *(\d+)", http, re.IGNORECASE)
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": headers["warc-type"],
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        "target_uri": headers.get("warc-target-uri"),
        "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
        "full_length": int(length[1]) if length else len(payload),
        "payload": payload,
    }


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of normalised archives, read through their indexes."""
    parts = manifest.select("archive", "index", F.inline("parts"))
    parts = parts.repartition(max(1, parts.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, at = _open(part["index"])
                with store.open_input_file(at) as index:
                    index.seek(part["start"])
                    lines = index.read(part["length"]).splitlines()
                spans = [tuple(map(int, line.split(b"\t")[:2])) for line in lines]
                store, at = _open(part["archive"])
                with store.open_input_file(at) as archive:
                    archive.seek(spans[0][0])
                    for i in range(0, len(spans), 200):
                        records = [zlib.decompress(archive.read(n), 31) for _, n in spans[i : i + 200]]
                        yield pa.RecordBatch.from_pylist([parse_record(r) for r in records], _FIELDS)

    return parts.mapInArrow(read, _RECORD)


def page_id(record_id: Column) -> Column:
    """The page id in a record id of ``page_records``; null for a page without one."""
    return F.replace(record_id, F.lit(_ID), F.lit("")).try_cast("long")
