"""Web archives: captures written as WARC records, and read back as one nested row per capture.

A capture is three records: the request, the response and a metadata record.
The request and the metadata name the response in ``WARC-Concurrent-To``, and
reading joins them through it. When several captures have equal payloads, one
response holds the payload and the others are ``revisit`` records that refer
to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.storage import stored

LINE = "\r\n"
# Ends every record; as the line separator of Spark's text files it puts the records one after the other.
RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"
# Records in one archive file, at most.
FILE_RECORDS = 6_000

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32."""
    code = F.sha1(payload)

    def letters(k: int) -> list[Column]:
        bits = F.conv(F.substring(code, 5 * k + 1, 5), 16, 10).cast("int")
        places = [F.shiftright(bits, 15 - 5 * i).bitwiseAND(31) + 1 for i in range(4)]
        return [F.substring(F.lit(BASE32), place, F.lit(1)) for place in places]

    return F.concat(*[letter for k in range(8) for letter in letters(k)])


def _record_id(kind: str, capture: Column) -> Column:
    code = F.md5(F.concat(F.lit(f"{kind}:"), capture).cast("binary"))
    parts = [F.substring(code, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(fields: dict[str, str | Column], block: Column) -> Column:
    """Text of one record without its end; fields that are null are left out."""
    lines = [F.lit("WARC/1.1")]
    for name, value in {**fields, "Content-Length": F.octet_length(block).cast("string")}.items():
        lines.append(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value))
    return F.concat(F.concat_ws(LINE, *lines), F.lit(RECORD_END), block)


def write_captures(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write each row of ``page_id, url, html`` as three records to gzipped archives in a new folder.

    The payload is the html in UTF-8, and a null counts as empty. Of rows with
    equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    page id is the response and the others revisit it. Rows that agree in both
    page id and payload are one capture.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    # Line ends and other controls would break a header line.
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    captures = pages.select(F.col("page_id"), uri.alias("uri"), body.alias("body"), payload_digest(body).alias("digest"))
    shared = F.octet_length("body") >= min_bytes
    firsts = captures.where(shared).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.min_by("uri", "page_id").alias("first_uri"), F.count("*").alias("_n")
    )
    # Stored, so that both sides of the join are shuffled and Spark can split a payload that many pages share.
    firsts = stored(firsts.where(F.col("_n") > 1).drop("_n"), "warc_payloads")
    joined = captures.join(firsts, "digest", "left")

    capture = F.concat_ws(":", F.col("page_id").cast("string"), F.col("digest"))
    own_id = _record_id("response", capture)
    revisits = (F.octet_length("body") >= min_bytes) & (F.col("first_id") != F.col("page_id"))
    is_revisit = F.coalesce(revisits, F.lit(False))
    first = _record_id("response", F.concat_ws(":", F.col("first_id").cast("string"), F.col("digest")))
    common = {"WARC-Date": DATE, "WARC-Target-URI": F.col("uri")}
    size = F.octet_length("body").cast("string")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size,
        F.lit(RECORD_END),
    )
    main = _record(
        {
            "WARC-Type": F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response")),
            "WARC-Record-ID": own_id,
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": F.when(is_revisit, F.lit(PROFILE)),
            "WARC-Refers-To": F.when(is_revisit, first),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first_uri")),
            "Content-Type": "application/http; msgtype=response",
        },
        F.when(is_revisit, http).otherwise(F.concat(http, F.col("body"))),
    )
    target = F.coalesce(F.regexp_extract("uri", r"://[^/?#]*([^#]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract("uri", r"://([^/?#]*)", 1), F.lit(""))
    request = _record(
        {
            "WARC-Type": "request", "WARC-Record-ID": _record_id("request", capture), **common,
            "WARC-Concurrent-To": own_id, "Content-Type": "application/http; msgtype=request",
        },
        F.concat(
            F.lit("GET "), F.when(target == "", F.lit("/")).otherwise(target), F.lit(f" HTTP/1.1{LINE}Host: "), host,
            F.lit(RECORD_END),
        ),
    )
    metadata = _record(
        {
            "WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", capture), **common,
            "WARC-Concurrent-To": own_id, "Content-Type": "application/warc-fields",
        },
        F.concat(
            F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f"{LINE}payload-length: "),
            size, F.lit(f"{LINE}refers-to-page: "),
            F.when(is_revisit, F.col("first_id").cast("string")).otherwise(F.lit("")), F.lit(LINE),
        ),
    )
    records = joined.select(F.explode(F.array(request, main, metadata)).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", 3 * FILE_RECORDS
    ).text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(LINE))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """Each record of an uncompressed WARC stream as a row of ``RECORD_SCHEMA``.

    Only ``Content-Length`` tells where a block ends, so a payload may hold anything.
    """
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        header = b""
        while (line := archive.readline()).strip():
            header += line
        fields = _fields(header)
        block = archive.read(int(fields["content-length"]))
        kind, payload = fields.get("warc-type"), None
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if payload is not None and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"damaged payload in record {fields.get('warc-record-id')}")
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": kind,
            "target_uri": fields.get("warc-target-uri"),
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": None if payload is None else len(payload),
            "fields": list(_fields(block).items()) if kind == "metadata" else None,
            "payload": payload,
        }


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record in the gzipped archives of a folder; without ``payloads`` that column is null."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                    size += len(row["payload"] or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)

    return files.mapInArrow(parse, RECORD_SCHEMA)


ARROW_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "concurrent_to", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request``, ``response`` and ``metadata``.

    ``response`` is the response or revisit record; the other two are null
    where no record names the capture. Records that name no known response
    give no row.
    """
    record = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    sides = {
        name: records.where(F.col("record_type") == name).select(F.col("concurrent_to").alias("capture_id"), record.alias(name))
        for name in ("request", "metadata")
    }
    response = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), record.alias("response")
    )
    joined = response.join(sides["request"], "capture_id", "left").join(sides["metadata"], "capture_id", "left")
    return joined.select("capture_id", "request", "response", "metadata")
