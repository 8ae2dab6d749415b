"""Write pages as WARC archives with Spark's text writer, and read archives back.

Writing: each page is an HTTP response in chunked transfer framing. A page whose payload an earlier page
already has becomes a revisit record without payload. Long records are cut into segments: the first
keeps the record's type, the others are continuations that name their origin and number.

Reading: archives are scanned line by line, so a file of any size needs memory for one record only.
Continuations are grouped by origin, put in order, checked against the total length and joined; then the
chunk framing is decoded.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm.workspace import Workspace

CRLF = "\r\n"
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 12
LEAST_SHARED_BYTES = 100
HTTP_HEAD = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=UTF-8",
                       "Transfer-Encoding: chunked", "", ""])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, type string, uri string, origin string, segment int, total_length long, "
          "refers_to string, digest string, block binary")


def _pieces(data: Column, size: int) -> Column:
    """``data`` cut into binary pieces of ``size`` bytes; none for no data."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(size))
    cut = F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(size)))
    return F.when(F.octet_length(data) > 0, cut).otherwise(F.array().cast("array<binary>"))


def _chunked(payload: Column, size: int) -> Column:
    """The payload in chunked transfer framing, as text of the same bytes."""
    framed = F.transform(_pieces(payload, size), lambda piece: F.concat(
        F.hex(F.octet_length(piece)), F.lit(CRLF), piece.cast("string"), F.lit(CRLF)))
    return F.concat(F.array_join(framed, ""), F.lit(f"0{CRLF}{CRLF}"))


def _head(*fields: tuple[str, Column | str]) -> Column:
    """Header lines up to the blank line; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"))
             for name, value in fields]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF + CRLF))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` to gzip-compressed archives in the new folder ``path``.

    The payload is the html in UTF-8, for null the empty one. Of the rows with equal payloads of at
    least 100 bytes the one with the smallest id keeps the payload, the others become revisits of it.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("id", "digest")
             .groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first != last").select("digest", "first"))
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") != F.col("first"), F.lit(False)))
    # The digest keeps records apart whose ids repeat.
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(":"), F.col("digest"), F.lit(">"))
    uri = F.regexp_replace("url", "[\\x00-\\x20]", "%20")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    shared = [("WARC-Target-URI", uri), ("WARC-Date", now),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))]
    revisits = rows.where("revisit").select(_head(
        ("WARC-Type", "revisit"), ("WARC-Record-ID", name(F.col("id"))), *shared,
        ("WARC-Refers-To", name(F.col("first"))), ("WARC-Profile", REVISIT_PROFILE),
        ("Content-Length", "0")).alias("value"))
    message = F.concat(F.lit(HTTP_HEAD), _chunked(F.col("payload"), CHUNK_BYTES)).cast("binary")
    segments = (rows.where("not revisit").withColumn("message", message)
                .withColumn("length", F.octet_length("message"))
                .select("id", "digest", "url", "length", F.posexplode(_pieces(F.col("message"), segment_bytes))))
    number, several = F.col("pos") + 1, F.col("length") > segment_bytes
    later = F.col("pos") > 0
    part = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(":"), F.col("digest"),
                                 F.when(later, F.concat(F.lit(":"), number.cast("string"))).otherwise(""), F.lit(">"))
    responses = segments.select(F.concat(_head(
        ("WARC-Type", F.when(later, "continuation").otherwise("response")), ("WARC-Record-ID", part(F.col("id"))),
        *shared, ("Content-Type", F.when(~later, "application/http; msgtype=response")),
        ("WARC-Segment-Number", F.when(several, number)),
        ("WARC-Segment-Origin-ID", F.when(later, name(F.col("id")))),
        ("WARC-Segment-Total-Length", F.when(later & (number * segment_bytes >= F.col("length")), F.col("length"))),
        ("Content-Length", F.octet_length("col"))), F.col("col").cast("string")).alias("value"))
    # Records end with two line ends, which is what the writer puts after each row.
    responses.union(revisits).write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(path)


def _record(fields: dict[bytes, bytes], block: bytes) -> dict:
    text = lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
    whole = lambda name: int(fields[name]) if name in fields else None
    return {"record_id": text(b"warc-record-id"), "type": text(b"warc-type"), "uri": text(b"warc-target-uri"),
            "origin": text(b"warc-segment-origin-id"), "segment": whole(b"warc-segment-number"),
            "total_length": whole(b"warc-segment-total-length"), "refers_to": text(b"warc-refers-to"),
            "digest": text(b"warc-payload-digest"), "block": block}


def parse_records(lines: Iterator[bytes]) -> Iterator[dict]:
    """The records of archives whose lines, without their line feeds, come in order."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            if line.strip(b"\r"):
                raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
            continue
        fields: dict[bytes, bytes] = {}
        for line in lines:
            if not (line := line.rstrip(b"\r")):
                break
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip()
        length, parts, size = int(fields[b"content-length"]), [], 0
        while size < length:
            line = next(lines, None)
            if line is None:
                raise ValueError(f"the archive ends inside record {fields.get(b'warc-record-id')!r}")
            parts.append(line + b"\n")
            size += len(parts[-1])
        yield _record(fields, b"".join(parts)[:length])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                        ("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
                        ("refers_to", pa.string()), ("digest", pa.string()), ("block", pa.binary())])
    found, size = [], 0
    for record in parse_records(line.as_py() for batch in batches for line in batch.column(0)):
        found.append(record)
        size += len(record["block"])
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(found, schema)
            found, size = [], 0
    yield pa.RecordBatch.from_pylist(found, schema)


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP message, without chunked transfer framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding:chunked" not in head.lower().replace(b" ", b""):
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is shorter than it says")
        at = end + 2 + size + 2


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("block")
        kinds = batch.column(batch.schema.get_field_index("type")).to_pylist()
        payloads = [None if block is None or kind == "revisit" else http_payload(block)
                    for kind, block in zip(kinds, batch.column(at).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*(c for i, c in enumerate(batch.columns) if i != at), pa.array(payloads, pa.binary()),
             pa.array([None if p is None else hashlib.sha256(p).hexdigest() for p in payloads], pa.string())],
            [*(n for n in batch.schema.names if n != "block"), "payload", "payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, type, uri, refers_to, digest, payload, payload_digest)``, one row per whole record.

    Segmented records are put together again. One that lacks a segment, or is not as long as it says,
    keeps its row with a null payload. Revisits have no payload of their own. Archives must be
    compressed with gzip, the usual form, as the scan must not start inside a file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    records = lines.mapInArrow(_read, RECORD)
    whole = records.where("segment is null").select("record_id", "type", "uri", "refers_to", "digest", "block")
    parts = (records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
             .agg(F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"), F.max("uri").alias("uri"),
                  F.max("refers_to").alias("refers_to"), F.max("digest").alias("digest"),
                  F.max("total_length").alias("length"),
                  F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts")))
    joined = F.array_join(F.transform("parts", lambda part: part["block"].cast("string")), "").cast("binary")
    numbers = F.transform("parts", lambda part: part["segment"])
    complete = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (F.octet_length("block") == F.col("length"))
    parts = parts.withColumn("block", joined).withColumn("block", F.when(complete, F.col("block")))
    return whole.union(parts.select(*whole.columns)).mapInArrow(
        _payloads, "record_id string, type string, uri string, refers_to string, digest string, "
                   "payload binary, payload_digest string")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to)`` of archives of pages.

    For archives that ``write_archives`` made. A revisit has the size and digest of the payload that it
    refers to. Pages that repeat an id and a payload have one row.
    """
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+):", 1).cast("long")
    work = Workspace(spark, "archive-index")
    records = work.save(read_archives(spark, path).select(
        "record_id", "type", "uri", F.col("refers_to").alias("origin"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest"), "records")
    found = records.where("type != 'revisit'").select(F.col("record_id").alias("origin"), "payload_bytes", "payload_digest")
    revisits = (records.where("type = 'revisit'").select("record_id", "type", "uri", "origin")
                .join(found.distinct(), "origin", "left"))
    return records.where("type != 'revisit'").unionByName(revisits).select(
        page("record_id").alias("page_id"), F.col("uri").alias("url"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), page("origin").alias("refers_to")).distinct()
