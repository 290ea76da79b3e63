"""WARC archives of web pages: writing them, reading them, and joining each capture's records.

A capture is a transaction of three records: the request, the response (or a
``revisit`` that names an earlier response with the same payload) and metadata.
Request and metadata name the response in ``WARC-Concurrent-To``; the archives may
hold them in any order and in different files.

Spark's text files do the input and output, on any file system that Spark
reaches: two CRLF end every record, so they are the line separator.  A payload can
hold that separator too.  The reader therefore puts the pieces of a file
together again and takes each record's bytes by its ``Content-Length``.
"""

from __future__ import annotations

import datetime as _dt
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import broadcast_if_small, stage

_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, headers map<string,string>, payload binary"
)


def write_archives(pages: DataFrame, folder: str, captured_at: _dt.datetime | None = None) -> None:
    """Write a capture of every row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in ``folder``.

    Of the pages with equal payloads, the one with the smallest page_id is a full
    response and the others are revisits without payload.  All records carry the
    time ``captured_at`` (default: now; without a zone it is taken as UTC).  A null html is an empty
    payload and a null url an empty one.  Rows without page_id are left out, as nothing
    could name them; of rows that repeat a page_id each is written.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.filter("page_id is not null").select(
        "page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), payload.alias("html"), sha1_base32(payload).alias("digest")
    )
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = stage(first.filter("_n > 1").drop("_n"), "repeated-payloads")
    told = keyed.join(broadcast_if_small(repeated), "digest", "left").withColumn(
        "_revisit", F.coalesce(F.col("_first") < F.col("page_id"), F.lit(False))
    )
    captured_at = captured_at or _dt.datetime.now(_dt.timezone.utc)
    moment = (captured_at.astimezone(_dt.timezone.utc) if captured_at.tzinfo else captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")
    page, url = F.col("page_id").cast("string"), F.col("url")
    response = _urn("response", page)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(_END))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    dated, http_of = {"WARC-Date": F.lit(moment)}, lambda kind: {"Content-Type": F.lit(f"application/http; msgtype={kind}")}
    answer = {**dated, **http_of("response"), "WARC-Payload-Digest": digest}
    earlier = {"WARC-Profile": F.lit(_PROFILE), "WARC-Refers-To": _urn("response", F.col("_first").cast("string"))}
    records = F.array(
        _record("request", _urn("request", page), url, {**dated, **http_of("request"), "WARC-Concurrent-To": response},
                F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1" + _END))),
        F.when(
            F.col("_revisit"),
            _record("revisit", response, url, {**answer, **earlier}, http),
        ).otherwise(_record("response", response, url, answer, F.concat(http, F.col("html")))),
        _record("metadata", _urn("metadata", page), url, {**dated, "Content-Type": F.lit("application/warc-fields"), "WARC-Concurrent-To": response}, F.concat(F.lit("page-id: "), page)),
    )
    told.select(F.explode(records).alias("value")).write.mode("append").option("lineSep", _END).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``; ``payload`` is what follows the HTTP headers."""
    pieces = spark.read.option("lineSep", _END).text(folder)
    return pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(_parse, _RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """Join request, response and metadata records: one nested row per capture.

    ``response`` is the response or revisit record.  ``requests`` and ``metadata`` list
    the records concurrent to it, in order of their ids, and are null without any.  A
    request or metadata record whose response is missing has no capture.
    """
    answers = records.filter(F.col("record_type").isin("response", "revisit"))
    rest = records.filter(F.col("concurrent_to").isNotNull() & F.col("record_type").isin("request", "metadata"))
    about = F.struct("record_id", "target_uri", F.col("payload").cast("string").alias("payload"))
    joined = answers.select("record_id", F.struct(*answers.columns).alias("response"))
    beside = rest.groupBy(F.col("concurrent_to").alias("record_id")).agg(
        *(F.array_sort(F.collect_list(F.when(F.col("record_type") == kind, about))).alias(name)
          for kind, name in (("request", "requests"), ("metadata", "metadata")))
    )
    return joined.join(beside, "record_id", "left")


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base 32, as WARC digests have it."""
    digits = F.sha1(text.cast("binary"))
    # Five hexadecimal digits are four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _urn(kind: str, page: Column) -> Column:
    return F.concat(F.lit(f"<urn:{kind}:"), page, F.lit(">"))


def _record(kind: str, record_id: Column, url: Column, fields: dict[str, Column], block: Column) -> Column:
    lines = {"WARC-Type": F.lit(kind), "WARC-Record-ID": record_id, "WARC-Target-URI": F.regexp_replace(url, r"[\r\n]", ""),
             **fields, "Content-Length": F.octet_length(block).cast("string")}
    head = [part for name, value in lines.items() for part in (F.lit(f"\r\n{name}: "), value)]
    return F.concat(F.lit("WARC/1.1"), *head, F.lit(_END), block)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end, file, parser = _END.encode(), None, None
    for batch in batches:
        found = []
        for name, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()):
            if name != file:
                file, parser = name, _Parser(name)
            found += parser.feed(piece + end)
        yield pa.RecordBatch.from_pylist(found, schema=_SCHEMA)


_SCHEMA = pa.schema([
    *((name, pa.string()) for name in ("record_type", "record_id", "concurrent_to", "refers_to", "target_uri", "payload_digest")),
    ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
])


class _Parser:
    """Cuts a file's bytes into records; it keeps only the record that is not complete yet."""

    def __init__(self, file: str):
        self.file = file
        self.parts: list[bytes] = []
        self.have = 0
        self.headers: dict[str, str] | None = None
        self.need = 0

    def feed(self, data: bytes) -> list[dict]:
        """Take the next bytes, which end with a separator, and return the records that they complete."""
        done = []
        while data:
            if self.headers is None:
                if data.strip(b"\r\n"):
                    self.headers = _fields(data, self.file)
                    self.need = int(self.headers["content-length"]) + len(_END)
                return done
            self.parts.append(data)
            self.have += len(data)
            if self.have < self.need:
                return done
            # Line ends at the end of a payload can shift the separators: what is left begins the next record.
            block = b"".join(self.parts)
            done.append(_row(self.headers, block[: self.need - len(_END)]))
            data, self.parts, self.have, self.headers = block[self.need :], [], 0, None
        return done


def _fields(data: bytes, file: str) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").strip("\r\n").split("\r\n")
    if not re.fullmatch(r"WARC/\d+\.\d+", lines[0]):
        raise ValueError(f"{file}: {lines[0][:40]!r} where a WARC record should begin")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _row(headers: dict[str, str], block: bytes) -> dict:
    kind = headers.get("warc-type")
    payload = block.partition(_END.encode())[2] if kind in ("response", "revisit") else block
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response" and digest and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {headers.get('warc-record-id')} does not match its digest")
    return {
        "record_type": kind, "record_id": headers.get("warc-record-id"), "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"), "payload_digest": digest,
        "headers": list(headers.items()), "payload": payload,
    }
