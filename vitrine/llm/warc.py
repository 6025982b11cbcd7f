"""Write web captures as WARC archives and assemble them again.

A capture is three records: the response, its request and a metadata record, the last two
pointing to the response by ``WARC-Concurrent-To``.  A payload that an earlier capture holds
is written as a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vitrine.llm.storage import read_stream, write_file
from vitrine.session import materialize, scratch_path

DATE = "2026-01-01T00:00:00Z"
FILE_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, uri string, "
          "payload_digest string, payload_bytes long, fields string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(kind: str, page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{page_id}')}>"


def _record(kind: str, record_id: str, uri: str, content_type: str, body: bytes, **more: str) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": DATE, "WARC-Target-URI": uri,
              **{f"WARC-{k.replace('_', '-')}": v for k, v in more.items()},
              "Content-Type": content_type, "Content-Length": str(len(body))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n", 4)


def _capture(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    uri = "".join(c for c in url or "about:blank" if c not in "\r\n")
    main = _record_id("capture", page_id)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    known = {"Payload_Digest": "sha1:" + digest(payload)}
    if refers_to is not None:
        known |= {"Refers_To": _record_id("capture", refers_to), "Profile": SAME_PAYLOAD}
    return b"".join([
        _record("request", _record_id("request", page_id), uri, "application/http;msgtype=request",
                b"GET / HTTP/1.1\r\n\r\n", Concurrent_To=main),
        _record("response" if refers_to is None else "revisit", main, uri, "application/http;msgtype=response",
                head + (payload if refers_to is None else b""), **known),
        _record("metadata", _record_id("metadata", page_id), uri, "application/warc-fields",
                f"page-id: {page_id}\r\n".encode(), Concurrent_To=main)])


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a capture; returns the archives' ``(path)``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    smallest page_id holds the payload. A null page is an empty payload; ``page_id`` is unique.
    """
    folder = scratch_path(pages.sparkSession, "warc")

    @F.pandas_udf("string")
    def payload_digest(html: pd.Series) -> pd.Series:
        return html.fillna("").map(lambda text: digest(text.encode()))

    payload = F.coalesce("html", F.lit(""))
    marks = materialize(pages.select("page_id", payload_digest(payload).alias("digest"),
                                     F.octet_length(payload).alias("size")), "payloads")
    first = marks.filter(F.col("size") >= min_revisit_bytes).groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"))
    repeats = marks.join(first, ["digest", "size"]).filter("page_id != refers_to").select("page_id", "refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, paths = io.BytesIO(), []

        def close() -> None:
            paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
            write_file(paths[-1], lambda out: out.write(buffer.getvalue()))
            buffer.seek(0)
            buffer.truncate()

        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                buffer.write(_capture(page_id, url, (html or "").encode(), None if pd.isna(refers_to) else int(refers_to)))
                if buffer.tell() >= FILE_BYTES:
                    close()
        if buffer.tell():
            close()
        yield pd.DataFrame({"path": paths}, dtype=str)

    rows = pages.select("page_id", "url", "html").join(repeats, "page_id", "left")
    return materialize(rows.mapInPandas(write, "path string"), "archives")


def _parse(path: str) -> Iterator[tuple]:
    with gzip.open(read_stream(path)) as data:
        while line := data.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := data.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            body = data.read(int(fields["content-length"]))
            size = None
            if fields["warc-type"] in ("response", "revisit"):
                head, _, body = body.partition(b"\r\n\r\n")
                size = next((int(x[15:]) for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")), len(body))
            text = body.decode() if fields["warc-type"] == "metadata" else None
            yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
                   fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, size, text, body)


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``, streamed record by record."""
    names = [column.split()[0] for column in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                for row in _parse(path):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 4 << 20 or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "path").mapInPandas(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` (or revisit), ``requests`` and ``metadata``, joined by
    the concurrent-to identifiers. A capture without request or metadata has empty lists."""
    main = records.filter(F.col("record_type").isin("response", "revisit")).select(
        "record_id", F.struct("record_type", "refers_to", "uri", "payload_digest", "payload_bytes", "payload").alias("response"))
    others = records.filter(F.col("concurrent_to").isNotNull()).groupBy(F.col("concurrent_to").alias("record_id")).agg(*[
        F.collect_list(F.when(F.col("record_type") == kind, F.struct("record_id", "uri", "fields"))).alias(name)
        for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return main.join(others, "record_id", "left").withColumns({
        c: F.coalesce(c, F.array().cast(others.schema[c].dataType)) for c in ("requests", "metadata")})
