"""Write web pages as WARC archives with revisit records, and read archives into DataFrames."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.llm import files
from boursework.llm.warc_records import (
    pack_record,
    read_records,
    format_sha1_digest,
    parse_int64,
)
from boursework.operators.common.joins import broadcast_if_small, salted_join
from boursework.operators.common.reuse import Workspace
from boursework.operators.common.rowwise import flat_map_rows

TARGET_FILE_BYTES = 1 << 30

_MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = """
    offset bigint, length bigint, record_type string, record_id string, url string, date string,
    page_id bigint, refers_to bigint, refers_to_record string, content_type string,
    payload_bytes bigint, payload_digest string, payload binary, error string
"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new directory; return the manifest.

    The payload is the UTF-8 HTML, or empty for null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id becomes a response and the rest become revisits.
    Rows that tie for the smallest id, and rows with a null id, are all responses; those with the
    same id and payload also share a record id. Whitespace and control characters in a URL are
    percent-encoded, and a missing URL becomes ``about:blank``. Other columns are ignored, and
    empty input writes no archives.

    Duplicates are detected by digest alone. Pages are shuffled only if the revisit table is too
    large to broadcast, and the join key includes ``page_id``, so a common payload causes no skew.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Workspace() as workspace:
        candidates = payloads.filter(F.length("payload") >= min_revisit_bytes)
        revisits = workspace.table(
            _find_revisits(workspace.table(candidates.select("page_id", "digest")))
        )
        with_revisits = payloads.join(
            broadcast_if_small(revisits), ["page_id", "digest"], "left"
        )
        url = F.make_valid_utf8("url").alias("url")
        records = with_revisits.select("page_id", url, "payload", "refers_to")
        files.write_files(
            records,
            output_dir,
            partial(_write_archives, date, file_bytes),
            _MANIFEST_SCHEMA,
        )
    return files.read_manifest(pages.sparkSession, output_dir, _MANIFEST_SCHEMA)


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list each ``.warc.gz`` file's ``path`` in a directory written by another tool."""
    reader = spark.read.format("binaryFile")
    archives = reader.load(
        input_dir, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives.select("path")


def read_warc(archives: DataFrame) -> DataFrame:
    """Stream the archives listed in the ``path`` column and return one row per record.

    ``offset`` and ``length`` locate the gzip member. ``payload_bytes`` and ``payload_digest``
    (without the algorithm prefix) describe the full payload, even for a revisit, whose own
    ``payload`` is null. ``page_id`` and ``refers_to`` are set in archives from ``write_warc``.

    A corrupt record has a null payload and an ``error``: ``bad_gzip``, ``truncated``,
    ``bad_header``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``. Subsequent
    records are still read.
    """
    paths = files.repartition_by_file(archives.select("path").dropna())
    return flat_map_rows(paths, _read_archive, ["path"], _RECORD_SCHEMA, keep=["path"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the response it refers to, if present in ``records``."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payloads = (
        records.filter(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.first("payload", ignorenulls=True).alias("payload"))
    )
    revisits = records.filter(is_revisit).drop("payload")
    resolved = salted_join(
        revisits, payloads, ["refers_to_record"], "left", ["path", "offset"]
    )
    return records.filter(~is_revisit).unionByName(resolved)


def _find_revisits(digests: DataFrame) -> DataFrame:
    canonical_pages = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    joined = salted_join(
        digests, canonical_pages, ["digest"], "inner", spread_by=["page_id"]
    )
    return joined.filter(F.col("page_id") > F.col("refers_to")).distinct()


def _write_archives(
    date: str, file_bytes: int, prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    members = (
        _build_gzip_member(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    member = next(members, None)
    file_counter = count()
    while member is not None:
        path = f"{prefix}-{next(file_counter):05d}.warc.gz"
        n_records = 0
        n_bytes = 0
        with files.created(path) as out:
            while member is not None and n_bytes < file_bytes:
                n_records, n_bytes = n_records + 1, n_bytes + out.write(member)
                member = next(members, None)
        yield {"path": path, "n_records": n_records, "n_bytes": n_bytes}


def _build_gzip_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = format_sha1_digest(payload)
    http_header = _HTTP_HEADER % len(payload)
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is None:
        return pack_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return pack_record(fields | revisit_fields, http_header)


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so retries reproduce it and a revisit can derive its response's."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _read_archive(path: str) -> Iterator[tuple]:
    with files.open_input_stream(path) as stream:
        for record in read_records(stream):
            fields, http_fields, payload = (
                record.fields,
                record.http_fields,
                record.payload,
            )
            payload_bytes = None if payload is None else len(payload)
            if fields.get("warc-type") == "revisit":
                payload_bytes, payload = (
                    parse_int64(http_fields.get("content-length")),
                    None,
                )
            yield (
                record.offset,
                record.length,
                fields.get("warc-type"),
                fields.get("warc-record-id"),
                fields.get("warc-target-uri"),
                fields.get("warc-date"),
                parse_int64(fields.get("page-id")),
                parse_int64(fields.get("refers-to-page-id")),
                fields.get("warc-refers-to"),
                http_fields.get("content-type", fields.get("content-type")),
                payload_bytes,
                fields.get("warc-payload-digest", "").partition(":")[2] or None,
                payload,
                record.error,
            )
