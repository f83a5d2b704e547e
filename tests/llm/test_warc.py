"""Test WARC write/read round trips. The pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from boursework.llm import queries, warc
from boursework.llm.corpus import PAGES
from boursework.llm.warc_records import pack_record, read_records, format_sha1_digest
from boursework.operators.common import joins
from tests.helpers import make_df, records_of, collect_sorted_rows
from tests.llm.samples import generate_prose, collect_records

NOISE = random.Random(0).randbytes(70_000)
BLOCKS = [b"first", b"", b"\r\n\r\nWARC/1.1\r\n\r\n\x1f\x8b\x08", NOISE]
MEMBERS = [pack_record({"WARC-Type": "resource"}, block) for block in BLOCKS]

EDGE_CASE_PAGES = [
    (5, "http://a.example/é", "<p>copy</p>"),
    (3, "http://b.example/a b\r\nWARC-Type: x", "<p>copy</p>"),
    (3, "http://b.example/", "<p>copy</p>"),
    (5, "http://a.example/é", "<p>copy</p>"),
    (None, None, "<p>copy</p>"),
    (7, "", None),
    (8, "http://c.example/", ""),
    (-1, "http://d.example/", "漢\r\n\r\n" + generate_prose(1, 300_000)),
]


def build_expected_records(pages):
    min_id_by_html = {}
    for page_id, _, html in sorted(
        (page for page in pages if page[0] is not None), reverse=True
    ):
        min_id_by_html[html or ""] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None)
            if page_id in (None, original_id)
            else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


def collect_record_fields(df):
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return collect_sorted_rows(df.select(*columns))


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 16])
def test_record_framing_is_independent_of_read_size(read_bytes):
    data = b"".join(MEMBERS)
    records = list(read_records(io.BytesIO(data), read_bytes))
    assert [record.payload for record in records] == BLOCKS
    assert [
        data[record.offset : record.offset + record.length] for record in records
    ] == MEMBERS


CORRUPTION_CASES = {
    "block": (
        replace_in_gzip_member(MEMBERS[0], b"first", b"worst"),
        "bad_block_digest",
    ),
    "payload": (
        pack_record({"WARC-Payload-Digest": format_sha1_digest(b"a")}, b"b"),
        "bad_payload_digest",
    ),
    "short": (
        replace_in_gzip_member(MEMBERS[0], b"Length: 5", b"Length: 4"),
        "bad_length",
    ),
    "long": (
        replace_in_gzip_member(MEMBERS[0], b"Length: 5", b"Length: 999"),
        "bad_length",
    ),
    "no length": (
        replace_in_gzip_member(MEMBERS[0], b"Length: 5", b"Length: x"),
        "bad_header",
    ),
    "no record": (gzip.compress(b"plain text"), "bad_header"),
    "checksum": (MEMBERS[0][:-8] + bytes(8), "bad_gzip"),
    "stray bytes": (b"junk", "bad_gzip"),
    "cut": (MEMBERS[3][:40_000], "truncated"),
}


@pytest.mark.parametrize(
    ("damaged", "error"), CORRUPTION_CASES.values(), ids=CORRUPTION_CASES
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    records = read_records(io.BytesIO(MEMBERS[1] + damaged + MEMBERS[0]), 50)
    assert [(r.payload, r.error) for r in records] == [
        (b"", None),
        (None, error),
        (b"first", None),
    ]


def test_parses_alternate_digest_formats_and_folded_headers():
    fields = {
        "warc-payload-digest": f"SHA-256:{hashlib.sha256(b'a').hexdigest()}",
        "X": "1\r\n 2",
    }
    [record] = read_records(io.BytesIO(pack_record(fields, b"a")))
    assert (record.error, record.fields["x"]) == (None, "1 2")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages_df = make_df(spark, PAGES, EDGE_CASE_PAGES).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2)}
    )
    output_dir = str(tmp_path / "a crawl")
    archives_df = warc.write_warc(pages_df, output_dir, file_bytes=1)
    assert archives_df.count() == len(EDGE_CASE_PAGES)
    version_lines = {
        gzip.decompress(file.read_bytes())[:8] for file in Path(output_dir).glob("*.gz")
    }
    assert version_lines == {b"WARC/1.1"}

    records_df = warc.read_warc(
        archives_df if broadcast_bytes else warc.find_archives(spark, output_dir)
    )
    assert collect_record_fields(records_df) == collect_sorted_rows(
        build_expected_records(EDGE_CASE_PAGES)
    )
    resolved = collect_records(warc.resolve_revisits(records_df))
    payloads = sorted(row["payload"].decode() for row in resolved)
    assert payloads == sorted(html or "" for _, _, html in EDGE_CASE_PAGES)
    urls = {row["url"] for row in resolved}
    assert {"about:blank", "http://b.example/a%20b%0D%0AWARC-Type:%20x"} < urls


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(spark, PAGES, EDGE_CASE_PAGES[:7])
    archives_df = warc.write_warc(pages_df, str(tmp_path), min_revisit_bytes=1)
    assert collect_sorted_rows(
        warc.read_warc(archives_df).filter("refers_to > 0").select("page_id")
    ) == [(5,), (5,)]


def test_empty_input_writes_no_archive_and_reused_output_dir_is_rejected(
    spark, tmp_path
):
    pages_df = make_df(spark, PAGES, [])
    assert warc.read_warc(warc.write_warc(pages_df, str(tmp_path))).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path))


def test_query_matches_brute_force(spark, small_dir):
    pages = [tuple(page.values()) for page in records_of(small_dir, PAGES)]
    assert collect_record_fields(
        queries.warc_round_trip(spark, small_dir)
    ) == collect_sorted_rows(build_expected_records(pages))
