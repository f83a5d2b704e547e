"""Test that ingesting a download folder produces records, per-link statuses and dated facts."""

import os
from datetime import date

from pyspark.sql import functions as F

from boursework.market import METRICS
from boursework.plans import filings
from boursework.queries import filing_content, filing_jobs
from boursework.sources import inputs, stored
from tests.helpers import (
    assert_same_rows,
    make_df,
    records_of,
    make_xbrl_report,
    collect_sorted_rows,
    make_watchlist,
    make_zip,
)


def test_link_statuses_match_other_filing_jobs(spark, data_dir):
    links = filing_content.requested_downloads(spark, data_dir)
    failures = filing_jobs.filing_failures(spark, data_dir).drop("source_url")
    annual = filing_jobs.annual_filings_job(spark, data_dir)
    records = annual.unionByName(filing_jobs.quarterly_filings_job(spark, data_dir))
    status = F.expr("if(path IS NULL, 'not_downloaded', coalesce(reason, 'stored'))")
    expected = links.join(failures, "path", "left").join(
        records, ["year", "period", "path"], "left"
    )
    assert_same_rows(
        filing_jobs.download_folder_job(spark, data_dir),
        expected.select(
            "year", "period", "source_url", "path", status, "ticker", *METRICS
        ),
    )


def test_folder_ingest_matches_table_job_and_uses_latest_files(
    spark, store, tiny_dir, tmp_path
):
    folder, download_log = tmp_path / "downloads", []

    def simulate_download(path, source_url, content, mtime):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        os.utime(folder / path, (mtime, mtime))
        download_log.extend([(path, source_url)] * 2)

    def ingest_and_collect_statuses():
        log_df = make_df(spark, inputs.DOWNLOAD_LOG, download_log)
        filings.ingest_download_folder(store, tiny_dir, str(folder), log_df)
        return collect_sorted_rows(filings.read_link_statuses(store))

    for file in records_of(tiny_dir, inputs.FILING_ARCHIVES):
        simulate_download(
            file["path"],
            file["source_url"],
            file["content"],
            file["modified"].timestamp(),
        )
    expected = collect_sorted_rows(filing_jobs.download_folder_job(spark, tiny_dir))
    stored_row = next(row for row in expected if row[4] == "stored")
    failed_row = next(row for row in expected if row[4] != "stored")
    (folder / "unlogged.zip").write_bytes(b"")
    download_log.append(("gone.zip", stored_row[2]))
    assert_same_rows(ingest_and_collect_statuses(), expected)

    simulate_download("_new/.empty.zip", stored_row[2], b"", 2_000_000_000)
    simulate_download(
        ".new/_mended.zip",
        failed_row[2],
        (folder / stored_row[3]).read_bytes(),
        2_000_000_000,
    )
    updates_by_url = {
        stored_row[2]: ("_new/.empty.zip", "damaged", *failed_row[5:]),
        failed_row[2]: (".new/_mended.zip", *stored_row[4:]),
    }
    assert_same_rows(
        ingest_and_collect_statuses(),
        [row[:3] + updates_by_url.get(row[2], row[3:]) for row in expected],
    )


def test_facts_use_dates_from_first_matching_context(spark, store):
    def make_context(context_id, *period_fields):
        period = "".join(f"<{tag}>{text}</{tag}>" for tag, text in period_fields)
        return f'<context id="{context_id}"><period>{period}</period></context>'

    facts = '<a contextRef="year" unitRef="IDR"> 1_000 </a><a contextRef="day">-2e1</a>' '<b contextRef="odd">3</b><b contextRef="Year">4</b><c contextRef="day">text</c><d>5</d>' + make_context(
        "year", ("startDate", " 2024-01-01 "), ("endDate", "2024-12-31")
    ) + make_context(
        "year", ("instant", "1999-01-01")
    ) + make_context(
        "day", ("endDate", "2020-01-01"), ("instant", "2024-02-29"), ("instant", "")
    ) + make_context(
        "odd", ("startDate", "2024-1-1"), ("instant", ""), ("endDate", "2024-01-02")
    )
    unmatched_member = ("a.xbrl", make_xbrl_report("OTHER", facts))
    archive = make_zip(
        ("c.xbrl", make_xbrl_report("BBBB", facts)),
        ("b.xbrl", make_xbrl_report("AAAA", facts)),
        unmatched_member,
    )
    downloads = [
        ("one.zip", archive),
        ("foreign.zip", make_zip(unmatched_member)),
        ("empty.zip", b""),
    ]
    files = make_df(
        spark, inputs.FILING_ARCHIVES, [(p, None, None, c) for p, c in downloads]
    )
    for _ in range(2):
        filings.ingest_facts(store, files, make_watchlist(spark, "AAAA", "BBBB"))

    assert collect_sorted_rows(store.read(stored.DATED_FACTS).drop("path")) == [
        (1, "AAAA", "a", "year", date(2024, 1, 1), date(2024, 12, 31), "IDR", 1000.0),
        (2, "AAAA", "a", "day", None, date(2024, 2, 29), None, -20.0),
        (3, "AAAA", "b", "odd", None, None, None, 3.0),
        (4, "AAAA", "b", "Year", None, None, None, 4.0),
    ]
    failures = (
        store.read(stored.FILING_FAILURES)
        .filter("stage = 'archive'")
        .select("path", "reason")
    )
    assert collect_sorted_rows(failures) == [
        ("empty.zip", "damaged"),
        ("foreign.zip", "no_ticker"),
    ]
