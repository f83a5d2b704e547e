"""Test that rerunning on changed input gives the same output as a clean run. All input is synthetic."""

import json
from datetime import date

import pandas as pd
import pytest

from boursework.market import ReportPeriod
from boursework.operators.filings import records
from boursework.operators.prices import feed
from boursework.plans import filings, news, prices
from boursework.queries import filing_content, price_jobs
from boursework.sources import inputs, provider, stored
from boursework.sources.inputs import read_table
from boursework.sources.store import Store
from tests.helpers import (
    assert_same_rows,
    make_df,
    parse_jakarta_time,
    append_input_file,
    make_prices_df,
    records_of,
    make_xbrl_report,
    collect_sorted_rows,
    run_sql,
    make_watchlist,
    make_zip,
)

BARS = json.dumps([{"Date": "2025-06-02T09:00:00+07:00", "Close": 1}])
LINK = "https://www.bursa.example/a/instance.zip"


@pytest.fixture
def listed(tmp_path):
    input_dir = tmp_path / "inputs"
    append_input_file(
        input_dir,
        inputs.FILING_LISTINGS,
        [(1, "u", 2024, "audit", "Saham", f'<a href="{LINK}">')],
    )
    append_input_file(input_dir, inputs.WATCHLIST, [(1, "AA"), (2, "BB")])
    append_input_file(input_dir, inputs.TAG_MAP, [])
    return input_dir


def ingest_and_collect_financials(store, input_dir):
    filing_inputs = filings.Filings.read(store.spark, str(input_dir))
    filings.ingest_filings(store, filing_inputs, [ReportPeriod(2024)])
    return collect_sorted_rows(store.read(stored.FINANCIALS).select("ticker", "path"))


def test_newer_download_supersedes_record_even_if_corrupt(store, listed):
    contents = (
        make_zip(("i.xbrl", make_xbrl_report("aa"))),
        make_zip(("i.xbrl", make_xbrl_report("bb"))),
        b"no zip",
    )
    expected_results = [("AA", "1.zip")], [("BB", "2.zip")], []
    for day, (content, expected) in enumerate(zip(contents, expected_results), start=1):
        archive = f"{day}.zip", parse_jakarta_time(f"2025-01-0{day}"), LINK, content
        append_input_file(listed, inputs.FILING_ARCHIVES, [archive])
        assert ingest_and_collect_financials(store, listed) == expected


def test_ingests_directory_with_download_log_and_parses_archives_once(
    store, listed, monkeypatch
):
    (listed / "filing_archives").mkdir()
    (listed / "filing_archives/_a.zip").write_bytes(
        make_zip(("i.xbrl", make_xbrl_report("aa")))
    )
    append_input_file(listed, inputs.DOWNLOAD_LOG, [("_a.zip", LINK)])
    parsed_counts = []
    original_parse = records.parse_archives

    def spy_parse_archives(archives_df, *args):
        parsed_counts.append(archives_df.count())
        return original_parse(archives_df, *args)

    monkeypatch.setattr(records, "parse_archives", spy_parse_archives)
    assert (
        ingest_and_collect_financials(store, listed)
        == ingest_and_collect_financials(store, listed)
        == [("AA", "_a.zip")]
    )
    assert parsed_counts == [1, 0]


def test_directory_scan_matches_table_scan(spark, tiny_dir, tmp_path):
    for archive in records_of(tiny_dir, inputs.FILING_ARCHIVES):
        path = tmp_path / "filing_archives" / archive["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(archive["content"])
    expected = run_sql(tiny_dir, filing_content.ARCHIVE_CHECKSUMS_SQL)
    assert_same_rows(filing_content.scan_archives(spark, str(tmp_path)), expected)


def test_corrected_prices_reflect_new_history_rows(spark, store, tiny_dir):
    history_df = read_table(spark, tiny_dir, inputs.PRICES)
    for snapshot_df in (history_df.where("seq % 3 = 0"), history_df):
        prices.merge_corrections(
            store, snapshot_df, read_table(spark, tiny_dir, inputs.PRICE_FEED)
        )
    expected = run_sql(tiny_dir, price_jobs.CORRECTED_PRICES_SQL)
    assert_same_rows(
        store.read(stored.CURRENT_PRICES).select(*expected.column_names), expected
    )


def test_current_financials_reflect_new_history_rows(spark, store, tiny_dir, tmp_path):
    history_df = read_table(spark, tiny_dir, inputs.FINANCIALS)
    clean_store = Store(spark, f"{tmp_path}/c")
    filing_inputs = filings.Filings.read(spark, tiny_dir)
    partial_history_df = history_df.where("year < 2022")
    for target_store, snapshot_df in (
        (store, partial_history_df),
        (store, history_df),
        (clean_store, history_df),
    ):
        filings.upsert_financials(
            target_store, snapshot_df, filing_inputs, [ReportPeriod(2024)]
        )
    assert_same_rows(
        store.read(stored.CURRENT_FINANCIALS),
        clean_store.read(stored.CURRENT_FINANCIALS),
    )


def test_rollup_of_empty_input_clears_only_target_period(spark, store):
    history_df = make_prices_df(
        spark, ("A", "2025-04-02", 1.0), ("A", "2025-05-02", 2.0)
    )
    articles_df = make_df(
        spark, inputs.NEWS, [{"title": "t", "date_text": "2024-05-01"}]
    )
    prices.roll_up_history(store, "month", history_df)
    news.roll_up_history_counts(store, "year", articles_df)
    prices.roll_up_period(store, "month", date(2025, 6, 1), history_df.limit(0))
    news.roll_up_period_counts(store, "year", date(2025, 6, 1), articles_df.limit(0))
    assert collect_sorted_rows(store.read(stored.BARS_MONTHLY).select("month")) == [
        (4,)
    ]
    assert store.read(stored.NEWS_YEARLY).isEmpty()


def test_ids_are_sequential_across_ingestion_runs(spark, store, tiny_dir):
    prices.load_history(
        store, make_prices_df(spark, *((ticker, "2020-01-01", 1.0) for ticker in "AB"))
    )
    for response_id, ticker in enumerate("CD"):
        response = response_id, ticker, parse_jakarta_time("2025-06-03"), None, BARS
        prices.ingest_prices(store, make_df(spark, inputs.PRICE_FEED, [response]))
    assert collect_sorted_rows(
        store.read(stored.PRICES).select("seq", "ticker")
    ) == list(enumerate("ABCD"))

    row_counts = []
    for max_page in (1, 50):
        news.ingest_news(store, news.Crawl.read(spark, tiny_dir, max_page))
        row_counts.append(
            len(ids := collect_sorted_rows(store.read(stored.NEWS).select("news_id")))
        )
        assert ids == [(i + 1,) for i in range(len(ids))]
    assert 0 < row_counts[0] < row_counts[1]


def test_live_source_preserves_volume_precision_and_extra_columns(spark, store):
    def fetch(symbol, period):
        columns = {
            "Close": [1e-20 / 3, 2],
            "Volume": [100, None],
            "Repaired": [True, False],
        }
        return pd.DataFrame(
            columns, index=pd.date_range("2025-06-02", periods=2, tz="UTC")
        )

    prices.ingest_prices(
        store, provider.create_live_source(fetch)(make_watchlist(spark, "A"))
    )
    result_df = store.read(stored.PRICES).select("close", "volume", "repaired")
    assert collect_sorted_rows(result_df) == [
        (1e-20 / 3, 100, True),
        (2.0, None, False),
    ]


def test_rejects_text_around_payload_and_mixed_date_formats(spark):
    expected_reasons = {
        f'{BARS},"x":1': "bad_payload",
        f'null,"bars":{BARS}': "bad_payload",
        f'{BARS},"complete":true}} <html>junk': "bad_payload",
        f"{BARS}] junk": "bad_payload",
        BARS.replace("06-02T09:00:", "0602T09:00"): "bad_date",
    }
    responses_df = make_df(
        spark, inputs.PRICE_FEED, [{"payload": payload} for payload in expected_reasons]
    )
    assert (
        dict(
            collect_sorted_rows(
                feed.parse_responses(responses_df).select("payload", "reason")
            )
        )
        == expected_reasons
    )
