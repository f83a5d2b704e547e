"""Test that batch jobs are idempotent and resume correctly after an interruption."""

import json
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from boursework.market import ReportPeriod
from boursework.operators.common import joins
from boursework.plans import filings, news, prices, refresh
from boursework.queries import news_jobs, price_history, price_jobs
from boursework.queries.refresh import full_refresh_job
from boursework.sources import inputs, provider, stored
from boursework.sources.inputs import read_table
from boursework.sources.store import Store
from tests.brute_force import pages
from tests.brute_force.filings import FilingsReference
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    make_df,
    parse_jakarta_time,
    append_input_file,
    make_prices_df,
    records_of,
    collect_sorted_rows,
    run_sql,
    setting,
    stopping_after_writes,
    make_watchlist,
)

AS_OF = date(2025, 6, 13)


def payload(*closes):
    bars = [
        {"Date": "2025-06-02T09:00:00+07:00", "Close": close, "Volume": 1}
        for close in closes
    ]
    return json.dumps(bars)


def test_daily_run_orders_refetches_and_deduplicates_responses(spark, store):
    history = make_prices_df(
        spark, ("A.JK", "2025-06-02 09:00", 9.0, 1), columns="open volume"
    )
    earlier = (7, "A.JK", parse_jakarta_time("2025-06-03"), None, payload(1))
    later = (5, "A.JK", parse_jakarta_time("2025-06-04"), None, payload(2, 3))
    failed = (6, "A.JK", parse_jakarta_time("2025-06-05"), "timeout", payload(4))
    prices.load_history(store, history)
    for responses in ([earlier], [later, failed, earlier], [failed, later]):
        prices.run_daily(store, make_df(spark, inputs.PRICE_FEED, responses))
    assert collect_sorted_rows(
        store.read(stored.BARS_DAILY).select("open", "close", "volume")
    ) == [(9, 3, 4)]
    assert collect_sorted_rows(store.read(stored.FAILED_RESPONSES)) == [
        (*failed, "fetch_error")
    ]


def test_daily_run_preserves_earlier_daily_bars(spark, store):
    for day in ("02", "03"):
        bars = payload(1).replace("06-02", f"06-{day}")
        response = (int(day), "A.JK", parse_jakarta_time("2025-06-04"), None, bars)
        prices.run_daily(store, make_df(spark, inputs.PRICE_FEED, [response]))
    assert store.read(stored.BARS_DAILY).count() == 2


def test_live_fetch_isolates_ticker_failures(spark, store):
    def fetch(symbol, period):
        valid_pdf = pd.DataFrame(
            {"Close": [5.0]}, index=[pd.Timestamp("2025-06-02T09:00+07:00")]
        )
        return {("GOOD.JK", "1d"): valid_pdf, ("EMPTY.JK", "1d"): "[]"}[symbol, period]

    watchlist = make_watchlist(spark, "GOOD", "EMPTY", "BAD", "GOOD")
    prices.ingest_prices(store, provider.create_live_source(fetch)(watchlist))
    bars = store.read(stored.PRICES).select("ticker", "ts", "close")
    assert collect_sorted_rows(bars) == [
        ("GOOD.JK", parse_jakarta_time("2025-06-02 09:00"), 5.0)
    ]
    failures = store.read(stored.FAILED_RESPONSES).select("ticker", "reason")
    assert collect_sorted_rows(failures) == [
        ("BAD.JK", "fetch_error"),
        ("EMPTY.JK", "empty"),
    ]


def test_repair_rewrites_only_affected_month_partitions(spark, store, tiny_dir):
    history = read_table(spark, tiny_dir, inputs.PRICES)
    is_new = F.col("fetched_at") >= parse_jakarta_time("2025-05-15")
    prices.roll_up_history(store, "month", history.where(~is_new))
    files_before = list_data_files(store.root.uri)
    for _ in range(2):
        repaired = prices.repair_monthly_bars(store, history, history.where(is_new))
        expected = run_sql(tiny_dir, price_history.MONTHLY_BARS_SQL)
        assert_same_rows(store.read(stored.BARS_MONTHLY), expected)
    affected_partitions = {
        f"year={row.year}/month={row.month}/" for row in repaired.collect()
    }
    unaffected_files = {
        file
        for file in files_before
        if not any(month in str(file) for month in affected_partitions)
    }
    assert unaffected_files and unaffected_files == files_before & list_data_files(
        store.root.uri
    )


def test_each_row_and_response_is_routed_to_exactly_one_output(spark, store, tiny_dir):
    history = read_table(spark, tiny_dir, inputs.PRICES)
    feed = read_table(spark, tiny_dir, inputs.PRICE_FEED)
    for _ in range(2):
        prices.validate_prices(store, history)
        prices.route_responses(store, feed)
    for source_df, valid_table, quarantine_table in (
        (history, stored.VALID_PRICES, stored.INVALID_PRICES),
        (feed, stored.GOOD_RESPONSES, stored.FAILED_RESPONSES),
    ):
        assert_same_rows(
            store.read(valid_table).union(store.read(quarantine_table).drop("reason")),
            source_df,
        )


def test_merge_corrections_is_idempotent(spark, store, tiny_dir):
    history = read_table(spark, tiny_dir, inputs.PRICES)
    for _ in range(2):
        prices.merge_corrections(
            store, history, read_table(spark, tiny_dir, inputs.PRICE_FEED)
        )
    expected = run_sql(tiny_dir, price_jobs.CORRECTED_PRICES_SQL)
    assert_same_rows(
        store.read(stored.CURRENT_PRICES).select(*expected.column_names), expected
    )


def test_upsert_financials_is_idempotent(spark, store, tiny_dir):
    history = read_table(spark, tiny_dir, inputs.FINANCIALS)
    filing_inputs = filings.Filings.read(spark, tiny_dir)
    results = []
    for _ in range(2):
        filings.upsert_financials(store, history, filing_inputs, [ReportPeriod(2024)])
        results.append(collect_sorted_rows(store.read(stored.CURRENT_FINANCIALS)))
    assert {row[-1] for row in results[0]} > {"kept"}
    assert_same_rows(*results)


def test_empty_report_period_writes_no_files(spark, store, tiny_dir):
    filings.ingest_filings(
        store, filings.Filings.read(spark, tiny_dir), [ReportPeriod(1999)]
    )
    assert not list_data_files(store.root.uri)


@pytest.mark.parametrize("ingest", [news.ingest_news, news.ingest_every_link])
def test_each_new_url_is_summarized_exactly_once(spark, store, tiny_dir, ingest):
    calls = spark.sparkContext.accumulator(0)

    def model(text, min_words, max_words):
        calls.add(1)
        return "short"

    news.load_history(store, read_table(spark, tiny_dir, inputs.NEWS))
    ingest(store, news.Crawl.read(spark, tiny_dir), model)
    links = (
        pages.get_unseen_links(tiny_dir)
        if ingest is news.ingest_news
        else pages.get_deduplicated_links(tiny_dir)
    )
    assert calls.value == len(pages.attach_bodies(tiny_dir, links))


def test_max_page_skips_later_listing_pages(spark, store, tiny_dir):
    news.ingest_every_link(store, news.Crawl.read(spark, tiny_dir, max_page=1))
    first_page_links = [link for link in pages.links(tiny_dir) if link["page"] == 1]
    assert 0 < len(first_page_links) < len(pages.links(tiny_dir))
    expected_articles = pages.attach_bodies(tiny_dir, first_page_links)
    assert store.read(stored.LISTED_ARTICLES).count() == len(expected_articles)


def test_additional_date_formats_are_opt_in(spark, store):
    date_texts = ["2025-05-01", "02/05/25 - 10:00", "2024-05-01"]
    rows = [
        {"news_id": i, "title": "t", "date_text": text}
        for i, text in enumerate(date_texts)
    ]
    news.load_history(store, make_df(spark, inputs.NEWS, rows))
    for formats, count in ((), 1), (["dd/MM/yy - HH:mm"], 2):
        news.roll_up_period_counts(store, "month", AS_OF, formats=formats)
        assert collect_sorted_rows(store.read(stored.NEWS_MONTHLY)) == [
            (2025, 5, count)
        ]


def test_full_refresh_populates_all_eight_tables(spark, data_dir, tmp_path):
    new_bars = run_sql(data_dir, price_jobs.NEW_BARS_SQL).to_pylist()
    all_prices = records_of(data_dir, inputs.PRICES) + new_bars
    new_articles = pages.attach_bodies(data_dir, pages.get_unseen_links(data_dir))
    all_news = records_of(data_dir, inputs.NEWS) + new_articles
    all_financials = (
        records_of(data_dir, inputs.FINANCIALS)
        + FilingsReference(data_dir).listed_records()
    )
    append_input_file(tmp_path, inputs.PRICES, all_prices)
    append_input_file(tmp_path, inputs.NEWS, all_news)
    rollups = {
        "bars_daily": f"SELECT DISTINCT ticker FROM ({price_history.LATEST_DAY_ROWS_SQL})",
        "bars_monthly": price_jobs.PREVIOUS_MONTH_BARS_SQL,
        "bars_yearly": price_jobs.PREVIOUS_YEAR_BARS_SQL,
        "news_monthly": news_jobs.PREVIOUS_MONTH_COUNT_SQL,
        "news_yearly": news_jobs.PREVIOUS_YEAR_COUNT_SQL,
    }
    tables = {"prices": all_prices, "news": all_news, "financials": all_financials}
    tables |= {
        name: run_sql(str(tmp_path), statement) for name, statement in rollups.items()
    }
    expected = [(name, len(rows)) for name, rows in tables.items()]
    assert_same_rows(full_refresh_job(spark, data_dir), expected)


@pytest.fixture(scope="module")
def clean_store(spark, tiny_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("clean")))
    refresh.full_refresh(store, tiny_dir, AS_OF)
    return store


def assert_same_tables(store, expected_store):
    quarantine_tables = (
        stored.FAILED_RESPONSES,
        stored.NEWS_FAILURES,
        stored.FILING_FAILURES,
    )
    for table in (*refresh.REFRESHED_TABLES, *quarantine_tables):
        assert not expected_store.read(table).isEmpty()
        assert_same_rows(store.read(table), expected_store.read(table))


def test_refresh_is_resumable_and_idempotent(store, tiny_dir, clean_store):
    for write_limit in (2, 6):
        with stopping_after_writes(write_limit), pytest.raises(InterruptedError):
            refresh.full_refresh(store, tiny_dir, AS_OF)
    refresh.full_refresh(store, tiny_dir, AS_OF)
    refresh.full_refresh(store, tiny_dir, AS_OF)
    assert_same_tables(store, clean_store)


def test_refresh_without_broadcast_joins_matches_clean_run(
    spark, store, tiny_dir, clean_store, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        refresh.full_refresh(store, tiny_dir, AS_OF)
        refresh.full_refresh(store, tiny_dir, AS_OF)
    assert_same_tables(store, clean_store)


def test_refresh_with_cache_eviction_matches_clean_run(
    spark, store, tiny_dir, clean_store, monkeypatch
):
    original_save = DataFrameWriter.save

    def save_and_clear_cache(*args, **kwargs):
        original_save(*args, **kwargs)
        spark.catalog.clearCache()

    monkeypatch.setattr(DataFrameWriter, "save", save_and_clear_cache)
    refresh.full_refresh(store, tiny_dir, AS_OF)
    assert_same_tables(store, clean_store)
