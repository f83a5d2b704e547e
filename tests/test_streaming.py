"""Check that streaming matches batch results regardless of arrival order, batching or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from boursework.plans import news, prices
from boursework.queries import news_content, price_history, streams
from boursework.sources import downloads, inputs, stored
from boursework.sources.inputs import read_table, read_watchlist, stream_table
from boursework.streaming import ingest, rollups
from tests.brute_force import pages
from tests.brute_force.filings import FilingsReference
from tests.helpers import (
    assert_matches,
    assert_same_rows,
    list_data_files,
    make_df,
    append_input_file,
    records_of,
    make_xbrl_report,
    collect_sorted_rows,
    run_sql,
    stopping_after_writes,
    make_watchlist,
    make_zip,
)


@pytest.fixture
def deliver(spark, store, tiny_dir, tmp_path):
    """Return a helper that streams a table's rows in random order across three input files.

    The run after the second file fails mid-batch to exercise recovery.
    """

    def run_in_stages(table, run_stream, writes_before_stop):
        rows = records_of(tiny_dir, table)
        landing_dir = tmp_path / "landing"
        random.Random(3).shuffle(rows)

        def process_available_files():
            run_stream(stream_table(spark, str(landing_dir), table, batch_bytes=1))

        append_input_file(landing_dir, table, rows[0::3])
        process_available_files()
        append_input_file(landing_dir, table, rows[1::3])
        with stopping_after_writes(writes_before_stop), pytest.raises(
            StreamingQueryException
        ):
            process_available_files()
        append_input_file(landing_dir, table, rows[2::3])
        process_available_files()

        files_before = list_data_files(store.root.uri)
        process_available_files()
        assert list_data_files(store.root.uri) == files_before

    return run_in_stages


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_daily_bars(store, tiny_dir, deliver, writes_before_stop):
    deliver(
        inputs.PRICES,
        lambda df: rollups.stream_daily_bars(store, df),
        writes_before_stop,
    )
    bars_df = store.read(stored.BARS_DAILY).drop("year", "month")
    assert_same_rows(bars_df, run_sql(tiny_dir, price_history.DAILY_BARS_SQL))


def test_late_row_rewrites_only_its_date_partition(spark, store, tiny_dir, tmp_path):
    rows = records_of(tiny_dir, inputs.PRICES)[:200]
    for batch in (rows, rows[:1]):
        files_before = list_data_files(store.root.uri)
        append_input_file(tmp_path, inputs.PRICES, batch)
        rollups.stream_daily_bars(
            store, stream_table(spark, str(tmp_path), inputs.PRICES)
        )
    [partition_dir] = {
        file.parent for file in files_before ^ list_data_files(store.root.uri)
    }
    assert partition_dir.name.startswith("date=") and len(files_before) > 1


def test_stream_rejects_bars_table_owned_by_daily_job(spark, store, tiny_dir):
    prices.roll_up_latest_day(store)
    with pytest.raises(RuntimeError, match="belongs to daily-job"):
        rollups.stream_daily_bars(store, stream_table(spark, tiny_dir, inputs.PRICES))


def test_latest_quotes(store, tiny_dir, deliver):
    deliver(inputs.PRICES, lambda df: rollups.stream_latest_quotes(store, df), 2)
    assert_same_rows(
        store.read(stored.LATEST_QUOTES), run_sql(tiny_dir, streams.LATEST_QUOTES_SQL)
    )


def test_news_counts(store, tiny_dir, deliver):
    deliver(inputs.NEWS, lambda df: rollups.stream_news_counts(store, df), 1)
    expected = run_sql(tiny_dir, news_content.MONTHLY_COUNTS_SQL)
    assert_same_rows(store.read(stored.NEWS_MONTHLY), expected)


def test_price_ingest(spark, store, tiny_dir, deliver):
    watchlist = read_watchlist(spark, tiny_dir)
    deliver(inputs.PRICE_FEED, lambda df: ingest.stream_prices(store, df, watchlist), 1)
    expected = run_sql(tiny_dir, streams.WATCHLIST_RECORDS_SQL)
    assert_same_rows(
        prices.read_ingested_prices(store).select(*expected.column_names), expected
    )
    failed_responses = collect_sorted_rows(store.read(stored.FAILED_RESPONSES))
    assert len(failed_responses) == len(set(failed_responses)) > 0


def test_news_ingest(spark, store, tiny_dir, deliver):
    article_pages_df = read_table(spark, tiny_dir, inputs.ARTICLE_PAGES)
    news.load_history(store, read_table(spark, tiny_dir, inputs.NEWS))

    def run_stream(listings_df):
        ingest.stream_news(store, news.Crawl(listings_df, article_pages_df))

    deliver(inputs.NEWS_LISTINGS, run_stream, 1)
    ingested_df = news.read_ingested_news(store)
    assert_matches(
        ingested_df.select("url", "body"),
        pages.attach_bodies(tiny_dir, pages.get_unseen_links(tiny_dir)),
    )
    listed_links = {
        (link["url"], link["title"], link["date_text"])
        for link in pages.links(tiny_dir)
    }
    assert (
        set(collect_sorted_rows(ingested_df.select("url", "title", "date_text")))
        <= listed_links
    )
    assert_same_rows(
        store.read(stored.NEWS_FAILURES), pages.get_expected_failures(tiny_dir)
    )


def test_filings_ingest(spark, store, tiny_dir, deliver):
    processed_df = read_table(spark, tiny_dir, inputs.PROCESSED_FILES)
    lookup_tables = read_watchlist(spark, tiny_dir), read_table(
        spark, tiny_dir, inputs.TAG_MAP
    )

    def run_stream(files_df):
        ingest.stream_filings(store, files_df, processed_df, *lookup_tables)

    deliver(inputs.FILING_ARCHIVES, run_stream, 1)
    reference = FilingsReference(tiny_dir)
    processed_paths = {path for path, _ in collect_sorted_rows(processed_df)}
    new_archives = [
        archive
        for archive in reference.archives
        if archive["path"] not in processed_paths
    ]
    assert_matches(store.read(stored.HANDLED_FILES).select("path"), new_archives)
    assert_matches(
        store.read(stored.ARCHIVE_RECORDS),
        list(filter(None, map(reference.record, new_archives))),
    )
    failures_df = (
        store.read(stored.FILING_FAILURES)
        .filter("stage = 'archive'")
        .select("path", "reason")
    )
    assert_same_rows(
        failures_df,
        [
            (a["path"], reference.failure(a))
            for a in new_archives
            if reference.failure(a)
        ],
    )


def test_filings_ingest_from_directory(spark, store, tiny_dir, tmp_path):
    archives_dir = tmp_path / "filing_archives"
    archives_dir.mkdir()
    for name in ("aa", "bb"):
        (archives_dir / f"_{name} (1).zip").write_bytes(
            make_zip(("i.xbrl", make_xbrl_report(name)))
        )
        ingest.stream_filings(
            store,
            files=downloads.stream_downloads(spark, str(tmp_path)),
            processed=make_df(spark, inputs.PROCESSED_FILES, []),
            watchlist=make_watchlist(spark, "AA", "BB"),
            tag_map=read_table(spark, tiny_dir, inputs.TAG_MAP),
        )
    records_df = store.read(stored.ARCHIVE_RECORDS).select("path", "ticker")
    assert collect_sorted_rows(records_df) == [
        ("_aa (1).zip", "AA"),
        ("_bb (1).zip", "BB"),
    ]
