"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Each subcommand is a function in this module whose parameter names define its CLI options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from boursework import market
from boursework.functions.dates import Grain
from boursework.operators.news.summarizers import (
    PretrainedSummarizer,
    Summarizer,
    key_sentences,
)
from boursework.plans import exchange, filings, news, prices, refresh
from boursework.queries.catalog import all_queries
from boursework.session import build_session
from boursework.sources import documents, downloads, inputs, provider, stored
from boursework.sources.inputs import read_table, read_watchlist, stream_table
from boursework.sources.store import Store
from boursework.streaming import ingest, rollups

_BACKFILL_PLANS = {"prices": prices, "news": news, "financials": filings}

_OPTIONS = {
    "store": {"required": True, "help": "folder of the tables that the jobs maintain"},
    "data": {"required": True, "help": "folder of the input tables"},
    "grain": {"required": True, "choices": ("month", "year")},
    "as_of": {
        "type": date.fromisoformat,
        "help": "run date; by default today at the exchange",
    },
    "since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first fetch date to cover",
    },
    "skip_refetched": {
        "action": "store_true",
        "help": "don't store a known bar a second time",
    },
    "max_page": {
        "type": int,
        "default": market.MAX_LISTING_PAGE,
        "help": "last listing page",
    },
    "model": {
        "type": PretrainedSummarizer,
        "default": key_sentences,
        "help": "name of a transformers model to summarise with, in place of key sentences",
    },
    "date_formats": {
        "nargs": "+",
        "default": (),
        "help": "patterns beside the year-first forms",
    },
    "years": {"required": True, "type": int, "nargs": "+"},
    "period": {"choices": tuple(market.PERIOD_CODES), "default": "annual"},
    "limit": {
        "type": int,
        "help": "take only the first links of each listing, as a trial",
    },
    "collection": {"required": True, "choices": tuple(documents.COLLECTIONS)},
    "history": {"required": True, "choices": tuple(_BACKFILL_PLANS)},
    "source_format": {
        "default": "json",
        "help": "a Spark data source, such as json or mongodb",
    },
    "options": {
        "required": True,
        "nargs": "+",
        "metavar": "KEY=VALUE",
        "help": "for the source",
    },
    "only": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN=VALUE",
        "help": "such as year=2025",
    },
    "location": {"required": True, "help": "folder of the document collections"},
    "compress": {"action": "store_true", "help": "write the files with gzip"},
    "folder": {"required": True, "help": "folder of the downloaded files"},
    "log": {
        "required": True,
        "help": "Parquet table of each download's path and source_url",
    },
    "name": {"required": True, "choices": tuple(all_queries()), "metavar": "QUERY"},
    "output": {
        "help": "new folder for the result as Parquet; without it, a few rows are shown"
    },
}

_COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand."""
    _COMMANDS.append(function)
    return function


@command
def full_refresh(
    store: Store, data: str, as_of: date | None, model: Summarizer
) -> None:
    """Run all price, news and filings jobs."""
    refresh.full_refresh(store, data, as_of, model=model)
    refresh.count_table_rows(store).show()


@command
def load_history(store: Store, data: str) -> None:
    """Initialize the store from existing price, news and financials tables."""
    prices.load_history(store, read_table(store.spark, data, inputs.PRICES))
    news.load_history(store, read_table(store.spark, data, inputs.NEWS))
    filings.load_history(store, read_table(store.spark, data, inputs.FINANCIALS))


@command
def daily_prices(store: Store, data: str, skip_refetched: bool) -> None:
    """Ingest price responses for the watchlist and write the bars for the latest date."""
    source = provider.create_replay_source(
        read_table(store.spark, data, inputs.PRICE_FEED)
    )
    prices.run_daily(
        store, source(read_watchlist(store.spark, data)), not skip_refetched
    )


@command
def provider_fields(store: Store, data: str) -> None:
    """Ingest raw price records for the watchlist, keeping all provider fields."""
    source = provider.create_replay_source(
        read_table(store.spark, data, inputs.PRICE_FEED)
    )
    prices.ingest_raw_records(store, source(read_watchlist(store.spark, data)))


@command
def roll_up_prices(store: Store, grain: Grain, as_of: date | None) -> None:
    """Aggregate prices into bars for the previous month or year."""
    prices.roll_up_period(store, grain, as_of)


@command
def repair_bars(store: Store, since: date) -> None:
    """Recompute the monthly bars for months affected by recently fetched rows."""
    prices_df = store.read(stored.PRICES)
    start = datetime.combine(since, time(), ZoneInfo(market.TIME_ZONE))
    prices.repair_monthly_bars(
        store, prices_df, prices_df.filter(F.col("fetched_at") >= start)
    )


@command
def validate_prices(store: Store) -> None:
    """Split the stored prices into valid and invalid rows."""
    prices.validate_prices(store, store.read(stored.PRICES))


@command
def merge_corrections(store: Store, data: str) -> None:
    """Merge corrections into the current prices, keeping the latest fetch of each bar."""
    responses_df = read_table(store.spark, data, inputs.PRICE_FEED)
    prices.merge_corrections(store, store.read(stored.PRICES), responses_df)


@command
def daily_news(store: Store, data: str, max_page: int, model: Summarizer) -> None:
    """Ingest and summarize listed articles that aren't already stored."""
    news.ingest_news(store, news.Crawl.read(store.spark, data, max_page), model)


@command
def every_listed_article(
    store: Store, data: str, max_page: int, model: Summarizer
) -> None:
    """Ingest and summarize one article per link, writing to a separate table."""
    news.ingest_every_link(store, news.Crawl.read(store.spark, data, max_page), model)


@command
def count_news(
    store: Store, grain: Grain, as_of: date | None, date_formats: Sequence[str]
) -> None:
    """Write the article count for the previous month or year."""
    news.roll_up_period_counts(store, grain, as_of, formats=date_formats)


@command
def ingest_filings(
    store: Store, data: str, years: list[int], period: str, limit: int | None
) -> None:
    """Ingest financial records from the listed reports."""
    report_periods = [market.ReportPeriod(year, period) for year in years]
    filings.ingest_filings(
        store, filings.Filings.read(store.spark, data), report_periods, limit
    )


@command
def ingest_downloads(store: Store, data: str, folder: str, log: str) -> None:
    """Ingest a download directory for the scheduled report periods and count links by status."""
    download_log_df = store.spark.read.schema(inputs.DOWNLOAD_LOG.ddl).parquet(log)
    filings.ingest_download_folder(store, data, folder, download_log_df)
    filings.read_link_statuses(store).groupBy("status").count().show()


@command
def ingest_facts(store: Store, data: str) -> None:
    """Ingest all numeric facts from the downloaded filings, with their dates and units."""
    files_df = downloads.read_downloads(store.spark, data, keep_empty=True)
    filings.ingest_facts(store, files_df, read_watchlist(store.spark, data))


@command
def upsert_financials(store: Store, data: str, years: list[int], period: str) -> None:
    """Upsert financials, keeping one current record per company and period."""
    report_periods = [market.ReportPeriod(year, period) for year in years]
    filing_inputs = filings.Filings.read(store.spark, data)
    filings.upsert_financials(
        store, store.read(stored.FINANCIALS), filing_inputs, report_periods
    )


@command
def backfill(store: Store) -> None:
    """Backfill bars and article counts for every month and year."""
    refresh.backfill(store, store.read(stored.PRICES), store.read(stored.NEWS))


@command
def compact(store: Store) -> None:
    """Write copies of the price and news tables, deduplicated by bar and URL respectively."""
    prices.compact_prices(store, store.read(stored.PRICES))
    news.compact_news(store, store.read(stored.NEWS))


@command
def stream_prices(store: Store, data: str) -> None:
    """Ingest price responses that have arrived since the last run."""
    responses_df = stream_table(store.spark, data, inputs.PRICE_FEED)
    ingest.stream_prices(store, responses_df, read_watchlist(store.spark, data))


@command
def stream_news(store: Store, data: str, max_page: int, model: Summarizer) -> None:
    """Ingest articles from listing pages that have arrived since the last run."""
    ingest.stream_news(
        store, ingest.read_crawl_stream(store.spark, data, max_page), model
    )


@command
def stream_filings(store: Store, data: str) -> None:
    """Extract records from downloads that have arrived since the last run."""
    ingest.stream_filings(
        store,
        files=downloads.stream_downloads(store.spark, data),
        processed=read_table(store.spark, data, inputs.PROCESSED_FILES),
        watchlist=read_watchlist(store.spark, data),
        tag_map=read_table(store.spark, data, inputs.TAG_MAP),
    )


@command
def stream_rollups(store: Store) -> None:
    """Incrementally update daily bars, latest quotes and monthly article counts from new rows."""
    if store.partitions(stored.PRICES):
        rollups.stream_daily_bars(store, store.stream(stored.PRICES))
        rollups.stream_latest_quotes(store, store.stream(stored.PRICES))
    if store.partitions(stored.NEWS):
        rollups.stream_news_counts(store, store.stream(stored.NEWS))


@command
def import_collection(
    store: Store, history: str, source_format: str, options: list[str]
) -> None:
    """Initialize a store table from a document collection."""
    df = documents.read_collection(
        store.spark, history, source_format, _parse_key_value_options(options)
    )
    _BACKFILL_PLANS[history].load_history(store, df)


@command
def export_collection(
    store: Store,
    collection: str,
    source_format: str,
    options: list[str],
    only: Sequence[str],
) -> None:
    """Append a store table, optionally filtered to one period, to a document collection."""
    df = store.read(documents.COLLECTIONS[collection].table)
    for column, value in _parse_key_value_options(only).items():
        df = df.filter(F.col(column) == value)
    documents.write_collection(
        df, collection, source_format, _parse_key_value_options(options)
    )


@command
def export_history(store: Store, location: str, compress: bool) -> None:
    """Export the prices, news and financials as collections of Extended JSON documents."""
    history_dfs = map(store.read, (stored.PRICES, stored.NEWS, stored.FINANCIALS))
    exchange.export_history(location, *history_dfs, compress)


@command
def export_seasons(
    store: Store, location: str, years: list[int], period: str, compress: bool
) -> None:
    """Export only the financials for the given report periods."""
    for year in years:
        report_period = market.ReportPeriod(year, period)
        exchange.export_season(
            location, store.read(stored.FINANCIALS), report_period, compress
        )


@command
def import_history(store: Store, location: str) -> None:
    """Import a directory of collections keyed by ObjectId, and quarantine invalid lines."""
    exchange.import_history(store, location)


@command
def load_imported(store: Store) -> None:
    """Initialize the price, news and financials tables from the imported documents."""
    for dataset, plan in _BACKFILL_PLANS.items():
        plan.load_history(store, exchange.read_imported_history(store, dataset))


@command
def publish_periods(store: Store, location: str, as_of: date | None) -> None:
    """Publish the latest day and the previous month and year as documents."""
    exchange.publish_stored_periods(store, location, as_of)


@command
def query(name: str, data: str, output: str | None) -> None:
    """Run a predefined query."""
    result_df = all_queries()[name](build_session(), data)
    if output is None:
        result_df.show()
    else:
        result_df.write.parquet(output)


@command
def list_queries() -> None:
    """List the predefined queries."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = vars(_build_parser().parse_args(argv))
    function = arguments.pop("function")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("boursework").setLevel(logging.INFO)
    if "store" in arguments:
        arguments["store"] = Store(build_session(), arguments["store"])
    function(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boursework", description="Market data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        for option in inspect.signature(function).parameters:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def _parse_key_value_options(options: Sequence[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options)
