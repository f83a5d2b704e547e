"""Run every price, news and filings job against one store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.market import SCHEDULED_REPORTS, ReportPeriod
from boursework.operators.common.batches import union_batches
from boursework.operators.news.summarizers import Summarizer, key_sentences
from boursework.plans import filings, news, prices
from boursework.plans.concurrency import run_concurrently
from boursework.sources import inputs, provider, stored
from boursework.sources.store import Store
from boursework.sources.tables import Table

REFRESHED_TABLES = (
    stored.PRICES,
    stored.BARS_DAILY,
    stored.BARS_MONTHLY,
    stored.BARS_YEARLY,
    stored.NEWS,
    stored.NEWS_MONTHLY,
    stored.NEWS_YEARLY,
    stored.FINANCIALS,
)


def full_refresh(
    store: Store,
    input_folder: str,
    as_of: date | None = None,
    seasons: Sequence[ReportPeriod] = SCHEDULED_REPORTS,
    model: Summarizer = key_sentences,
) -> None:
    """Ingest everything in the input folder, then roll up the periods before ``as_of``.

    The price, news and filing jobs write to separate tables, so they run concurrently. Every step
    is idempotent; call this again to resume an interrupted run.
    """

    def read_input(table: Table) -> DataFrame:
        return inputs.read_table(store.spark, input_folder, table)

    filing_inputs = filings.Filings.read(store.spark, input_folder)

    def refresh_prices() -> None:
        prices.load_history(store, read_input(inputs.PRICES))
        responses = provider.create_replay_source(read_input(inputs.PRICE_FEED))(
            filing_inputs.watchlist
        )
        prices.ingest_prices(store, responses)
        run_concurrently(
            store.spark,
            lambda: prices.roll_up_latest_day(store),
            lambda: prices.roll_up_period(store, "month", as_of),
            lambda: prices.roll_up_period(store, "year", as_of),
        )

    def refresh_news() -> None:
        news.load_history(store, read_input(inputs.NEWS))
        news.ingest_news(store, news.Crawl.read(store.spark, input_folder), model)
        news.roll_up_period_counts(store, "month", as_of)
        news.roll_up_period_counts(store, "year", as_of)

    def refresh_filings() -> None:
        filings.load_history(store, read_input(inputs.FINANCIALS))
        filings.ingest_filings(store, filing_inputs, seasons)

    run_concurrently(store.spark, refresh_prices, refresh_news, refresh_filings)


def backfill(store: Store, price_history: DataFrame, news_history: DataFrame) -> None:
    """Write monthly and yearly rollups for all periods, including any missed by scheduled runs."""
    run_concurrently(
        store.spark,
        lambda: prices.roll_up_history(store, "month", price_history),
        lambda: prices.roll_up_history(store, "year", price_history),
        lambda: news.roll_up_history_counts(store, "month", news_history),
        lambda: news.roll_up_history_counts(store, "year", news_history),
    )


def count_table_rows(
    store: Store, tables: Sequence[Table] = REFRESHED_TABLES
) -> DataFrame:
    """Return the row count of each table."""
    return union_batches(
        *(
            store.read(table).agg(
                F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
            )
            for table in tables
        )
    )
