"""Incrementally update bars, quotes and article counts.

Rows can arrive months late and must still be included, so no watermarks are used. Instead, the
streams avoid state that grows over time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.operators.common.joins import anti_join
from boursework.operators.news.articles import count_articles
from boursework.operators.prices.bars import (
    merge_bars,
    aggregate_partial_bars,
    with_month,
)
from boursework.operators.prices.series import get_latest_quotes
from boursework.sources import stored
from boursework.sources.store import Store
from boursework.sources.tables import Table
from boursework.streaming.runner import ingest_incremental


def stream_daily_bars(store: Store, prices: DataFrame) -> None:
    """Merge each micro-batch of prices into the daily bars for the affected dates.

    A streaming aggregation would have to keep every historical bar in state. The bars are kept in
    the bar table instead, and this stream must be its only writer.
    """
    table = stored.LIVE_BARS_DAILY
    store.claim(table, "stream")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            # Skip bars that already include this batch so that replays are idempotent.
            pending = anti_join(
                updates, existing.filter(F.col("batch_id") >= batch_id), table.key
            )
            bars = merge_bars(existing.drop("batch_id").unionByName(pending), table.key)
            return with_month(bars, F.col("date")).withColumn(
                "batch_id", F.lit(batch_id)
            )

        partial_bars = with_month(
            aggregate_partial_bars(batch_df, "day"), F.col("date")
        )
        if store.exists(table):
            store.merge(table, partial_bars, merge_updates)
        else:
            store.replace(table, partial_bars.withColumn("batch_id", F.lit(batch_id)))

    ingest_incremental(prices, process_batch, store.progress_folder(table.name))


def stream_latest_quotes(store: Store, prices: DataFrame) -> None:
    """Upsert the latest quote for each ticker. Streaming state is one row per ticker."""
    _upsert_changes(store, stored.LATEST_QUOTES, get_latest_quotes(prices))


def stream_news_counts(store: Store, news: DataFrame) -> None:
    """Upsert the monthly article counts. Streaming state is one row per month."""
    _upsert_changes(store, stored.NEWS_MONTHLY, count_articles(news, "month"))


def _upsert_changes(store: Store, table: Table, aggregated_df: DataFrame) -> None:
    def process_batch(updates: DataFrame, _batch_id: int) -> None:
        store.upsert(table, updates)

    ingest_incremental(aggregated_df, process_batch, store.progress_folder(table.name))
