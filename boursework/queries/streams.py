"""Entry points for the streaming jobs. Each processes all available input and returns its output.

The final daily bars and monthly counts match the batch results, so they share the batch SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from boursework.plans import news, prices
from boursework.queries import sql_parts as sql
from boursework.queries.news_jobs import ARTICLE_COLUMNS
from boursework.sources import downloads, inputs, stored
from boursework.sources.inputs import read_table, read_watchlist, stream_table
from boursework.sources.store import Store
from boursework.streaming import ingest, rollups


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each record from the watchlist's valid responses exactly once."""
    store = Store.scratch(spark)
    responses = stream_table(spark, data_dir, inputs.PRICE_FEED)
    ingest.stream_prices(store, responses, read_watchlist(spark, data_dir))
    return prices.read_ingested_prices(store).select(
        "fetch_id", "pos", "ticker", "ts", *inputs.OHLCV
    )


WATCHLIST_RECORDS_SQL = f"""
WITH {sql.RECORDS}
SELECT fetch_id, pos, ticker, ts, open, high, low, close, volume FROM listed_records
"""


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily OHLCV bars, with no cutoff for late-arriving rows."""
    store = Store.scratch(spark)
    rollups.stream_daily_bars(store, stream_table(spark, data_dir, inputs.PRICES))
    return store.read(stored.BARS_DAILY).drop("year", "month")


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest quote for each ticker."""
    store = Store.scratch(spark)
    rollups.stream_latest_quotes(store, stream_table(spark, data_dir, inputs.PRICES))
    return store.read(stored.LATEST_QUOTES)


LATEST_QUOTES_SQL = """
SELECT ticker, ts, seq, close, volume, count(*) OVER (PARTITION BY ticker) AS quote_count
FROM prices WHERE isfinite(close) AND close > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC) = 1
"""


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of listing pages and return the newly added articles."""
    store = Store.scratch(spark)
    news.load_history(store, read_table(spark, data_dir, inputs.NEWS))
    ingest.stream_news(store, ingest.read_crawl_stream(spark, data_dir))
    return news.read_ingested_news(store).select(*ARTICLE_COLUMNS)


def stream_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly article counts, with no cutoff for late-arriving articles."""
    store = Store.scratch(spark)
    rollups.stream_news_counts(store, stream_table(spark, data_dir, inputs.NEWS))
    return store.read(stored.NEWS_MONTHLY)


def stream_filings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest financial records from incoming downloads, skipping files already processed."""
    store = Store.scratch(spark)
    ingest.stream_filings(
        store,
        files=downloads.stream_downloads(spark, data_dir),
        processed=read_table(spark, data_dir, inputs.PROCESSED_FILES),
        watchlist=read_watchlist(spark, data_dir),
        tag_map=read_table(spark, data_dir, inputs.TAG_MAP),
    )
    return store.read(stored.ARCHIVE_RECORDS)
