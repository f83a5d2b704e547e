"""Schemas and readers for the input tables: crawler output, configuration and historical data.

An input folder contains one Parquet file or folder per table, named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from boursework.market import METRICS
from boursework.operators.common.batches import repartition_for_parsing
from boursework.operators.common.watchlist import Watchlist
from boursework.sources.tables import Table

OHLCV = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}
METRIC_COLUMNS = dict.fromkeys(METRICS, "double")

WATCHLIST = Table("watchlist", {"priority": "bigint", "ticker": "string"})
TAG_MAP = Table("tag_map", {"metric": "string", "concept": "string", "priority": "int"})

PRICES = Table(
    "prices",
    {
        "seq": "bigint",
        "ticker": "string",
        "ts": "timestamp",
        **OHLCV,
        "dividends": "double",
        "stock_splits": "double",
        "fetched_at": "timestamp",
    },
)
PRICE_FEED = Table(
    "price_feed",
    {
        "fetch_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp",
        "error": "string",
        "payload": "string",
    },
)

NEWS = Table(
    "news",
    {
        "news_id": "bigint",
        "title": "string",
        "url": "string",
        "date_text": "string",
        "body": "string",
        "stored_at": "timestamp",
    },
)
NEWS_LISTINGS = Table(
    "news_listings",
    {
        "capture_id": "bigint",
        "section": "string",
        "run_at": "timestamp",
        "page": "int",
        "url": "string",
        "html": "string",
    },
)
ARTICLE_PAGES = Table(
    "article_pages", {"url": "string", "fetched_at": "timestamp", "html": "string"}
)

FILING_LISTINGS = Table(
    "filing_listings",
    {
        "listing_id": "bigint",
        "page_url": "string",
        "year": "int",
        "period_code": "string",
        "security_type": "string",
        "html": "string",
    },
)
FILING_ARCHIVES = Table(
    "filing_archives",
    {
        "path": "string",
        "modified": "timestamp",
        "source_url": "string",
        "content": "binary",
    },
)
DOWNLOAD_LOG = Table("download_log", {"path": "string", "source_url": "string"})
PROCESSED_FILES = Table(
    "processed_files", {"path": "string", "processed_at": "timestamp"}
)
XBRL_DOCS = Table("xbrl_docs", {"doc_id": "string", "xml": "string"})
FINANCIALS = Table(
    "financials",
    {
        "record_id": "bigint",
        "ticker": "string",
        "year": "int",
        "period": "string",
        "stored_at": "timestamp",
        **METRIC_COLUMNS,
    },
)

# Approximate input size per micro-batch when a stream processes a backlog.
BATCH_BYTES = 256 << 30


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")


def read_for_parsing(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an input table that is expensive to parse, repartitioning if needed to use all cores.

    The table is only shuffled if it has fewer splits than cores, keyed on its unique first column.
    """
    df = read_table(spark, folder, table)
    return repartition_for_parsing(df, df.columns[0])


def read_watchlist(spark: SparkSession, folder: str) -> Watchlist:
    """Read the watchlist of tracked companies."""
    return Watchlist(read_table(spark, folder, WATCHLIST))


def stream_table(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream of incoming files."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    pattern = f"{folder}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)
