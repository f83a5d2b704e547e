"""Entry points for the price jobs. Each runs a job and returns its output."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.folders import new_temp_path
from boursework.operators.prices import bars, fields
from boursework.plans import prices
from boursework.queries import sql_parts as sql
from boursework.sources import documents, provider, stored
from boursework.sources.inputs import (
    OHLCV,
    PRICES,
    PRICE_FEED,
    read_table,
    read_watchlist,
)
from boursework.sources.store import Store


def price_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest provider responses for the watchlist and return the newly added bars."""
    store, responses = _prepare_store_and_responses(spark, data_dir)
    prices.ingest_prices(store, responses)
    columns = ["ticker", "ts", *OHLCV, "dividends", "stock_splits", "fetched_at"]
    return prices.read_ingested_prices(store).select(*columns)


NEW_BARS_SQL = f"""
WITH {sql.RECORDS}
SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits, fetched_at
FROM listed_records ANTI JOIN prices USING (ticker, ts)
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at, fetch_id, pos) = 1
"""


def provider_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field of the watchlist's raw provider records, with its type and value."""
    store = Store.scratch(spark)
    source = provider.create_replay_source(read_table(spark, data_dir, PRICE_FEED))
    prices.ingest_raw_records(store, source(read_watchlist(spark, data_dir)))
    return fields.explode_fields(store.read(stored.PROVIDER_RECORDS))


def daily_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all watchlist responses and return each ticker's OHLCV bar for the latest date."""
    store, responses = _prepare_store_and_responses(spark, data_dir)
    prices.run_daily(store, responses)
    return store.read(stored.BARS_DAILY).drop("year", "month")


LATEST_DAY_BARS_SQL = f"""
WITH {sql.RECORDS},
combined AS (
    SELECT * EXCLUDE seq, timezone('Asia/Jakarta', ts)::DATE AS date,
        row_number() OVER (ORDER BY seq NULLS LAST, fetched_at, fetch_id, pos) AS seq
    FROM (FROM prices UNION ALL BY NAME FROM listed_records)
)
SELECT ticker, date, {sql.OHLCV_AGGREGATES}
FROM combined WHERE date = (SELECT max(date) FROM combined) GROUP BY ALL
"""


def monthly_price_job(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Compute each ticker's OHLCV bar for the month before ``as_of``."""
    store = Store.scratch(spark)
    prices.roll_up_period(store, "month", as_of, read_table(spark, data_dir, PRICES))
    return store.read(stored.BARS_MONTHLY)


PREVIOUS_MONTH_BARS_SQL = f"""
WITH {sql.DATED}
SELECT ticker, {sql.MONTH}, {sql.OHLCV_AGGREGATES}
FROM dated WHERE date BETWEEN '2025-05-01' AND '2025-05-31' GROUP BY ALL
"""


def yearly_price_job(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Compute each ticker's OHLCV bar for the year before ``as_of``."""
    store = Store.scratch(spark)
    prices.roll_up_period(store, "year", as_of, read_table(spark, data_dir, PRICES))
    return store.read(stored.BARS_YEARLY)


PREVIOUS_YEAR_BARS_SQL = f"""
WITH {sql.DATED}
SELECT ticker, {sql.YEAR}, {sql.OHLCV_AGGREGATES} FROM dated WHERE year(date) = 2024 GROUP BY ALL
"""


def late_rollup_repair(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Recompute the monthly bars for months with rows fetched at or after ``cut_off``."""
    store = Store.scratch(spark)
    history = read_table(spark, data_dir, PRICES)
    is_new = F.col("fetched_at") >= cut_off
    prices.roll_up_history(store, "month", history.filter(~is_new))
    return prices.repair_monthly_bars(store, history, arrived=history.filter(is_new))


REPAIRED_MONTHS_SQL = f"""
WITH {sql.DATED},
bars AS (
    SELECT ticker, {sql.MONTH}, {sql.OHLCV_AGGREGATES},
        count(*) FILTER (fetched_at >= TIMESTAMPTZ '2025-04-01 00:00:00Z') AS added_rows
    FROM dated GROUP BY ALL
)
FROM bars QUALIFY sum(added_rows) OVER (PARTITION BY year, month) > 0
"""


def price_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the history and return each bar's latest fetch and merge action."""
    store = Store.scratch(spark)
    prices.merge_corrections(
        store,
        read_table(spark, data_dir, PRICES),
        read_table(spark, data_dir, PRICE_FEED),
    )
    return store.read(stored.CURRENT_PRICES).select(
        "ticker", "ts", *OHLCV, "fetched_at", "action"
    )


CORRECTED_PRICES_SQL = f"""
WITH {sql.RECORDS}
SELECT ticker, ts, open, high, low, close, volume, fetched_at,
    CASE WHEN seq IS NOT NULL THEN 'kept'
         WHEN count(seq) OVER (PARTITION BY ticker, ts) > 0 THEN 'updated'
         ELSE 'inserted' END AS action
FROM (FROM prices UNION ALL BY NAME FROM records)
QUALIFY row_number() OVER (
    PARTITION BY ticker, ts ORDER BY fetched_at DESC, fetch_id DESC NULLS LAST, pos DESC, seq DESC
) = 1
"""


def prices_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices to one row per bar, with the number of copies and whether they differ."""
    store = Store.scratch(spark)
    prices.compact_prices(store, read_table(spark, data_dir, PRICES))
    columns = ["ticker", "ts", "date", "seq", *OHLCV, "copies", "revised"]
    return store.read(stored.COMPACTED_PRICES).select(*columns)


COMPACTED_PRICES_SQL = f"""
WITH {sql.DATED}
SELECT ticker, ts, date, seq, open, high, low, close, volume, count(*) OVER bar AS copies,
    count(DISTINCT (open, high, low, close, volume)::VARCHAR) OVER bar > 1 AS revised
FROM dated WINDOW bar AS (PARTITION BY ticker, ts) QUALIFY seq = max(seq) OVER bar
"""


def price_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that produce no price record, with the failure reason."""
    store = Store.scratch(spark)
    prices.route_responses(store, read_table(spark, data_dir, PRICE_FEED))
    return store.read(stored.FAILED_RESPONSES).select(
        "fetch_id", "ticker", "fetched_at", "reason"
    )


FAILED_RESPONSES_SQL = f"""
WITH {sql.RESPONSES}
SELECT fetch_id, ticker, fetched_at, reason FROM responses WHERE reason IS NOT NULL
"""


def price_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored price rows with missing or invalid values, with the failure reason."""
    store = Store.scratch(spark)
    prices.validate_prices(store, read_table(spark, data_dir, PRICES))
    return store.read(stored.INVALID_PRICES).select("seq", "ticker", "ts", "reason")


INVALID_PRICES_SQL = """
SELECT seq, ticker, ts, CASE
    WHEN len([p FOR p IN [open, high, low, close] IF isfinite(p)]) < 4 OR volume IS NULL
        THEN 'missing'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 THEN 'sign'
    WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'range'
END AS reason
FROM prices WHERE reason IS NOT NULL
"""


def collection_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prices to a JSON document collection, read them back and compute monthly bars."""
    options = {"path": new_temp_path(spark)}
    documents.write_collection(
        read_table(spark, data_dir, PRICES), "prices", "json", options
    )
    return bars.aggregate_ohlcv(
        documents.read_collection(spark, "prices", "json", options), "month"
    )


def _prepare_store_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[Store, DataFrame]:
    store = Store.scratch(spark)
    prices.load_history(store, read_table(spark, data_dir, PRICES))
    source = provider.create_replay_source(read_table(spark, data_dir, PRICE_FEED))
    return store, source(read_watchlist(spark, data_dir))
