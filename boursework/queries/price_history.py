"""Price history queries: price records, OHLCV bars and completeness reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boursework.functions.dates import get_previous_period
from boursework.operators.prices import bars, feed, overview, quality
from boursework.queries import sql_parts as sql
from boursework.sources import provider
from boursework.sources.inputs import PRICES, PRICE_FEED, read_table, read_watchlist


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records from all valid responses, even when their fields differ."""
    parsed = feed.parse_responses(read_table(spark, data_dir, PRICE_FEED))
    return feed.extract_price_records(parsed).drop("fetched_at")


FEED_RECORDS_SQL = f"WITH {sql.RECORDS} SELECT * EXCLUDE fetched_at FROM records"


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's price records for the watchlist, tagged with their ticker."""
    source = provider.create_replay_source(read_table(spark, data_dir, PRICE_FEED))
    return feed.extract_price_records(
        feed.parse_responses(source(read_watchlist(spark, data_dir)))
    )


FETCHED_RECORDS_SQL = f"WITH {sql.RECORDS} FROM listed_records"


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp and trading date in the price history."""
    return bars.latest_date(read_table(spark, data_dir, PRICES))


LATEST_DATE_SQL = (
    f"WITH {sql.DATED} SELECT max(ts) AS last_ts, max(date) AS date FROM dated"
)


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored price rows for the latest trading date."""
    return bars.filter_latest_day(read_table(spark, data_dir, PRICES))


LATEST_DAY_ROWS_SQL = f"""
WITH {sql.DATED} SELECT * EXCLUDE date FROM dated WHERE date = (SELECT max(date) FROM dated)
"""


def previous_month_rows(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Return the stored price rows for the month before ``as_of``."""
    return bars.rows_in_period(
        read_table(spark, data_dir, PRICES), get_previous_period(as_of, "month")
    )


PREVIOUS_MONTH_ROWS_SQL = f"""
WITH {sql.DATED} SELECT * EXCLUDE date FROM dated WHERE date BETWEEN '2025-05-01' AND '2025-05-31'
"""


def previous_year_rows(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the stored price rows for the year before ``as_of``."""
    return bars.rows_in_period(
        read_table(spark, data_dir, PRICES), get_previous_period(as_of, "year")
    )


PREVIOUS_YEAR_ROWS_SQL = f"""
WITH {sql.DATED} SELECT * EXCLUDE date FROM dated WHERE year(date) = 2024
"""


def ohlcv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices into daily OHLCV bars per ticker."""
    return bars.aggregate_ohlcv(read_table(spark, data_dir, PRICES), "day")


DAILY_BARS_SQL = f"WITH {sql.DATED} SELECT ticker, date, {sql.OHLCV_AGGREGATES} FROM dated GROUP BY ALL"


def ohlcv_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices into monthly OHLCV bars per ticker."""
    return bars.aggregate_ohlcv(read_table(spark, data_dir, PRICES), "month")


MONTHLY_BARS_SQL = f"WITH {sql.DATED} SELECT ticker, {sql.MONTH}, {sql.OHLCV_AGGREGATES} FROM dated GROUP BY ALL"


def ohlcv_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices into yearly OHLCV bars per ticker."""
    return bars.aggregate_ohlcv(read_table(spark, data_dir, PRICES), "year")


YEARLY_BARS_SQL = f"WITH {sql.DATED} SELECT ticker, {sql.YEAR}, {sql.OHLCV_AGGREGATES} FROM dated GROUP BY ALL"


def trading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading date in the price history with its row and ticker counts."""
    return quality.summarize_trading_dates(read_table(spark, data_dir, PRICES))


TRADING_DATES_SQL = f"""
WITH {sql.DATED}
SELECT date, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
    date = (SELECT max(date) FROM dated) AS is_latest
FROM dated GROUP BY date
"""


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist tickers with no price on the latest trading date."""
    return quality.find_stale_tickers(
        read_table(spark, data_dir, PRICES), read_watchlist(spark, data_dir)
    )


STALE_TICKERS_SQL = f"""
WITH {sql.DATED}, {sql.COMPANIES}
SELECT companies.ticker, max(date) AS last_date,
    ((SELECT max(date) FROM dated) - max(date))::INT AS days_behind
FROM companies LEFT JOIN dated ON dated.ticker = companies.ticker || '.JK'
GROUP BY companies.ticker HAVING days_behind IS DISTINCT FROM 0
"""


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trading days to refetch for each ticker."""
    return quality.find_price_gaps(read_table(spark, data_dir, PRICES))


PRICE_GAPS_SQL = f"""
WITH {sql.DATED},
market_days AS (SELECT DISTINCT date FROM dated WHERE volume > 0),
covered AS (
    SELECT *, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS resumed
    FROM (SELECT DISTINCT ticker, date FROM dated SEMI JOIN market_days USING (date))
)
SELECT ticker, min(day.date) AS gap_start, max(day.date) AS gap_end, count(*) AS missing_days
FROM covered JOIN market_days AS day ON day.date > covered.date AND day.date < resumed
GROUP BY ticker, covered.date
"""


def refetch_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate bars from refetches inflate each ticker's monthly volume."""
    return quality.audit_refetched_volume(read_table(spark, data_dir, PRICES))


VOLUME_INFLATION_SQL = f"""
WITH {sql.DATED},
marked AS (SELECT *, seq = max(seq) OVER (PARTITION BY ticker, ts) AS is_last FROM dated),
months AS (
    SELECT ticker, {sql.MONTH}, count(*) AS row_count, count(DISTINCT ts) AS bar_count,
        coalesce(sum(volume), 0)::BIGINT AS stored_volume,
        coalesce(sum(volume) FILTER (is_last), 0)::BIGINT AS net_volume
    FROM marked GROUP BY ALL
)
SELECT *, if(net_volume > 0, stored_volume / net_volume, NULL) AS inflation
FROM months WHERE row_count > bar_count
"""


def rollup_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's late-arriving rows and report their maximum delay after month end."""
    return quality.compute_rollup_lateness(read_table(spark, data_dir, PRICES))


ROLLUP_LATENESS_SQL = f"""
WITH {sql.DATED},
delays AS (
    SELECT *, timezone('Asia/Jakarta', fetched_at)::DATE - last_day(date) AS days_late FROM dated
)
SELECT {sql.MONTH}, count(*) AS row_count, count(*) FILTER (days_late > 1) AS late_rows,
    count(DISTINCT ticker) FILTER (days_late > 1) AS late_tickers,
    max(days_late) FILTER (days_late > 1)::INT AS max_days_late
FROM delays GROUP BY ALL
"""


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts for each month and year."""
    return overview.approx_coverage(read_table(spark, data_dir, PRICES))
