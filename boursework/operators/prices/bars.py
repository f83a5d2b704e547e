"""OHLCV (open, high, low, close, volume) bar aggregation and date filters for price rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.functions.dates import (
    Grain,
    DateRange,
    calendar_keys,
    timestamp_sort_key,
    trading_date,
)
from boursework.market import TIME_ZONE
from boursework.operators.common.rowwise import get_columns_except

_OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

# The (ts, seq) sort keys of a bar's first and last rows.
_BOUNDARY_COLUMNS = ("opened", "closed")


def aggregate_ohlcv(prices: DataFrame, grain: Grain, tz: str = TIME_ZONE) -> DataFrame:
    """Aggregate prices into one bar per ticker and day, month or year in the exchange time zone.

    Open and close come from the first and last rows by ``ts`` and ``seq``, even if null. High,
    low and volume ignore nulls. Rows are not deduplicated.
    """
    return aggregate_partial_bars(prices, grain, tz).drop(*_BOUNDARY_COLUMNS)


def aggregate_partial_bars(
    prices: DataFrame, grain: Grain, tz: str = TIME_ZONE
) -> DataFrame:
    """Aggregate bars, keeping their first and last sort keys to support incremental merges."""
    period_keys = calendar_keys(trading_date("ts", tz), grain)
    df = prices.select(
        "ticker",
        *period_keys,
        *_OHLCV_COLUMNS,
        timestamp_sort_key("ts", "seq").alias("position"),
    )
    keys = get_columns_except(df, *_OHLCV_COLUMNS, "position")
    return df.groupBy(*keys).agg(*_ohlcv_aggregates("position", "position"))


def merge_bars(partial_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial bars built from disjoint rows into one partial bar per key."""
    return partial_bars.groupBy(*keys).agg(*_ohlcv_aggregates(*_BOUNDARY_COLUMNS))


def latest_date(prices: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Return one row with the table's latest timestamp, ``last_ts``, and its trading ``date``."""
    latest = prices.agg(F.max("ts").alias("last_ts"))
    return latest.withColumn("date", trading_date("last_ts", tz))


def filter_latest_day(prices: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Filter to the latest date in the whole table. Tickers with no rows that day are excluded."""
    local_midnight = F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86_400)
    day_start = latest_date(prices, tz).select(F.to_utc_timestamp(local_midnight, tz))
    return prices.filter(F.col("ts") >= day_start.scalar())


def rows_in_period(
    prices: DataFrame, period: DateRange, tz: str = TIME_ZONE
) -> DataFrame:
    """Return the rows whose ``ts`` falls in the period, regardless of fetch time."""
    return prices.filter(period.holds_instant(F.col("ts"), tz))


def filter_by_months(
    prices: DataFrame, months: Collection[tuple[int, int]]
) -> DataFrame:
    """Filter to the given months, using range predicates so the scan can skip other files."""
    predicates = [
        DateRange.month(*month).holds_instant(F.col("ts")) for month in sorted(months)
    ]
    return prices.filter(_any_of(predicates))


def with_month(df: DataFrame, date_col: Column | None = None) -> DataFrame:
    """Add the ``year`` and ``month`` of ``date_col``, by default the trading date of ``ts``."""
    date_col = trading_date("ts") if date_col is None else date_col
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain causes deep recursion in Spark."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def _ohlcv_aggregates(open_sort_key: str, close_sort_key: str) -> list[Column]:
    return [
        F.min_by("open", open_sort_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_sort_key).alias("close"),
        F.sum("volume").alias("volume"),
        F.min(open_sort_key).alias("opened"),
        F.max(close_sort_key).alias("closed"),
    ]
