"""Daily time series and technical indicators for each ticker.

Raw rows are always aggregated to one per ticker and date first. This bounds each window partition
by the number of dates, even if a skewed ticker holds a third of the raw rows.
"""

import math
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from boursework.functions.dates import timestamp_sort_key, trading_date
from boursework.functions.numbers import is_positive


def ticker_history_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def get_daily_closes(prices: DataFrame) -> DataFrame:
    """Return the last finite, positive ``close`` per ticker and ``date``."""
    return (
        prices.where(is_positive(F.col("close")))
        .withColumn("position", timestamp_sort_key("ts", "seq"))
        .groupBy("ticker", trading_date("ts").alias("date"))
        .agg(F.max_by("close", "position").alias("close"))
    )


def compute_daily_volumes(prices: DataFrame) -> DataFrame:
    """Sum ``volume`` per ticker and ``date``, using each bar's last stored volume if valid."""
    return (
        prices.groupBy("ticker", "ts")
        .agg(F.max_by("volume", "seq").alias("volume"))
        .where(F.col("volume") >= 0)
        .groupBy("ticker", trading_date("ts").alias("date"))
        .agg(F.sum("volume").alias("volume"))
    )


def get_latest_quotes(prices: DataFrame) -> DataFrame:
    """Return each ticker's latest row with a valid close, and its count of valid closes."""
    latest = (
        F.max_by(name, "position").alias(name)
        for name in ("ts", "seq", "close", "volume")
    )
    return (
        prices.where(is_positive(F.col("close")))
        .withColumn("position", timestamp_sort_key("ts", "seq"))
        .groupBy("ticker")
        .agg(*latest, F.count("*").alias("quote_count"))
    )


def with_price_changes(closes: DataFrame) -> DataFrame:
    """Add the previous close, regardless of date gaps, and the relative change from it."""
    return closes.withColumn(
        "prev_close", F.lag("close").over(ticker_history_window())
    ).withColumn("change", F.col("close") / F.col("prev_close") - 1)


def with_moving_averages(
    closes: DataFrame, spans: Sequence[int] = (20, 50, 200)
) -> DataFrame:
    """Add ``mean_<n>``, the simple moving average of the last n closes; null until n are available.

    Spark recomputes a sliding frame for every row, so only the spans' greatest common divisor
    uses one. Each longer sum is built from a few lagged shorter sums.
    """
    window = ticker_history_window()
    base_span = math.gcd(*spans)
    base_sum = F.sum("close").over(window.rowsBetween(1 - base_span, 0))
    sums = closes.withColumn(
        f"sum_{base_span}", F.when(F.row_number().over(window) >= base_span, base_sum)
    )
    for span in sorted(set(spans) - {base_span}):
        step = max(
            divisor
            for divisor in (base_span, *spans)
            if divisor < span and span % divisor == 0
        )
        lagged_sums = (
            F.lag(f"sum_{step}", lag).over(window) for lag in range(step, span, step)
        )
        sums = sums.withColumn(f"sum_{span}", sum(lagged_sums, F.col(f"sum_{step}")))
    means = ((F.col(f"sum_{span}") / span).alias(f"mean_{span}") for span in spans)
    return sums.select(*closes.columns, *means)


def with_exponential_averages(
    closes: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Add ``ema_<n>``, the exponential moving average with smoothing factor 2 / (n + 1).

    The average is seeded with the first close. It is recursive, so a window frame can't express it.
    """

    def add_ema_columns(history: pa.Table) -> pa.Table:
        history = history.sort_by("date")
        close = pd.Series(history["close"].to_numpy())
        for span in spans:
            ema = close.ewm(span=span, adjust=False).mean().to_numpy()
            history = history.append_column(f"ema_{span}", pa.array(ema))
        return history

    ema_fields = (StructField(f"ema_{span}", DoubleType()) for span in spans)
    return closes.groupBy("ticker").applyInArrow(
        add_ema_columns, StructType([*closes.schema, *ema_fields])
    )


def with_rolling_high_low(closes: DataFrame, days: int = 365) -> DataFrame:
    """Add the highest and lowest close over the ``days`` calendar days ending on each date.

    A sliding frame would scan a year of rows for every row. Instead, dates are split into blocks
    of length ``days``. Each range is a prefix of the current block plus a suffix of the previous
    one, so both need only a running min/max. Closes are copied to the next block for the suffix.
    """
    epoch_day = F.unix_date("date")
    is_shifted = F.col("shift") == 1
    replicated = (
        closes.repartition("ticker")
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "block": F.floor(epoch_day / days) + F.col("shift"),
                "offset": F.pmod(epoch_day, days),
            }
        )
    )
    running_window = Window.partitionBy("ticker", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = running_window.orderBy(F.desc("offset"), "shift")
    prefix_window = running_window.orderBy("offset")
    extrema_fns = {"year_high": (F.max, F.greatest), "year_low": (F.min, F.least)}
    suffix_extrema = {
        name: agg_fn(F.when(is_shifted, F.col("close"))).over(suffix_window)
        for name, (agg_fn, _) in extrema_fns.items()
    }
    extrema = {
        name: combine_fn(name, agg_fn("close").over(prefix_window))
        for name, (agg_fn, combine_fn) in extrema_fns.items()
    }
    ranges = (
        replicated.withColumns(suffix_extrema).where(~is_shifted).withColumns(extrema)
    )
    return ranges.select(*closes.columns, *extrema_fns)


def compute_split_adjusted_closes(prices: DataFrame) -> DataFrame:
    """Divide daily closes by ``factor``, the product of the ticker's subsequent split ratios."""
    return (
        _get_last_positive_values(prices, "close", "stock_splits")
        .select(
            "ticker", "date", "close", _future_split_factor("ticker").alias("factor")
        )
        .where(F.col("close").isNotNull())
        .withColumn("adjusted_close", F.try_divide("close", "factor"))
    )


def compute_yearly_dividends(prices: DataFrame) -> DataFrame:
    """Compute total dividends and dividend yield per ticker and year, as of the year's last close.

    Dividends are deduplicated to one per date and adjusted for splits up to that close, so both
    are on the same per-share basis. Years without a close are omitted.
    """
    close_date = F.when(F.col("close").isNotNull(), F.col("date"))
    adjusted_dividend = F.try_divide(
        "dividends", _future_split_factor("ticker", "year")
    )
    return (
        _get_last_positive_values(prices, "close", "stock_splits", "dividends")
        .withColumn("year", F.year("date"))
        .withColumn(
            "last_date", F.max(close_date).over(Window.partitionBy("ticker", "year"))
        )
        .where(F.col("date") <= F.col("last_date"))
        .withColumn("restated", adjusted_dividend)
        .groupBy("ticker", "year")
        .agg(
            F.max("date").alias("date"),
            F.max_by("close", "date").alias("close"),
            F.count("dividends").alias("payout_count"),
            F.coalesce(F.sum("restated"), F.lit(0.0)).alias("dividend"),
        )
        .withColumn("dividend_yield", F.col("dividend") / F.col("close"))
    )


def compute_yearly_risk(closes: DataFrame) -> DataFrame:
    """Compute the volatility of log returns and the maximum drawdown per ticker and year."""
    year_window = Window.partitionBy("ticker", "year").orderBy("date")
    peak = F.max("close").over(year_window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        closes.withColumn("year", F.year("date"))
        .withColumns(
            {
                "log_return": F.log(F.col("close") / F.lag("close").over(year_window)),
                "drawdown": 1 - F.col("close") / peak,
            }
        )
        .groupBy("ticker", "year")
        .agg(
            F.count("*").alias("day_count"),
            F.stddev_samp("log_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def _get_last_positive_values(prices: DataFrame, *columns: str) -> DataFrame:
    """Return each column's last finite, positive value per ticker and ``date``, or null if none."""
    sort_key = F.col("position")
    last_values = (
        F.max_by(c, F.when(is_positive(F.col(c)), sort_key)).alias(c) for c in columns
    )
    return (
        prices.withColumn("position", timestamp_sort_key("ts", "seq"))
        .groupBy("ticker", trading_date("ts").alias("date"))
        .agg(*last_values)
    )


def _future_split_factor(*partition_columns: str) -> Column:
    # Descending order gives an expanding frame, which Spark doesn't recompute for every row.
    descending_window = Window.partitionBy(*partition_columns).orderBy(F.desc("date"))
    future_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.product("stock_splits").over(future_window), F.lit(1.0))
