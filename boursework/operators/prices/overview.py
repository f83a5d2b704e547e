"""Market-wide statistics: top movers, breadth, coverage and liquidity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boursework.functions.dates import calendar_keys, trading_date

# Theta sketches keep 2^14 hashes: exact up to that cardinality, with 0.8% standard error above it.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def get_top_movers(price_changes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers per date from the output of ``with_price_changes``.

    Spark applies the limit in each task before the shuffle, so no task has to receive all the
    tickers for a date.
    """
    ratio = F.col("ratio")
    rank_window = Window.partitionBy("date", "side").orderBy("distance", "ticker")
    return (
        price_changes.withColumn("ratio", F.col("close") / F.col("prev_close"))
        .filter(ratio != 1)
        .withColumns(
            {
                "side": F.when(ratio > 1, "gainer").otherwise("loser"),
                "distance": F.when(ratio > 1, -ratio).otherwise(ratio),
            }
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("date", "side", "rank", "ticker", "close", "ratio")
    )


def compute_market_breadth(price_changes: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged tickers per date, with the advance-decline line."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    daily_counts = price_changes.groupBy("date").agg(
        F.count_if(close > prev_close).alias("advancers"),
        F.count_if(close < prev_close).alias("decliners"),
        F.count_if(close == prev_close).alias("unchanged"),
    )
    # The unpartitioned window is safe: there is one row per date regardless of market size.
    net_advances = F.col("advancers") - F.col("decliners")
    return daily_counts.withColumn(
        "balance", F.sum(net_advances).over(Window.orderBy("date"))
    )


def approx_coverage(prices: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct ticker and bar counts per month and year.

    The table is scanned once and only sketches are shuffled; monthly sketches are merged per year.
    """
    monthly_sketches = prices.groupBy(
        F.trunc(trading_date("ts"), "month").alias("start")
    ).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
        F.theta_sketch_agg(F.xxhash64("ticker", "ts"), _SKETCH_BITS).alias("bars"),
    )
    year, month = F.year("start"), F.month("start")
    periods = F.array(
        F.format_string("%04d-%02d", year, month), F.format_string("%04d", year)
    )
    ticker_count, bar_count = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS))
        for name in ("tickers", "bars")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            ticker_count.alias("ticker_count"),
            bar_count.alias("bar_count"),
        )
    )


def approx_volume_quantiles(volumes: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily volume for each month."""
    quantiles = F.percentile_approx("volume", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return volumes.groupBy(*calendar_keys(F.col("date"), "month")).agg(
        F.count("*").alias("value_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )
