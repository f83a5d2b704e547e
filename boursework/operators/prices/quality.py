"""Find what is missing, wrong or stored twice in the price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursework.functions.dates import calendar_keys, timestamp_sort_key, trading_date
from boursework.functions.numbers import is_finite, safe_divide
from boursework.functions.text import company_code
from boursework.operators.common.versions import get_last_per_key
from boursework.operators.common.watchlist import Watchlist
from boursework.operators.prices.bars import latest_date

_PRICE_COLUMNS = ("open", "high", "low", "close")
_BAR_KEY = ("ticker", "ts")


def validate(prices: DataFrame) -> DataFrame:
    """Add the ``reason`` why a row is bad: 'missing', 'sign' or 'range'; null if it is good."""
    complete = F.col("volume").isNotNull()
    for name in _PRICE_COLUMNS:
        complete &= is_finite(F.col(name))
    below_low = F.least("open", "close") < F.col("low")
    above_high = F.greatest("open", "close") > F.col("high")
    return prices.withColumn(
        "reason",
        F.when(~complete.eqNullSafe(True), "missing")
        .when((F.least(*_PRICE_COLUMNS) <= 0) | (F.col("volume") < 0), "sign")
        .when(below_low | above_high, "range"),
    )


def deduplicate_bars(prices: DataFrame) -> DataFrame:
    """The last stored copy of each bar, with its ``copies`` and whether they differ."""

    def varies(name: str) -> Column:
        partly_null = (F.count(name) > 0) & (F.count(name) < F.count("*"))
        return partly_null | ~F.min(name).eqNullSafe(F.max(name))

    revised = F.greatest(*map(varies, (*_PRICE_COLUMNS, "volume")))
    totals = F.count("*").alias("copies"), revised.alias("revised")
    bars = get_last_per_key(prices, _BAR_KEY, F.col("seq"), *totals)
    return bars.withColumn("date", trading_date("ts"))


def get_latest_fetch_per_bar(prices: DataFrame) -> DataFrame:
    """The copy of each bar that was fetched last."""
    return get_last_per_key(prices, _BAR_KEY, timestamp_sort_key("fetched_at", "seq"))


def audit_refetched_volume(prices: DataFrame) -> DataFrame:
    """For each ticker and month with repeated bars, the volume with and without the repeats."""
    bars = prices.groupBy(*_BAR_KEY).agg(
        F.count("*").alias("copies"),
        F.sum("volume").alias("stored"),
        F.max_by("volume", "seq").alias("net"),
    )
    return (
        bars.groupBy("ticker", *calendar_keys(trading_date("ts"), "month"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("bar_count"),
            F.zeroifnull(F.sum("stored")).alias("stored_volume"),
            F.zeroifnull(F.sum("net")).alias("net_volume"),
        )
        .filter(F.col("row_count") > F.col("bar_count"))
        .withColumn(
            "inflation", safe_divide(F.col("stored_volume"), F.col("net_volume"))
        )
    )


def compute_rollup_lateness(prices: DataFrame, run_day: int = 1) -> DataFrame:
    """For each month, what a rollup on ``run_day`` of the next month would have missed.

    ``max_days_late`` counts from the month's last day: it tells how long repairs must go on.
    """
    days_late = F.datediff(trading_date("fetched_at"), F.last_day("date"))
    rows = prices.withColumn("date", trading_date("ts")).withColumn(
        "days_late", F.when(days_late > run_day, days_late)
    )
    return rows.groupBy(*calendar_keys(F.col("date"), "month")).agg(
        F.count("*").alias("row_count"),
        F.count("days_late").alias("late_rows"),
        F.countDistinct(F.when(F.isnotnull("days_late"), F.col("ticker"))).alias(
            "late_tickers"
        ),
        F.max("days_late").alias("max_days_late"),
    )


def summarize_trading_dates(prices: DataFrame) -> DataFrame:
    """The dates with rows, how many rows and tickers each has, and which is the latest."""
    dates = prices.groupBy(trading_date("ts").alias("date")).agg(
        F.count("*").alias("row_count"), F.countDistinct("ticker").alias("ticker_count")
    )
    # One row per date is left, however large the table is.
    return dates.withColumn(
        "is_latest", F.lead("date").over(Window.orderBy("date")).isNull()
    )


def find_stale_tickers(prices: DataFrame, watchlist: Watchlist) -> DataFrame:
    """The watchlist companies without a row on the table's latest date, and how far they lag."""
    last_dates = (
        prices.groupBy("ticker")
        .agg(trading_date(F.max("ts")).alias("last_date"))
        .withColumn("ticker", company_code(F.col("ticker")))
    )
    latest = latest_date(prices).select("date").scalar()
    return (
        watchlist.tickers.join(last_dates, "ticker", "left")
        .withColumn("days_behind", F.datediff(latest, "last_date"))
        .filter(~F.col("days_behind").eqNullSafe(0))
    )


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """The dates on which anything traded, numbered, each with its two neighbours."""
    dates = (
        prices.filter(F.col("volume") > 0)
        .select(trading_date("ts").alias("date"))
        .distinct()
    )
    in_order = Window.orderBy("date")
    return dates.select(
        "date",
        F.row_number().over(in_order).cast("bigint").alias("day_number"),
        F.lag("date").over(in_order).alias("previous_day"),
        F.lead("date").over(in_order).alias("next_day"),
    )


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """The runs of market days without a row that lie inside each ticker's history."""
    # The calendar bounds both the broadcast table and each ticker's window.
    covered = (
        prices.select("ticker", trading_date("ts").alias("date"))
        .distinct()
        .join(F.broadcast(build_trading_calendar(prices)), "date")
    )
    history = Window.partitionBy("ticker").orderBy("date")
    return covered.select(
        "ticker",
        F.lag("next_day").over(history).alias("gap_start"),
        F.col("previous_day").alias("gap_end"),
        (F.col("day_number") - F.lag("day_number").over(history) - 1).alias(
            "missing_days"
        ),
    ).filter(F.col("missing_days") > 0)
