"""Analyse the stored financial records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursework.functions.dates import timestamp_sort_key
from boursework.functions.numbers import finite_or_null, safe_divide
from boursework.market import METRICS, SCHEDULED_REPORTS, ReportPeriod
from boursework.operators.common.versions import get_last_per_key
from boursework.operators.common.watchlist import Watchlist

REPORT_KEY = ("ticker", "year", "period")


def latest_records(financials: DataFrame) -> DataFrame:
    """Return the latest record per company and period, with the period's ``record_count``."""
    sort_key = timestamp_sort_key("stored_at", "record_id")
    return get_last_per_key(
        financials, REPORT_KEY, sort_key, F.count("*").alias("record_count")
    )


def get_current_reports(financials: DataFrame) -> DataFrame:
    """Return the latest records' metrics, replacing NaN and infinite values with null."""
    metrics = (finite_or_null(F.col(name)).alias(name) for name in METRICS)
    return latest_records(financials).select(*REPORT_KEY, *metrics)


def get_annual_reports(financials: DataFrame) -> DataFrame:
    """Return the latest version of each annual report."""
    return get_current_reports(financials.filter(F.col("period") == "annual"))


def metric_at_year_offset(metric: str, offset: int) -> Column:
    """Return ``metric`` for the same company and period in ``year + offset``, or null."""
    year_window = Window.partitionBy("ticker", "period").orderBy("year")
    return F.max(metric).over(year_window.rangeBetween(offset, offset))


def compute_financial_ratios(reports: DataFrame) -> DataFrame:
    """Compute margins, returns and leverage. A ratio is null unless its denominator is positive."""
    revenue = F.col("revenue")
    profit = F.col("net_profit")
    equity = F.col("total_equity")
    short_term = F.col("short_term_borrowing")
    long_term = F.col("long_term_borrowing")
    debt = F.coalesce(short_term + long_term, short_term, long_term)
    return reports.select(
        *REPORT_KEY,
        safe_divide(F.col("gross_profit"), revenue).alias("gross_margin"),
        safe_divide(profit, revenue).alias("net_margin"),
        safe_divide(profit, F.col("total_assets")).alias("return_on_assets"),
        safe_divide(profit, equity).alias("return_on_equity"),
        safe_divide(debt, equity).alias("debt_to_equity"),
    )


def compute_financial_growth(reports: DataFrame) -> DataFrame:
    """Compute year-over-year growth in revenue, net profit and total assets."""

    def yoy_growth(metric: str) -> Column:
        prior_value = metric_at_year_offset(metric, -1)
        return safe_divide(F.col(metric) - prior_value, F.abs(prior_value))

    return reports.select(
        *REPORT_KEY,
        yoy_growth("revenue").alias("revenue_growth"),
        yoy_growth("net_profit").alias("profit_growth"),
        yoy_growth("total_assets").alias("asset_growth"),
    )


def find_restatements(financials: DataFrame) -> DataFrame:
    """Find metrics that differ between a period's first and latest records."""
    with_sort_key = financials.withColumn(
        "position", timestamp_sort_key("stored_at", "record_id")
    )
    changes = (
        F.struct(
            F.lit(name).alias("metric"),
            F.min_by(name, "position").alias("first_value"),
            F.max_by(name, "position").alias("latest_value"),
        )
        for name in METRICS
    )
    return (
        with_sort_key.groupBy(*REPORT_KEY)
        .agg(
            F.max("stored_at").alias("restated_at"), F.array(*changes).alias("changes")
        )
        .select(*REPORT_KEY, F.inline("changes"), "restated_at")
        .filter(~F.col("first_value").eqNullSafe(F.col("latest_value")))
    )


def compute_filing_completeness(
    financials: DataFrame,
    watchlist: Watchlist,
    periods: Sequence[ReportPeriod] = SCHEDULED_REPORTS,
) -> DataFrame:
    """Count records, and the latest record's non-null metrics, per company and reporting period."""
    expected_periods = F.array(
        *(
            F.struct(F.lit(p.year).alias("year"), F.lit(p.period).alias("period"))
            for p in periods
        )
    )
    non_null_count = F.size(F.array_compact(F.array(*METRICS))).alias("filled_metrics")
    records_in_scope = financials.filter(
        F.col("year").isin([period.year for period in periods])
    )
    counts = latest_records(records_in_scope).select(
        *REPORT_KEY, "record_count", non_null_count
    )
    return (
        watchlist.tickers.select("ticker", F.inline(expected_periods))
        .join(counts, list(REPORT_KEY), "left")
        .fillna({"record_count": 0})
    )
