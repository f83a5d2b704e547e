"""Views that combine a company's prices, reports and news.

The as-of joins here are unions followed by a window. Both sides are first reduced to one row per
ticker and date, so window size is bounded by the number of dates and no range join is needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boursework.functions.dates import calendar_keys, timestamp_sort_key, trading_date
from boursework.functions.numbers import is_positive
from boursework.functions.text import company_code, to_price_symbol
from boursework.operators.common.batches import union_batches
from boursework.operators.common.joins import salted_join
from boursework.operators.common.ranking import with_ranks
from boursework.operators.common.reuse import materialized
from boursework.operators.common.watchlist import Watchlist
from boursework.operators.filings.fundamentals import (
    get_annual_reports,
    compute_financial_ratios,
)
from boursework.operators.news.mentions import (
    extract_dated_mentions,
    extract_ticker_mentions,
)
from boursework.operators.prices.bars import aggregate_ohlcv
from boursework.operators.prices.series import get_daily_closes, with_price_changes


def build_company_snapshot(
    watchlist: Watchlist, prices: DataFrame, financials: DataFrame, news: DataFrame
) -> DataFrame:
    """Return one row per watchlist company with its latest price change, report and headline."""
    closes = get_daily_closes(
        watchlist.join(_key_by_company(prices), "left_semi", spread_by=["seq"])
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("date"))
    )
    price_changes = with_price_changes(
        closes.withColumn("age", recency_rank).filter("age <= 2")
    ).filter("age = 1")
    latest_change = price_changes.drop("age", "prev_close").withColumnRenamed(
        "date", "last_date"
    )

    report_order = F.struct(
        "year", F.col("period") == "annual", "stored_at", "record_id"
    )
    report = F.struct(
        F.col("year").alias("report_year"),
        F.col("period").alias("report_period"),
        "revenue",
        "net_profit",
    )
    latest_report = (
        financials.groupBy("ticker")
        .agg(F.max_by(report, report_order).alias("report"))
        .select("ticker", "report.*")
    )

    news_coverage = (
        extract_ticker_mentions(news, watchlist, "title", "stored_at")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("article_count"),
            F.max_by("title", F.struct("stored_at", "news_id")).alias("latest_title"),
        )
    )
    return (
        watchlist.tickers.join(latest_change, "ticker", "left")
        .join(latest_report, "ticker", "left")
        .join(news_coverage, "ticker", "left")
        .fillna({"article_count": 0})
    )


def aggregate_monthly_ticker_activity(
    watchlist: Watchlist, prices: DataFrame, news: DataFrame
) -> DataFrame:
    """Return close, volume and article count per watchlist company and month with any activity."""
    join_key = ["ticker", "year", "month"]
    bars = _key_by_company(aggregate_ohlcv(prices, "month")).select(
        *join_key, "close", "volume"
    )
    news_coverage = (
        extract_dated_mentions(news, watchlist)
        .groupBy("ticker", *calendar_keys(F.col("date"), "month"))
        .agg(F.count("*").alias("article_count"))
    )
    return (
        watchlist.join(bars, "left_semi", spread_by=["year", "month"])
        .join(news_coverage, join_key, "full")
        .fillna({"article_count": 0})
    )


def compute_news_price_reaction(
    news: DataFrame, watchlist: Watchlist, prices: DataFrame
) -> DataFrame:
    """Compute each mention's return from the last close before its date to the first on or after it."""
    mentions = materialized(
        extract_dated_mentions(news, watchlist).select("news_id", "ticker", "date")
    )
    news_days = mentions.select("ticker", "date").distinct()
    timeline = union_batches(news_days, _key_by_company(get_daily_closes(prices)))

    # A news row has a null close, so it sorts before the price row for the same date.
    as_of_window = Window.partitionBy("ticker").rowsBetween(
        Window.unboundedPreceding, 0
    )
    nearest_close = F.last("close", ignorenulls=True)
    adjacent_closes = timeline.withColumns(
        {
            "close_before": nearest_close.over(as_of_window.orderBy("date", "close")),
            "close_after": nearest_close.over(
                as_of_window.orderBy(F.desc("date"), F.desc("close"))
            ),
        }
    ).filter(F.col("close").isNull())

    reaction = F.col("close_after") / F.col("close_before") - 1
    return salted_join(
        mentions, adjacent_closes, ["ticker", "date"], "inner", spread_by=["news_id"]
    ).select(
        "news_id",
        "ticker",
        "date",
        "close_before",
        "close_after",
        reaction.alias("reaction"),
    )


def join_financials_as_of(prices: DataFrame, financials: DataFrame) -> DataFrame:
    """Join each daily close to the latest annual report stored on or before that date."""
    # Structs compare field by field, so a late report for an older year never replaces a newer year.
    report = F.struct("year", "stored_at", "record_id", "net_profit", "total_equity")
    reports_by_date = (
        financials.filter(F.col("period") == "annual")
        .groupBy(
            to_price_symbol("ticker").alias("ticker"),
            trading_date("stored_at").alias("date"),
        )
        .agg(F.max(report).alias("report"))
    )
    # A report row has a null close, so it sorts before the price row for the same date.
    as_of_window = Window.partitionBy("ticker").orderBy("date", "close")
    latest_report = F.max("report").over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_batches(get_daily_closes(prices), reports_by_date)
        .withColumn("known", latest_report)
        .filter(F.col("close").isNotNull())
        .select(
            "ticker",
            "date",
            "close",
            "known.record_id",
            F.col("known.year").alias("report_year"),
            "known.net_profit",
            "known.total_equity",
        )
    )


def rank_by_roe_and_return(financials: DataFrame, prices: DataFrame) -> DataFrame:
    """Rank each year's companies by return on equity and by price performance, best first."""
    profitability = compute_financial_ratios(get_annual_reports(financials)).select(
        "ticker", "year", "return_on_equity"
    )
    performance = (
        prices.filter(is_positive(F.col("close")))
        .withColumn("position", timestamp_sort_key("ts", "seq"))
        .groupBy("ticker", *calendar_keys(trading_date("ts"), "year"))
        .agg(
            (F.max_by("close", "position") / F.min_by("close", "position")).alias(
                "price_ratio"
            )
        )
    )
    companies = profitability.filter(F.col("return_on_equity").isNotNull()).join(
        _key_by_company(performance), ["ticker", "year"]
    )
    measures = {
        "profit_rank": -F.col("return_on_equity"),
        "return_rank": -F.col("price_ratio"),
    }
    ranked = with_ranks(companies, ["year"], measures)
    return ranked.withColumns({name: F.col(name).cast("int") for name in measures})


def _key_by_company(df: DataFrame) -> DataFrame:
    """Key price rows by company code, dropping symbols from other exchanges."""
    return df.withColumn("ticker", company_code(F.col("ticker"))).dropna(
        subset=["ticker"]
    )
