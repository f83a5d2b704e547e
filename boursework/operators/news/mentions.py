"""Match articles, which have no ticker column, to the watchlist companies they mention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boursework.functions.dates import news_date, trading_date
from boursework.market import NEWS_SITE, NewsSite
from boursework.operators.common.graph import connected_components
from boursework.operators.common.joins import salted_join
from boursework.operators.common.watchlist import Watchlist
from boursework.operators.news.articles import filter_first_copies

# Capacity of the frequent-items sketch. Counts are exact for fewer distinct tickers than this, and
# otherwise overestimated by at most 0.03% of the year's total.
_MAX_TRACKED_TICKERS = 10_000


def extract_ticker_mentions(
    news: DataFrame, watchlist: Watchlist, *keep_cols: str
) -> DataFrame:
    """Return one row per article and ticker that appears as a whole word in its title or body.

    Includes ``mention_count``, ``in_title`` and the news columns in ``keep_cols``. Bodies are
    searched map-side and are never shuffled.
    """
    title_words, body_words = (
        watchlist.candidate_words(F.coalesce(name, F.lit("")))
        for name in ("title", "body")
    )
    stacked_words = F.stack(
        F.lit(2), F.lit(True), title_words, F.lit(False), body_words
    )
    words = news.select(
        "news_id", *keep_cols, stacked_words.alias("in_title", "words")
    ).select("news_id", *keep_cols, "in_title", F.explode("words").alias("ticker"))
    mentions = (
        watchlist.join(words, "left_semi", spread_by=["news_id"])
        .groupBy("news_id", "ticker", *keep_cols)
        .agg(
            F.count("*").alias("mention_count"), F.bool_or("in_title").alias("in_title")
        )
    )
    return filter_first_copies(mentions, news)


def extract_dated_mentions(
    news: DataFrame, watchlist: Watchlist, *keep_cols: str, site: NewsSite = NEWS_SITE
) -> DataFrame:
    """Extract mentions from articles whose ``date`` parses in any of the site's formats."""
    dated = news.withColumn("date", news_date("date_text", site.date_formats))
    return extract_ticker_mentions(dated, watchlist, "date", *keep_cols).filter(
        F.col("date").isNotNull()
    )


def get_latest_news_per_ticker(
    news: DataFrame, watchlist: Watchlist, limit: int = 5
) -> DataFrame:
    """Return the ``limit`` most recent articles for each ticker.

    Spark applies the limit per task before the shuffle, which avoids sending all of a ticker's
    articles to one partition.
    """
    recency_window = Window.partitionBy("ticker").orderBy(
        F.desc("date"), F.desc("news_id")
    )
    return (
        extract_dated_mentions(news, watchlist, "title", "url")
        .withColumn("rank", F.row_number().over(recency_window))
        .filter(F.col("rank") <= limit)
        .select("ticker", "rank", "news_id", "date", "title", "url")
    )


def approx_most_mentioned(
    news: DataFrame, watchlist: Watchlist, min_share: float = 0.01
) -> DataFrame:
    """Estimate which companies have at least ``min_share`` of the mentions stored in each year.

    Each task emits one frequent-items sketch per year. The threshold is set 10% below
    ``min_share`` so that sketch error can't cause false negatives.
    """
    threshold = 0.9 * min_share
    top_tickers = F.expr(
        f"approx_top_k(ticker, {int(1 / threshold) + 1}, {_MAX_TRACKED_TICKERS})"
    )
    return (
        extract_ticker_mentions(news, watchlist, "stored_at")
        .groupBy(F.year(trading_date("stored_at")).alias("year"))
        .agg(F.count("*").alias("total"), top_tickers.alias("leaders"))
        .select("year", "total", F.inline("leaders").alias("ticker", "article_count"))
        .filter(F.col("article_count") >= threshold * F.col("total"))
        .drop("total")
    )


def find_co_mention_groups(news: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Group companies into connected components of the headline co-mention graph.

    Each headline links its tickers to the alphabetically first one instead of generating all pairs.
    """
    words = F.array_distinct(watchlist.candidate_words(F.col("title")))
    candidates = news.select("news_id", F.explode(words).alias("ticker"))
    edges = (
        watchlist.join(candidates, "left_semi", spread_by=["news_id"])
        .groupBy("news_id")
        .agg(F.collect_list("ticker").alias("tickers"), F.min("ticker").alias("a"))
        .select("a", F.explode("tickers").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "ticker")
    members = watchlist.tickers.join(components, "ticker", "left").select(
        "ticker", F.coalesce("root", "ticker").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    joined = salted_join(
        members, group_sizes, ["group_id"], "inner", spread_by=["ticker"]
    )
    return joined.select("ticker", "group_id", "group_size")
