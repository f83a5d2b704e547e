"""Extract article text from captured pages, and count and deduplicate stored articles."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.formats import page
from boursework.functions.dates import Grain, DateRange, calendar_keys, news_date
from boursework.market import NEWS_SITE, NewsSite
from boursework.operators.common.batches import union_batches
from boursework.operators.common.joins import prefilter_by_keys
from boursework.operators.common.rowwise import flat_map_rows
from boursework.operators.common.versions import get_first_per_key
from boursework.operators.news.listings import pair_link_dates


def extract_article_text(pages: DataFrame, site: NewsSite = NEWS_SITE) -> DataFrame:
    """Extract visible article text as ``body``, or set ``error`` to 'no_html' or 'no_body'."""
    body_path = site.body_path

    def extract_body(html: str | None) -> Iterator[tuple[str | None, str | None]]:
        if html is None:
            yield None, "no_html"
        elif (article := page.parse(html).find(body_path)) is None:
            yield None, "no_body"
        else:
            yield page.get_visible_text(article), None

    return flat_map_rows(
        pages, extract_body, ["html"], "body string, error string", keep=["url"]
    )


def attach_bodies(
    links: DataFrame, pages: DataFrame, site: NewsSite = NEWS_SITE
) -> DataFrame:
    """Add the article ``body`` or an ``error`` to deduplicated links; 'no_page' if not captured.

    Pages are filtered and parsed map-side, before the join with the links.
    """
    linked_pages = prefilter_by_keys(pages, links, ["url"])
    joined = links.join(extract_article_text(linked_pages, site), "url", "left")
    no_page_error = F.when(F.col("body").isNull(), "no_page")
    return joined.withColumn("error", F.coalesce("error", no_page_error))


def get_failures(items: DataFrame, articles: DataFrame) -> DataFrame:
    """Return failed listings, links and articles as ``stage``, ``item`` and ``reason``.

    Expects the outputs of ``parse_listing_items`` and ``attach_bodies``.
    """
    no_html = F.col("anchors").isNull()
    failed_listings = items.filter(no_html | (F.size("anchors") == 0)).select(
        F.lit("listing").alias("stage"),
        F.col("capture_id").cast("string").alias("item"),
        F.when(no_html, "no_html").otherwise("no_links").alias("reason"),
    )
    failed_links = (
        pair_link_dates(items)
        .filter(F.col("url").isNull())
        .select(
            F.lit("link").alias("stage"),
            F.format_string("%d:%d", "capture_id", "pos").alias("item"),
            F.lit("no_href").alias("reason"),
        )
    )
    failed_articles = articles.filter(F.col("error").isNotNull()).select(
        F.lit("article").alias("stage"),
        F.col("url").alias("item"),
        F.col("error").alias("reason"),
    )
    return union_batches(failed_listings, failed_links, failed_articles)


def deduplicate_articles(news: DataFrame) -> DataFrame:
    """Deduplicate by URL, keeping the first stored row and adding the number of ``copies``."""
    return get_first_per_key(
        news, ["url"], F.col("news_id"), F.count("*").alias("copies")
    )


def filter_first_copies(df: DataFrame, news: DataFrame) -> DataFrame:
    """Keep rows whose ``news_id`` belongs to the first stored article for its URL.

    Extract what is needed from the bodies first; this step then adds only IDs to the shuffle.
    """
    first_ids = (
        news.groupBy("url").agg(F.min("news_id").alias("news_id")).select("news_id")
    )
    return df.join(first_ids, "news_id", "left_semi")


def count_articles(
    news: DataFrame, grain: Grain, formats: Sequence[str] = ()
) -> DataFrame:
    """Count rows with a non-null title per month or year, excluding undated rows."""
    # Drop the null-date group after aggregating; filtering first would parse each date twice.
    return (
        news.withColumn("date", news_date("date_text", formats))
        .groupBy(*calendar_keys(F.col("date"), grain))
        .agg(F.count("title").alias("article_count"), F.count("date").alias("dated"))
        .filter(F.col("dated") > 0)
        .drop("dated")
    )


def filter_by_period(
    news: DataFrame, period: DateRange, formats: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose article date is within ``period``, regardless of when they were stored."""
    return news.filter(period.holds_date(news_date("date_text", formats)))
