"""News jobs that ingest, summarise, count and deduplicate listed articles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.functions.dates import Grain, news_date, get_previous_period
from boursework.market import MAX_LISTING_PAGE, NEWS_SITE, NewsSite
from boursework.operators.common.batches import (
    numbered_after,
    split_failures,
    repartition_for_parsing,
)
from boursework.operators.common.joins import anti_join_batch, salted_join
from boursework.operators.common.reuse import cached
from boursework.operators.news import articles, listings
from boursework.operators.news.summaries import summarize
from boursework.operators.news.summarizers import Summarizer, key_sentences
from boursework.sources import inputs, stored
from boursework.sources.store import Store

_COUNT_TABLES = {"month": stored.NEWS_MONTHLY, "year": stored.NEWS_YEARLY}


@dataclass(frozen=True)
class Crawl:
    """Captured crawler output. Listings beyond ``max_page`` are ignored, unless it is None."""

    captures: DataFrame
    pages: DataFrame
    max_page: int | None = MAX_LISTING_PAGE
    site: NewsSite = NEWS_SITE

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, max_page: int | None = MAX_LISTING_PAGE
    ) -> Crawl:
        """Read the listings and article pages from an input folder."""
        captures = inputs.read_for_parsing(spark, folder, inputs.NEWS_LISTINGS)
        return cls(
            captures,
            inputs.read_for_parsing(spark, folder, inputs.ARTICLE_PAGES),
            max_page,
        )

    def items(self) -> DataFrame:
        """Parse the anchors and dates from listings within the page limit."""
        captures = self.captures
        if self.max_page is not None:
            captures = captures.filter(F.col("page").between(1, self.max_page))
        return listings.parse_listing_items(captures, self.site)


def load_history(store: Store, news: DataFrame) -> None:
    """Seed the news table with a one-time load of historical articles."""
    store.seed(stored.NEWS, _with_year(news))


def ingest_news(store: Store, crawl: Crawl, model: Summarizer = key_sentences) -> None:
    """Append new listed articles, deduplicated by URL, and quarantine failures.

    Stored URLs are filtered out first, so their pages are neither parsed nor summarised. IDs
    continue from the stored ones in listing order, so a resumed run writes identical rows.
    """
    known = store.read(stored.NEWS)
    with (
        _find_new_links(crawl, known) as (items, new_links),
        _load_article_bodies(new_links, crawl) as fetched,
    ):
        store.append_new(stored.NEWS_FAILURES, articles.get_failures(items, fetched))
        valid_articles, _ = split_failures(fetched, "error")
        dated_articles = _with_year(
            valid_articles.withColumn("stored_at", F.col("run_at"))
        )
        with numbered_after(
            dated_articles, known, "news_id", listings.LISTING_ORDER
        ) as new_articles:
            store.append(
                stored.NEWS,
                summarize(repartition_for_parsing(new_articles, "news_id"), model),
            )


def read_ingested_news(store: Store) -> DataFrame:
    """Return the articles ingested from a crawl. Unlike the seeded history, they have summaries."""
    return store.read(stored.NEWS).filter(F.col("summary").isNotNull())


def ingest_every_link(
    store: Store, crawl: Crawl, model: Summarizer = key_sentences
) -> None:
    """Write one article per link to a separate table, even if its URL has been seen before.

    Each URL is parsed and summarised once, however often it is listed. Links stored by an earlier
    run are filtered out first.
    """
    with cached(crawl.items()) as items:
        links = listings.pair_link_dates(items, crawl.site).filter(
            F.col("url").isNotNull()
        )
        links = anti_join_batch(
            links, store.read(stored.LISTED_ARTICLES), stored.LISTED_ARTICLES.key
        )
        with _load_article_bodies(links.select("url").distinct(), crawl) as fetched:
            store.append_new(
                stored.NEWS_FAILURES, articles.get_failures(items, fetched)
            )
            valid_articles, _ = split_failures(fetched, "error")
            listed_articles = salted_join(
                links,
                summarize(valid_articles, model),
                ["url"],
                "inner",
                spread_by=["capture_id", "pos"],
            )
            store.append(stored.LISTED_ARTICLES, listed_articles)


def record_failures(store: Store, crawl: Crawl, known: DataFrame) -> None:
    """Quarantine listing and article failures, skipping articles already in ``known``."""
    with (
        _find_new_links(crawl, known) as (items, new_links),
        _load_article_bodies(new_links, crawl) as fetched,
    ):
        store.append_new(stored.NEWS_FAILURES, articles.get_failures(items, fetched))


def roll_up_period_counts(
    store: Store,
    grain: Grain,
    as_of: date | None = None,
    news: DataFrame | None = None,
    formats: Sequence[str] = (),
) -> None:
    """Overwrite the article count for the month or year before ``as_of``.

    Reads from the store unless ``news`` is given. Only articles with year-first dates are counted,
    unless additional date ``formats`` are given.
    """
    period = get_previous_period(as_of, grain)
    if news is None:
        # Articles with other date formats are stored in the null year partition.
        year_partitions = (
            [(period.start.year,), (None,)] if formats else [(period.start.year,)]
        )
        news = store.read(stored.NEWS, year_partitions)
    period_articles = articles.filter_by_period(news, period, formats)
    counts = articles.count_articles(period_articles, grain, formats)
    store.replace(_COUNT_TABLES[grain], counts, [period.key(grain)])


def roll_up_history_counts(store: Store, grain: Grain, news: DataFrame) -> None:
    """Write the article count for every month or year."""
    store.replace(_COUNT_TABLES[grain], articles.count_articles(news, grain))


def compact_news(store: Store, news: DataFrame) -> None:
    """Write the articles deduplicated by URL."""
    store.replace(stored.COMPACTED_NEWS, articles.deduplicate_articles(news))


@contextmanager
def _find_new_links(
    crawl: Crawl, known: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the parsed listing items and the first link to each URL not in ``known``."""
    with cached(crawl.items()) as items:
        links = listings.pair_link_dates(items, crawl.site)
        with cached(listings.get_first_link_per_url(links)) as unique_links:
            yield items, anti_join_batch(unique_links, known, ["url"])


@contextmanager
def _load_article_bodies(links: DataFrame, crawl: Crawl) -> Iterator[DataFrame]:
    """Yield each link with its article body or error. ``links`` must have distinct URLs."""
    with (
        cached(links) as cached_links,
        cached(
            articles.attach_bodies(cached_links, crawl.pages, crawl.site)
        ) as fetched,
    ):
        yield fetched


def _with_year(news: DataFrame) -> DataFrame:
    return news.withColumn("year", F.year(news_date("date_text")))
