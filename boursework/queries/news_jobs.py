"""Entry points for the news jobs. Each runs a job and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boursework.plans import news
from boursework.queries import sql_parts as sql
from boursework.sources import stored
from boursework.sources.inputs import NEWS, read_table
from boursework.sources.store import Store

ARTICLE_COLUMNS = ("url", "title", "date_text", "body", "summary")


def news_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl and return the newly added articles with their summaries."""
    store = Store.scratch(spark)
    news.load_history(store, read_table(spark, data_dir, NEWS))
    news.ingest_news(store, news.Crawl.read(spark, data_dir))
    return news.read_ingested_news(store).select(*ARTICLE_COLUMNS)


def news_ingest_unchecked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and summarize the article for every listed link, without deduplicating by URL."""
    store = Store.scratch(spark)
    news.ingest_every_link(store, news.Crawl.read(spark, data_dir))
    return store.read(stored.LISTED_ARTICLES).select(
        "capture_id", "pos", *ARTICLE_COLUMNS
    )


def news_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings, links and articles that cannot be processed, with the failure reason."""
    store = Store.scratch(spark)
    crawl = news.Crawl.read(spark, data_dir, max_page=None)
    news.record_failures(store, crawl, known=read_table(spark, data_dir, NEWS))
    return store.read(stored.NEWS_FAILURES)


def monthly_news_job(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Count articles dated in the month before ``as_of``."""
    store = Store.scratch(spark)
    news.roll_up_period_counts(store, "month", as_of, read_table(spark, data_dir, NEWS))
    return store.read(stored.NEWS_MONTHLY)


PREVIOUS_MONTH_COUNT_SQL = f"""
WITH {sql.DATED_NEWS}
SELECT {sql.MONTH}, count(title) AS article_count
FROM counted_news WHERE date BETWEEN '2025-05-01' AND '2025-05-31' GROUP BY ALL
"""


def yearly_news_job(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Count articles dated in the year before ``as_of``."""
    store = Store.scratch(spark)
    news.roll_up_period_counts(store, "year", as_of, read_table(spark, data_dir, NEWS))
    return store.read(stored.NEWS_YEARLY)


PREVIOUS_YEAR_COUNT_SQL = f"""
WITH {sql.DATED_NEWS}
SELECT {sql.YEAR}, count(title) AS article_count
FROM counted_news WHERE year(date) = 2024 GROUP BY ALL
"""


def news_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored news by URL, keeping the first record and the number of copies."""
    store = Store.scratch(spark)
    news.compact_news(store, read_table(spark, data_dir, NEWS))
    columns = ["url", "news_id", "title", "date_text", "body", "stored_at", "copies"]
    return store.read(stored.COMPACTED_NEWS).select(*columns)


COMPACTED_NEWS_SQL = """
SELECT url, news_id, title, date_text, body, stored_at, count(*) OVER address AS copies
FROM news WINDOW address AS (PARTITION BY url) QUALIFY news_id = min(news_id) OVER address
"""


def scan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored news as JSON Lines and read it back."""
    export_store = Store.scratch(spark, file_format="json")
    export_store.append(NEWS, read_table(spark, data_dir, NEWS))
    return export_store.read(NEWS)


ALL_NEWS_SQL = "SELECT news_id, title, url, date_text, body, stored_at FROM news"
