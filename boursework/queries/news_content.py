"""Queries over crawled pages and stored news articles."""

from pyspark.sql import DataFrame, SparkSession

from boursework.functions import dates
from boursework.market import NEWS_SITE
from boursework.models import topics
from boursework.operators.news import articles, listings, summaries
from boursework.operators.news.summarizers import key_sentences, with_input_limit
from boursework.queries import sql_parts as sql
from boursework.sources.inputs import (
    ARTICLE_PAGES,
    NEWS,
    NEWS_LISTINGS,
    read_for_parsing,
    read_table,
)


def listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the listing page URLs for the next crawl of each known section."""
    sections = read_table(spark, data_dir, NEWS_LISTINGS).select("section").distinct()
    return listings.generate_listing_urls(sections)


LISTING_URLS_SQL = """
SELECT section, page::INT AS page,
    'http://kabar.example/news/' || section || '/page,' || page || '.html' AS url
FROM (SELECT DISTINCT section, unnest(range(1, 51)) AS page FROM news_listings)
"""


def missing_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listing pages that each crawl run has not yet fetched successfully."""
    return listings.find_missing_listing_urls(
        read_table(spark, data_dir, NEWS_LISTINGS)
    )


MISSING_LISTINGS_SQL = """
WITH expected AS (
    SELECT *, unnest(range(1, 51))::INT AS page
    FROM (SELECT DISTINCT section, run_at FROM news_listings)
)
SELECT section, run_at, page,
    'http://kabar.example/news/' || section || '/page,' || page || '.html' AS url,
    count(capture_id) AS attempts
FROM expected LEFT JOIN news_listings USING (section, run_at, page)
GROUP BY section, run_at, page HAVING count(html) = 0
"""


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, URL and date of each article link on the listing pages."""
    return _read_links(spark, data_dir).select(
        "capture_id", "pos", "title", "url", "date_text"
    )


def listing_date_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that get another article's date when links and dates are matched by position."""
    return listings.find_misaligned_dates(_read_links(spark, data_dir))


def first_link_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's earliest listing and occurrence count, including already stored URLs."""
    return listings.get_first_link_per_url(_read_links(spark, data_dir))


def unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fetch queue from the earliest listing of each URL that is not yet stored."""
    queue = listings.find_new_links(
        _read_links(spark, data_dir), read_table(spark, data_dir, NEWS)
    )
    return queue.select(
        "url", "capture_id", "page", "pos", "title", "date_text", "times_listed"
    )


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible text of each crawled article page, or the reason extraction failed."""
    return articles.extract_article_text(
        read_for_parsing(spark, data_dir, ARTICLE_PAGES)
    )


def summary_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's word count and summary length limits."""
    length_limits = summaries.with_summary_length_limits(
        read_table(spark, data_dir, NEWS)
    )
    return length_limits.select("news_id", "word_count", "max_len", "min_len")


SUMMARY_BUDGET_SQL = f"""
WITH counted AS (
    SELECT news_id, len(regexp_extract_all(body, '[^{sql.WHITESPACE_CHARACTERS}]+'))::INT AS word_count FROM news
)
SELECT *, if(word_count > 260, 150, word_count // 2 + 20) AS max_len,
    if(word_count > 320, 80, word_count // 4) AS min_len
FROM counted
"""


def summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's key sentences, falling back to the full text above 1,024 words."""
    bodies = read_for_parsing(spark, data_dir, NEWS).select("news_id", "body")
    return summaries.summarize(bodies, with_input_limit(key_sentences, 1_024)).drop(
        "body"
    )


def news_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse article dates both as ISO only (used for counts) and with the site's other formats."""
    return read_table(spark, data_dir, NEWS).select(
        "news_id",
        dates.news_date("date_text").alias("iso_date"),
        dates.news_date("date_text", NEWS_SITE.date_formats).alias("date"),
    )


NEWS_DATES_SQL = f"WITH {sql.DATED_NEWS} SELECT news_id, iso_date, date FROM dated_news"


def news_count_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per month."""
    return articles.count_articles(read_table(spark, data_dir, NEWS), "month")


MONTHLY_COUNTS_SQL = f"""
WITH {sql.DATED_NEWS}
SELECT {sql.MONTH}, count(title) AS article_count FROM counted_news GROUP BY ALL
"""


def news_count_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of articles in every year."""
    return articles.count_articles(read_table(spark, data_dir, NEWS), "year")


YEARLY_COUNTS_SQL = f"""
WITH {sql.DATED_NEWS}
SELECT {sql.YEAR}, count(title) AS article_count FROM counted_news GROUP BY ALL
"""


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article one of eight topics learned from the article bodies."""
    return topics.assign_news_topics(read_for_parsing(spark, data_dir, NEWS))


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.extract_listing_links(
        read_for_parsing(spark, data_dir, NEWS_LISTINGS)
    )
