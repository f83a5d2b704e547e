"""Entry points for multi-table jobs. Each runs a job and returns row counts per table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boursework.plans import refresh
from boursework.queries import sql_parts as sql
from boursework.sources import stored
from boursework.sources.inputs import NEWS, PRICES, read_table
from boursework.sources.store import Store


def full_refresh_job(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 13)
) -> DataFrame:
    """Run all price, news and filings jobs on one store and return each table's row count."""
    store = Store.scratch(spark)
    refresh.full_refresh(store, data_dir, as_of)
    return refresh.count_table_rows(store)


def rollup_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly and yearly rollups for all periods and return their row counts."""
    store = Store.scratch(spark)
    refresh.backfill(
        store, read_table(spark, data_dir, PRICES), read_table(spark, data_dir, NEWS)
    )
    rollups = (
        stored.BARS_MONTHLY,
        stored.BARS_YEARLY,
        stored.NEWS_MONTHLY,
        stored.NEWS_YEARLY,
    )
    return refresh.count_table_rows(store, rollups)


ROLLUP_SIZES_SQL = f"""
WITH {sql.DATED}, {sql.DATED_NEWS}
SELECT 'bars_monthly' AS table_name, count(DISTINCT (ticker, last_day(date))) AS row_count
FROM dated
UNION ALL SELECT 'bars_yearly', count(DISTINCT (ticker, year(date))) FROM dated
UNION ALL SELECT 'news_monthly', count(DISTINCT last_day(date)) FROM counted_news
UNION ALL SELECT 'news_yearly', count(DISTINCT year(date)) FROM counted_news
"""
