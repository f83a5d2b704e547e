"""Queries that combine news, prices and financial reports for watchlist companies."""

from pyspark.sql import DataFrame, SparkSession

from boursework.operators import companies
from boursework.operators.news import mentions
from boursework.queries import sql_parts as sql
from boursework.sources.inputs import (
    FINANCIALS,
    NEWS,
    PRICES,
    read_table,
    read_watchlist,
)


def news_ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist companies mentioned in each article."""
    news = read_table(spark, data_dir, NEWS)
    return mentions.extract_ticker_mentions(news, read_watchlist(spark, data_dir))


MENTIONS_SQL = (
    f"WITH {sql.MENTIONS} SELECT news_id, ticker, mention_count, in_title FROM mentions"
)


def latest_news_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent articles about each company."""
    news = read_table(spark, data_dir, NEWS)
    return mentions.get_latest_news_per_ticker(news, read_watchlist(spark, data_dir))


LATEST_NEWS_SQL = f"""
WITH {sql.MENTIONS}
SELECT ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY date DESC, news_id DESC)::INT AS rank,
    news_id, date, title, url
FROM mentions WHERE date IS NOT NULL QUALIFY rank <= 5
"""


def approx_most_mentioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which companies account for at least 1% of a year's mentions."""
    news = read_table(spark, data_dir, NEWS)
    return mentions.approx_most_mentioned(news, read_watchlist(spark, data_dir))


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of companies co-mentioned in headlines."""
    news = read_table(spark, data_dir, NEWS)
    return mentions.find_co_mention_groups(news, read_watchlist(spark, data_dir))


HEADLINE_GROUPS_SQL = f"""
WITH RECURSIVE {sql.COMPANIES},
named AS (
    FROM (SELECT news_id, unnest(regexp_extract_all(title, '[A-Za-z0-9]+')) AS ticker FROM news)
    SEMI JOIN companies USING (ticker)
),
links AS (SELECT DISTINCT a.ticker, b.ticker AS other FROM named a JOIN named b USING (news_id)),
reach AS (
    SELECT ticker, ticker AS other FROM companies
    UNION
    SELECT reach.ticker, links.other FROM reach JOIN links ON links.ticker = reach.other
)
SELECT ticker, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ticker
"""


def company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company with its latest price change, report and headline."""
    tables = (
        read_table(spark, data_dir, table) for table in (PRICES, FINANCIALS, NEWS)
    )
    return companies.build_company_snapshot(read_watchlist(spark, data_dir), *tables)


COMPANY_SNAPSHOT_SQL = f"""
WITH {sql.COMPANIES}, {sql.MOVES}, {sql.MENTIONS},
last_move AS (
    SELECT ticker AS symbol, date AS last_date, close, close / prev_close - 1 AS change
    FROM moves QUALIFY date = max(date) OVER (PARTITION BY ticker)
),
last_report AS (
    FROM financials QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY year DESC, period <> 'annual', stored_at DESC, record_id DESC
    ) = 1
),
coverage AS (
    SELECT ticker, count(*) AS articles, last(title ORDER BY stored_at, news_id) AS latest_title
    FROM mentions GROUP BY ticker
)
SELECT ticker, last_date, close, change, year AS report_year, period AS report_period, revenue,
    net_profit, coalesce(articles, 0) AS article_count, latest_title
FROM companies LEFT JOIN last_move ON symbol = ticker || '.JK'
    LEFT JOIN last_report USING (ticker) LEFT JOIN coverage USING (ticker)
"""


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's price change around every article that mentions it."""
    news = read_table(spark, data_dir, NEWS)
    prices = read_table(spark, data_dir, PRICES)
    return companies.compute_news_price_reaction(
        news, read_watchlist(spark, data_dir), prices
    )


PRICE_REACTION_SQL = f"""
WITH {sql.MENTIONS}, {sql.CLOSES},
events AS (
    SELECT news_id, ticker, ticker || '.JK' AS symbol, date FROM mentions WHERE date IS NOT NULL
)
SELECT news_id, events.ticker, events.date, earlier.close AS close_before,
    later.close AS close_after, later.close / earlier.close - 1 AS reaction
FROM events
ASOF LEFT JOIN closes AS earlier ON earlier.ticker = symbol AND events.date > earlier.date
ASOF LEFT JOIN closes AS later ON later.ticker = symbol AND events.date <= later.date
"""


def monthly_ticker_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly close, volume and article count."""
    prices = read_table(spark, data_dir, PRICES)
    news = read_table(spark, data_dir, NEWS)
    return companies.aggregate_monthly_ticker_activity(
        read_watchlist(spark, data_dir), prices, news
    )


MONTHLY_ACTIVITY_SQL = f"""
WITH {sql.COMPANIES}, {sql.DATED}, {sql.MENTIONS},
bars AS (
    SELECT companies.ticker, {sql.MONTH}, {sql.OHLCV_AGGREGATES}
    FROM companies JOIN dated ON dated.ticker = companies.ticker || '.JK' GROUP BY ALL
),
coverage AS (
    SELECT ticker, {sql.MONTH}, count(*) AS articles
    FROM mentions WHERE date IS NOT NULL GROUP BY ALL
)
SELECT ticker, year, month, close, volume, coalesce(articles, 0) AS article_count
FROM bars FULL JOIN coverage USING (ticker, year, month)
"""


def closes_with_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily close to the latest annual report available as of that date."""
    return companies.join_financials_as_of(
        read_table(spark, data_dir, PRICES), read_table(spark, data_dir, FINANCIALS)
    )


KNOWN_REPORTS_SQL = f"""
WITH {sql.CLOSES},
annual AS (
    SELECT ticker || '.JK' AS symbol, timezone('Asia/Jakarta', stored_at)::DATE AS known_from,
        * EXCLUDE ticker
    FROM financials WHERE period = 'annual'
)
SELECT ticker, date, close, record_id, year AS report_year, net_profit, total_equity
FROM closes LEFT JOIN annual ON symbol = ticker AND known_from <= date
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY year DESC, stored_at DESC, record_id DESC
) = 1
"""


def profit_and_return_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies within each year by return on equity and by share price return."""
    return companies.rank_by_roe_and_return(
        read_table(spark, data_dir, FINANCIALS), read_table(spark, data_dir, PRICES)
    )


YEARLY_RANKS_SQL = f"""
WITH {sql.REPORTS}, {sql.DATED},
performance AS (
    SELECT ticker AS symbol, {sql.YEAR},
        last(close ORDER BY ts, seq) / first(close ORDER BY ts, seq) AS price_ratio
    FROM dated WHERE isfinite(close) AND close > 0 GROUP BY ALL
),
screened AS (
    SELECT ticker, reports.year, net_profit / total_equity AS return_on_equity, price_ratio
    FROM reports JOIN performance ON symbol = ticker || '.JK' AND performance.year = reports.year
    WHERE period = 'annual' AND net_profit IS NOT NULL AND total_equity > 0
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY return_on_equity DESC)::INT AS profit_rank,
    rank() OVER (PARTITION BY year ORDER BY price_ratio DESC)::INT AS return_rank
FROM screened
"""
