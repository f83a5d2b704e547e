"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from boursework.queries import (
    companies,
    exchange_jobs,
    filing_content,
    fundamentals,
    news_content,
    news_jobs,
    price_analytics,
    price_history,
    price_jobs,
    refresh,
    streams,
)
from tests.helpers import assert_same_rows, run_sql

STATEMENTS = {
    price_jobs.price_ingest_job: price_jobs.NEW_BARS_SQL,
    price_jobs.daily_price_job: price_jobs.LATEST_DAY_BARS_SQL,
    price_jobs.monthly_price_job: price_jobs.PREVIOUS_MONTH_BARS_SQL,
    price_jobs.yearly_price_job: price_jobs.PREVIOUS_YEAR_BARS_SQL,
    price_jobs.late_rollup_repair: price_jobs.REPAIRED_MONTHS_SQL,
    price_jobs.price_corrections_merge: price_jobs.CORRECTED_PRICES_SQL,
    price_jobs.prices_compact: price_jobs.COMPACTED_PRICES_SQL,
    price_jobs.price_fetch_failures: price_jobs.FAILED_RESPONSES_SQL,
    price_jobs.price_validation: price_jobs.INVALID_PRICES_SQL,
    price_history.union_batches: price_history.FEED_RECORDS_SQL,
    price_history.price_history: price_history.FETCHED_RECORDS_SQL,
    price_history.latest_date: price_history.LATEST_DATE_SQL,
    price_history.latest_day_rows: price_history.LATEST_DAY_ROWS_SQL,
    price_history.previous_month_rows: price_history.PREVIOUS_MONTH_ROWS_SQL,
    price_history.previous_year_rows: price_history.PREVIOUS_YEAR_ROWS_SQL,
    price_history.ohlcv_daily: price_history.DAILY_BARS_SQL,
    price_jobs.collection_round_trip: price_history.MONTHLY_BARS_SQL,
    price_history.ohlcv_monthly: price_history.MONTHLY_BARS_SQL,
    price_history.ohlcv_yearly: price_history.YEARLY_BARS_SQL,
    price_history.trading_dates: price_history.TRADING_DATES_SQL,
    price_history.stale_tickers: price_history.STALE_TICKERS_SQL,
    price_history.price_gaps: price_history.PRICE_GAPS_SQL,
    price_history.refetch_volume_audit: price_history.VOLUME_INFLATION_SQL,
    price_history.rollup_lateness: price_history.ROLLUP_LATENESS_SQL,
    price_analytics.daily_price_moves: price_analytics.PRICE_MOVES_SQL,
    price_analytics.top_movers: price_analytics.TOP_MOVERS_SQL,
    price_analytics.market_breadth: price_analytics.MARKET_BREADTH_SQL,
    price_analytics.moving_averages: price_analytics.MOVING_AVERAGES_SQL,
    price_analytics.exponential_averages: price_analytics.EXPONENTIAL_AVERAGES_SQL,
    price_analytics.year_range: price_analytics.YEAR_RANGE_SQL,
    price_analytics.split_adjusted_close: price_analytics.ADJUSTED_CLOSES_SQL,
    price_analytics.yearly_dividend_yield: price_analytics.DIVIDEND_YIELDS_SQL,
    price_analytics.yearly_risk: price_analytics.YEARLY_RISK_SQL,
    news_jobs.monthly_news_job: news_jobs.PREVIOUS_MONTH_COUNT_SQL,
    news_jobs.yearly_news_job: news_jobs.PREVIOUS_YEAR_COUNT_SQL,
    news_jobs.news_compact: news_jobs.COMPACTED_NEWS_SQL,
    news_jobs.scan_collection: news_jobs.ALL_NEWS_SQL,
    news_content.listing_urls: news_content.LISTING_URLS_SQL,
    news_content.missing_listing_urls: news_content.MISSING_LISTINGS_SQL,
    news_content.summary_budget: news_content.SUMMARY_BUDGET_SQL,
    news_content.news_date: news_content.NEWS_DATES_SQL,
    news_content.news_count_monthly: news_content.MONTHLY_COUNTS_SQL,
    news_content.news_count_yearly: news_content.YEARLY_COUNTS_SQL,
    filing_content.select_filings: filing_content.SCHEDULED_LISTINGS_SQL,
    filing_content.scan_archives: filing_content.ARCHIVE_CHECKSUMS_SQL,
    filing_content.newest_archive: filing_content.NEWEST_ARCHIVES_SQL,
    filing_content.new_files: filing_content.NEW_FILES_SQL,
    fundamentals.filing_completeness: fundamentals.FILING_COMPLETENESS_SQL,
    fundamentals.financial_ratios: fundamentals.FINANCIAL_RATIOS_SQL,
    fundamentals.financial_growth: fundamentals.FINANCIAL_GROWTH_SQL,
    fundamentals.financial_restatements: fundamentals.RESTATEMENTS_SQL,
    companies.news_ticker_mentions: companies.MENTIONS_SQL,
    companies.latest_news_per_ticker: companies.LATEST_NEWS_SQL,
    companies.co_mention_groups: companies.HEADLINE_GROUPS_SQL,
    companies.company_snapshot: companies.COMPANY_SNAPSHOT_SQL,
    companies.news_price_reaction: companies.PRICE_REACTION_SQL,
    companies.monthly_ticker_activity: companies.MONTHLY_ACTIVITY_SQL,
    companies.closes_with_financials: companies.KNOWN_REPORTS_SQL,
    companies.profit_and_return_ranks: companies.YEARLY_RANKS_SQL,
    streams.stream_price_ingest: streams.WATCHLIST_RECORDS_SQL,
    streams.stream_latest_quote: streams.LATEST_QUOTES_SQL,
    refresh.rollup_backfill_job: refresh.ROLLUP_SIZES_SQL,
    exchange_jobs.collection_exchange_job: exchange_jobs.HISTORY_DOCUMENTS_SQL,
    streams.stream_daily_bars: price_history.DAILY_BARS_SQL,
    streams.stream_news_counts: news_content.MONTHLY_COUNTS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[query])
    assert result.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(result, expected)
