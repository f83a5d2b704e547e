"""Fundamental analysis queries over the stored financial records."""

from pyspark.sql import DataFrame, SparkSession

from boursework.market import METRICS
from boursework.models import loss_risk, peers
from boursework.operators.filings import fundamentals
from boursework.queries import sql_parts as sql
from boursework.sources.inputs import FINANCIALS, read_table, read_watchlist


def filing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each watchlist company for missing, duplicate or incomplete scheduled reports."""
    return fundamentals.compute_filing_completeness(
        read_table(spark, data_dir, FINANCIALS), read_watchlist(spark, data_dir)
    )


FILING_COMPLETENESS_SQL = f"""
WITH {sql.LATEST_RECORDS}, {sql.COMPANIES},
expected AS (
    SELECT ticker, unnest([2021, 2022, 2023, 2024, 2025]) AS year,
        unnest(['annual', 'annual', 'annual', 'annual', 'quarterly']) AS period
    FROM companies
),
found AS (SELECT *, list_count([{", ".join(METRICS)}])::INT AS filled_metrics FROM latest_records)
SELECT ticker, year, period, coalesce(record_count, 0) AS record_count, filled_metrics
FROM expected LEFT JOIN found USING (ticker, year, period)
"""


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin, return and leverage ratios per company and period."""
    reports = fundamentals.get_current_reports(read_table(spark, data_dir, FINANCIALS))
    return fundamentals.compute_financial_ratios(reports)


FINANCIAL_RATIOS_SQL = f"""
WITH {sql.REPORTS}
SELECT ticker, year, period,
    gross_profit / if(revenue > 0, revenue, NULL) AS gross_margin,
    net_profit / if(revenue > 0, revenue, NULL) AS net_margin,
    net_profit / if(total_assets > 0, total_assets, NULL) AS return_on_assets,
    net_profit / if(total_equity > 0, total_equity, NULL) AS return_on_equity,
    list_sum([short_term_borrowing, long_term_borrowing])
        / if(total_equity > 0, total_equity, NULL) AS debt_to_equity
FROM reports
"""


def financial_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue, profit and asset growth per company and period."""
    reports = fundamentals.get_current_reports(read_table(spark, data_dir, FINANCIALS))
    return fundamentals.compute_financial_growth(reports)


FINANCIAL_GROWTH_SQL = f"""
WITH {sql.REPORTS}
SELECT this.ticker, this.year, this.period,
    (this.revenue - base.revenue) / nullif(abs(base.revenue), 0) AS revenue_growth,
    (this.net_profit - base.net_profit) / nullif(abs(base.net_profit), 0) AS profit_growth,
    (this.total_assets - base.total_assets) / nullif(abs(base.total_assets), 0) AS asset_growth
FROM reports AS this LEFT JOIN reports AS base
    ON base.ticker = this.ticker AND base.period = this.period AND base.year = this.year - 1
"""


def financial_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics that changed between a period's first and latest stored records."""
    return fundamentals.find_restatements(read_table(spark, data_dir, FINANCIALS))


RESTATEMENTS_SQL = f"""
SELECT ticker, year, period, metric, first(value ORDER BY stored_at, record_id) AS first_value,
    last(value ORDER BY stored_at, record_id) AS latest_value, max(stored_at) AS restated_at
FROM financials UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(METRICS)}))
GROUP BY ticker, year, period, metric HAVING first_value IS DISTINCT FROM latest_value
"""


def peer_clusters(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Cluster companies into five peer groups by their financial profile in ``year``."""
    reports = fundamentals.get_annual_reports(read_table(spark, data_dir, FINANCIALS))
    return peers.cluster_peers(reports, year)


def loss_risk_model(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Return each company's predicted loss risk and actual outcome for the year after ``year``."""
    reports = fundamentals.get_annual_reports(read_table(spark, data_dir, FINANCIALS))
    return loss_risk.predict_loss_risk(reports, year)
