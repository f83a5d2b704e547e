"""Entry points for the filings jobs. Each runs a job and returns its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework import market
from boursework.plans import filings
from boursework.sources import stored
from boursework.sources.downloads import read_downloads
from boursework.sources.inputs import FINANCIALS, read_table, read_watchlist
from boursework.sources.store import Store


def annual_filings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the twelve metrics from each valid annual report listed for 2021 to 2024."""
    return _run_ingest(spark, data_dir, market.ANNUAL_REPORTS)


def quarterly_filings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the twelve metrics from each valid report listed for Q1 2025."""
    return _run_ingest(spark, data_dir, market.QUARTERLY_REPORTS)


def download_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report link's status and financial record, if any, for the scheduled periods."""
    store = Store.scratch(spark)
    filings.reconcile_links(
        store, filings.Filings.read(spark, data_dir), market.SCHEDULED_REPORTS
    )
    return filings.read_link_statuses(store).withColumnRenamed("source_url", "url")


def dated_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all numeric facts from downloaded filings, with company, reporting dates and unit."""
    store = Store.scratch(spark)
    files = read_downloads(spark, data_dir, keep_empty=True)
    filings.ingest_facts(store, files, read_watchlist(spark, data_dir))
    return store.read(stored.DATED_FACTS)


def financials_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listed filings and return the current record per company and period."""
    store = Store.scratch(spark)
    history = read_table(spark, data_dir, FINANCIALS)
    filing_inputs = filings.Filings.read(spark, data_dir)
    filings.upsert_financials(store, history, filing_inputs, market.SCHEDULED_REPORTS)
    current = store.read(stored.CURRENT_FINANCIALS)
    return current.select("ticker", "year", "period", *market.METRICS, "action")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the XBRL documents from downloaded archives, skipping corrupt archives."""
    store = Store.scratch(spark)
    filings.unpack_archives(store, read_downloads(spark, data_dir))
    return store.read(stored.ARCHIVE_MEMBERS)


def filing_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads that produce no financial record, with the failure reason."""
    store = Store.scratch(spark)
    files = read_downloads(spark, data_dir, keep_empty=True)
    filings.record_failures(store, files, read_watchlist(spark, data_dir))
    failures = store.read(stored.FILING_FAILURES)
    return failures.filter(F.col("stage") == "archive").select(
        "path", "source_url", "reason"
    )


def _run_ingest(
    spark: SparkSession, data_dir: str, seasons: Sequence[market.ReportPeriod]
) -> DataFrame:
    store = Store.scratch(spark)
    filings.ingest_filings(store, filings.Filings.read(spark, data_dir), seasons)
    return store.read(stored.FINANCIALS).select(
        "year", "path", "ticker", "period", *market.METRICS
    )
