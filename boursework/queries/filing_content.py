"""Queries over report listings, downloaded archives and XBRL documents."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from boursework.market import SCHEDULED_REPORTS
from boursework.operators.filings import archives, documents, links, metrics, records
from boursework.sources import inputs
from boursework.sources.downloads import read_downloads
from boursework.sources.inputs import read_for_parsing, read_table, read_watchlist


def select_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equity filing listings for the scheduled periods, with destination labels."""
    listings = read_table(spark, data_dir, inputs.FILING_LISTINGS)
    selected = links.select_filings(listings, SCHEDULED_REPORTS)
    return selected.select("listing_id", "page_url", "year", "period", "label")


SCHEDULED_LISTINGS_SQL = """
SELECT listing_id, page_url, year, if(year = 2025, 'quarterly', 'annual') AS period,
    if(year = 2025, 'idx_2025_q1', 'idx_' || year) AS label
FROM filing_listings
WHERE security_type = 'Saham' AND year BETWEEN 2021 AND 2025
    AND period_code = if(year = 2025, 'tw1', 'audit')
"""


def instance_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the report download links from every listing."""
    listings = read_for_parsing(spark, data_dir, inputs.FILING_LISTINGS)
    return links.extract_instance_links(listings.select("listing_id", "html"))


def first_n_links(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` links per listing in the scheduled periods, for a trial run."""
    listings = read_for_parsing(spark, data_dir, inputs.FILING_LISTINGS)
    first_links = links.extract_instance_links(
        links.select_filings(listings, SCHEDULED_REPORTS), limit
    )
    return first_links.select("listing_id", "pos", "year", "period", "label", "url")


def requested_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link for the scheduled periods with its latest file, or null if not fetched."""
    listings = read_for_parsing(spark, data_dir, inputs.FILING_LISTINGS)
    files = read_table(spark, data_dir, inputs.FILING_ARCHIVES)
    return records.get_requested_downloads(listings, files, SCHEDULED_REPORTS)


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and checksum of each completed download, read from a folder or table."""
    return archives.compute_checksums(
        archives.filter_completed_downloads(read_downloads(spark, data_dir))
    )


ARCHIVE_CHECKSUMS_SQL = """
SELECT path, octet_length(content) AS size, sha256(content) AS sha256
FROM filing_archives WHERE ends_with(path, '.zip') AND octet_length(content) > 0
"""


def newest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed download for each link."""
    return archives.get_latest_archives(
        read_table(spark, data_dir, inputs.FILING_ARCHIVES)
    )


NEWEST_ARCHIVES_SQL = """
SELECT source_url, path, modified, count(*) OVER (PARTITION BY source_url) AS file_count
FROM filing_archives WHERE ends_with(path, '.zip') AND source_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY modified DESC, path DESC) = 1
"""


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed downloads that have not been processed yet."""
    files = read_table(spark, data_dir, inputs.FILING_ARCHIVES).select(
        "path", "modified"
    )
    return archives.filter_unprocessed_files(
        files, read_table(spark, data_dir, inputs.PROCESSED_FILES)
    )


NEW_FILES_SQL = """
SELECT path, modified FROM filing_archives ANTI JOIN processed_files USING (path)
WHERE ends_with(path, '.zip')
"""


def valid_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded documents that parse successfully and match a watchlist company."""
    return records.filter_valid_filings(_read_members(spark, data_dir))


def first_valid_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's first valid document, which supplies its record, and its ticker."""
    return records.get_first_valid_member(_read_members(spark, data_dir))


def concept_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each concept's usage across the downloads and flag whether it is in the tag map."""
    files = read_downloads(spark, data_dir).select("path", "content")
    parsed = documents.parse_archives(files)
    return documents.count_concept_usage(
        parsed, read_table(spark, data_dir, inputs.TAG_MAP)
    )


def parse_xbrl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's malformed flag, root element and entity identifier."""
    parsed = documents.parse_xbrl(_read_documents(spark, data_dir), concepts=())
    return parsed.select("doc_id", "malformed", "root", "entity")


def match_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first watchlist ticker in each document's non-null entity identifier."""
    entities = parse_xbrl(spark, data_dir).select("doc_id", "entity").dropna()
    return documents.match_ticker(entities, read_watchlist(spark, data_dir))


def sniff_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ticker or an unknown marker for each document, including malformed ones."""
    return documents.sniff_ticker(
        _read_documents(spark, data_dir), read_watchlist(spark, data_dir)
    )


def xbrl_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's elements, two levels deep, into rows with their positions."""
    return documents.explode_xbrl_facts(_read_facts(spark, data_dir))


def pick_current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one value per document and concept, preferring the current year's."""
    return metrics.select_current_facts(_read_facts(spark, data_dir))


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twelve financial metrics from each document."""
    tag_map = read_table(spark, data_dir, inputs.TAG_MAP)
    parsed = _read_facts(spark, data_dir, metrics.collect_mapped_concepts(tag_map))
    return metrics.extract_financial_metrics(parsed, tag_map)


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source concept for each metric in each document."""
    tag_map = read_table(spark, data_dir, inputs.TAG_MAP)
    return metrics.compute_tag_coverage(
        _read_facts(spark, data_dir, metrics.collect_mapped_concepts(tag_map)), tag_map
    )


def concept_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's core concepts with their first values."""
    return documents.profile_concepts(_read_facts(spark, data_dir))


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_downloads(spark, data_dir)
    return records.inspect_members(files, read_watchlist(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, inputs.XBRL_DOCS)


def _read_facts(
    spark: SparkSession, data_dir: str, concepts: Collection[str] | None = None
) -> DataFrame:
    parsed = documents.parse_xbrl(_read_documents(spark, data_dir), concepts)
    return parsed.filter(documents.is_xbrl()).select("doc_id", "facts")
