"""Build financial records from downloaded archives and report failures with their reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.market import FILING_SITE, METRICS, FilingSite, ReportPeriod
from boursework.operators.common.batches import union_batches
from boursework.operators.common.joins import prefilter_by_keys
from boursework.operators.common.versions import get_first_per_key
from boursework.operators.common.watchlist import Watchlist
from boursework.operators.filings.archives import get_latest_archives
from boursework.operators.filings.documents import match_ticker, parse_archives
from boursework.operators.filings.links import extract_instance_links, select_filings
from boursework.operators.filings.metrics import (
    extract_financial_metrics,
    collect_mapped_concepts,
)

# Reasons for rejecting a member, in validation order.
REJECTION_REASONS = ("damaged", "no_xbrl", "malformed", "no_identifier", "no_ticker")


def get_requested_downloads(
    listings: DataFrame,
    files: DataFrame,
    periods: Sequence[ReportPeriod],
    limit: int | None = None,
    site: FilingSite = FILING_SITE,
) -> DataFrame:
    """Return each period's distinct download links with their latest file's ``path``, or null."""
    links = extract_instance_links(select_filings(listings, periods, site), limit, site)
    requested = links.select(
        "year", "period", F.col("url").alias("source_url")
    ).distinct()
    return requested.join(
        get_latest_archives(files).drop("file_count"), "source_url", "left"
    )


def inspect_members(
    files: DataFrame,
    watchlist: Watchlist,
    tag_map: DataFrame | None = None,
    site: FilingSite = FILING_SITE,
) -> DataFrame:
    """Return one row per XBRL member with its ``entity`` and ``ticker`` or rejection ``reason``.

    If ``tag_map`` is given, the twelve metrics are included. An archive with no members produces
    one rejected row. Each archive is extracted and parsed once, and its XML is never shuffled.
    """
    concepts = () if tag_map is None else collect_mapped_concepts(tag_map)
    parsed = parse_archives(
        files.select("path", "source_url", "content"), concepts, site
    )
    # All downstream grouping keys include path, so this one shuffle is reused by every later step.
    parsed = parsed.repartition("path")
    documents = (
        parsed.drop("facts")
        if tag_map is None
        else extract_financial_metrics(parsed, tag_map)
    )
    return validate_members(documents, watchlist)


def validate_members(documents: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Add the matched ``ticker`` or a rejection ``reason`` to each parsed member."""
    rejection_reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("entity").isNull(), "no_identifier")
        .when(F.col("ticker").isNull(), "no_ticker")
    )
    matched = match_ticker(documents, watchlist)
    return matched.withColumn("reason", F.coalesce("error", rejection_reason)).drop(
        "error", "root", "malformed"
    )


def inspect_paths(
    files: DataFrame,
    requested: DataFrame,
    watchlist: Watchlist,
    tag_map: DataFrame,
    site: FilingSite = FILING_SITE,
) -> DataFrame:
    """Run ``inspect_members`` on files whose ``path`` is in the cached ``requested`` DataFrame."""
    members = inspect_members(
        prefilter_by_keys(files, requested, ["path"]), watchlist, tag_map, site
    )
    return members.join(requested.select("path"), "path", "left_semi")


def filter_valid_filings(members: DataFrame) -> DataFrame:
    """Keep members that parsed successfully and match a watchlist company."""
    return members.filter(F.col("reason").isNull()).drop("reason")


def get_first_valid_member(members: DataFrame) -> DataFrame:
    """Return each archive's first valid member by name, which is the source of its record."""
    return get_first_per_key(
        filter_valid_filings(members).drop("source_url"), ["path"], F.col("member")
    )


def build_financial_records(downloads: DataFrame, members: DataFrame) -> DataFrame:
    """Build one record per requested download that has a valid member.

    Year and period come from the request, not the document. The record ID and timestamp are
    derived from the download, so reruns produce identical records.
    """
    return downloads.join(get_first_valid_member(members), "path").select(
        F.xxhash64("year", "period", "path").alias("record_id"),
        "ticker",
        "year",
        "period",
        F.col("modified").alias("stored_at"),
        *METRICS,
        "path",
        "source_url",
    )


def get_failures(members: DataFrame, downloads: DataFrame | None = None) -> DataFrame:
    """Return failures with their ``reason`` and ``stage``: 'download', 'archive' or 'document'.

    An archive fails if all its members are rejected. Its reason is taken from the member that
    passed the most checks.
    """
    reason_rank = F.array_position(F.lit(list(REJECTION_REASONS)), F.col("reason"))
    failed_archives = (
        members.groupBy("path", "source_url")
        .agg(
            F.max_by("reason", reason_rank).alias("reason"),
            F.bool_and(F.col("reason").isNotNull()).alias("all_rejected"),
        )
        .filter("all_rejected")
        .select(F.lit("archive").alias("stage"), "source_url", "path", "reason")
    )
    failed_documents = members.dropna(subset=["member", "reason"]).select(
        F.lit("document").alias("stage"), "source_url", "path", "member", "reason"
    )
    if downloads is None:
        return union_batches(failed_archives, failed_documents)
    missing = downloads.filter(F.col("path").isNull()).select(
        F.lit("download").alias("stage"),
        "source_url",
        F.lit("not_downloaded").alias("reason"),
    )
    return union_batches(failed_archives, failed_documents, missing.distinct())


def unresolved_links(downloads: DataFrame, members: DataFrame) -> DataFrame:
    """Return requested downloads that produced no record, with the reason as ``status``."""
    failed = (
        get_failures(members)
        .filter(F.col("stage") == "archive")
        .select("path", "reason")
    )
    # Handle links with no file outside the join to avoid skew on the null join key.
    missing = downloads.filter(F.col("path").isNull()).withColumn(
        "reason", F.lit("not_downloaded")
    )
    return (
        downloads.join(failed, "path")
        .unionByName(missing)
        .withColumnRenamed("reason", "status")
    )
