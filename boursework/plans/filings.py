"""Filing jobs that load report listings and downloaded archives into financial records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.market import (
    FILING_SITE,
    METRICS,
    SCHEDULED_REPORTS,
    FilingSite,
    ReportPeriod,
)
from boursework.operators.common.batches import split_failures, union_batches
from boursework.operators.common.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    anti_join,
)
from boursework.operators.common.reuse import Workspace, cached
from boursework.operators.common.versions import merge_versions
from boursework.operators.common.watchlist import Watchlist
from boursework.operators.filings import archives, facts, fundamentals, records
from boursework.plans.history import sync_history
from boursework.sources import inputs, stored
from boursework.sources.downloads import read_downloads, scan_archives
from boursework.sources.store import Partition, Store, collect_partitions


@dataclass(frozen=True)
class Filings:
    """Inputs to a filing job: captured listings, downloaded files and configuration."""

    listings: DataFrame
    files: DataFrame
    watchlist: Watchlist
    tag_map: DataFrame
    site: FilingSite = FILING_SITE

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, files: DataFrame | None = None
    ) -> Filings:
        """Read the four input tables from ``folder``, using ``files`` as the downloads if given."""
        return cls(
            inputs.read_for_parsing(spark, folder, inputs.FILING_LISTINGS),
            read_downloads(spark, folder, keep_empty=True) if files is None else files,
            inputs.read_watchlist(spark, folder),
            inputs.read_table(spark, folder, inputs.TAG_MAP),
        )


def load_history(store: Store, financials: DataFrame) -> None:
    """Seed the financials table with a one-time load of historical records."""
    store.seed(stored.FINANCIALS, financials)


def ingest_filings(
    store: Store,
    filings: Filings,
    seasons: Sequence[ReportPeriod],
    limit: int | None = None,
) -> None:
    """Upsert a record for each valid archive listed for ``seasons`` and quarantine failures.

    A newer download of a link replaces its existing record. ``limit`` restricts a trial run to
    the first N links of each listing.
    """
    known = store.read(stored.FINANCIALS, _get_season_partitions(seasons))
    with _extract_new_downloads(store, filings, seasons, known, limit) as (
        downloads,
        members,
    ):
        _upsert_records(store, known, downloads, members)


def reconcile_links(
    store: Store, filings: Filings, seasons: Sequence[ReportPeriod]
) -> None:
    """Ingest as in ``ingest_filings`` and overwrite the unresolved links for ``seasons``."""
    known = store.read(stored.FINANCIALS, _get_season_partitions(seasons))
    with _extract_new_downloads(store, filings, seasons, known) as (downloads, members):
        unresolved = records.unresolved_links(downloads, members)
        store.replace(
            stored.UNRESOLVED_LINKS, unresolved, _get_season_partitions(seasons)
        )
        _upsert_records(store, known, downloads, members)


def ingest_download_folder(
    store: Store,
    input_folder: str,
    download_folder: str,
    log: DataFrame,
    seasons: Sequence[ReportPeriod] = SCHEDULED_REPORTS,
) -> None:
    """Run ``reconcile_links`` on a download folder, using ``log`` to map path to source_url.

    Listings and configuration come from ``input_folder``. Unlogged files are never opened.
    """
    files = scan_archives(store.spark, download_folder, log, keep_empty=True)
    reconcile_links(store, Filings.read(store.spark, input_folder, files), seasons)


def read_link_statuses(store: Store) -> DataFrame:
    """Return each reconciled link's ``status``, with its record if the status is 'stored'.

    Records persist after their files are deleted, so a link stays 'stored' when the download
    folder is cleared.
    """
    table = stored.UNRESOLVED_LINKS
    linked_records = store.read(stored.FINANCIALS).dropna(subset="source_url")
    resolved = linked_records.withColumn("status", F.lit("stored")).select(
        *table.columns, "ticker", *METRICS
    )
    return union_batches(
        resolved, anti_join(store.read(table), linked_records, table.key)
    )


def ingest_facts(store: Store, files: DataFrame, watchlist: Watchlist) -> None:
    """Append the numeric facts from each archive's first valid document and quarantine failures.

    An archive's facts go to a single file, so the write is atomic per archive. Archives that are
    already stored are never extracted again.
    """
    table = stored.DATED_FACTS
    unprocessed = archives.filter_unprocessed_files(
        files.select("path"), store.read(table)
    )
    with Workspace() as workspace:
        pending = workspace.table(unprocessed)
        parsed = workspace.table(
            facts.parse_facts(prefilter_by_keys(files, pending, ["path"]))
        )
        documents = parsed.drop("facts").join(pending, "path", "left_semi")
        members = workspace.table(records.validate_members(documents, watchlist))
        store.append_new(stored.FILING_FAILURES, records.get_failures(members))
        selected_members = workspace.table(
            records.get_first_valid_member(members.drop("entity"))
        )
        store.append(
            table,
            facts.extract_numeric_facts(parsed, broadcast_if_small(selected_members)),
        )


def upsert_financials(
    store: Store,
    financials: DataFrame,
    filings: Filings,
    seasons: Sequence[ReportPeriod],
) -> None:
    """Upsert one current record per company and period, with ``financials`` as the history.

    Archive records take precedence over historical records, and newer archives over older ones.
    """
    table = stored.CURRENT_FINANCIALS
    version_cols = [F.col("path").isNotNull(), "stored_at", "path"]
    sync_history(store, table, financials, fundamentals.latest_records, version_cols)
    known = store.read(table, _get_season_partitions(seasons))
    with _extract_new_downloads(store, filings, seasons, known) as (downloads, members):
        new_records = records.build_financial_records(downloads, members)
        store.merge(
            table,
            new_records,
            lambda existing, updates: merge_versions(
                existing, updates, table.key, version_cols
            ),
        )


def unpack_archives(store: Store, files: DataFrame) -> None:
    """Store the XBRL members of completed downloads and quarantine archives that have none."""
    with cached(archives.extract_archive_members(files.drop("modified"))) as extracted:
        members, failed = split_failures(extracted.withColumnRenamed("error", "reason"))
        store.append_new(stored.ARCHIVE_MEMBERS, members)
        store.append_new(
            stored.FILING_FAILURES, failed.withColumn("stage", F.lit("archive"))
        )


def record_failures(store: Store, files: DataFrame, watchlist: Watchlist) -> None:
    """Quarantine completed downloads and documents that produce no record."""
    with cached(records.inspect_members(files, watchlist)) as members:
        store.append_new(stored.FILING_FAILURES, records.get_failures(members))


@contextmanager
def _extract_new_downloads(
    store: Store,
    filings: Filings,
    seasons: Sequence[ReportPeriod],
    known: DataFrame,
    limit: int | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the listed downloads that have no record in ``known``, and their archive members.

    Only these downloads are extracted, and their failures are quarantined.
    """
    requested = records.get_requested_downloads(
        filings.listings, filings.files, seasons, limit, filings.site
    )
    processed = known.withColumnRenamed("stored_at", "modified").dropna(subset="path")
    with cached(
        anti_join(requested, processed, ["year", "period", "path", "modified"])
    ) as downloads:
        inspected = records.inspect_paths(
            filings.files, downloads, filings.watchlist, filings.tag_map, filings.site
        )
        with cached(inspected) as members:
            store.append_new(
                stored.FILING_FAILURES, records.get_failures(members, downloads)
            )
            yield downloads, members


def _upsert_records(
    store: Store, known: DataFrame, downloads: DataFrame, members: DataFrame
) -> None:
    table = stored.FINANCIALS
    join_keys = ["year", "period", "source_url"]
    new_records = records.build_financial_records(downloads, members)
    fetched = downloads.dropna(subset="path")

    def merge_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return anti_join(existing, fetched, join_keys).unionByName(updates)

    if affected_partitions := collect_partitions(
        table, known.join(fetched, join_keys, "left_semi")
    ):
        store.merge(table, new_records, merge_records, affected_partitions)
    else:
        store.append(table, new_records)


def _get_season_partitions(seasons: Sequence[ReportPeriod]) -> list[Partition]:
    return [(season.year, season.period) for season in seasons]
