"""Jobs that import and export history and publish rollups via a folder of document collections."""

import re
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.functions.dates import get_previous_period
from boursework.functions.extended_json import to_object_id
from boursework.market import ReportPeriod
from boursework.operators.common.batches import (
    estimate_partition_count,
    split_failures,
    union_batches,
)
from boursework.operators.common.joins import broadcast_if_small
from boursework.operators.common.reuse import Workspace
from boursework.operators.news import articles
from boursework.operators.prices import bars
from boursework.plans.concurrency import run_concurrently
from boursework.sources import stored
from boursework.sources.document_files import DocumentFolder, decode
from boursework.sources.documents import COLLECTIONS, with_storage_order_and_time
from boursework.sources.store import Store

# Maps each history table to a regex matching its collection names.
_HISTORY_COLLECTION_PATTERNS = {
    "prices": "prices",
    "news": "news",
    "financials": r"idx_-?\d+(_q1)?",
}

PUBLISHED_COLLECTIONS = (
    "bars_daily",
    "bars_monthly",
    "bars_yearly",
    "news_monthly",
    "news_yearly",
)

# Number of ids that one task can aggregate in memory.
_IDS_PER_TASK = 1_000_000


def export_history(
    location: str,
    prices: DataFrame,
    news: DataFrame,
    financials: DataFrame,
    compress: bool = False,
) -> None:
    """Export every row as a document, with one financials collection per reporting period.

    Object ids are derived from row ids, so rerunning the export only appends new rows.
    Documents are many times larger than their rows; set ``compress`` to gzip the files.
    """
    period_rows = financials.select("year", _season_period()).distinct().collect()
    seasons = (ReportPeriod(*row) for row in period_rows)
    run_concurrently(
        prices.sparkSession,
        partial(_export_collection, location, "prices", "prices", prices, compress),
        partial(_export_collection, location, "news", "news", news, compress),
        *(
            partial(export_season, location, financials, season, compress)
            for season in seasons
        ),
    )


def export_season(
    location: str, financials: DataFrame, season: ReportPeriod, compress: bool = False
) -> None:
    """Export the financials for one reporting period. No other collection is read or written."""
    rows = financials.filter(
        (F.col("year") == season.year) & (_season_period() == season.period)
    )
    _export_collection(location, season.label, "financials", rows, compress)


def import_history(store: Store, location: str) -> None:
    """Import the prices, news and financials collections, keyed by full object id.

    Already stored documents are skipped, and invalid lines are quarantined. If different
    documents share an id, one is kept and the others are quarantined as 'repeated_id'.
    """
    folder = DocumentFolder(store.spark, location)
    failures = []

    def import_table(workspace: Workspace, history: str) -> None:
        if names := [
            name
            for name in folder.paths()
            if re.fullmatch(_HISTORY_COLLECTION_PATTERNS[history], name)
        ]:
            documents = decode(
                union_batches(*map(folder.lines, names)), COLLECTIONS[history]
            )
            valid, rejected = _deduplicate_by_id(workspace, documents)
            store.append_new(stored.IMPORTED_TABLES[history], valid)
            failures.append(rejected.select(*stored.IMPORT_FAILURES.columns))

    with Workspace() as workspace:
        run_concurrently(
            store.spark,
            *(
                partial(import_table, workspace, history)
                for history in _HISTORY_COLLECTION_PATTERNS
            ),
        )
        if failures:
            store.append_new(
                stored.IMPORT_FAILURES, union_batches(*failures).distinct()
            )


def read_imported_history(store: Store, history: str) -> DataFrame:
    """Read imported rows as an initial history for the jobs, numbered in object id order."""
    order_col, time_col = COLLECTIONS[history].order_and_time
    rows = store.read(stored.IMPORTED_TABLES[history]).withColumn(
        time_col, F.lit(None).cast("timestamp")
    )
    numbered = with_storage_order_and_time(
        rows.withColumnRenamed("object_id", "_id"), order_col, time_col
    )
    return numbered.drop("_id", "collection")


def publish_periods(
    location: str, prices: DataFrame, news: DataFrame, as_of: date | None = None
) -> None:
    """Publish the latest daily bars, and bar and news rollups for the month and year before ``as_of``.

    Each of these periods is overwritten, even if it is now empty. Other periods are unchanged.
    """
    folder = DocumentFolder(prices.sparkSession, location)
    latest_bars = bars.aggregate_ohlcv(bars.filter_latest_day(prices), "day")
    daily_bars = latest_bars.withColumn("period", F.col("date").cast("string"))
    steps = [partial(folder.publish, COLLECTIONS["bars_daily"], daily_bars)]
    for grain in ("month", "year"):
        period = get_previous_period(as_of, grain)
        label = "-".join(f"{part:02d}" for part in period.key(grain))
        rollups = {
            "bars": bars.aggregate_ohlcv(bars.rows_in_period(prices, period), grain),
            "news": articles.count_articles(
                articles.filter_by_period(news, period), grain
            ),
        }
        for dataset, rows in rollups.items():
            layout = COLLECTIONS[f"{dataset}_{grain}ly"]
            period_col = F.lit(label).alias("period")
            steps.append(
                partial(folder.publish, layout, rows.select("*", period_col), [label])
            )
    run_concurrently(prices.sparkSession, *steps)


def publish_stored_periods(
    store: Store, location: str, as_of: date | None = None
) -> None:
    """Run ``publish_periods`` on a store, reading only the required partitions."""
    months = (
        get_previous_period(as_of, "year").months()
        | get_previous_period(as_of, "month").months()
    )
    prices = store.read(
        stored.PRICES, {*months, *sorted(store.partitions(stored.PRICES))[-1:]}
    )
    news = store.read(stored.NEWS, {(year,) for year, _ in months})
    publish_periods(location, prices, news, as_of)


def _season_period() -> Column:
    return F.when(F.col("period") == "quarterly", "quarterly").otherwise("annual")


def _export_collection(
    location: str, name: str, history: str, rows: DataFrame, compress: bool
) -> None:
    layout = COLLECTIONS[history]
    order_col, _ = layout.order_and_time
    rows_with_id = rows.withColumn("object_id", to_object_id(F.col(order_col)))
    DocumentFolder(rows.sparkSession, location, compress).add(
        name, layout, rows_with_id
    )


def _deduplicate_by_id(
    workspace: Workspace, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid documents, deduplicated by id, and the rejected documents.

    Duplicates are detected from the ids alone to avoid shuffling the content of unique documents.
    Raw text is kept only for rejected lines, so the input is read again if there are duplicate ids.
    """
    keys = ["collection", "object_id"]
    selected_version = F.col("kept")
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("document"))
    valid, rejected = split_failures(
        workspace.table(documents.withColumn("document", rejected_text))
    )
    ids = valid.select(*keys).repartition(
        estimate_partition_count(valid, _IDS_PER_TASK), *keys
    )
    duplicate_ids = workspace.table(
        ids.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    if duplicate_ids.isEmpty():
        return valid, rejected

    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates, _ = split_failures(
        workspace.table(documents.join(duplicate_ids, keys, "left_semi"))
    )
    duplicates = duplicates.withColumn("version", F.xxhash64("document"))
    min_versions = workspace.table(
        duplicates.groupBy(*keys).agg(F.min("version").alias("kept"))
    )
    reason = F.when(F.col("version") != selected_version, "repeated_id")
    flagged = duplicates.join(broadcast_if_small(min_versions), keys).withColumn(
        "reason", reason
    )
    selected, conflicts = split_failures(flagged.drop("version", "kept"))
    unique = valid.join(duplicate_ids, keys, "left_anti")
    return unique.unionByName(selected.dropDuplicates(keys)), rejected.unionByName(
        conflicts
    )
