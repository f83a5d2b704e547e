"""Incrementally ingest provider responses, articles and filings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.market import FILING_SITE, MAX_LISTING_PAGE, FilingSite
from boursework.operators.common.batches import repartition_for_parsing
from boursework.operators.common.joins import anti_join_batch
from boursework.operators.common.reuse import cached
from boursework.operators.common.watchlist import Watchlist
from boursework.operators.filings import archives, records
from boursework.operators.news.summarizers import Summarizer, key_sentences
from boursework.plans import news, prices
from boursework.sources import inputs, provider, stored
from boursework.sources.store import Store
from boursework.streaming.runner import ingest_incremental


def stream_prices(store: Store, responses: DataFrame, watchlist: Watchlist) -> None:
    """Append all records from valid responses for the watchlist and quarantine invalid responses."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        prices.ingest_prices(
            store,
            provider.create_replay_source(batch_df)(watchlist),
            keep_refetched=True,
        )

    ingest_incremental(responses, process_batch, store.progress_folder("prices"))


def read_crawl_stream(
    spark: SparkSession, input_dir: str, max_page: int = MAX_LISTING_PAGE
) -> news.Crawl:
    """Read a crawl from an input directory, with its listings as a streaming DataFrame."""
    captures = inputs.stream_table(spark, input_dir, inputs.NEWS_LISTINGS)
    pages = inputs.read_for_parsing(spark, input_dir, inputs.ARTICLE_PAGES)
    return news.Crawl(captures, pages, max_page)


def stream_news(
    store: Store, crawl: news.Crawl, summarizer: Summarizer = key_sentences
) -> None:
    """Append new articles from a crawl with streaming captures.

    Seen URLs must be retained indefinitely, so deduplication uses the news table rather than
    streaming state.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        news.ingest_news(
            store,
            replace(crawl, captures=repartition_for_parsing(batch_df, "capture_id")),
            summarizer,
        )

    ingest_incremental(crawl.captures, process_batch, store.progress_folder("news"))


def stream_filings(
    store: Store,
    files: DataFrame,
    processed: DataFrame,
    watchlist: Watchlist,
    tag_map: DataFrame,
    site: FilingSite = FILING_SITE,
) -> None:
    """Store a record or a failure for each completed download that isn't already ``processed``.

    Paths are written to the handled-files log last, so an interrupted run reprocesses them. When
    ``files`` is a static DataFrame, that log is the only progress tracking needed.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        processed_log = processed.unionByName(store.read(stored.HANDLED_FILES))
        # Anti-join only the paths against the large log to avoid shuffling file contents.
        with (
            cached(
                archives.filter_completed_downloads(batch_df).select("path")
            ) as completed_paths,
            cached(
                anti_join_batch(completed_paths, processed_log, ["path"])
            ) as new_paths,
        ):
            inspected = records.inspect_paths(
                repartition_for_parsing(batch_df, "path"),
                new_paths,
                watchlist,
                tag_map,
                site,
            )
            with cached(inspected) as members:
                store.append_new(
                    stored.ARCHIVE_RECORDS, records.get_first_valid_member(members)
                )
                store.append_new(stored.FILING_FAILURES, records.get_failures(members))
            handled_files = new_paths.withColumn("processed_at", F.current_timestamp())
            store.append(stored.HANDLED_FILES, handled_files)

    if files.isStreaming:
        ingest_incremental(files, process_batch, store.progress_folder("filings"))
    else:
        process_batch(files, 0)
