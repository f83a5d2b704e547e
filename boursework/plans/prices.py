"""Price jobs that ingest provider responses, aggregate OHLCV bars and clean the price history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.functions.dates import Grain, get_previous_period, trading_date
from boursework.operators.common.batches import (
    numbered_after,
    estimate_partition_count,
    split_failures,
)
from boursework.operators.common.joins import anti_join
from boursework.operators.common.reuse import cached, materialized
from boursework.operators.common.versions import merge_versions
from boursework.operators.prices import bars, feed, fields, quality
from boursework.operators.prices.bars import with_month
from boursework.plans.history import sync_history
from boursework.session import switched_on
from boursework.sources import stored
from boursework.sources.store import Store, collect_partitions

_BAR_TABLES = {"month": stored.BARS_MONTHLY, "year": stored.BARS_YEARLY}

# Number of rows that a single task can compact in memory.
_COMPACTION_ROWS_PER_TASK = 400_000


def load_history(store: Store, prices: DataFrame) -> None:
    """Seed the price table with a one-time load of historical prices."""
    store.seed(stored.PRICES, with_month(prices))


def ingest_prices(
    store: Store, responses: DataFrame, keep_refetched: bool = False
) -> None:
    """Append the records from valid responses and quarantine failed responses.

    By default, bars that are already stored are skipped. With ``keep_refetched``, a bar is stored
    once for each response that contains it. The same response is never stored twice.
    """
    with cached(feed.parse_responses(responses)) as parsed:
        _, failed = split_failures(parsed)
        store.append_new(stored.FAILED_RESPONSES, failed)

        records = with_month(feed.extract_price_records(parsed))
        existing = _read_overlapping_days(store, records)
        if keep_refetched:
            new_records = anti_join(
                records, existing.dropna(subset="fetch_id"), ["fetch_id", "pos"]
            )
        else:
            new_records = anti_join(
                feed.get_first_record_per_bar(records), existing, ["ticker", "ts"]
            )
        with numbered_after(
            new_records, store.read(stored.PRICES), "seq", feed.ARRIVAL_ORDER
        ) as sequenced:
            store.append(stored.PRICES, sequenced)


def ingest_raw_records(store: Store, responses: DataFrame) -> None:
    """Append the records from valid responses with all their fields and quarantine failures.

    All refetched bars are retained, but no response is stored twice. Requires a Parquet store.
    """
    table = stored.PROVIDER_RECORDS
    with cached(feed.parse_responses(responses)) as parsed:
        _, failed = split_failures(parsed)
        store.append_new(stored.FAILED_RESPONSES, failed)

        existing = store.read(
            table,
            collect_partitions(table, with_month(feed.extract_price_records(parsed))),
        )
        with switched_on(store.spark, fields.ALLOW_DUPLICATE_KEYS_CONF):
            records = with_month(fields.extract_raw_records(parsed))
            store.append(table, anti_join(records, existing, table.key))


def read_ingested_prices(store: Store) -> DataFrame:
    """Return the rows ingested from provider responses, excluding the seeded history."""
    return store.read(stored.PRICES).filter(F.col("fetch_id").isNotNull())


def roll_up_latest_day(store: Store) -> None:
    """Write each ticker's bar for the store's latest date. Only the latest month is read."""
    store.claim(stored.BARS_DAILY, "daily-job")
    latest_month = sorted(store.partitions(stored.PRICES))[-1:]
    latest_day = bars.filter_latest_day(store.read(stored.PRICES, latest_month))
    store.replace(
        stored.BARS_DAILY,
        with_month(bars.aggregate_ohlcv(latest_day, "day"), F.col("date")),
    )


def run_daily(store: Store, responses: DataFrame, keep_refetched: bool = True) -> None:
    """Ingest the responses, then write the daily bars for the latest date."""
    ingest_prices(store, responses, keep_refetched)
    roll_up_latest_day(store)


def roll_up_period(
    store: Store,
    grain: Grain,
    as_of: date | None = None,
    prices: DataFrame | None = None,
) -> None:
    """Overwrite the bars for the month or year before ``as_of``, from ``prices`` or the store."""
    period = get_previous_period(as_of, grain)
    if prices is None:
        prices = store.read(stored.PRICES, period.months())
    period_prices = bars.rows_in_period(prices, period)
    store.replace(
        _BAR_TABLES[grain],
        bars.aggregate_ohlcv(period_prices, grain),
        [period.key(grain)],
    )


def roll_up_history(store: Store, grain: Grain, prices: DataFrame) -> None:
    """Write the bars for every month or year that has price data."""
    store.replace(_BAR_TABLES[grain], bars.aggregate_ohlcv(prices, grain))


def repair_monthly_bars(
    store: Store, prices: DataFrame, arrived: DataFrame
) -> DataFrame:
    """Recompute the monthly bars for the months affected by newly ``arrived`` rows.

    ``prices`` must contain both existing and new rows. Returns the overwritten partitions, with
    an ``added_rows`` count for each bar.
    """
    table = stored.BARS_MONTHLY
    grouped_by_bar = with_month(arrived).groupBy(*table.key)
    added_counts = materialized(grouped_by_bar.agg(F.count("*").alias("added_rows")))
    months = collect_partitions(table, added_counts)
    roll_up_history(store, "month", bars.filter_by_months(prices, months))
    return (
        store.read(table, months)
        .join(added_counts, list(table.key), "left")
        .fillna({"added_rows": 0})
    )


def route_responses(store: Store, responses: DataFrame) -> None:
    """Route each response, including its payload, to the good or failed responses table."""
    with cached(feed.parse_responses(responses).drop("bars")) as parsed:
        valid, failed = split_failures(parsed)
        store.append_new(stored.GOOD_RESPONSES, valid)
        store.append_new(stored.FAILED_RESPONSES, failed)


def validate_prices(store: Store, prices: DataFrame) -> None:
    """Validate the history and write each row to the valid or invalid prices table."""
    valid, invalid = split_failures(quality.validate(prices))
    store.replace(stored.VALID_PRICES, valid)
    store.replace(stored.INVALID_PRICES, invalid)


def compact_prices(store: Store, prices: DataFrame) -> None:
    """Write the price history with refetched bars deduplicated.

    Most bars have no duplicates, so partial aggregation before the shuffle would only widen the
    rows. Range partitioning by timestamp co-locates duplicates and clusters months in one shuffle.
    """
    partitioned = prices.repartitionByRange(
        estimate_partition_count(prices, _COMPACTION_ROWS_PER_TASK), "ts", "ticker"
    )
    store.replace(
        stored.COMPACTED_PRICES,
        with_month(quality.deduplicate_bars(partitioned)),
        gathered=True,
    )


def merge_corrections(store: Store, prices: DataFrame, responses: DataFrame) -> None:
    """Upsert each bar's latest fetch from ``prices`` and ``responses`` into the current prices.

    Only months affected by the responses or by changes to ``prices`` are rewritten.
    """
    table = stored.CURRENT_PRICES
    sync_history(
        store,
        table,
        with_month(prices),
        lambda df: with_month(quality.get_latest_fetch_per_bar(df)),
        feed.ARRIVAL_ORDER,
    )
    with cached(feed.parse_responses(responses)) as parsed:
        _, failed = split_failures(parsed)
        store.append_new(stored.FAILED_RESPONSES, failed)
        # Historical rows have no fetch_id, so responses take precedence when fetch times tie.
        store.merge(
            table,
            with_month(feed.extract_price_records(parsed)),
            lambda existing, updates: merge_versions(
                existing, updates, table.key, feed.ARRIVAL_ORDER
            ),
        )


def _read_overlapping_days(store: Store, records: DataFrame) -> DataFrame:
    """Read the stored rows for the batch's trading dates, as only those can conflict with it.

    The distinct dates are safe to collect because there is at most one row per calendar day.
    """
    epoch_day = F.unix_date(trading_date("ts"))
    days = (
        records.select("year", "month", epoch_day.alias("number")).distinct().collect()
    )
    stored_prices = store.read(stored.PRICES, {(day.year, day.month) for day in days})
    return stored_prices.filter(epoch_day.isin([day.number for day in days]))
