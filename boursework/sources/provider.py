"""Sources of price provider responses.

A source takes a watchlist and returns responses for its companies in the ``price_feed`` schema.
"""

import json
import math
from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.functions.text import company_code, to_price_symbol
from boursework.operators.common.reuse import materialized
from boursework.operators.common.rowwise import flat_map_rows
from boursework.operators.common.watchlist import Watchlist
from boursework.sources.inputs import PRICE_FEED

ResponseSource = Callable[[Watchlist], DataFrame]


def create_replay_source(feed_df: DataFrame) -> ResponseSource:
    """Create a source that replays previously saved responses."""

    def replay_responses(watchlist: Watchlist) -> DataFrame:
        normalized_df = feed_df.withColumn("ticker", company_code(F.col("ticker")))
        matched_df = watchlist.join(normalized_df, "left_semi", spread_by=["fetch_id"])
        return matched_df.withColumn("ticker", to_price_symbol("ticker")).select(
            *PRICE_FEED.columns
        )

    return replay_responses


def create_live_source(
    fetch: Callable[[str, str], str | pd.DataFrame],
    period: str = "1d",
    num_tasks: int = 8,
) -> ResponseSource:
    """Create a source that calls ``fetch(symbol, period)`` per company across ``num_tasks`` tasks.

    ``fetch`` returns a JSON payload or, as provider clients do, a time-indexed pandas DataFrame.
    If it raises, the exception is recorded in the response's ``error`` column.
    """

    def fetch_symbol(symbol: str) -> Iterator[tuple[datetime, str | None, str | None]]:
        try:
            error, payload = None, _to_json_payload(fetch(symbol, period))
        except Exception as exc:
            error, payload = repr(exc), None
        yield datetime.now(UTC), error, payload

    def fetch_responses(watchlist: Watchlist) -> DataFrame:
        symbols_df = watchlist.tickers.select(to_price_symbol("ticker").alias("ticker"))
        fetched_df = flat_map_rows(
            symbols_df.repartition(num_tasks, "ticker"),
            fetch_symbol,
            inputs=["ticker"],
            outputs="fetched_at timestamp, error string, payload string",
            keep=["ticker"],
        )
        responses_df = fetched_df.withColumn(
            "fetch_id", F.xxhash64("ticker", "fetched_at")
        )
        # Provider calls are non-deterministic, so lost partitions must not be recomputed.
        return materialized(responses_df.select(*PRICE_FEED.columns))

    return fetch_responses


def _to_json_payload(response: str | pd.DataFrame) -> str:
    if isinstance(response, str):
        return response
    bars = response.rename_axis("Date").reset_index().to_dict("records")
    return json.dumps(
        [{name: _to_json_value(name, bar[name]) for name in bar} for bar in bars]
    )


def _to_json_value(name: str, value: object) -> object:
    """Convert a cell to a JSON value without losing precision.

    Naive timestamps are not assigned a time zone, so their response is rejected downstream.
    """
    if pd.isna(value) or value in (math.inf, -math.inf):
        return None
    if isinstance(value, date):
        return value.isoformat()
    # A single missing volume makes pandas upcast the whole column to float.
    is_integer_volume = (
        name == "Volume" and isinstance(value, float) and value.is_integer()
    )
    return int(value) if is_integer_volume else value
