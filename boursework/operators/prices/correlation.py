"""Find tickers with correlated returns using locality-sensitive hashing (LSH), not a cross join.

The correlation of two centred, normalized series equals their cosine similarity, so random
hyperplanes hash similar series into the same bucket (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Buckets hold only tickers and short signatures, whose
Hamming distance estimates the angle between series. Only candidate pairs with a small distance
are joined back to their series to compute the exact correlation.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.operators.common.joins import salted_join
from boursework.operators.common.reuse import materialized
from boursework.operators.prices.series import with_price_changes

# False negative rate for a pair exactly at the threshold; much lower for more correlated pairs.
MISS_RATE = 0.02

# Target number of series per bucket and per block. Oversized buckets are split into blocks.
BUCKET_ROWS = 128
BLOCK_ROWS = 1_000

_SIGNATURE_BITS = 512
_MIN_BITS = 4
_MAX_DAYS_PER_YEAR = 366
_SEED = 20_240_101


def find_correlated_pairs(
    closes: DataFrame,
    year: int,
    threshold: float = 0.7,
    min_nonzero_returns: int = 100,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find ticker pairs whose daily log returns in ``year`` have correlation >= ``threshold``.

    Each series covers every date on which any ticker has a close, with missing dates filled with 0.
    Series that are constant or have fewer than ``min_nonzero_returns`` non-zero values are dropped.
    """
    series = materialized(_build_return_series(closes, year))
    days = _collect_trading_days(series)

    @F.pandas_udf("array<float>")
    def to_unit_vector(day_indices: pd.Series, returns: pd.Series) -> pd.Series:
        return pd.Series(
            list(_build_unit_vectors(day_indices, returns, days).astype(np.float32))
        )

    has_variance = (F.array_min("returns") < F.array_max("returns")) | (
        F.size("days") < len(days)
    )
    eligible_series = series.where(
        (F.col("moves") >= max(min_nonzero_returns, 1)) & has_variance
    )
    vector = to_unit_vector("days", "returns").alias("vector")
    vectors = materialized(eligible_series.select("ticker", vector))

    # Both join sides are materialized, so adaptive query execution can split skewed tickers.
    pairs = materialized(
        find_candidate_pairs(vectors, len(days), threshold, block_rows)
    )
    for side in "ab":
        pairs = pairs.join(vectors.toDF(f"ticker_{side}", side), f"ticker_{side}")
    cosine = F.expr(
        "aggregate(zip_with(a, b, (x, y) -> double(x) * y), 0D, (s, p) -> s + p)"
    )
    scored = pairs.select(
        "ticker_a", "ticker_b", F.least(cosine, F.lit(1.0)).alias("correlation")
    )
    return scored.where(F.col("correlation") >= threshold)


def find_candidate_pairs(
    vectors: DataFrame, dimensions: int, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find distinct ticker pairs whose unit ``vector`` similarity may reach the threshold."""
    mismatch_prob = math.acos(threshold) / math.pi
    band_bits = max(
        _MIN_BITS, math.ceil(math.log2(max(vectors.count() / BUCKET_ROWS, 1)))
    )
    num_bands = math.ceil(-math.log(MISS_RATE) / (1 - mismatch_prob) ** band_bits)
    distance_stddev = math.sqrt(_SIGNATURE_BITS * mismatch_prob * (1 - mismatch_prob))
    max_distance = _SIGNATURE_BITS * mismatch_prob + 3 * distance_stddev
    shape = dimensions, _SIGNATURE_BITS + num_bands * band_bits
    hyperplanes = np.random.default_rng(_SEED).standard_normal(shape)

    @F.pandas_udf("signature binary, buckets array<bigint>")
    def hash_vectors(batch: pd.Series) -> pd.DataFrame:
        signs, band_signs = np.hsplit(
            np.stack(batch) @ hyperplanes > 0, [_SIGNATURE_BITS]
        )
        buckets = band_signs.reshape(-1, num_bands, band_bits) @ (
            1 << np.arange(band_bits)
        )
        signatures = list(map(bytes, np.packbits(signs, axis=1)))
        return pd.DataFrame({"signature": signatures, "buckets": list(buckets)})

    hashed = vectors.select("ticker", hash_vectors("vector").alias("signed")).select(
        "ticker", "signed.*"
    )
    return (
        _assign_tiles(materialized(hashed), block_rows)
        .groupBy("band", "bucket", "low_block", "high_block")
        .applyInArrow(
            lambda tile: _close(tile, max_distance), "ticker_a string, ticker_b string"
        )
        .distinct()
    )


def _build_return_series(closes: DataFrame, year: int) -> DataFrame:
    """Build one row per ticker with its zero-based day-of-year indices and daily log returns."""
    changes = with_price_changes(closes.where(F.year("date") <= year)).where(
        F.year("date") == year
    )
    log_return = F.coalesce(F.log(F.col("close") / F.col("prev_close")), F.lit(0.0))
    point = F.struct(
        (F.dayofyear("date") - 1).alias("days"), log_return.alias("returns")
    )
    return (
        changes.groupBy("ticker")
        .agg(
            F.collect_list(point).alias("points"),
            F.count_if(log_return != 0).alias("moves"),
        )
        .select("ticker", "moves", "points.days", "points.returns")
    )


def _collect_trading_days(series: DataFrame) -> list[int]:
    """Collect the sorted day indices on which any ticker has a close (at most 366)."""
    return sorted(
        day for [day] in series.select(F.explode("days")).distinct().collect()
    )


def _build_unit_vectors(
    day_indices: pd.Series, returns: pd.Series, days: list[int]
) -> np.ndarray:
    return_matrix = np.zeros((len(day_indices), _MAX_DAYS_PER_YEAR))
    for row, ticker_days, values in zip(return_matrix, day_indices, returns):
        row[ticker_days] = values
    centred = return_matrix[:, days] - return_matrix[:, days].mean(
        axis=1, keepdims=True
    )
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _assign_tiles(hashed: DataFrame, block_rows: int) -> DataFrame:
    """Assign each series to a block of its bucket in every band, replicating it once per tile.

    A tile is a pair of blocks from one bucket. Tiles cover every pair in a skewed bucket and stay
    small even if a third of the market is correlated.
    """
    bucketed = hashed.select(
        "ticker", "signature", F.posexplode("buckets").alias("band", "bucket")
    )
    block_counts = bucketed.groupBy("band", "bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    return (
        salted_join(
            bucketed, block_counts, ["band", "bucket"], "inner", spread_by=["ticker"]
        )
        .withColumn("block", F.pmod(F.xxhash64("ticker", "band"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )


def _close(tile: pa.Table, max_distance: float) -> pa.Table:
    tickers = tile["ticker"].to_numpy()
    blocks = tile["block"].to_numpy()
    words = np.frombuffer(b"".join(tile["signature"].to_numpy()), np.uint64).reshape(
        len(tile), -1
    )
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    row_idx = np.flatnonzero(blocks == low_block)
    col_idx = np.flatnonzero(blocks == high_block)

    distances = np.zeros((len(row_idx), len(col_idx)), np.uint16)
    for word in words.T:
        distances += np.bitwise_count(word[row_idx, None] ^ word[col_idx])
    is_candidate = distances <= max_distance
    i, j = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )
    pair_tickers = tickers[row_idx[i]], tickers[col_idx[j]]
    ordered = (
        pa.array(fn(*pair_tickers), pa.string()) for fn in (np.minimum, np.maximum)
    )
    return pa.table(list(ordered), names=["ticker_a", "ticker_b"])
