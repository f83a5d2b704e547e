"""Test that approximate queries stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from boursework.operators.prices.correlation import (
    find_candidate_pairs,
    find_correlated_pairs,
)
from boursework.operators.prices.overview import approx_coverage
from boursework.queries import companies, price_analytics, price_history, sql_parts
from tests.helpers import make_df, collect_sorted_rows, run_sql

CLOSE_PRICE_SCHEMA = "ticker string, date date, close double"


def test_price_coverage_is_within_five_percent(spark, large_dir):
    exact = run_sql(
        large_dir,
        f"""WITH {sql_parts.DATED}
        SELECT period, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, ts))
        FROM (SELECT *, unnest([left(date::TEXT, 7), left(date::TEXT, 4)]) AS period FROM dated)
        GROUP BY period""",
    )
    estimates = collect_sorted_rows(
        price_history.approx_price_coverage(spark, large_dir)
    )
    for estimate, expected in zip(estimates, collect_sorted_rows(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_price_coverage_is_unaffected_by_duplicates_and_partitioning(spark):
    prices = spark.range(300_000).select(
        (F.col("id") % 50_000).cast("string").alias("ticker"),
        F.timestamp_seconds(1_700_000_000 + F.col("id") * 9).alias("ts"),
    )
    with_duplicates = prices.union(prices.where("ticker < '3'"))
    expected = collect_sorted_rows(approx_coverage(prices).drop("row_count"))
    assert (
        collect_sorted_rows(
            approx_coverage(with_duplicates.repartition(3)).drop("row_count")
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            approx_coverage(with_duplicates.coalesce(1)).drop("row_count")
        )
        == expected
    )


def test_volume_quantiles_are_within_rank_error(spark, large_dir):
    exact = run_sql(
        large_dir,
        f"""WITH {sql_parts.DATED},
        bars AS (FROM dated QUALIFY seq = max(seq) OVER (PARTITION BY ticker, ts)),
        days AS (
            SELECT date, sum(volume)::BIGINT AS v FROM bars WHERE volume >= 0 GROUP BY ticker, date
        )
        SELECT {sql_parts.MONTH}, list(v ORDER BY v) FROM days GROUP BY ALL""",
    )
    estimates = collect_sorted_rows(
        price_analytics.approx_volume_quantiles(spark, large_dir)
    )
    for estimate, (year, month, volumes) in zip(
        estimates, collect_sorted_rows(exact), strict=True
    ):
        count = len(volumes)
        tolerance = 0.002 * len(volumes) + 1
        assert estimate[:3] == (year, month, count)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = bisect_left(volumes, value) + 1
            max_rank = bisect_right(volumes, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_most_mentioned_includes_heavy_hitters_and_excludes_rare_tickers(
    spark, large_dir
):
    exact = run_sql(
        large_dir,
        f"""WITH {sql_parts.MENTIONS}
        SELECT year(timezone('Asia/Jakarta', stored_at)) AS year, ticker, count(*) AS articles,
            sum(articles) OVER (PARTITION BY year)::BIGINT
        FROM mentions GROUP BY 1, 2""",
    )
    heavy_hitters = companies.approx_most_mentioned(spark, large_dir)
    estimates = {
        (year, ticker): count
        for year, ticker, count in collect_sorted_rows(heavy_hitters)
    }
    assert estimates
    for year, ticker, count, total in collect_sorted_rows(exact):
        if (year, ticker) in estimates:
            assert count >= 0.008 * total
            assert abs(estimates.pop((year, ticker)) - count) <= 0.002 * total
        else:
            assert count < 0.01 * total
    assert not estimates


def assert_finds_correlated_pairs(actual, tickers, returns):
    corr_matrix = np.corrcoef(returns)
    pairs = np.argwhere(np.triu(corr_matrix >= 0.7, 1))
    expected = {(tickers[i], tickers[j]): corr_matrix[i, j] for i, j in pairs}
    assert (
        len({row[:2] for row in actual})
        == len(actual)
        >= math.floor(0.9 * len(expected))
        > 0
    )
    for ticker_a, ticker_b, correlation in actual:
        assert correlation == pytest.approx(expected[ticker_a, ticker_b], abs=1e-6)


def test_correlated_tickers_against_exact_correlation_matrix(spark, large_dir):
    log_returns = run_sql(
        large_dir,
        f"""WITH {sql_parts.MOVES}
        SELECT ticker, date, ln(close / prev_close) AS move FROM moves WHERE year(date) = 2024""",
    )
    series = (
        log_returns.to_pandas()
        .pivot(index="ticker", columns="date", values="move")
        .fillna(0)
    )
    series = series[(series != 0).sum(axis=1) >= 100]
    actual = collect_sorted_rows(
        price_analytics.approx_correlated_tickers(spark, large_dir)
    )
    assert_finds_correlated_pairs(actual, list(series.index), series.to_numpy())


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    rng = np.random.default_rng(7)
    returns = rng.normal(size=(90, 150))
    returns[:30] += 1.6 * rng.normal(size=150)
    returns[:, 0] = 0
    tickers = [f"T{i:02}" for i in range(90)]
    closes = [
        (ticker, date(2024, 1, 1) + timedelta(days=day), close)
        for ticker, ticker_returns in zip(tickers, returns)
        for day, close in enumerate(np.exp(ticker_returns.cumsum() / 100))
    ]
    constant_closes = [("FLAT", day, 5.0) for _, day, _ in closes[:150]]
    actual = collect_sorted_rows(
        find_correlated_pairs(
            make_df(spark, CLOSE_PRICE_SCHEMA, closes + constant_closes),
            2024,
            block_rows=8,
        )
    )
    assert_finds_correlated_pairs(actual, tickers, returns)


def test_empty_input_returns_no_correlated_pairs(spark):
    assert find_correlated_pairs(make_df(spark, CLOSE_PRICE_SCHEMA, []), 2024).isEmpty()


def test_candidate_search_prunes_pairs_with_high_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(20_000, 120))
    vectors[1:400:2] += 1.2 * vectors[0:400:2]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tickers = [f"T{i:05}" for i in range(len(vectors))]
    vectors_df = make_df(
        spark, "ticker string, vector array<float>", zip(tickers, vectors.astype("f4"))
    )
    candidates = set(collect_sorted_rows(find_candidate_pairs(vectors_df, 120, 0.7)))
    expected = {
        tuple(tickers[i : i + 2])
        for i in range(400)
        if vectors[i] @ vectors[i + 1] >= 0.7
    }
    # Each candidate costs one exact comparison and two copies of a series.
    assert len(expected & candidates) >= 0.9 * len(expected) and len(candidates) < 1_000
