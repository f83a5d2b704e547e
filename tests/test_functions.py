"""Test column expressions on edge cases and against equivalent Python behaviour."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boursework.functions import dates, numbers, text
from boursework.market import NEWS_SITE, ReportPeriod
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def text_batches(alphabet):
    return st.lists(st.text(alphabet, max_size=7), min_size=150, max_size=150)


def assert_expression_results(spark, expression, expected, data_type="string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert_same_rows(
        input_df.select("value", expression(F.col("value"))), expected.items()
    )


@few_examples
@given(text_batches("aé😀 \t\n\x1c\x85\xa0\u2003\u200b\u3000"))
def test_clean_text_and_word_count_match_python(spark, texts):
    assert_expression_results(
        spark, text.clean_text, {value: value.strip() for value in texts}
    )
    assert_expression_results(
        spark, text.word_count, {value: len(value.split()) for value in texts}
    )


@few_examples
@given(text_batches("0112.eE+-_d"))
def test_to_number_matches_python_float(spark, texts):
    def parse_float(value):
        try:
            return float(value)
        except ValueError:
            return None

    assert_expression_results(
        spark, numbers.to_number, {value: parse_float(value) for value in texts}
    )


def test_to_number_edge_cases(spark):
    accepted = {"1e3": 1e3, "1_000": 1e3, "-.5": -0.5, "5.": 5.0, "1e999": math.inf}
    non_finite = {
        "-INF": -math.inf,
        "+Infinity": math.inf,
        "-nan": math.nan,
        "NaN": math.nan,
    }
    rejected = dict.fromkeys(
        ["1,000", "(5)", "1d", "0x1p3", "1__0", "_1", "١٢", "1\n", "", None]
    )
    assert_expression_results(
        spark, numbers.to_number, accepted | non_finite | rejected
    )


def test_summary_length_bounds(spark):
    expected_max = {0: 20, 7: 23, 259: 149, 260: 150, 5000: 150, None: None}
    expected_min = {0: 0, 7: 1, 319: 79, 320: 80, 5000: 80, None: None}
    assert_expression_results(
        spark, lambda words: text.summary_length_bounds(words)[0], expected_max, "int"
    )
    assert_expression_results(
        spark, lambda words: text.summary_length_bounds(words)[1], expected_min, "int"
    )


def test_company_code(spark):
    codes = {
        "AAAA.JK": "AAAA",
        "A.JK.JK": "A.JK",
        ".JK": "",
        "AAAA": None,
        "AAAA.jk": None,
    }
    assert_expression_results(spark, text.company_code, codes)


def test_news_date_parses_year_first_formats(spark):
    valid = {
        "2025-05-28 14:30": date(2025, 5, 28),
        "\t2025-5-8\xa0": date(2025, 5, 8),
        "2025-05-31T23:30:00-11:00": date(2025, 5, 31),
        "2024-02-29 and\nmore": date(2024, 2, 29),
        "2025-5": date(2025, 5, 1),
        "2025": date(2025, 1, 1),
    }
    invalid = [
        "2025-02-30",
        "2025-13",
        "2025-5 x",
        "2025-05-281",
        "+2025",
        "20250",
        "0000",
        "٢٠٢٥",
    ]
    unsupported = ["28/05/25 - 14:30", "Tidak Diketahui", "", None]
    assert_expression_results(
        spark, dates.news_date, valid | dict.fromkeys(invalid + unsupported)
    )


def test_news_date_parses_site_specific_format(spark):
    valid = {
        " 28/05/25 - 14:30 ": date(2025, 5, 28),
        "31/12/99 - 23:59": date(2099, 12, 31),
    }
    invalid = [
        "30/02/25 - 10:00",
        "28/05/25 - 24:00",
        "8/5/25 - 14:30",
        "28/05/2025 - 14:30",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert_expression_results(
        spark, lambda value: dates.news_date(value, NEWS_SITE.date_formats), expected
    )


def test_iso_instant_parsing(spark):
    instant = datetime(2025, 5, 30, 2, 0, tzinfo=UTC)
    valid = [
        "2025-05-30T09:00:00+07:00",
        "2025-05-30T02:00:00Z",
        "2025-05-30T02:00Z",
        "2025-05-30T09:00:00.000+0700",
        "2025-05-29T23:00:00-03",
        "20250530T020000Z",
    ]
    invalid = [
        "2025-05-30",
        "2025-05-30T09:00:00",
        "2025-02-30T09:00:00Z",
        "2025-05-30T25:00:00Z",
    ]
    expected = dict.fromkeys(valid, instant) | dict.fromkeys(
        [*invalid, "NaT", "now", None]
    )
    expected["2025-05-30T02:00:00.25Z"] = instant.replace(microsecond=250_000)
    assert_expression_results(spark, dates.iso_instant, expected)


def test_trading_date_uses_exchange_timezone(spark):
    midnight = datetime(2025, 5, 31, 17, tzinfo=UTC)
    expected = {
        midnight: date(2025, 6, 1),
        datetime(2025, 5, 31, 16, 59, 59, 999_999, UTC): date(2025, 5, 31),
        datetime(1969, 12, 31, 16, 59, 59, 999_999, UTC): date(1969, 12, 31),
    }
    assert_expression_results(spark, dates.trading_date, expected, "timestamp")
    expected_utc = {midnight: date(2025, 5, 31)}
    assert_expression_results(
        spark, lambda ts: dates.trading_date(ts, "UTC"), expected_utc, "timestamp"
    )
    expected_ntz = {datetime(2025, 5, 31, 23): date(2025, 5, 31)}
    assert_expression_results(
        spark, lambda ts: dates.trading_date(ts, None), expected_ntz, "timestamp_ntz"
    )


def test_timestamp_sort_key_matches_tuple_order_at_boundary_values(spark):
    # The first and last microsecond of the years 1 to 9999, which is Spark's range of timestamps.
    epoch_micros = (-62_135_596_800_000_000, -1, 0, 1, 253_402_300_799_999_999)
    seq_values = (-(2**63), -1, 0, 1, 2**63 - 1)
    pairs_df = make_df(
        spark,
        "micros bigint, seq bigint",
        [(a, b) for a in epoch_micros for b in seq_values],
    )
    timestamps_df = pairs_df.withColumn("ts", F.timestamp_micros("micros"))
    rows = sorted(
        collect_sorted_rows(
            timestamps_df.select("micros", "seq", dates.timestamp_sort_key("ts", "seq"))
        )
    )
    assert [row[2] for row in rows] == sorted({row[2] for row in rows})


@pytest.mark.parametrize(
    ("as_of", "grain", "start", "end"),
    [
        (date(2025, 3, 31), "month", date(2025, 2, 1), date(2025, 3, 1)),
        (date(2025, 1, 1), "month", date(2024, 12, 1), date(2025, 1, 1)),
        (date(2024, 2, 29), "year", date(2023, 1, 1), date(2024, 1, 1)),
    ],
)
def test_previous_period(as_of, grain, start, end):
    assert dates.get_previous_period(as_of, grain) == dates.DateRange(start, end)


def test_invalid_grain_or_period_raises_value_error():
    with pytest.raises(ValueError, match="grain"):
        dates.get_previous_period(None, "day")
    with pytest.raises(ValueError, match="period"):
        ReportPeriod(2024, "half")
