"""Technical indicators and market statistics over daily closes and volumes."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from boursework.market import TIME_ZONE
from boursework.models import volume
from boursework.operators.prices import correlation, overview, series
from boursework.queries import sql_parts as sql
from boursework.sources.inputs import PRICES, read_table


def daily_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with its relative change from the previous close."""
    return series.with_price_changes(_read_daily_closes(spark, data_dir))


PRICE_MOVES_SQL = (
    f"WITH {sql.MOVES} SELECT *, close / prev_close - 1 AS change FROM moves"
)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each date."""
    return overview.get_top_movers(daily_price_moves(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {sql.MOVES},
ratios AS (SELECT date, ticker, close, close / prev_close AS ratio FROM moves),
ranked AS (
    SELECT 'gainer' AS side,
        row_number() OVER (PARTITION BY date ORDER BY ratio DESC, ticker) AS n, *
    FROM ratios WHERE ratio > 1
    UNION ALL
    SELECT 'loser', row_number() OVER (PARTITION BY date ORDER BY ratio, ticker), *
    FROM ratios WHERE ratio < 1
)
SELECT date, side, n::INT AS rank, ticker, close, ratio FROM ranked WHERE n <= 10
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and unchanged tickers per date, with the advance-decline line."""
    return overview.compute_market_breadth(daily_price_moves(spark, data_dir))


MARKET_BREADTH_SQL = f"""
WITH {sql.MOVES},
dates AS (
    SELECT date, count(*) FILTER (close > prev_close) AS advancers,
        count(*) FILTER (close < prev_close) AS decliners,
        count(*) FILTER (close = prev_close) AS unchanged
    FROM moves GROUP BY date
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY date)::BIGINT AS balance FROM dates
"""


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-day simple moving averages of the close."""
    return series.with_moving_averages(_read_daily_closes(spark, data_dir))


MOVING_AVERAGES_SQL = f"""
WITH {sql.CLOSES}
SELECT *,
    if(row_number() OVER past >= 20, avg(close) OVER (past ROWS 19 PRECEDING), NULL) AS mean_20,
    if(row_number() OVER past >= 50, avg(close) OVER (past ROWS 49 PRECEDING), NULL) AS mean_50,
    if(row_number() OVER past >= 200, avg(close) OVER (past ROWS 199 PRECEDING), NULL) AS mean_200
FROM closes WINDOW past AS (PARTITION BY ticker ORDER BY date)
"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages of the close."""
    return series.with_exponential_averages(_read_daily_closes(spark, data_dir))


EXPONENTIAL_AVERAGES_SQL = f"""
WITH RECURSIVE {sql.CLOSES},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM closes
),
smoothed AS (
    SELECT *, close AS ema_12, close AS ema_26 FROM numbered WHERE n = 1
    UNION ALL
    SELECT day.*, (2 * day.close + 11 * ema_12) / 13, (2 * day.close + 25 * ema_26) / 27
    FROM smoothed JOIN numbered AS day ON day.ticker = smoothed.ticker AND day.n = smoothed.n + 1
)
SELECT * EXCLUDE n FROM smoothed
"""


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 52-week high and low of the close."""
    return series.with_rolling_high_low(_read_daily_closes(spark, data_dir))


YEAR_RANGE_SQL = f"""
WITH {sql.CLOSES}
SELECT *, max(close) OVER past AS year_high, min(close) OVER past AS year_low
FROM closes WINDOW past AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING)
"""


def split_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes for subsequent stock splits."""
    return series.compute_split_adjusted_closes(read_table(spark, data_dir, PRICES))


ADJUSTED_CLOSES_SQL = f"""
WITH {sql.CLOSES},
splits AS (
    SELECT ticker, date, last(stock_splits ORDER BY ts, seq) AS split
    FROM dated WHERE isfinite(stock_splits) AND stock_splits > 0 GROUP BY ticker, date
),
factors AS (
    SELECT closes.*, coalesce(product(split), 1) AS factor
    FROM closes LEFT JOIN splits ON splits.ticker = closes.ticker AND splits.date > closes.date
    GROUP BY ALL
)
SELECT *, close / factor AS adjusted_close FROM factors
"""


def yearly_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dividends per share and dividend yield on the last close, per ticker and year."""
    return series.compute_yearly_dividends(read_table(spark, data_dir, PRICES))


DIVIDEND_YIELDS_SQL = f"""
WITH {sql.CLOSES},
splits AS (
    SELECT ticker, date, last(stock_splits ORDER BY ts, seq) AS split
    FROM dated WHERE isfinite(stock_splits) AND stock_splits > 0 GROUP BY ticker, date
),
payouts AS (
    SELECT ticker, {sql.YEAR}, date AS paid, last(dividends ORDER BY ts, seq) AS payout
    FROM dated WHERE isfinite(dividends) AND dividends > 0 GROUP BY ticker, date
),
year_ends AS (
    SELECT ticker, {sql.YEAR}, date, close FROM closes
    QUALIFY date = max(date) OVER (PARTITION BY ticker, year(date))
),
restated AS (
    SELECT ticker, year, payout / coalesce((
        SELECT product(split) FROM splits
        WHERE splits.ticker = payouts.ticker AND splits.date > paid
            AND splits.date <= year_ends.date
    ), 1) AS payout
    FROM payouts JOIN year_ends USING (ticker, year) WHERE paid <= date
)
SELECT ticker, year, date, close, count(payout) AS payout_count,
    coalesce(sum(payout), 0) AS dividend, dividend / close AS dividend_yield
FROM year_ends LEFT JOIN restated USING (ticker, year) GROUP BY ticker, year, date, close
"""


def yearly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and maximum drawdown per ticker and year."""
    return series.compute_yearly_risk(_read_daily_closes(spark, data_dir))


YEARLY_RISK_SQL = f"""
WITH {sql.CLOSES},
days AS (
    SELECT ticker, {sql.YEAR}, ln(close / lag(close) OVER so_far) AS log_return,
        1 - close / max(close) OVER so_far AS drawdown
    FROM closes WINDOW so_far AS (PARTITION BY ticker, year(date) ORDER BY date)
)
SELECT ticker, year, count(*) AS day_count, stddev_samp(log_return) AS volatility,
    max(drawdown) AS max_drawdown
FROM days GROUP BY ALL
"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily volume for each month."""
    return overview.approx_volume_quantiles(_read_daily_volumes(spark, data_dir))


def approx_correlated_tickers(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Find ticker pairs with highly correlated daily returns in ``year``."""
    prices = read_table(spark, data_dir, PRICES)
    history = prices.filter(
        prices.ts < datetime(year + 1, 1, 1, tzinfo=ZoneInfo(TIME_ZONE))
    )
    return correlation.find_correlated_pairs(series.get_daily_closes(history), year)


def volume_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Forecast daily volume from ``test_from`` onward with a model trained on earlier dates."""
    return volume.forecast_volume(_read_daily_volumes(spark, data_dir), test_from)


def _read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.get_daily_closes(read_table(spark, data_dir, PRICES))


def _read_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.compute_daily_volumes(read_table(spark, data_dir, PRICES))
