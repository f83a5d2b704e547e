"""Common table expressions (CTEs) and SQL fragments shared across queries."""

from boursework.market import METRICS

# Price rows with their date in the exchange's time zone.
DATED = (
    """dated AS (SELECT *, timezone('Asia/Jakarta', ts)::DATE AS date FROM prices)"""
)

YEAR = "year(date)::INT AS year"
MONTH = f"{YEAR}, month(date)::INT AS month"

OHLCV_AGGREGATES = """first(open ORDER BY ts, seq) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY ts, seq) AS close, sum(volume)::BIGINT AS volume"""

CLOSES = f"""{DATED},
closes AS (
    SELECT ticker, date, last(close ORDER BY ts, seq) AS close
    FROM dated WHERE isfinite(close) AND close > 0 GROUP BY ticker, date
)"""

MOVES = f"""{CLOSES},
moves AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM closes
)"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"

RESPONSES = f"""payloads AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'ARRAY' THEN payload->'$[*]' END AS bars
    FROM price_feed
),
responses AS (
    SELECT *, CASE
        WHEN error IS NOT NULL THEN 'fetch_error'
        WHEN bars IS NULL OR len([b FOR b IN bars IF json_type(b) = 'OBJECT']) < len(bars)
            THEN 'bad_payload'
        WHEN len(bars) = 0 THEN 'empty'
        WHEN len([
            b FOR b IN bars IF regexp_full_match(b->>'Date', '{_TIMESTAMP_PATTERN}')
                AND try_cast(b->>'Date' AS TIMESTAMPTZ) IS NOT NULL
        ]) < len(bars) THEN 'bad_date'
    END AS reason
    FROM payloads
)"""


def _cast_field_sql(field: str, alias: str, dtype: str = "DOUBLE") -> str:
    json_types = {"DOUBLE": "BIGINT|UBIGINT|DOUBLE", "BIGINT": "BIGINT|UBIGINT"}.get(
        dtype, dtype
    )
    type_matches = f"regexp_full_match(json_type(bar->'{field}'), '{json_types}')"
    return f"CASE WHEN {type_matches} THEN try_cast(bar->>'{field}' AS {dtype}) END AS {alias}"


RECORDS = f"""{RESPONSES},
records AS (
    SELECT fetch_id, pos::INT AS pos, ticker, try_cast(bar->>'Date' AS TIMESTAMPTZ) AS ts,
        {_cast_field_sql("Open", "open")},
        {_cast_field_sql("High", "high")},
        {_cast_field_sql("Low", "low")},
        {_cast_field_sql("Close", "close")},
        {_cast_field_sql("Volume", "volume", "BIGINT")},
        {_cast_field_sql("Dividends", "dividends")},
        {_cast_field_sql("Stock Splits", "stock_splits")},
        {_cast_field_sql("Capital Gains", "capital_gains")},
        {_cast_field_sql("Repaired", "repaired", "BOOLEAN")},
        fetched_at
    FROM (
        SELECT *, unnest(bars) AS bar, unnest(range(len(bars))) AS pos
        FROM responses WHERE reason IS NULL
    )
),
listed_records AS (FROM records WHERE ticker IN (SELECT ticker || '.JK' FROM watchlist))"""

WHITESPACE_CHARACTERS = r"\t-\r\x1c-\x20\x85\pZ"

DATED_NEWS = rf"""stripped_news AS (
    SELECT *, regexp_replace(date_text, '^[{WHITESPACE_CHARACTERS}]+|[{WHITESPACE_CHARACTERS}]+$', '', 'g') AS shown FROM news
),
iso_dated_news AS (
    SELECT *, try_cast(CASE
        WHEN starts_with(shown, '0000') THEN NULL
        WHEN regexp_full_match(shown, '\d{{4}}') THEN shown || '-1-1'
        WHEN regexp_full_match(shown, '\d{{4}}-\d\d?') THEN shown || '-1'
        ELSE regexp_extract(shown, '^(\d{{4}}-\d\d?-\d\d?)([ T]|$)', 1)
    END AS DATE) AS iso_date
    FROM stripped_news
),
dated_news AS (
    SELECT *, coalesce(iso_date, CASE
        WHEN regexp_full_match(shown, '\d\d/\d\d/\d\d - ([01]\d|2[0-3]):[0-5]\d')
        THEN try_cast('20' || shown[7:8] || '-' || shown[4:5] || '-' || shown[1:2] AS DATE)
    END) AS date
    FROM iso_dated_news
),
counted_news AS (SELECT title, iso_date AS date FROM dated_news WHERE iso_date IS NOT NULL)"""

MENTIONS = f"""{DATED_NEWS},
articles AS (FROM dated_news QUALIFY news_id = min(news_id) OVER (PARTITION BY url)),
words AS (
    SELECT news_id, true AS in_title, unnest(regexp_extract_all(title, '[A-Za-z0-9]+')) AS ticker
    FROM articles
    UNION ALL
    SELECT news_id, false, unnest(regexp_extract_all(body, '[A-Za-z0-9]+')) FROM articles
),
mentions AS (
    FROM (
        SELECT news_id, ticker, count(*) AS mention_count, bool_or(in_title) AS in_title
        FROM words WHERE ticker IN (SELECT ticker FROM watchlist) GROUP BY news_id, ticker
    ) JOIN articles USING (news_id)
)"""

COMPANIES = "companies AS (SELECT DISTINCT ticker FROM watchlist)"

LATEST_RECORDS = """latest_records AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, year, period) AS record_count FROM financials
    QUALIFY row_number() OVER (
        PARTITION BY ticker, year, period ORDER BY stored_at DESC, record_id DESC
    ) = 1
)"""

_FINITE_METRICS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in METRICS
)

REPORTS = f"""{LATEST_RECORDS},
reports AS (SELECT ticker, year, period, {_FINITE_METRICS} FROM latest_records)"""
