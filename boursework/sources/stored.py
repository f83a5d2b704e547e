"""Definitions of the output tables written by the jobs.

Tables are partitioned by period or outcome, never by ticker: the data is skewed (one ticker can
account for a third of the rows), and a run touches few periods but nearly all tickers.
"""

from boursework.sources import inputs
from boursework.sources.inputs import METRIC_COLUMNS, OHLCV
from boursework.sources.tables import Table

_MONTH_COLUMNS = {"year": "int", "month": "int"}
_BY_MONTH = ("year", "month")
_BY_REPORTING_PERIOD = ("year", "period")

# A price row's source response and its position within it; null for older historical data.
_LINEAGE_COLUMNS = {"fetch_id": "bigint", "pos": "int"}

# Fields that the provider only returns for some tickers.
_EXTRA_PRICE_COLUMNS = {"capital_gains": "double", "repaired": "boolean"}

# ``seq`` is the storage order and is unique within the table.
PRICES = Table(
    "prices",
    {
        **inputs.PRICES.columns,
        **_EXTRA_PRICE_COLUMNS,
        **_LINEAGE_COLUMNS,
        **_MONTH_COLUMNS,
    },
    key=("ticker", "ts", "seq"),
    partition_by=_BY_MONTH,
    optional=(*_EXTRA_PRICE_COLUMNS, *_LINEAGE_COLUMNS),
)
PROVIDER_RECORDS = Table(
    "provider_records",
    {
        **_LINEAGE_COLUMNS,
        "ticker": "string",
        "ts": "timestamp",
        "fetched_at": "timestamp",
        "fields": "map<string, variant>",
        **_MONTH_COLUMNS,
    },
    key=tuple(_LINEAGE_COLUMNS),
    partition_by=_BY_MONTH,
)
GOOD_RESPONSES = Table("good_responses", inputs.PRICE_FEED.columns, key=("fetch_id",))
FAILED_RESPONSES = Table(
    "failed_responses",
    {**inputs.PRICE_FEED.columns, "reason": "string"},
    key=("fetch_id",),
    partition_by=("reason",),
)
VALID_PRICES = Table("valid_prices", inputs.PRICES.columns)
INVALID_PRICES = Table("invalid_prices", {**inputs.PRICES.columns, "reason": "string"})
COMPACTED_PRICES = Table(
    "compacted_prices",
    {
        **inputs.PRICES.columns,
        "date": "date",
        "copies": "bigint",
        "revised": "boolean",
        **_MONTH_COLUMNS,
    },
    key=("ticker", "ts"),
    partition_by=_BY_MONTH,
)
CURRENT_PRICES = Table(
    "current_prices",
    {
        "ticker": "string",
        "ts": "timestamp",
        **OHLCV,
        "fetched_at": "timestamp",
        **_LINEAGE_COLUMNS,
        "action": "string",
        **_MONTH_COLUMNS,
    },
    key=("ticker", "ts"),
    partition_by=_BY_MONTH,
    optional=tuple(_LINEAGE_COLUMNS),
)

BARS_DAILY = Table(
    "bars_daily",
    {"ticker": "string", "date": "date", **OHLCV, **_MONTH_COLUMNS},
    key=("ticker", "date"),
    partition_by=(*_BY_MONTH, "date"),
)
# Daily bars with streaming state: the time-ordering keys of each bar's first and last rows and
# the last batch applied to it. The table can still be read as BARS_DAILY.
LIVE_BARS_DAILY = Table(
    BARS_DAILY.name,
    {
        **BARS_DAILY.columns,
        "opened": "decimal(38, 0)",
        "closed": "decimal(38, 0)",
        "batch_id": "bigint",
    },
    key=BARS_DAILY.key,
    partition_by=BARS_DAILY.partition_by,
)
BARS_MONTHLY = Table(
    "bars_monthly",
    {"ticker": "string", **_MONTH_COLUMNS, **OHLCV},
    ("ticker", *_BY_MONTH),
    _BY_MONTH,
)
BARS_YEARLY = Table(
    "bars_yearly",
    {"ticker": "string", "year": "int", **OHLCV},
    ("ticker", "year"),
    ("year",),
)
LATEST_QUOTES = Table(
    "latest_quotes",
    {
        "ticker": "string",
        "ts": "timestamp",
        "seq": "bigint",
        "close": "double",
        "volume": "bigint",
        "quote_count": "bigint",
    },
    key=("ticker",),
)

# ``year`` comes from the article's date in year-first format, and is null if there is none.
NEWS = Table(
    "news",
    {**inputs.NEWS.columns, "summary": "string", "year": "int"},
    key=("url", "news_id"),
    partition_by=("year",),
    optional=("summary",),
)
LISTED_ARTICLES = Table(
    "listed_articles",
    {
        "capture_id": "bigint",
        "pos": "int",
        "url": "string",
        "title": "string",
        "date_text": "string",
        "body": "string",
        "summary": "string",
    },
    key=("capture_id", "pos"),
)
COMPACTED_NEWS = Table(
    "compacted_news",
    {**inputs.NEWS.columns, "summary": "string", "copies": "bigint"},
    key=("url",),
    optional=("summary",),
)
NEWS_FAILURES = Table(
    "news_failures",
    {"stage": "string", "item": "string", "reason": "string"},
    key=("stage", "item", "reason"),
    partition_by=("stage",),
)
NEWS_MONTHLY = Table(
    "news_monthly", {**_MONTH_COLUMNS, "article_count": "bigint"}, _BY_MONTH, _BY_MONTH
)
NEWS_YEARLY = Table(
    "news_yearly", {"year": "int", "article_count": "bigint"}, ("year",), ("year",)
)

# ``path`` and ``source_url`` identify a record's source archive; null for older historical data.
FINANCIALS = Table(
    "financials",
    {**inputs.FINANCIALS.columns, "path": "string", "source_url": "string"},
    key=("year", "period", "record_id", "path"),
    partition_by=_BY_REPORTING_PERIOD,
    optional=("path", "source_url"),
)
CURRENT_FINANCIALS = Table(
    "current_financials",
    {**FINANCIALS.columns, "action": "string"},
    key=("ticker", "year", "period"),
    partition_by=_BY_REPORTING_PERIOD,
    optional=("path", "source_url"),
)
ARCHIVE_MEMBERS = Table(
    "archive_members",
    {"path": "string", "member": "string", "xml": "string"},
    ("path", "member"),
)
ARCHIVE_RECORDS = Table(
    "archive_records",
    {"path": "string", "member": "string", "ticker": "string", **METRIC_COLUMNS},
    key=("path",),
)
DATED_FACTS = Table(
    "dated_facts",
    {
        "path": "string",
        "pos": "int",
        "ticker": "string",
        "concept": "string",
        "context_ref": "string",
        "period_start": "date",
        "period_end": "date",
        "unit": "string",
        "value": "double",
    },
    key=("path", "pos"),
)
# Report links that still have no record after the latest run for their reporting period.
UNRESOLVED_LINKS = Table(
    "unresolved_links",
    {
        "year": "int",
        "period": "string",
        "source_url": "string",
        "path": "string",
        "status": "string",
    },
    key=(*_BY_REPORTING_PERIOD, "source_url"),
    partition_by=_BY_REPORTING_PERIOD,
)
HANDLED_FILES = Table("handled_files", inputs.PROCESSED_FILES.columns, ("path",))
FILING_FAILURES = Table(
    "filing_failures",
    {
        "stage": "string",
        "source_url": "string",
        "path": "string",
        "member": "string",
        "reason": "string",
    },
    key=("stage", "source_url", "path", "member", "reason"),
    partition_by=("stage",),
)

# Imported documents. The ObjectId identifies a row and, sorted as text, gives its storage order.
_DOCUMENT_KEY_COLUMNS = {"collection": "string", "object_id": "string"}


def _define_imported_table(
    history_table: Table, *excluded_columns: str, **extra_columns: str
) -> Table:
    base_columns = {
        name: data_type
        for name, data_type in history_table.columns.items()
        if name not in excluded_columns
    }
    return Table(
        f"imported_{history_table.name}",
        _DOCUMENT_KEY_COLUMNS | base_columns | extra_columns,
        key=tuple(_DOCUMENT_KEY_COLUMNS),
    )


IMPORTED_TABLES = {
    "prices": _define_imported_table(inputs.PRICES, "seq", "fetched_at"),
    "news": _define_imported_table(
        inputs.NEWS, "news_id", "stored_at", summary="string"
    ),
    "financials": _define_imported_table(inputs.FINANCIALS, "record_id", "stored_at"),
}
IMPORT_FAILURES = Table(
    "import_failures",
    {"collection": "string", "document": "string", "reason": "string"},
    key=("collection", "document"),
    partition_by=("reason",),
)
