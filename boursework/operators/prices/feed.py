"""Parse the price provider's JSON responses into price records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.functions.dates import iso_instant
from boursework.operators.common.versions import get_first_per_key

# Maps each bar column to the provider's field name and its data type.
BAR_FIELDS = {
    "open": ("Open", "double"),
    "high": ("High", "double"),
    "low": ("Low", "double"),
    "close": ("Close", "double"),
    "volume": ("Volume", "bigint"),
    "dividends": ("Dividends", "double"),
    "stock_splits": ("Stock Splits", "double"),
    "capital_gains": ("Capital Gains", "double"),
    "repaired": ("Repaired", "boolean"),
}

# Columns that sort records in arrival order.
ARRIVAL_ORDER = ("fetched_at", "fetch_id", "pos")

_BAR_SCHEMA = ", ".join(
    f"`{field}` {data_type}" for field, data_type in BAR_FIELDS.values()
)
_ENVELOPE_SCHEMA = f"bars array<struct<Date string, {_BAR_SCHEMA}>>, complete boolean"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``bars`` and a failure ``reason``, which is null if it is valid.

    The reason is the first match among 'fetch_error', 'bad_payload', 'empty' and 'bad_date'.
    A field with the wrong JSON type is parsed as null rather than treated as a failure.
    """
    # from_json alone accepts a single object as an array and ignores trailing text.
    # Only a single JSON value is valid both as an object field and as an array element.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), "payload", F.lit("]"))
    ).eqNullSafe(1)
    envelope = F.concat(F.lit('{"bars":'), "payload", F.lit(',"complete":true}'))
    # The generator blocks predicate pushdown, so each payload is parsed only once.
    content = F.transform(
        F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        _unwrap_envelope,
    )
    parsed = responses.select("*", F.inline_outer(content))
    reason = (
        F.when(F.col("error").isNotNull(), "fetch_error")
        .when(~(F.col("is_array_of_objects") & is_single_value), "bad_payload")
        .when(F.size("bars") == 0, "empty")
        .when(F.exists("bars", lambda bar: bar["ts"].isNull()), "bad_date")
    )
    return parsed.withColumn("reason", reason).drop("is_array_of_objects")


def extract_price_records(parsed: DataFrame) -> DataFrame:
    """Explode valid responses into one row per bar, tagged with the response's ticker."""
    return (
        parsed.filter(F.col("reason").isNull())
        .select(
            "fetch_id", "ticker", "fetched_at", F.posexplode("bars").alias("pos", "bar")
        )
        .select("fetch_id", "pos", "ticker", "bar.*", "fetched_at")
    )


def get_first_record_per_bar(records: DataFrame) -> DataFrame:
    """Deduplicate by ticker and timestamp, keeping the record that arrived first."""
    return get_first_per_key(records, ["ticker", "ts"], F.struct(*ARRIVAL_ORDER))


def _unwrap_envelope(envelope: Column) -> Column:
    def normalize_bar(bar: Column) -> Column:
        values = (bar[field].alias(name) for name, (field, _) in BAR_FIELDS.items())
        return F.struct(iso_instant(bar["Date"]).alias("ts"), *values)

    is_array_of_objects = envelope["complete"] & F.forall(envelope["bars"], F.isnotnull)
    return F.struct(
        F.transform(envelope["bars"], normalize_bar).alias("bars"),
        is_array_of_objects.eqNullSafe(True).alias("is_array_of_objects"),
    )
