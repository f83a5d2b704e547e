"""Expressions to encode and decode MongoDB Extended JSON, which wraps values in type tags.

Values are written in canonical mode, the only mode that preserves NaN, infinities and full
64-bit integer precision. Both canonical and relaxed modes can be read.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boursework.functions.dates import iso_instant, trading_date

_DATE_SCHEMA = "struct<`$date` struct<`$numberLong` string>>"

# Maps each logical type to the Spark type that serializes to its canonical form.
WRAPPED_TYPES = {
    "string": "string",
    "object id": "struct<`$oid` string>",
    "double": "struct<`$numberDouble` string>",
    "bigint": "struct<`$numberLong` string>",
    "int": "struct<`$numberInt` string>",
    "timestamp": _DATE_SCHEMA,
    "date": _DATE_SCHEMA,
}

_WRAPPED_VALUE_PATTERN = r'\A(?:\{\s*"\$\w+"\s*:\s*)+"?([^"\s}]*)"?[\s}]+\z'
_MILLISECONDS_PER_DAY = 86_400_000


def to_object_id(number: Column) -> Column:
    """Encode a 64-bit integer as a 24-digit hex ObjectId, offset by 2^63 to preserve sort order."""
    return F.lpad(F.lower(F.hex(number.bitwiseXOR(F.lit(-(2**63))))), 24, "0")


def is_object_id(text: Column) -> Column:
    """Return whether a string is an ObjectId of 24 lowercase hex digits."""
    return text.rlike(r"\A[0-9a-f]{24}\z")


def to_extended_json(value: Column, data_type: str) -> Column:
    """Encode in canonical form. Timestamps truncate to milliseconds; dates become midnight UTC."""
    if data_type == "string":
        return value
    payload = value
    if data_type == "timestamp":
        payload = F.struct(F.unix_millis(value))
    elif data_type == "date":
        payload = F.struct(F.unix_date(value).cast("bigint") * _MILLISECONDS_PER_DAY)
    return F.when(value.isNotNull(), F.struct(payload).cast(WRAPPED_TYPES[data_type]))


def from_extended_json(text: Column, data_type: str) -> Column:
    """Decode a field read as a string, returning null if it isn't a valid ``data_type``."""
    if data_type == "string":
        return text
    unwrapped = F.regexp_replace(text, _WRAPPED_VALUE_PATTERN, "$1")
    if data_type == "object id":
        return unwrapped
    if data_type == "double":
        return unwrapped.try_cast(data_type)
    if data_type in ("int", "bigint"):
        as_decimal = unwrapped.try_cast("decimal(38, 18)")
        return F.coalesce(
            unwrapped.try_cast(data_type),
            F.when(as_decimal % 1 == 0, as_decimal.try_cast(data_type)),
        )
    ts = F.when(
        unwrapped.rlike(r"\A-?\d{1,15}\z"),
        F.timestamp_millis(unwrapped.try_cast("bigint")),
    )
    if data_type == "date":
        return F.coalesce(trading_date(ts, "UTC"), unwrapped.try_cast(data_type))
    return F.coalesce(ts, iso_instant(unwrapped))
