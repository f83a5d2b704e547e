"""Extract raw price records with every provider field, including those not in any schema.

Fields are stored as a map of variants, so new fields need no schema change, field names are
case-sensitive, and each value keeps its JSON type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# When enabled, the last value of a duplicate JSON key is kept. Otherwise Spark rejects the object.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Maps each non-numeric variant type to its JSON type.
_VARIANT_TO_JSON_TYPE = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def extract_raw_records(parsed: DataFrame) -> DataFrame:
    """Explode valid responses into one row per JSON object, with its ``ts`` and all ``fields``."""
    objects = F.parse_json("payload").cast("array<map<string, variant>>")
    records = F.arrays_zip(F.col("bars.ts").alias("ts"), objects.alias("fields"))
    return (
        parsed.filter(F.col("reason").isNull())
        .select(
            "fetch_id",
            "ticker",
            "fetched_at",
            F.posexplode(records).alias("pos", "record"),
        )
        .select("fetch_id", "pos", "ticker", "record.*", "fetched_at")
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode each record into one row per ``field`` except Date, with its JSON type in ``kind``.

    Numbers go in ``number_value``, strings and booleans in ``text_value``. Strings aren't coerced.
    """
    json_type, value = F.col("kind"), F.col("value")
    type_map = F.create_map(
        *(F.lit(name) for pair in _VARIANT_TO_JSON_TYPE.items() for name in pair)
    )
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        records.select("*", F.explode("fields").alias("field", "value"))
        .filter(F.col("field") != "Date")
        .withColumn(
            "kind",
            F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number")),
        )
        .select(
            *("fetch_id", "pos", "field", "ticker", "ts", "kind"),
            F.when(json_type == "number", value.cast("double")).alias("number_value"),
            F.when(json_type.isin("string", "boolean"), value.cast("string")).alias(
                "text_value"
            ),
        )
    )
