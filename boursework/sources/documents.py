"""Read and write tables as collections in a document database or its export files.

Dashboards depend on the field names defined below. Any Spark data source is supported:
``"json"`` with a ``path`` for exported files, or ``"mongodb"`` with that connector's options and
jar for a live database.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.folders import StoragePath
from boursework.functions import extended_json
from boursework.market import METRICS, ReportPeriod
from boursework.operators.common.batches import numbered_after
from boursework.operators.common.reuse import cached, materialized
from boursework.sources import stored
from boursework.sources.store import collect_partitions
from boursework.sources.tables import Table


@dataclass(frozen=True)
class Collection:
    """A mapping from a table's columns to the fields of flat documents.

    ``order_and_time`` optionally names the table's storage order and storage time columns. If set,
    the order column is the document's ``_id``; otherwise ``_id`` is built from the table's key.
    """

    table: Table
    fields: Mapping[str, str]
    order_and_time: tuple[str, str] | None = None


# Mappings from table column names to document field names.
_BAR_FIELDS = {
    "ticker": "ticker",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}
_PRICE_FIELDS = {
    **_BAR_FIELDS,
    "ts": "Date",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}
_ARTICLE_FIELDS = {
    "title": "judul",
    "url": "url",
    "date_text": "tanggal",
    "body": "isi",
    "summary": "ringkasan",
}
_REPORT_FIELDS = {"ticker": "emitten", "year": "year", "period": "period"}
_METRIC_FIELDS = {name: name.title().replace("_", "") for name in METRICS}
_COUNT_FIELDS = {"article_count": "jumlah_berita"}
_YEAR_FIELDS = {"year": "Year"}
_MONTH_FIELDS = {"year": "Year", "month": "Month"}

COLLECTIONS = {
    collection.table.name: collection
    for collection in (
        Collection(stored.PRICES, _PRICE_FIELDS, ("seq", "fetched_at")),
        Collection(stored.BARS_DAILY, {"date": "Date", **_BAR_FIELDS}),
        Collection(stored.BARS_MONTHLY, _MONTH_FIELDS | _BAR_FIELDS),
        Collection(stored.BARS_YEARLY, _YEAR_FIELDS | _BAR_FIELDS),
        Collection(stored.NEWS, _ARTICLE_FIELDS, ("news_id", "stored_at")),
        Collection(stored.NEWS_MONTHLY, _MONTH_FIELDS | _COUNT_FIELDS),
        Collection(stored.NEWS_YEARLY, _YEAR_FIELDS | _COUNT_FIELDS),
        Collection(
            stored.FINANCIALS,
            _REPORT_FIELDS | _METRIC_FIELDS,
            ("record_id", "stored_at"),
        ),
    )
}

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_collection(
    spark: SparkSession, name: str, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a full collection using the table's column names. A type mismatch fails the read.

    A numeric ``_id`` is used as the storage order. ObjectIds are sorted and numbered after the
    numeric IDs, and also provide the storage time. History tables reject any other ``_id``.
    """
    collection = COLLECTIONS[name]
    df = _read_and_decode(spark, collection, source_format, options)
    if collection.order_and_time is not None:
        df = with_storage_order_and_time(df, *collection.order_and_time)
    return df.select(
        *(column for column in collection.table.columns if column in df.columns)
    )


def write_collection(
    df: DataFrame, name: str, source_format: str, options: Mapping[str, str]
) -> None:
    """Write rows of the named table to a collection idempotently, one document per row.

    Databases upsert by ``_id``. Files are append-only: existing documents are skipped, and changed
    ones raise an error. For financials, a ``{season}`` placeholder in an option is replaced with
    the reporting period's label, so each period is written to its own destination.
    """
    collection = COLLECTIONS[name]
    spark = df.sparkSession
    if name == stored.FINANCIALS.name and any(
        "{season}" in value for value in options.values()
    ):
        for year, period in collect_partitions(collection.table, df):
            label = ReportPeriod(year, period).label
            period_options = {
                key: value.replace("{season}", label) for key, value in options.items()
            }
            period_df = df.filter((F.col("year") == year) & (F.col("period") == period))
            write_collection(period_df, name, source_format, period_options)
        return

    fields = _get_field_mapping(collection)
    order_col, _ = collection.order_and_time or (None, None)
    id_col = F.col(order_col) if order_col else F.concat_ws("|", *collection.table.key)
    documents_df = df.select(id_col.alias("_id"), *fields)

    def append_documents(new_df: DataFrame) -> None:
        writer = new_df.toDF("_id", *fields.values()).write.options(
            **_JSON_TIMESTAMP_OPTIONS | dict(options)
        )
        writer.save(format=source_format, mode="append")

    if "path" not in options or not StoragePath(spark, options["path"]).exists():
        append_documents(documents_df)
        return
    existing_df = _read_and_decode(spark, collection, source_format, options)
    existing_df = existing_df.withColumn(
        "_id", F.col("_id").try_cast(documents_df.schema["_id"].dataType)
    )
    with cached(documents_df.subtract(existing_df)) as new_df:
        if not new_df.join(existing_df, "_id", "left_semi").isEmpty():
            raise ValueError(
                f"{options['path']} holds other versions; export to a new folder"
            )
        append_documents(new_df)


def _get_field_mapping(collection: Collection) -> dict[str, str]:
    return {
        **collection.fields,
        **{time_col: time_col for time_col in (collection.order_and_time or ())[1:]},
    }


def _read_and_decode(
    spark: SparkSession,
    collection: Collection,
    source_format: str,
    options: Mapping[str, str],
) -> DataFrame:
    fields = _get_field_mapping(collection)
    column_types = collection.table.columns
    is_json = source_format == "json"
    field_ddls = (
        f"`{fields[name]}` {'string' if is_json else column_types[name]}"
        for name in fields
    )
    reader = spark.read.format(source_format).schema(
        ", ".join(["_id string", *field_ddls])
    )
    df = reader.options(**options).load().toDF("_id", *fields)
    typed_cols = {
        name: _cast_or_raise(name, column_types[name])
        for name in fields
        if column_types[name] != "string"
    }
    id_col = extended_json.from_extended_json(F.col("_id"), "object id")
    return df.withColumns({"_id": id_col} | (typed_cols if is_json else {}))


def _cast_or_raise(name: str, data_type: str) -> Column:
    value = extended_json.from_extended_json(F.col(name), data_type)
    cast_error = F.raise_error(F.concat(F.lit(f"{name} is no {data_type}: "), name))
    return F.when(F.col(name).isNotNull(), F.coalesce(value, cast_error))


def with_storage_order_and_time(
    df: DataFrame, order_col: str, time_col: str
) -> DataFrame:
    """Derive the storage order from ``_id`` and fill null storage times from ObjectIds.

    An ObjectId has 24 hex digits; the first 8 encode its creation time in epoch seconds.
    """
    is_object_id = extended_json.is_object_id(F.col("_id"))
    df = df.withColumn(
        order_col, F.when(~is_object_id, F.col("_id").try_cast("bigint"))
    )
    count_exprs = F.count("*"), F.count(order_col), F.count_if(is_object_id)
    total_count, numeric_id_count, object_id_count = df.agg(*count_exprs).first()
    if numeric_id_count + object_id_count < total_count:
        raise ValueError(
            f"{total_count - numeric_id_count - object_id_count} documents have no usable _id"
        )
    if not object_id_count:
        return df
    created_at = F.timestamp_seconds(
        F.conv(F.left("_id", F.lit(8)), 16, 10).cast("bigint")
    )
    object_id_df = df.filter(is_object_id).withColumn(
        time_col, F.coalesce(time_col, created_at)
    )
    with numbered_after(object_id_df, df, order_col, ["_id"]) as numbered_df:
        return df.filter(~is_object_id).unionByName(materialized(numbered_df))
