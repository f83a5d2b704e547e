"""Read and write document collections stored as newline-delimited Extended JSON files.

Each collection is written to a subfolder named after it. A standalone ``<name>.json`` or
``<name>.jsonl`` file, as produced by a database export tool, is also read as part of it.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.functions.extended_json import (
    WRAPPED_TYPES,
    is_object_id,
    from_extended_json,
    to_extended_json,
)
from boursework.operators.common.joins import broadcast_if_small
from boursework.operators.common.reuse import Workspace
from boursework.sources.documents import Collection
from boursework.sources.store import Store
from boursework.sources.tables import Table

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Documents are mostly field and type names, so even the fastest level compresses them severalfold.
# Gzip files are not splittable, so limit the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


class DocumentFolder:
    """A folder of document collections. Each collection supports one writer at a time.

    If ``compress`` is set, new files are gzipped. Reads always include plain and gzipped files.
    """

    def __init__(
        self, spark: SparkSession, location: str, compress: bool = False
    ) -> None:
        self._json = Store(
            spark, location, "json", options=_GZIP_OPTIONS if compress else None
        )
        self._text = Store(spark, location, "text", read_only=True)

    def paths(self) -> dict[str, list[str]]:
        """Return the folder and file URIs of each existing collection."""
        paths_by_collection: dict[str, list[str]] = {}
        for entry in sorted(self._text.root.names()):
            name = re.sub(r"\.jsonl?$", "", entry)
            paths_by_collection.setdefault(name, []).append(
                (self._text.root / entry).uri
            )
        return paths_by_collection

    def lines(self, name: str) -> DataFrame:
        """Read a collection as raw text, with one ``document`` per non-blank line."""
        lines_df = self._text.spark.read.text(
            self.paths().get(name, []), recursiveFileLookup=True
        )
        non_blank_df = lines_df.filter(F.col("value").rlike(r"\S"))
        return non_blank_df.select(
            F.lit(name).alias("collection"), F.col("value").alias("document")
        )

    def add(self, name: str, collection: Collection, df: DataFrame) -> None:
        """Append a document for each row whose ``object_id`` is not yet in the collection.

        Files are never overwritten, so a row that differs from its stored document raises an error.
        """
        encoded_fields = _encode_fields(collection, df)
        table = _build_table(name, collection, encoded_fields, "object id")
        with Workspace() as workspace:
            if name in self.paths():
                existing_df = decode(self.lines(name), collection).filter(
                    F.col("reason").isNull()
                )
                version_cols = "object_id", F.xxhash64(
                    F.to_json(F.struct(*encoded_fields.values()))
                ).alias("h")
                versions_df = workspace.table(existing_df.select(*version_cols))
                new_ids_df = workspace.table(
                    df.select(*version_cols).subtract(versions_df).select("object_id")
                )
                if not new_ids_df.join(versions_df, "object_id", "left_semi").isEmpty():
                    raise ValueError(
                        f"{name} holds other versions; export to a new folder"
                    )
                if new_ids_df.isEmpty():
                    return
                df = df.join(broadcast_if_small(new_ids_df), "object_id", "left_semi")
            id_col = to_extended_json(F.col("object_id"), "object id").alias("_id")
            self._json.append(table, df.select(id_col, *encoded_fields.values()))

    def publish(
        self, collection: Collection, df: DataFrame, periods: Sequence[str] = ()
    ) -> None:
        """Overwrite each ``period`` partition in ``df`` and clear any other listed ``periods``."""
        encoded_fields = _encode_fields(collection, df)
        table = _build_table(
            collection.table.name, collection, encoded_fields, "string", ("period",)
        )
        id_col = F.concat_ws("|", *collection.table.key).alias("_id")
        documents_df = df.select(id_col, *encoded_fields.values(), "period")
        self._json.replace(table, documents_df, [(period,) for period in periods])

    def published(self, collection: Collection) -> DataFrame:
        """Read and decode each published ``document``, along with its ``period``."""
        name = collection.table.name
        columns = {"value": "string", "period": "string"}
        table = Table(name, columns, partition_by=("period",))
        lines_df = self._text.read(table, self._text.partitions(table))
        collection_df = lines_df.withColumn("collection", F.lit(name))
        return decode(collection_df.withColumnRenamed("value", "document"), collection)


def decode(lines_df: DataFrame, collection: Collection) -> DataFrame:
    """Parse each ``document``, adding its ``object_id`` and its fields as table columns.

    ``reason`` is the first failed check ('bad_json', 'no_id', 'bad_id', 'bad_value'), or null.
    Missing fields become null, and fields not in the collection's mapping are ignored.
    """
    fields_ddl = ", ".join(
        f"`{field}` string" for field in ("_id", *collection.fields.values())
    )
    # Only a single JSON value is valid both as a field of an object and as an element of an array.
    wrapped_json = F.concat(F.lit('{"fields":'), "document", F.lit(',"complete":true}'))
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "document", F.lit("]"))) == 1
    )
    envelope = F.from_json(
        wrapped_json,
        f"fields struct<{fields_ddl}>, complete boolean",
        _STRICT_JSON_OPTIONS,
    )

    fields = F.col("fields")
    raw_cols = {name: fields[field] for name, field in collection.fields.items()}
    parsed_cols = {
        name: from_extended_json(raw, collection.table.columns[name])
        for name, raw in raw_cols.items()
    }
    parse_failures = (
        raw.isNotNull() & F.col(name).isNull() for name, raw in raw_cols.items()
    )
    is_object = F.col("complete") & fields.isNotNull() & is_single_value
    reason = (
        F.when(~is_object.eqNullSafe(True), "bad_json")
        .when(F.col("object_id").isNull(), "no_id")
        .when(~is_object_id(F.col("object_id")), "bad_id")
        .when(F.array_contains(F.array(*parse_failures), True), "bad_value")
    )
    return (
        lines_df.select("*", F.inline_outer(F.array(envelope)))
        .withColumns(
            {
                "object_id": F.lower(from_extended_json(fields["_id"], "object id")),
                **parsed_cols,
            }
        )
        .select(*lines_df.columns, "object_id", *parsed_cols, reason.alias("reason"))
    )


def _encode_fields(collection: Collection, df: DataFrame) -> dict[str, Column]:
    """Return an Extended JSON field expression for each mapped column present in ``df``."""
    return {
        name: to_extended_json(F.col(name), collection.table.columns[name]).alias(field)
        for name, field in collection.fields.items()
        if name in df.columns
    }


def _build_table(
    name: str,
    collection: Collection,
    encoded_fields: Mapping[str, Column],
    id_type: str,
    partition_by: tuple[str, ...] = (),
) -> Table:
    field_types = {
        f"`{collection.fields[column]}`": collection.table.columns[column]
        for column in encoded_fields
    }
    field_types = {
        "_id": id_type,
        **field_types,
        **dict.fromkeys(partition_by, "string"),
    }
    columns = {
        field: WRAPPED_TYPES[data_type] for field, data_type in field_types.items()
    }
    return Table(name, columns, partition_by=partition_by)
