"""Test that price records preserve every field sent by the provider."""

import json
import math
from datetime import datetime

from boursework.operators.prices.fields import explode_fields
from boursework.plans.prices import ingest_raw_records
from boursework.queries import price_history, price_jobs
from boursework.sources import inputs, stored
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    make_df,
    records_of,
    collect_sorted_rows,
    run_sql,
)

DATE = '"Date": "2025-06-02T00:00:00+07:00"'


def describe_json_value(value):
    if isinstance(value, bool):
        return "boolean", None, json.dumps(value)
    if isinstance(value, int | float):
        return "number", float(value), None
    if isinstance(value, str):
        return "string", None, value
    return {list: "array", dict: "object"}.get(type(value), "null"), None, None


def test_fields_match_python_json_parsing(spark, data_dir):
    valid_fetch_ids = set(
        run_sql(data_dir, price_history.FETCHED_RECORDS_SQL)["fetch_id"].to_pylist()
    )
    expected = [
        (
            response["fetch_id"],
            pos,
            name,
            response["ticker"],
            ts,
            *describe_json_value(value),
        )
        for response in records_of(data_dir, inputs.PRICE_FEED)
        if response["fetch_id"] in valid_fetch_ids
        for pos, record in enumerate(json.loads(response["payload"]))
        for ts in [datetime.fromisoformat(record.pop("Date"))]
        for name, value in record.items()
    ]
    assert expected
    assert_same_rows(price_jobs.provider_fields_job(spark, data_dir), expected)


def test_ingest_handles_schema_drift_across_batches(spark, store):
    def ingest(*payloads):
        rows = [
            {"fetch_id": n, "ticker": "A", "payload": p} for n, p in enumerate(payloads)
        ]
        ingest_raw_records(store, make_df(spark, inputs.PRICE_FEED, rows))

    edge_case_fields = (
        r'"open": "1", "Open": 1, "Open": 2.5, "": null, "a.b `c`": true, "huge": 1e999,'
        rf'"long": {10**45}, "list": [1, {{"x": 1, "x": 2}}], "object": {{}}'
    )
    payloads = f'[{{{DATE}, "Open": 0.1}}]', f"[{{{DATE}, {edge_case_fields}}}]", "[{"
    ingest(payloads[0])
    ingest(*payloads)
    files_before = list_data_files(store.root.uri)
    ingest(*payloads)
    assert list_data_files(store.root.uri) == files_before

    records = store.read(stored.PROVIDER_RECORDS)
    assert set(
        collect_sorted_rows(explode_fields(records).drop("pos", "ticker", "ts"))
    ) == {
        (0, "Open", "number", 0.1, None),
        (1, "open", "string", None, "1"),
        (1, "Open", "number", 2.5, None),
        (1, "", "null", None, None),
        (1, "a.b `c`", "boolean", None, "true"),
        (1, "huge", "number", math.inf, None),
        (1, "long", "number", 1e45, None),
        (1, "list", "array", None, None),
        (1, "object", "object", None, None),
    }
    nested = records.filter("fetch_id = 1").selectExpr("to_json(fields['list'])")
    assert collect_sorted_rows(nested) == [('[1,{"x":2}]',)]
    assert collect_sorted_rows(
        store.read(stored.FAILED_RESPONSES).select("fetch_id")
    ) == [(2,)]
