"""Test exporting tables to document collections and importing them back."""

import json
from datetime import UTC, datetime

import pytest

from boursework.queries import price_history
from boursework.sources import inputs
from boursework.sources.documents import read_collection, write_collection
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows


def test_bars_round_trip_with_document_field_names(spark, tiny_dir, tmp_path):
    bars = price_history.ohlcv_daily(spark, tiny_dir)
    options = {"path": str(tmp_path / "bars")}
    write_collection(bars, "bars_daily", "json", options)
    assert_same_rows(read_collection(spark, "bars_daily", "json", options), bars)
    fields = set(spark.read.json(options["path"]).columns)
    assert fields == {"_id", "ticker", "Date", "Open", "High", "Low", "Close", "Volume"}


def test_insertion_order_and_timestamp_are_derived_from_object_id(spark, tmp_path):
    # The ObjectIds are synthetic.
    documents = [
        {"_id": "68000001ffffffffff000000", "emitten": "THIRD"},
        {
            "_id": {"$oid": "680000000123456789000002"},
            "emitten": "SECOND",
            "NetProfit": -5,
        },
        {"_id": "680000000123456789000001", "emitten": "FIRST", "Unknown": 1},
    ]
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, documents)))
    records = read_collection(spark, "financials", "json", {"path": str(tmp_path)})
    sorted_rows = sorted(
        collect_sorted_rows(
            records.select("record_id", "ticker", "net_profit", "stored_at")
        )
    )
    assert [row[1:3] for row in sorted_rows] == [
        ("FIRST", None),
        ("SECOND", -5.0),
        ("THIRD", None),
    ]
    assert sorted_rows[0][3] == datetime.fromtimestamp(0x68000000, UTC)


def import_and_collect_prices(spark, folder, *documents):
    (folder / "export.json").write_text("\n".join(map(json.dumps, documents)))
    prices = read_collection(spark, "prices", "json", {"path": str(folder)})
    return collect_sorted_rows(prices.select("seq", "ts", "volume"))


def test_decodes_extended_json_and_keeps_ids_unique_across_writers(spark, tmp_path):
    # The ObjectIds are synthetic.
    doc_a = {
        "_id": "680000000000000001000001",
        "Date": {"$date": "1970-01-02T00:00:00Z"},
    }
    doc_b = {
        "_id": "680000001000000001000001",
        "Date": {"$date": {"$numberLong": "86400000"}},
    }
    actual = import_and_collect_prices(
        spark, tmp_path, doc_a | {"Volume": {"$numberLong": "7"}}, doc_b
    )
    expected_ts = datetime(1970, 1, 2, tzinfo=UTC)
    assert actual == [(1, expected_ts, 7), (2, expected_ts, None)]


@pytest.mark.parametrize("document", [{"Volume": 1}, {"_id": 1, "Volume": "many"}])
def test_import_rejects_documents_that_would_lose_data(spark, tmp_path, document):
    with pytest.raises(Exception, match="no usable _id|volume is no bigint"):
        import_and_collect_prices(spark, tmp_path, document)


def test_export_splits_by_reporting_period_without_duplicates(spark, tmp_path):
    def export_financials(*records):
        df = make_df(spark, inputs.FINANCIALS, records)
        write_collection(df, "financials", "json", {"path": f"{tmp_path}/{{season}}"})

    annual_record = (
        1,
        "A",
        2024,
        "annual",
        datetime(2025, 1, 2, 3, 4, 5, 678_901, UTC),
        0.1,
    )
    export_financials(annual_record)
    export_financials(
        annual_record, (2, "A", 2025, "quarterly"), (3, "B", 2024, "annual")
    )
    row_counts = {
        folder.name: spark.read.json(str(folder)).count()
        for folder in tmp_path.iterdir()
    }
    assert row_counts == {"idx_2024": 2, "idx_2025_q1": 1}
    with pytest.raises(ValueError, match="other versions"):
        export_financials((1, "changed", 2024, "annual"))
