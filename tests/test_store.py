"""Check that store writes are safe to retry and recover from an interruption at any point."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from boursework.folders import new_temp_path
from boursework.sources import inputs
from boursework.sources.store import Store
from boursework.sources.tables import Table
from tests.helpers import list_data_files, make_df, collect_sorted_rows

TABLE = Table("t", {"id": "int", "value": "string", "year": "int"}, ("id",), ("year",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, TABLE, values)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(TABLE).isEmpty()
    assert store.read(TABLE).dtypes == list(TABLE.columns.items())
    assert store.partitions(TABLE) == []


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_values_round_trip_in_each_file_format(spark, tmp_path, file_format):
    timestamp = datetime(2025, 3, 9, 7, 30, 0, 123_456, UTC)
    texts = [
        None,
        "",
        " ",
        "null",
        "2025-05-28",
        'a\r\nb\x00\x1f\u2028"\\é😀',
        "\ufeffx",
    ]
    news_rows = [
        (i, text, "url", text, text, timestamp) for i, text in enumerate(texts)
    ]
    store = Store(spark, str(tmp_path), file_format)
    store.append(inputs.NEWS, make_df(spark, inputs.NEWS, news_rows))
    assert collect_sorted_rows(store.read(inputs.NEWS)) == news_rows


def test_append_rejects_missing_required_column(store, rows):
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        store.append(TABLE, rows((1, "a", 2024)).drop("value"))


def test_appending_existing_keys_or_empty_df_writes_no_files(store, rows):
    store.append_new(TABLE, rows((1, "a", 2024), (None, "b", None)))
    files_before = list_data_files(store.root.uri)
    store.append_new(TABLE, rows((1, "other", 2025), (None, "other", 2025)))
    store.append(TABLE, rows())
    assert list_data_files(store.root.uri) == files_before
    store.append_new(TABLE, rows((1, "other", 2025), (2, "c", 2025)))
    assert collect_sorted_rows(store.read(TABLE).select("value")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_seed_completes_partial_load_then_is_noop(store, rows):
    store.append(TABLE, rows((1, "a", 2024)))
    store.seed(TABLE, rows((1, "a", 2024), (2, "b", 2025)))
    store.seed(TABLE, rows((3, "c", 2025)))
    assert collect_sorted_rows(store.read(TABLE)) == [(1, "a", 2024), (2, "b", 2025)]


def test_uncommitted_files_from_killed_job_are_ignored(store, rows):
    uncommitted_path = (
        f"{store.root.uri}/t/_temporary/0/task_202501010000_0001_m_000000/year=2024"
    )
    rows((1, "a", 2024)).drop("year").write.parquet(uncommitted_path)
    store.append_new(TABLE, rows((1, "a", 2024)))
    assert collect_sorted_rows(store.read(TABLE)) == [(1, "a", 2024)]


@pytest.mark.parametrize(
    ("write", "kept"), [(Store.replace, []), (Store.upsert, [(3, "c", 10)])]
)
def test_only_affected_partitions_are_rewritten(store, rows, write, kept):
    store.append(TABLE, rows((1, "a", 9), (2, "b", 10), (3, "c", 10)))
    unaffected_files = list_data_files(f"{store.root.uri}/t/year=9")
    write(store, TABLE, rows((2, "new", 10)))
    write(store, TABLE, rows())
    assert list_data_files(f"{store.root.uri}/t/year=9") == unaffected_files
    assert collect_sorted_rows(store.read(TABLE, [(10,), (11,)])) == [
        (2, "new", 10),
        *kept,
    ]
    assert not list_data_files(f"{store.root.uri}/_staging")


def test_partition_discovery_handles_nulls_and_special_characters(store, rows):
    table = replace(TABLE, partition_by=("value", "year"))
    initial_rows = [(1, "a/b=50% c", -1), (2, None, None)]
    store.append(table, rows(*initial_rows))
    assert set(store.partitions(table)) == {row[1:] for row in initial_rows}
    store.upsert(
        table, rows(*((key + 2, *partition) for key, *partition in initial_rows))
    )
    assert store.read(table).count() == 4


def test_interrupted_partition_swap_loses_no_data(spark, store, rows, monkeypatch):
    def fail_after_deleting_old_files(*_args):
        for file in list_data_files(f"{store.root.uri}/t"):
            file.unlink()
        raise InterruptedError

    store.append(TABLE, rows((1, "a", 2024), (2, "b", 2024)))
    monkeypatch.setattr(store, "_write", fail_after_deleting_old_files)
    with pytest.raises(InterruptedError):
        store.upsert(TABLE, rows((2, "new", 2024)))

    reopened_store = Store(spark, store.root.uri)
    reopened_store.append(TABLE, rows((3, "c", 2024)))
    assert collect_sorted_rows(reopened_store.read(TABLE)) == [
        (1, "a", 2024),
        (2, "new", 2024),
        (3, "c", 2024),
    ]


@pytest.mark.parametrize(
    "write", [Store.append, Store.seed, Store.replace, Store.upsert]
)
def test_read_only_store_rejects_writes(spark, tmp_path, rows, write):
    with pytest.raises(PermissionError):
        write(Store(spark, str(tmp_path), read_only=True), TABLE, rows((1, "a", 2024)))
    assert not list(tmp_path.iterdir())


def make_mock_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_temp_path_requires_shared_checkpoint_dir_on_cluster(spark):
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_temp_path(cluster_session).startswith("hdfs:///shared/boursework-")
    assert Path(new_temp_path(make_mock_session("local[2]", {}))).parent.is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_temp_path(make_mock_session(master, {}))
