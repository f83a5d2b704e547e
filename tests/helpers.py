"""Helpers for building small test tables and comparing results."""

import contextlib
import io
import itertools
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boursework.operators.common import reuse
from boursework.operators.common.watchlist import Watchlist
from boursework.sources import inputs
from boursework.sources.tables import Table


def parse_jakarta_time(text: str) -> datetime:
    """Parse an ISO timestamp in the exchange's time zone and convert it to UTC."""
    return (
        datetime.fromisoformat(text)
        .replace(tzinfo=ZoneInfo("Asia/Jakarta"))
        .astimezone(UTC)
    )


def make_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.ddl
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_watchlist(spark: SparkSession, *tickers: str) -> Watchlist:
    return Watchlist(make_df(spark, inputs.WATCHLIST, enumerate(tickers)))


def make_prices_df(
    spark: SparkSession, *rows: tuple, columns: str = "close"
) -> DataFrame:
    """Build prices from ``(ticker, local time, *columns)``, assigning ``seq`` in input order."""
    records = [
        {
            "seq": seq,
            "ticker": ticker,
            "ts": parse_jakarta_time(time),
            "fetched_at": parse_jakarta_time(time),
        }
        | dict(zip(columns.split(), values, strict=True))
        for seq, (ticker, time, *values) in enumerate(rows)
    ]
    return make_df(spark, inputs.PRICES, records)


def make_xbrl_report(identifier: str, facts: str = "") -> str:
    """Build a minimal XBRL document."""
    entity = f'<identifier scheme="http://www.bursa.example">{identifier}</identifier>'
    return f"<xbrl><context><entity>{entity}</entity></context>{facts}</xbrl>"


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def records_of(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def append_input_file(
    input_dir: Path, table: Table, rows: Iterable[Mapping | tuple]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.ddl, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted by a key that tolerates float error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in result
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that rows match, ignoring order and floating-point error. NaN equals NaN."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    row_count_diff = len(actual_rows) - len(expected_rows)
    assert row_count_diff == 0, f"{row_count_diff:+} rows"


def assert_matches(result: DataFrame, expected: list[Mapping]) -> None:
    """Assert that the result matches the expected records, comparing only the result's columns."""
    assert expected
    column_names = result.columns
    assert_same_rows(
        result, [tuple(record[name] for name in column_names) for record in expected]
    )


def assert_summary_fits(body: str, summary: str) -> None:
    """Assert that the summary is within its length limits and is a subsequence of the body's words."""
    words = body.split()
    assert (
        min(80, len(words) // 4)
        <= len(summary.split())
        <= min(150, len(words) // 2 + 20)
    )
    remaining = iter(words)
    assert all(word in remaining for word in summary.split())


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_shuffle_bytes(job: Callable[[], object]) -> tuple[int, object]:
    """Run a job in a local session and return the shuffle bytes from its writes and its result."""
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    sizes = {}

    def record_shuffle_sizes() -> None:
        for file in local_dir.glob("blockmgr-*/*/shuffle_*.data"):
            with contextlib.suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    def patch_writer(name: str) -> contextlib.AbstractContextManager:
        original_write = getattr(DataFrameWriter, name)

        def write_and_record(*args, **options) -> None:
            original_write(*args, **options)
            record_shuffle_sizes()

        return mock.patch.object(DataFrameWriter, name, write_and_record)

    record_shuffle_sizes()
    baseline_bytes = sum(sizes.values())
    with mock.patch.object(reuse, "switched_on"), patch_writer("save"), patch_writer(
        "parquet"
    ):
        result = job()
    return sum(sizes.values()) - baseline_bytes, result


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextlib.contextmanager
def stopping_after_writes(count: int) -> Iterator[None]:
    """Simulate a crash immediately after ``count`` successful file writes."""
    original_save = DataFrameWriter.save
    write_counter = itertools.count(1)

    def save_then_fail(
        writer: DataFrameWriter, path: str | None = None, *args, **options
    ) -> None:
        original_save(writer, path, *args, **options)
        if path is not None and next(write_counter) >= count:
            raise InterruptedError

    with mock.patch.object(DataFrameWriter, "save", save_then_fail):
        yield


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:030.4f}" if type(value) in (int, float) else repr(value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-13)
    return got == wanted
