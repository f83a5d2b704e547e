"""Test that all queries handle empty tables while running concurrently in one Spark session."""

from concurrent.futures import ThreadPoolExecutor

from boursework.queries.catalog import all_queries
from boursework.sources import inputs
from boursework.sources.tables import Table
from tests.helpers import append_input_file, collect_sorted_rows


def test_only_table_summaries_return_rows_for_empty_input(spark, tmp_path):
    for table in vars(inputs).values():
        if isinstance(table, Table):
            append_input_file(tmp_path, table, [])

    def count_rows(query):
        return len(collect_sorted_rows(query(spark, str(tmp_path))))

    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(zip(queries, pool.map(count_rows, queries.values())))
    nonzero_counts = {name: count for name, count in row_counts.items() if count}
    assert nonzero_counts == {
        "full_refresh_job": 8,
        "rollup_backfill_job": 4,
        "latest_date": 1,
    }
