"""Test the CLI subcommands against a shared store, as a scheduler would invoke them."""

import pytest

from boursework.cli import main
from boursework.operators.news.articles import count_articles
from boursework.operators.prices.bars import aggregate_ohlcv
from boursework.operators.prices.series import get_latest_quotes
from boursework.queries import news_content, price_history, price_jobs
from boursework.sources import inputs, stored
from boursework.sources.document_files import DocumentFolder
from boursework.sources.documents import COLLECTIONS
from boursework.sources.store import Store
from boursework.sources.tables import Table
from tests.helpers import assert_same_rows, records_of, run_sql


@pytest.fixture
def run(store, tiny_dir):
    def run_command(command_line: str) -> None:
        main(
            [
                *command_line.format(data=f"--data {tiny_dir}").split(),
                "--store",
                store.root.uri,
            ]
        )

    return run_command


def assert_table_matches_sql(
    store: Store, table: Table, data_dir: str, sql: str
) -> None:
    expected = run_sql(data_dir, sql)
    assert_same_rows(store.read(table).select(*expected.column_names), expected)


def test_price_commands_match_reference_sql(run, store, tiny_dir):
    run("load-history {data}")
    for command_line, table, sql in [
        ("validate-prices", stored.INVALID_PRICES, price_jobs.INVALID_PRICES_SQL),
        ("compact", stored.COMPACTED_PRICES, price_jobs.COMPACTED_PRICES_SQL),
        (
            "merge-corrections {data}",
            stored.CURRENT_PRICES,
            price_jobs.CORRECTED_PRICES_SQL,
        ),
        (
            "roll-up-prices --grain month --as-of 2025-06-30",
            stored.BARS_MONTHLY,
            price_jobs.PREVIOUS_MONTH_BARS_SQL,
        ),
        (
            "repair-bars --since 2000-01-01",
            stored.BARS_MONTHLY,
            price_history.MONTHLY_BARS_SQL,
        ),
        ("backfill", stored.BARS_YEARLY, price_history.YEARLY_BARS_SQL),
        ("daily-prices {data}", stored.BARS_DAILY, price_jobs.LATEST_DAY_BARS_SQL),
    ]:
        run(command_line)
        assert_table_matches_sql(store, table, tiny_dir, sql)


@pytest.mark.parametrize(
    ("command_lines", "table"),
    [
        (
            ["daily-news {data}", "count-news --grain year --as-of 2026-01-01"],
            stored.NEWS_YEARLY,
        ),
        (["every-listed-article {data} --max-page 1"], stored.LISTED_ARTICLES),
        (
            ["ingest-filings {data} --years 2025 --period quarterly --limit 5"],
            stored.FINANCIALS,
        ),
        (["upsert-financials {data} --years 2023 2024"], stored.CURRENT_FINANCIALS),
        (["provider-fields {data}"], stored.PROVIDER_RECORDS),
        (["ingest-facts {data}"], stored.DATED_FACTS),
        (["stream-news {data}"], stored.NEWS),
        (["stream-filings {data}"], stored.ARCHIVE_RECORDS),
        (["full-refresh {data} --as-of 2025-06-13"], stored.BARS_MONTHLY),
    ],
    ids=lambda value: getattr(value, "name", None) or value[0].split()[0],
)
def test_commands_populate_empty_store(run, store, command_lines, table):
    for command_line in command_lines:
        run(command_line)
    assert not store.read(table).isEmpty()


def test_streaming_rollups_reflect_ingested_data(run, store):
    for command_line in ("load-history {data}", "stream-prices {data}"):
        run(command_line)
        run("stream-rollups")
    bars = store.read(stored.BARS_DAILY).drop("year", "month")
    assert_same_rows(bars, aggregate_ohlcv(store.read(stored.PRICES), "day"))
    assert_same_rows(
        store.read(stored.LATEST_QUOTES), get_latest_quotes(store.read(stored.PRICES))
    )
    counts = count_articles(store.read(stored.NEWS), "month")
    assert_same_rows(store.read(stored.NEWS_MONTHLY), counts)


def test_collection_export_import_round_trip(spark, run, tiny_dir, tmp_path):
    target_store = Store(spark, str(tmp_path / "other"))
    path_option = f"path={tmp_path / 'export'}"
    run("load-history {data}")
    run(f"export-collection --collection news --options {path_option}")
    main(
        [
            "import-collection",
            "--history=news",
            "--store",
            target_store.root.uri,
            "--options",
            path_option,
        ]
    )
    expected = [(row["url"], row["body"]) for row in records_of(tiny_dir, inputs.NEWS)]
    assert_same_rows(target_store.read(stored.NEWS).select("url", "body"), expected)


def test_migrates_store_via_document_export_and_publishes(
    spark, run, tiny_dir, tmp_path
):
    target_store = Store(spark, str(tmp_path / "other"))
    location = tmp_path / "collections"
    run("load-history {data}")
    run(f"export-seasons --years 2024 --location {location}")
    run(f"export-history --location {location}")
    for command_line in (
        f"import-history --location {location}",
        "load-imported",
        "backfill",
        f"publish-periods --location {location} --as-of 2025-06-01",
    ):
        main([*command_line.split(), "--store", target_store.root.uri])
    assert_table_matches_sql(
        target_store, stored.BARS_MONTHLY, tiny_dir, price_history.MONTHLY_BARS_SQL
    )
    assert target_store.read(stored.FINANCIALS).count() == len(
        records_of(tiny_dir, inputs.FINANCIALS)
    )
    published = DocumentFolder(spark, str(location)).published(
        COLLECTIONS["bars_monthly"]
    )
    expected = run_sql(tiny_dir, price_jobs.PREVIOUS_MONTH_BARS_SQL)
    assert_same_rows(published.select(*expected.column_names), expected)


def test_queries_are_listed_and_run_by_name(spark, tiny_dir, tmp_path, capsys):
    main(["list-queries"])
    assert (
        "news_count_yearly: The number of articles in every year."
        in capsys.readouterr().out
    )
    output = str(tmp_path / "counts")
    main(
        ["query", "--name", "news_count_yearly", "--data", tiny_dir, "--output", output]
    )
    assert_same_rows(
        spark.read.parquet(output), run_sql(tiny_dir, news_content.YEARLY_COUNTS_SQL)
    )
