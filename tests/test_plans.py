"""Check physical plans for scalability: shuffles, predicate pushdown and column pruning."""

import re

import pytest

from boursework.operators.common import joins
from boursework.operators.filings.records import inspect_paths
from boursework.operators.news.articles import attach_bodies
from boursework.queries import (
    companies,
    filing_content,
    fundamentals,
    news_content,
    price_analytics,
    price_history,
)
from boursework.sources import inputs
from tests.helpers import get_query_plan, setting


def name_of(value):
    return getattr(value, "__name__", None)


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        price_history.ohlcv_daily,
        price_history.ohlcv_monthly,
        price_history.ohlcv_yearly,
        news_content.news_count_monthly,
        fundamentals.financial_ratios,
    ],
    ids=name_of,
)
def test_rollup_uses_one_shuffle_between_two_hash_aggregates(spark, tiny_dir, query):
    operators = extract_plan_operators(get_query_plan(query(spark, tiny_dir)))
    expensive_operators = [
        op for op in operators if op not in ("Project", "Filter", "AdaptiveSparkPlan")
    ]
    assert expensive_operators == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (price_history.previous_month_rows, "GreaterThanOrEqual(ts"),
        (price_analytics.daily_price_moves, "GreaterThan(close"),
        (filing_content.first_n_links, "EqualTo(security_type,Saham)"),
        (filing_content.first_valid_member, "StringEndsWith(path,.zip)"),
    ],
    ids=name_of,
)
def test_filters_are_pushed_down_to_scan(spark, tiny_dir, query, pushed):
    assert pushed in " ".join(
        re.findall("PushedFilters: .*", get_query_plan(query(spark, tiny_dir)))
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (filing_content.newest_archive, "content"),
        (filing_content.new_files, "content"),
        (filing_content.requested_downloads, "content"),
        (news_content.news_count_yearly, "body"),
        (news_content.unseen_links, "body"),
    ],
    ids=name_of,
)
def test_unused_large_columns_are_pruned(spark, tiny_dir, query, column):
    assert column not in " ".join(
        re.findall("ReadSchema: .*", get_query_plan(query(spark, tiny_dir)))
    )


@pytest.mark.parametrize(
    "query",
    [
        companies.closes_with_financials,
        companies.company_snapshot,
        companies.latest_news_per_ticker,
        companies.monthly_ticker_activity,
        companies.news_price_reaction,
        companies.profit_and_return_ranks,
        price_analytics.moving_averages,
        price_analytics.year_range,
    ],
    ids=name_of,
)
def test_no_cartesian_join_single_partition_or_udf_without_auto_broadcast(
    spark, tiny_dir, query
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_query_plan(query(spark, tiny_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Arrow|Pandas", plan
    )
    assert not re.search(r"\) Exchange\nInput .*\bbody#", plan)


@pytest.mark.parametrize(
    "query",
    [
        price_analytics.top_movers,
        companies.latest_news_per_ticker,
        companies.company_snapshot,
    ],
    ids=name_of,
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, tiny_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, tiny_dir))
    )


def test_payload_is_parsed_once(spark, tiny_dir):
    plan = get_query_plan(price_history.union_batches(spark, tiny_dir))
    assert plan.count("from_json") == plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "query",
    [
        filing_content.xbrl_facts,
        filing_content.pick_current_fact,
        news_content.listing_links,
    ],
    ids=name_of,
)
def test_markup_is_parsed_once_and_not_shuffled_afterwards(spark, tiny_dir, query):
    operators = extract_plan_operators(get_query_plan(query(spark, tiny_dir)))
    assert operators.count("MapInArrow") == 1
    assert "Exchange" not in operators[operators.index("MapInArrow") :]


def test_archives_are_unpacked_and_parsed_in_one_python_stage(spark, tiny_dir):
    operators = extract_plan_operators(
        get_query_plan(filing_content.first_valid_member(spark, tiny_dir))
    )
    assert operators.count("MapInArrow") == 1


def test_one_file_with_many_splits_is_parsed_without_a_shuffle(spark, small_dir):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1024"):
        assert "Exchange" not in get_query_plan(
            news_content.article_text(spark, small_dir)
        )


def test_raw_payloads_are_not_shuffled_when_keys_exceed_broadcast_limit(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    tables = inputs.ARTICLE_PAGES, inputs.FILING_ARCHIVES, inputs.TAG_MAP
    pages, files, tag_map = (
        inputs.read_table(spark, tiny_dir, table) for table in tables
    )
    watchlist = inputs.read_watchlist(spark, tiny_dir)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plans = get_query_plan(attach_bodies(pages.select("url"), pages))
        plans += get_query_plan(
            inspect_paths(files, files.select("path"), watchlist, tag_map)
        )
    assert not re.search(r"Exchange\nInput .*\b(html|content)#", plans)
