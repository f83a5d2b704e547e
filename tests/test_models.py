"""Test ML models for held-out accuracy, look-ahead bias and reproducibility."""

from collections import Counter
from datetime import date
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boursework.models.loss_risk import predict_loss_risk
from boursework.models.peers import cluster_peers
from boursework.models.topics import assign_news_topics
from boursework.models.volume import forecast_volume
from boursework.operators.filings.fundamentals import get_annual_reports
from boursework.operators.prices.series import compute_daily_volumes
from boursework.queries import fundamentals, news_content, price_analytics, sql_parts
from boursework.sources import inputs
from boursework.sources.inputs import read_table
from tests.helpers import (
    assert_same_rows,
    make_df,
    parse_jakarta_time,
    collect_sorted_rows,
    run_sql,
    setting,
    measure_shuffle_bytes,
)


def make_annual_reports_df(spark, *records):
    defaults = {"period": "annual", "stored_at": parse_jakarta_time("2025-01-01")}
    rows = [defaults | {"record_id": i} | record for i, record in enumerate(records)]
    return get_annual_reports(make_df(spark, inputs.FINANCIALS, rows))


@pytest.fixture(scope="module")
def article_terms(small_dir):
    articles = run_sql(
        small_dir,
        r"""SELECT news_id, regexp_extract_all(lower(body), '\pL+') AS terms FROM news
        QUALIFY news_id = min(news_id) OVER (PARTITION BY url) AND len(terms) > 0""",
    )
    return dict(collect_sorted_rows(articles))


def assert_topics_converged(topics, article_terms):
    topic_by_id = dict(collect_sorted_rows(topics))
    term_counts_by_id = {
        news_id: Counter(terms) for news_id, terms in article_terms.items()
    }
    assert topic_by_id.keys() == term_counts_by_id.keys()

    topic_sizes = Counter(topic_by_id.values())
    assert len(topic_sizes) >= 6 and set(topic_sizes) <= set(range(8))
    assert max(topic_sizes.values()) <= 0.4 * len(topic_by_id)

    topic_term_counts = {topic: Counter() for topic in topic_sizes}
    for news_id, terms in term_counts_by_id.items():
        topic_term_counts[topic_by_id[news_id]].update(terms)
    topic_totals = {
        topic: topic_term_counts[topic].total() for topic in topic_term_counts
    }
    vocab_size = len(set().union(*topic_term_counts.values()))

    def leave_one_out_score(news_id, topic):
        terms = term_counts_by_id[news_id]
        is_assigned = topic_by_id[news_id] == topic
        total = topic_totals[topic] - is_assigned * terms.total() + vocab_size
        return sum(
            n * np.log((topic_term_counts[topic][t] - is_assigned * n + 1) / total)
            for t, n in terms.items()
        )

    matched_ids = [
        i
        for i in topic_by_id
        if max(topic_sizes, key=lambda t: leave_one_out_score(i, t)) == topic_by_id[i]
    ]
    assert len(matched_ids) >= 0.8 * len(topic_by_id)


def test_topics_pass_leave_one_out_validation(spark, small_dir, article_terms):
    assert_topics_converged(news_content.news_topics(spark, small_dir), article_terms)


def shuffled_words(articles, draw):
    shuffled_terms = iter(
        draw.permutation([term for terms in articles for term in terms]).tolist()
    )
    return [list(islice(shuffled_terms, len(terms))) for terms in articles]


def random_words(articles, draw):
    vocabulary = np.array(sorted(set().union(*articles)))
    return [draw.choice(vocabulary, len(terms)).tolist() for terms in articles]


def short_copies(articles, draw):
    return [articles[0][:5] if draw.random() < 0.3 else terms for terms in articles]


@pytest.mark.parametrize("spoil", [shuffled_words, random_words, short_copies])
def test_topics_converge_on_noisy_text(spark, article_terms, spoil):
    # The article bodies are synthetic and deliberately corrupted.
    noisy_terms = dict(
        zip(
            article_terms, spoil(list(article_terms.values()), np.random.default_rng(0))
        )
    )
    rows = [
        {"news_id": i, "url": str(i), "body": " ".join(terms)}
        for i, terms in noisy_terms.items()
    ]
    assert_topics_converged(
        assign_news_topics(make_df(spark, inputs.NEWS, rows)), noisy_terms
    )


def test_duplicate_bodies_do_not_cause_topic_collapse(spark, small_dir):
    news = read_table(spark, small_dir, inputs.NEWS)
    duplicate_body = news.filter("length(body) BETWEEN 500 AND 1000").first().body
    body = F.when(F.col("news_id") % 3 == 0, duplicate_body).otherwise(F.col("body"))
    topic_sizes = Counter(
        topic
        for _, topic in collect_sorted_rows(
            assign_news_topics(news.withColumn("body", body))
        )
    )
    assert (
        len(topic_sizes) >= 6 and max(topic_sizes.values()) <= 0.4 * topic_sizes.total()
    )


def test_topic_iterations_do_not_shuffle_article_terms(spark):
    # The article bodies are synthetic: each topic samples its own slice of a generated vocabulary.
    rng = np.random.default_rng(0)
    words = ["".join(w) for w in permutations("abcde")]
    terms = {i: rng.choice(words[i % 8 * 8 :][:64], 200).tolist() for i in range(1000)}
    rows = [
        {"news_id": i, "url": str(i), "body": " ".join(body)}
        for i, body in terms.items()
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffle_bytes, topics = measure_shuffle_bytes(
            lambda: assign_news_topics(make_df(spark, inputs.NEWS, rows))
        )
    assert_topics_converged(topics, terms)
    assert 0 < shuffle_bytes / sum(len(row["body"]) for row in rows) < 5


def test_topics_do_not_depend_on_partitioning(spark, tiny_dir):
    news = read_table(spark, tiny_dir, inputs.NEWS)
    repartitioned = make_df(
        spark, inputs.NEWS, collect_sorted_rows(news)[::-1]
    ).repartition(3)
    assert collect_sorted_rows(assign_news_topics(news)) == collect_sorted_rows(
        assign_news_topics(repartitioned)
    )


@pytest.mark.parametrize(
    ("bodies", "count"), [([None, "", "12 %"], 0), (["satu", None], 1)]
)
def test_topics_handle_empty_or_minimal_text(spark, bodies, count):
    rows = [
        {"news_id": i, "url": str(i), "body": body} for i, body in enumerate(bodies)
    ]
    assert assign_news_topics(make_df(spark, inputs.NEWS, rows)).count() == count


def test_peers_are_assigned_to_nearest_centroid(spark, large_dir):
    clusters = collect_sorted_rows(fundamentals.peer_clusters(spark, large_dir))
    metrics = ("revenue", "net_profit", "total_equity", "cash")
    ranks = ", ".join(
        f"rank() OVER (ORDER BY {name} / total_assets)" for name in metrics
    )
    profiles = collect_sorted_rows(
        run_sql(
            large_dir,
            f"""WITH {sql_parts.REPORTS} SELECT ticker, {ranks} FROM reports
            WHERE year = 2024 AND period = 'annual' AND total_assets > 0
                AND {" + ".join(metrics)} IS NOT NULL""",
        )
    )
    assert [row[0] for row in clusters] == [row[0] for row in profiles]
    labels = np.array([r[1] for r in clusters])
    points = np.array([r[1:] for r in profiles])
    assert set(labels) == set(range(5))
    centroids = np.stack([points[labels == k].mean(axis=0) for k in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert collect_sorted_rows(fundamentals.peer_clusters(spark, large_dir)) == clusters


def test_cluster_peers_groups_identical_profiles_and_excludes_incomplete_ones(spark):
    profile = dict.fromkeys(
        ("revenue", "net_profit", "total_equity", "cash", "total_assets"), 1.0
    )
    reports = make_annual_reports_df(
        spark,
        profile | {"ticker": "A", "year": 2024},
        profile | {"ticker": "B", "year": 2024},
        profile | {"ticker": "C", "year": 2024, "cash": float("nan")},
        profile | {"ticker": "D", "year": 2024, "total_assets": 0.0},
    )
    assert collect_sorted_rows(cluster_peers(reports, 2024)) == [("A", 0), ("B", 0)]
    assert cluster_peers(reports, 1999).isEmpty()


def test_volume_forecast_outperforms_previous_day_baseline(spark, small_dir):
    forecasts = price_analytics.volume_forecast(spark, small_dir)
    expected = run_sql(
        small_dir,
        f"""WITH {sql_parts.DATED},
        bars AS (FROM dated QUALIFY seq = max(seq) OVER (PARTITION BY ticker, ts)),
        days AS (
            SELECT ticker, date, ln(1 + sum(volume)) AS actual
            FROM bars WHERE volume >= 0 GROUP BY ALL
        )
        SELECT *, lag(actual) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM days
        QUALIFY previous IS NOT NULL AND year(date) >= 2025""",
    )
    assert_same_rows(forecasts.drop("predicted"), expected)
    actual, previous, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(forecasts)]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.95 * np.abs(previous - actual).mean()


def test_volume_forecast_has_no_look_ahead_bias(spark, tiny_dir):
    volumes = compute_daily_volumes(read_table(spark, tiny_dir, inputs.PRICES))
    is_changed = F.col("date") >= "2025-03-03"
    changed = volumes.withColumn(
        "volume", F.when(is_changed, 7).otherwise(F.col("volume"))
    )
    before, after = (
        collect_sorted_rows(
            forecast_volume(df, date(2025, 1, 1))
            .filter("date <= '2025-03-03'")
            .drop("actual")
        )
        for df in (volumes, changed)
    )
    assert before and before == after


@pytest.mark.parametrize(
    "test_from", [date(2020, 1, 1), date(2025, 1, 3), date(2025, 1, 5)]
)
def test_volume_forecast_with_little_or_no_training_data(spark, test_from):
    rows = [("A", date(2025, 1, day), 100) for day in range(1, 8)]
    volumes = make_df(spark, "ticker string, date date, volume bigint", rows)
    predicted = [
        row[-1] for row in collect_sorted_rows(forecast_volume(volumes, test_from))
    ]
    assert predicted and predicted == pytest.approx(
        [np.log(101)] * len(predicted), abs=1e-3
    )


def test_loss_risk_meets_auc_threshold_on_next_year_losses(spark, large_dir):
    risks = collect_sorted_rows(fundamentals.loss_risk_model(spark, large_dir))
    outcomes = run_sql(
        large_dir,
        f"""WITH {sql_parts.REPORTS}, annual AS (FROM reports WHERE period = 'annual')
        SELECT this.ticker, later.net_profit < 0
        FROM annual AS this LEFT JOIN annual AS later
            ON later.ticker = this.ticker AND later.year = 2024
        WHERE this.year = 2023""",
    )
    assert_same_rows([(ticker, outcome) for ticker, _, outcome in risks], outcomes)
    assert all(0 <= risk <= 1 for _, risk, _ in risks)
    loss_scores, profit_scores = (
        np.array([r for _, r, o in risks if o is label]) for label in (True, False)
    )
    assert (loss_scores[:, None] > profit_scores).mean() >= 0.8


def test_loss_risk_ignores_future_reports(spark, small_dir):
    reports = get_annual_reports(read_table(spark, small_dir, inputs.FINANCIALS))
    with_future, without_future = (
        collect_sorted_rows(predict_loss_risk(df, 2023).drop("made_loss"))
        for df in (reports, reports.filter("year <= 2023"))
    )
    assert with_future == without_future


@pytest.mark.parametrize("years", [[2023], [2021, 2022, 2023]])
def test_loss_risk_without_losses_in_training_data(spark, years):
    reports = make_annual_reports_df(
        spark, *({"ticker": "A", "year": y, "net_profit": 1.0} for y in years)
    )
    [(_, risk, made_loss)] = collect_sorted_rows(predict_loss_risk(reports, 2023))
    assert 0 <= risk <= 0.5 and made_loss is None


@pytest.mark.parametrize(
    ("query", "learned"),
    [
        (news_content.news_topics, "topic"),
        (fundamentals.peer_clusters, "cluster"),
        (fundamentals.loss_risk_model, "risk"),
        (price_analytics.volume_forecast, "predicted"),
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir, query, learned):
    values = [
        value
        for (value,) in collect_sorted_rows(query(spark, awkward_dir).select(learned))
    ]
    assert np.isfinite(np.array(values, dtype=float)).all()
