"""Test news operators on small synthetic pages and articles."""

import sys
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from boursework.market import NewsSite
from boursework.operators import companies
from boursework.operators.news import articles, listings, mentions
from boursework.operators.news.summaries import summarize
from boursework.operators.news.summarizers import PretrainedSummarizer, key_sentences
from boursework.sources import inputs
from tests.helpers import (
    assert_summary_fits,
    make_df,
    make_prices_df,
    collect_sorted_rows,
    make_watchlist,
)

LISTING = """
<div class="box"><div class="box"><ul class="news">
  <li><b>one</b><a href="/a"> Alpha &amp; <b>Co</b> </a>
  <li><a href="../b?x=1#top">Beta</a><span><a href="/nested">Not a child</a></span>
  <LI><a>Gamma</a><b>two</b></li>
  <!-- <li><a href="/comment">Not an element</a></li> -->
</ul></div></div>
<div class="box wide"><ul class="news"><li><a href="/x">Other box</a></li></ul></div>
"""


def make_news_df(spark, *records):
    rows = [{"news_id": i, "url": f"u{i}"} | record for i, record in enumerate(records)]
    return make_df(spark, inputs.NEWS, rows)


@pytest.fixture
def captures(spark):
    capture = {"capture_id": 1, "url": "http://news.example/s/t/p1", "html": LISTING}
    return make_df(
        spark,
        inputs.NEWS_LISTINGS,
        [capture, capture | {"capture_id": 2, "html": None}],
    )


def test_missing_item_date_shifts_subsequent_dates(captures):
    links = listings.extract_listing_links(captures).drop(
        "capture_id", "run_at", "page"
    )
    assert collect_sorted_rows(links) == [
        (0, "Alpha & Co", "http://news.example/a", "one", "one"),
        (1, "Beta", "http://news.example/s/b?x=1#top", "two", "Tidak Diketahui"),
        (2, "Gamma", None, "Tidak Diketahui", "two"),
    ]


def test_listing_selector_is_configurable(captures):
    site = NewsSite(item_path=".//div[@class='box wide']//li", unknown_date="?")
    links = listings.extract_listing_links(captures, site)
    assert collect_sorted_rows(links.select("title", "date_text")) == [
        ("Other box", "?")
    ]


def test_count_articles_includes_empty_titles_and_excludes_nulls(spark):
    news = make_news_df(
        spark,
        {"title": "", "date_text": "2025-1"},
        {"title": "x", "date_text": "2025-01-31T23:00:00-10:00"},
        {"date_text": "2025-02-01"},
        {"title": "x", "date_text": "01/02/25 - 10:00"},
    )
    assert collect_sorted_rows(articles.count_articles(news, "month")) == [
        (2025, 1, 2),
        (2025, 2, 0),
    ]


def test_ticker_mentions_match_whole_words_in_deduplicated_articles(spark):
    news = make_news_df(
        spark,
        {"title": "(AB) ab AB1 xAB", "body": "AB.JK éAB_ c3 A.B"},
        {"url": "u0", "title": "c3"},
        {"title": "A", "body": "B"},
    )
    mentions_df = mentions.extract_ticker_mentions(
        news, make_watchlist(spark, "AB", "c3", "A.B", "AB", "")
    )
    assert collect_sorted_rows(mentions_df) == [(0, "AB", 3, True), (0, "c3", 1, False)]


def test_price_reaction_at_price_history_boundaries(spark):
    dates = [f"2025-01-0{day}" for day in (1, 3, 4, 5)]
    news = make_news_df(spark, *({"title": "A B", "date_text": text} for text in dates))
    prices = make_prices_df(
        spark, ("A.JK", "2025-01-02", 2.0), ("A.JK", "2025-01-04", 3.0)
    )
    reactions = companies.compute_news_price_reaction(
        news, make_watchlist(spark, "A", "B"), prices
    )
    assert [
        row[2:] for row in collect_sorted_rows(reactions.filter("ticker = 'A'"))
    ] == [
        (date(2025, 1, 1), None, 2.0, None),
        (date(2025, 1, 3), 2.0, 3.0, 0.5),
        (date(2025, 1, 4), 2.0, 3.0, 0.5),
        (date(2025, 1, 5), 3.0, None, None),
    ]
    assert [
        row[3:] for row in collect_sorted_rows(reactions.filter("ticker = 'B'"))
    ] == [(None,) * 3] * 4


def test_summarize_isolates_model_failures_per_row(spark):
    def model(text, min_words, max_words):
        return {"good text": f"{min_words} to {max_words}", "silent": None}[text]

    bodies = make_df(spark, "body string", zip(["good text", "raises", "silent", None]))
    assert collect_sorted_rows(summarize(bodies.coalesce(1), model)) == [
        ("good text", "0 to 21", False),
        ("raises", "raises", True),
        ("silent", "silent", True),
        (None, None, True),
    ]


@given(st.lists(st.integers(1, 200), max_size=5))
@settings(database=None, derandomize=True)
def test_key_sentences_respects_length_bounds_for_any_sentence_lengths(lengths):
    body = "\n".join(
        " ".join(f"w{i % 9}" for i in range(length)) + "." for length in lengths
    )
    word_count = sum(lengths)
    assert_summary_fits(
        body,
        key_sentences(body, min(80, word_count // 4), min(150, word_count // 2 + 20)),
    )


def test_key_sentences_selects_from_entire_text():
    body = "It was a mild day. Birds sang. Profits doubled. Some rain fell. Profits doubled again."
    assert key_sentences(body, 2, 5) == "Profits doubled. Profits doubled again."


def test_pretrained_model_loads_once_and_receives_length_bounds(monkeypatch):
    load_calls = []

    def fake_pipeline(task, model):
        load_calls.append((task, model))
        return lambda text, **kwargs: [{"summary_text": repr(kwargs)}]

    # Stub the optional transformers dependency.
    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=fake_pipeline)
    )
    summarizer = PretrainedSummarizer("some-model")
    summaries = {summarizer("text", 1, 22) for _ in range(2)}
    assert summaries == {"{'min_length': 2, 'max_length': 44, 'do_sample': False}"}
    assert load_calls == [("summarization", "some-model")]


def test_model_load_error_fails_job(spark):
    bodies = make_df(spark, "body string", [("text",)])
    with pytest.raises(PythonException, match="ModelUnavailableError"):
        summarize(bodies, PretrainedSummarizer("/no/such/model")).collect()


def test_summarize_handles_long_bodies_and_rejects_out_of_bounds_summaries(spark):
    body = " ".join(f"word{n % 50}." for n in range(7_000))
    bodies = make_df(spark, "body string", [(body,)])
    assert_summary_fits(body, summarize(bodies).first().summary)
    assert (
        summarize(bodies, lambda text, min_words, max_words: "too short")
        .first()
        .used_fallback
    )
