"""Test queries over captured pages against a brute-force reference implementation."""

from boursework.queries import news_content, news_jobs, streams
from boursework.sources import inputs
from tests.brute_force import pages
from tests.helpers import (
    assert_matches,
    assert_same_rows,
    assert_summary_fits,
    records_of,
    collect_sorted_rows,
)


def test_listing_links(spark, data_dir):
    assert_matches(news_content.listing_links(spark, data_dir), pages.links(data_dir))


def test_listing_date_shifts(spark, data_dir):
    shifted_links = [
        link | {"paired_date": link["date_text"]}
        for link in pages.links(data_dir)
        if link["date_text"] != link["own_date"]
    ]
    assert_matches(news_content.listing_date_shifts(spark, data_dir), shifted_links)


def test_first_link_per_url(spark, data_dir):
    assert_matches(
        news_content.first_link_per_url(spark, data_dir),
        pages.get_deduplicated_links(data_dir),
    )


def test_unseen_links(spark, data_dir):
    assert_matches(
        news_content.unseen_links(spark, data_dir), pages.get_unseen_links(data_dir)
    )


def test_article_text(spark, data_dir):
    expected = [
        (url, *result) for url, result in pages.extract_bodies_by_url(data_dir).items()
    ]
    assert_same_rows(news_content.article_text(spark, data_dir), expected)


def test_news_failures(spark, data_dir):
    assert_same_rows(
        news_jobs.news_failures(spark, data_dir), pages.get_expected_failures(data_dir)
    )


def test_news_ingest_job(spark, data_dir):
    ingested_df = news_jobs.news_ingest_job(spark, data_dir)
    assert_matches(
        ingested_df.drop("summary"),
        pages.attach_bodies(data_dir, pages.get_unseen_links(data_dir)),
    )
    for body, summary in collect_sorted_rows(ingested_df.select("body", "summary")):
        assert_summary_fits(body, summary)


def test_stream_news_ingest(spark, data_dir):
    ingested_df = streams.stream_news_ingest(spark, data_dir)
    assert_matches(
        ingested_df.drop("summary"),
        pages.attach_bodies(data_dir, pages.get_unseen_links(data_dir)),
    )


def test_news_ingest_unchecked_job(spark, data_dir):
    ingested_df = news_jobs.news_ingest_unchecked_job(spark, data_dir)
    assert_matches(
        ingested_df.drop("summary"),
        pages.attach_bodies(data_dir, pages.links(data_dir)),
    )
    summaries = set(collect_sorted_rows(ingested_df.select("body", "summary")))
    assert len(summaries) == len(dict(summaries))
    for body, summary in summaries:
        assert_summary_fits(body, summary)


def test_summarize(spark, data_dir):
    bodies = {row["news_id"]: row["body"] for row in records_of(data_dir, inputs.NEWS)}
    summaries = collect_sorted_rows(news_content.summarize(spark, data_dir))
    assert sorted(row[0] for row in summaries) == sorted(bodies)
    for news_id, summary, used_fallback in summaries:
        body = bodies[news_id]
        assert used_fallback == (body is None or len(body.split()) > 1024)
        if used_fallback:
            assert summary == body
        else:
            assert_summary_fits(body, summary)
