"""Test the listing, archive and document queries against a brute-force reference."""

from collections import Counter
from operator import itemgetter

import pytest

from boursework.market import METRICS
from boursework.queries import filing_content, filing_jobs, streams
from boursework.sources import inputs
from tests.brute_force.filings import (
    FilingsReference,
    get_child_elements,
    entity_of,
    number,
    parse_period_date,
    select_fact_value,
    root_of,
    get_element_text,
    xbrl_root,
)
from tests.brute_force.pages import extract_download_links
from tests.helpers import assert_matches, assert_same_rows, records_of


@pytest.fixture(scope="module")
def filings(data_dir):
    return FilingsReference(data_dir)


def test_instance_links(spark, data_dir):
    assert_matches(
        filing_content.instance_links(spark, data_dir), extract_download_links(data_dir)
    )


def test_first_n_links(spark, data_dir, filings):
    expected = [
        link
        | {"label": f"idx_{link['year']}" + "_q1" * (link["period"] == "quarterly")}
        for link in filings.listed_links()
        if link["pos"] < 5
    ]
    assert_matches(filing_content.first_n_links(spark, data_dir), expected)


def test_archive_members(spark, data_dir, filings):
    expected = [
        (a["path"], *m) for a in filings.archives for m in (a["members"] or {}).items()
    ]
    assert_same_rows(filing_jobs.archive_members(spark, data_dir), expected)


def test_requested_downloads(spark, data_dir, filings):
    sorted_archives = sorted(filings.archives, key=itemgetter("modified", "path"))
    latest_by_url = {
        file["source_url"]: (file["path"], file["modified"]) for file in sorted_archives
    }
    expected = {
        (
            link["url"],
            link["year"],
            link["period"],
            *latest_by_url.get(link["url"], (None, None)),
        )
        for link in filings.listed_links()
    }
    assert_same_rows(filing_content.requested_downloads(spark, data_dir), expected)


def test_valid_filings(spark, data_dir, filings):
    expected = [
        archive | {"member": member, "entity": entity_of(xml), "ticker": ticker}
        for archive in filings.archives
        for member, xml in (archive["members"] or {}).items()
        if (ticker := filings.ticker_in(entity_of(xml)))
    ]
    assert_matches(filing_content.valid_filings(spark, data_dir), expected)


def test_first_valid_member(spark, data_dir, filings):
    expected = list(filter(None, map(filings.record, filings.archives)))
    assert_matches(filing_content.first_valid_member(spark, data_dir), expected)


def test_filing_failures(spark, data_dir, filings):
    expected = [
        a | {"reason": reason}
        for a in filings.archives
        if (reason := filings.failure(a))
    ]
    assert_matches(filing_jobs.filing_failures(spark, data_dir), expected)


def test_parse_xbrl(spark, data_dir, filings):
    expected = [
        (
            doc_id,
            root_of(xml) is None,
            root_of(xml) and root_of(xml).tagName,
            entity_of(xml),
        )
        for doc_id, xml in filings.texts.items()
    ]
    assert_same_rows(filing_content.parse_xbrl(spark, data_dir), expected)


def test_match_ticker(spark, data_dir, filings):
    entities = {doc_id: entity_of(xml) for doc_id, xml in filings.texts.items()}
    expected = [
        (doc_id, name, filings.ticker_in(name))
        for doc_id, name in entities.items()
        if name
    ]
    assert_same_rows(filing_content.match_ticker(spark, data_dir), expected)


def test_sniff_ticker(spark, data_dir, filings):
    expected = [(doc_id, filings.label(xml)) for doc_id, xml in filings.texts.items()]
    assert_same_rows(filing_content.sniff_ticker(spark, data_dir), expected)


def test_xbrl_facts(spark, data_dir, filings):
    def extract_fact_fields(element):
        context = (
            element.getAttribute("contextRef")
            if element.hasAttribute("contextRef")
            else None
        )
        return context, element.hasAttributes(), get_element_text(element)

    expected = []
    for doc_id, root in filings.roots.items():
        for pos, fact in enumerate(get_child_elements(root)):
            expected.append(
                (doc_id, pos, -1, fact.tagName, None, *extract_fact_fields(fact))
            )
            expected += [
                (
                    doc_id,
                    pos,
                    child_pos,
                    fact.tagName,
                    child.tagName,
                    *extract_fact_fields(child),
                )
                for child_pos, child in enumerate(get_child_elements(fact))
            ]
    assert_same_rows(filing_content.xbrl_facts(spark, data_dir), expected)


def test_pick_current_fact(spark, data_dir, filings):
    expected = [
        (doc_id, concept, select_fact_value(root, concept))
        for doc_id, root in filings.roots.items()
        for concept in {fact.tagName for fact in get_child_elements(root)}
    ]
    assert_same_rows(filing_content.pick_current_fact(spark, data_dir), expected)


def test_financial_metrics(spark, data_dir, filings):
    expected = [
        {"doc_id": doc_id} | filings.metrics(root)
        for doc_id, root in filings.roots.items()
    ]
    assert_matches(filing_content.financial_metrics(spark, data_dir), expected)


def test_tag_coverage(spark, data_dir, filings):
    expected = [
        (doc_id, metric, *filings.coverage(root, metric))
        for doc_id, root in filings.roots.items()
        for metric in METRICS
    ]
    assert_same_rows(filing_content.tag_coverage(spark, data_dir), expected)


def test_concept_profile(spark, data_dir, filings):
    expected = [
        (doc_id, concept, value)
        for doc_id, root in filings.roots.items()
        for concept, value in {
            f.tagName: get_element_text(f) for f in reversed(get_child_elements(root))
        }.items()
        if value and concept.startswith("idx-cor:") and not concept.endswith("Member")
    ]
    assert_same_rows(filing_content.concept_profile(spark, data_dir), expected)


def test_concept_usage(spark, data_dir, filings):
    texts = [
        xml
        for archive in filings.archives
        for xml in (archive["members"] or {}).values()
    ]
    occurrences, doc_counts = Counter(), Counter()
    for root in filter(None, map(xbrl_root, texts)):
        occurrences.update(fact.tagName for fact in get_child_elements(root))
        doc_counts.update({fact.tagName for fact in get_child_elements(root)})
    mapped_concepts = {
        concept for concepts in filings.concepts.values() for concept in concepts
    }
    expected = [
        (c, occurrences[c], doc_counts[c], c in mapped_concepts) for c in occurrences
    ]
    assert_same_rows(filing_content.concept_usage(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "period"),
    [
        (filing_jobs.annual_filings_job, "annual"),
        (filing_jobs.quarterly_filings_job, "quarterly"),
    ],
)
def test_filings_jobs(spark, data_dir, filings, job, period):
    expected = [
        record for record in filings.listed_records() if record["period"] == period
    ]
    assert_matches(job(spark, data_dir), expected)


def test_financials_upsert(spark, data_dir, filings):
    get_key = itemgetter("ticker", "year", "period")
    history = records_of(data_dir, inputs.FINANCIALS)
    history.sort(key=itemgetter("stored_at", "record_id"))
    existing = {get_key(record): record | {"action": "kept"} for record in history}
    incoming = {
        get_key(record): record
        | {"action": "updated" if get_key(record) in existing else "inserted"}
        for record in sorted(
            filings.listed_records(), key=itemgetter("modified", "path")
        )
    }
    assert_matches(
        filing_jobs.financials_upsert(spark, data_dir),
        list((existing | incoming).values()),
    )


def test_stream_filings_ingest(spark, data_dir, filings):
    processed_paths = {
        row["path"] for row in records_of(data_dir, inputs.PROCESSED_FILES)
    }
    new_archives = [
        archive
        for archive in filings.archives
        if archive["path"] not in processed_paths
    ]
    expected = list(filter(None, map(filings.record, new_archives)))
    assert_matches(streams.stream_filings_ingest(spark, data_dir), expected)


def test_dated_facts_job(spark, data_dir, filings):
    expected = []
    for record in filter(None, map(filings.record, filings.archives)):
        root = root_of(record["members"][record["member"]])
        for pos, fact in enumerate(get_child_elements(root)):
            attributes = dict(fact.attributes.items())
            value = number(get_element_text(fact))
            if (
                context := attributes.get("contextRef")
            ) is not None and value is not None:
                start = parse_period_date(root, context, "startDate")
                end = parse_period_date(root, context, "instant", "endDate")
                fact_fields = (
                    fact.tagName,
                    context,
                    start,
                    end,
                    attributes.get("unitRef"),
                    value,
                )
                expected.append((record["path"], pos, record["ticker"], *fact_fields))
    assert expected
    assert_same_rows(filing_jobs.dated_facts_job(spark, data_dir), expected)
