"""Test the filing operators on small synthetic documents and archives."""

import time
from datetime import date

from boursework.operators import companies
from boursework.operators.filings import documents, metrics, records
from boursework.sources import downloads, inputs
from boursework.sources.inputs import read_table
from tests.helpers import (
    assert_same_rows,
    make_df,
    parse_jakarta_time,
    make_prices_df,
    make_xbrl_report,
    collect_sorted_rows,
    make_watchlist,
    make_zip,
)

CURRENT = 'contextRef="CurrentYearInstant"'
PRIOR = 'contextRef="PriorYearInstant"'


def make_xbrl_docs_df(spark, texts):
    return make_df(spark, "doc_id int, xml string", enumerate(texts))


def test_current_fact_selection_precedence(spark):
    cases = {
        f"<A {PRIOR}>1</A><A {CURRENT}>2</A>": "2",
        f'<A contextRef="CurrentYear_XMember">1</A><A {CURRENT}>2</A>': "1",
        f"<A {PRIOR}>1</A><A>2</A><A {CURRENT}>3</A>": "2",
        f'<A {PRIOR}>1</A><A unit="x">2</A><A contextRef="currentyear">3</A>': "1",
        f"<A {CURRENT}/><A {PRIOR}>1</A>": None,
        f"<A {PRIOR}>1<b {CURRENT}>2</b></A>": "1",
        f"<A><a {PRIOR}>1</a><b {CURRENT}>2</b></A>": "2",
        f"<A><a>1</a><b {CURRENT}>2</b><b/><c {CURRENT}/><d {PRIOR}>3</d></A>": "3",
        f"<A><a {CURRENT}>1</a></A><A/>": None,
    }
    parsed = documents.parse_xbrl(
        make_xbrl_docs_df(spark, (f"<xbrl>{facts}</xbrl>" for facts in cases))
    )
    actual = metrics.select_current_facts(parsed).select("doc_id", "value")
    assert_same_rows(actual, enumerate(cases.values()))


def test_metric_falls_back_only_when_primary_concept_has_no_text(spark, tiny_dir):
    fallback = f"<idx-cor:ShortTermLoans {CURRENT}>30</idx-cor:ShortTermLoans>"
    primary = f"<idx-cor:ShortTermBankLoans {PRIOR}>%s</idx-cor:ShortTermBankLoans>"
    texts = [
        make_xbrl_report("A", fallback + primary % text) for text in ("7", "n/a", "")
    ] + [make_xbrl_report("A")]
    tag_map = read_table(spark, tiny_dir, inputs.TAG_MAP)
    parsed = documents.parse_xbrl(
        make_xbrl_docs_df(spark, texts), metrics.collect_mapped_concepts(tag_map)
    )
    actual = metrics.extract_financial_metrics(parsed, tag_map).select(
        "doc_id", "short_term_borrowing"
    )
    assert_same_rows(actual, enumerate([7.0, None, 30.0, None]))
    assert metrics.compute_tag_coverage(parsed, tag_map).count() == 4 * 12


def test_parse_xbrl_extracts_entity_identifier(spark):
    base = make_xbrl_report(" abba_straße ")
    scheme = ' scheme="http://www.bursa.example"'
    cases = {
        base: "ABBA_STRASSE",
        base.replace("xbrl", "xbrli:xbrl"): "ABBA_STRASSE",
        base.replace(scheme, ""): "ABBA_STRASSE",
        base.replace(scheme, ' id="1"'): None,
        base.replace("bursa", "other"): None,
        base.replace("xbrl", "report"): None,
        base.replace("context", "xbrli:context"): None,
        base.replace("<context>", "<context/><context>"): None,
        base.replace("<entity>", "<entity/><entity>"): None,
        make_xbrl_report(" "): None,
    }
    parsed = documents.parse_xbrl(make_xbrl_docs_df(spark, cases))
    assert_same_rows(parsed.select("doc_id", "entity"), enumerate(cases.values()))


def test_sniff_ticker_labels_raw_xml(spark):
    cases = {
        make_xbrl_report("x_abba")[:-3]: "ABBA",
        make_xbrl_report(" z&amp;z "): "UNKNOWN(z&amp;z)",
        make_xbrl_report(" "): "UNKNOWN()",
        make_xbrl_report("zz").replace('example"', 'example/xbrl"'): "UNKNOWN(ZZ)",
        make_xbrl_report("zz").replace("bursa", "other"): None,
        '<identifier scheme="http://www.bursa.example">abba</identifier>'
        + " " * 100: None,
        None: None,
    }
    labels = documents.sniff_ticker(
        make_xbrl_docs_df(spark, cases), make_watchlist(spark, "ABBA")
    )
    assert_same_rows(labels, enumerate(cases.values()))


def test_sniff_ticker_scans_unclosed_identifiers_in_linear_time(spark):
    texts = [
        "<identifier " * 100_000,
        "<identifier " * 100_000 + make_xbrl_report("ABBA"),
    ]
    start = time.monotonic()
    labels = documents.sniff_ticker(
        make_xbrl_docs_df(spark, texts), make_watchlist(spark, "ABBA")
    )
    assert_same_rows(labels, enumerate([None, "ABBA"]))
    # A search that backtracks would take over twenty minutes.
    assert time.monotonic() - start < 60


def test_each_completed_download_yields_record_or_failure(spark):
    contents = {
        "good.zip": make_zip(
            ("c.xbrl", make_xbrl_report("aa")),
            ("A.xbrl", "<"),
            ("B/i.xbrl", make_xbrl_report("bb")),
        ),
        "damaged.zip": b"",
        "no_xbrl.zip": make_zip(("t.xsd", "")),
        "malformed.zip": make_zip(("a.xbrl", b"\xff")),
        "no_identifier.zip": make_zip(("a.xbrl", "<other/>"), ("b.xbrl", "<")),
        "no_ticker.zip": make_zip(
            ("a.xbrl", "<xbrl/>"), ("b.xbrl", make_xbrl_report("zz"))
        ),
        "unfinished.zip.crdownload": b"",
    }
    rows = [{"path": path, "content": content} for path, content in contents.items()]
    files = make_df(spark, inputs.FILING_ARCHIVES, rows)
    members = records.inspect_members(files, make_watchlist(spark, "AA", "BB"))
    assert collect_sorted_rows(records.get_first_valid_member(members)) == [
        ("good.zip", "B/i.xbrl", "BB", "BB")
    ]
    failures = (
        records.get_failures(members)
        .filter("stage = 'archive'")
        .select("path", "reason")
    )
    assert_same_rows(
        failures, [(f"{reason}.zip", reason) for reason in records.REJECTION_REASONS]
    )


def test_read_downloads_returns_unescaped_relative_paths(spark, tmp_path):
    folder = tmp_path / "inputs 100%" / "filing_archives"
    completed_paths = [
        ".c.zip",
        "_b.zip",
        "_dir/d.zip",
        "a.zip",
        "year=1/deep/instance (1) [é] 50%+#.zip",
    ]
    for path in [*completed_paths, "b.ZIP", "c.zip.crdownload"]:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"x")
    (folder / "empty.zip").touch()
    files = downloads.read_downloads(spark, str(folder.parent))
    assert collect_sorted_rows(files.select("path", "content")) == [
        (path, b"x") for path in completed_paths
    ]


def test_as_of_join_ignores_late_arriving_report_for_older_year(spark):
    reports = [(2023, "2025-01-02 23:00"), (2022, "2025-01-03"), (2023, "2025-01-04")]
    financials = make_df(
        spark,
        inputs.FINANCIALS,
        [
            (i, "A", year, "annual", parse_jakarta_time(stored_at))
            for i, (year, stored_at) in enumerate(reports)
        ],
    )
    prices = make_prices_df(
        spark, *(("A.JK", f"2025-01-0{day}", 1.0) for day in (1, 2, 3, 5))
    )
    joined = companies.join_financials_as_of(prices, financials).select(
        "date", "record_id"
    )
    expected = {1: None, 2: 0, 3: 0, 5: 2}
    assert collect_sorted_rows(joined) == [
        (date(2025, 1, day), record_id) for day, record_id in expected.items()
    ]
