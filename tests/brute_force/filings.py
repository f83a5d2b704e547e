"""Reference implementation that reads archives one at a time and parses XBRL into a DOM."""

import io
import re
import zipfile
import zlib
from datetime import date
from functools import cache
from xml.dom import expatbuilder
from xml.dom.minidom import Element, Text
from xml.parsers.expat import ExpatError

from boursework.market import METRICS
from boursework.sources import inputs
from tests.brute_force.pages import extract_download_links
from tests.helpers import records_of

REPORTING_PERIODS = {(year, "audit"): "annual" for year in range(2021, 2025)} | {
    (2025, "tw1"): "quarterly"
}


@cache
def root_of(xml: str | None) -> Element | None:
    try:
        document = expatbuilder.parseString(xml or "", namespaces=False)
    except ExpatError:
        return None
    return None if document.doctype else document.documentElement


def xbrl_root(xml: str | None) -> Element | None:
    root = root_of(xml)
    return root if root and root.tagName in ("xbrl", "xbrli:xbrl") else None


def get_child_elements(element: Element, name: str | None = None) -> list[Element]:
    return [
        c
        for c in element.childNodes
        if isinstance(c, Element) and name in (None, c.tagName)
    ]


def get_element_text(element: Element) -> str | None:
    return (
        "".join(c.data for c in element.childNodes if isinstance(c, Text)).strip()
        or None
    )


def entity_of(xml: str | None) -> str | None:
    root = xbrl_root(xml)
    try:
        [entity] = (
            get_child_elements(get_child_elements(root, "context")[0], "entity")
            if root
            else []
        )
        [identifier] = get_child_elements(entity, "identifier")
    except (IndexError, ValueError):
        return None
    if identifier.hasAttributes() and "bursa.example" not in identifier.getAttribute(
        "scheme"
    ):
        return None
    return (get_element_text(identifier) or "").upper() or None


def select_fact_value(root: Element, concept: str) -> str | None:
    def is_current_year(element: Element) -> bool:
        return "CurrentYear" in element.getAttribute("contextRef")

    facts = get_child_elements(root, concept)
    if len(facts) == 1 and not get_element_text(facts[0]):
        unique_children = [
            c
            for c in get_child_elements(facts[0])
            if len(get_child_elements(facts[0], c.tagName)) == 1
        ]
        candidates = [
            c for c in unique_children if c.hasAttributes() and get_element_text(c)
        ]
        ranked = [c for c in candidates if is_current_year(c)] + candidates
    else:
        preferred = [e for e in facts if is_current_year(e) or not e.hasAttributes()]
        ranked = [e for e in preferred if get_element_text(e)] + facts
    return get_element_text(ranked[0]) if ranked else None


def number(text: str | None) -> float | None:
    try:
        return float(text) if text and text.isascii() else None
    except ValueError:
        return None


def parse_period_date(root: Element, context_id: str, *tag_names: str) -> date | None:
    contexts = [c for c in get_child_elements(root, "context") if c.hasAttribute("id")]
    try:
        context = [c for c in contexts if c.getAttribute("id") == context_id][0]
        period = get_child_elements(context, "period")[0]
        text = (
            get_element_text(
                [
                    child
                    for name in tag_names
                    for child in get_child_elements(period, name)
                ][0]
            )
            or ""
        )
        parsed_date = date.fromisoformat(text)
    except (IndexError, ValueError):
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def read_archive_members(content: bytes) -> dict[str, str | None] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            data = {entry.filename: archive.read(entry) for entry in archive.infolist()}
    except (zipfile.BadZipFile, zlib.error):
        return None
    texts = {
        name: data[name].decode(errors="ignore")
        for name in data
        if name.endswith(".xbrl")
    }
    return {
        name: text if text.encode() == data[name] else None
        for name, text in texts.items()
    }


class FilingsReference:
    """Computes expected filings results from the tables in an input directory."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        watchlist = sorted(
            records_of(data_dir, inputs.WATCHLIST), key=lambda r: r["priority"]
        )
        tag_map = sorted(
            records_of(data_dir, inputs.TAG_MAP), key=lambda r: r["priority"]
        )
        self.tickers = [row["ticker"] for row in watchlist]
        self.concepts = {
            m: [r["concept"] for r in tag_map if r["metric"] == m] for m in METRICS
        }
        self.texts = {
            row["doc_id"]: row["xml"] for row in records_of(data_dir, inputs.XBRL_DOCS)
        }
        self.roots = {
            doc_id: root
            for doc_id, xml in self.texts.items()
            if (root := xbrl_root(xml))
        }
        self.archives = [
            row | {"members": read_archive_members(row["content"])}
            for row in records_of(data_dir, inputs.FILING_ARCHIVES)
            if row["path"].endswith(".zip")
        ]

    def ticker_in(self, entity: str | None) -> str | None:
        return next(
            (t for t in self.tickers if entity is not None and t in entity), None
        )

    def label(self, xml: str | None) -> str | None:
        if xml is None or len(xml.strip()) < 100:
            return None
        tags = re.findall(r"(<identifier[^>]*>)([^<]+)</identifier>", xml)
        exchange_ids = [
            text.strip()
            for tag, text in tags
            if 'scheme="http://www.bursa.example"' in tag
        ]
        entity = exchange_ids[0] if exchange_ids else entity_of(xml)
        return (
            None
            if entity is None
            else self.ticker_in(entity.upper()) or f"UNKNOWN({entity})"
        )

    def coverage(self, root: Element, metric: str) -> tuple[str | None, str | None]:
        matches = [
            (c, select_fact_value(root, c))
            for c in self.concepts[metric]
            if get_child_elements(root, c)
        ]
        return ([pair for pair in matches if pair[1]] + matches[::-1] + [(None, None)])[
            0
        ]

    def metrics(self, root: Element) -> dict[str, float | None]:
        return {metric: number(self.coverage(root, metric)[1]) for metric in METRICS}

    def record(self, archive: dict) -> dict | None:
        for member, xml in sorted((archive["members"] or {}).items()):
            if ticker := self.ticker_in(entity_of(xml)):
                metadata = {
                    "member": member,
                    "entity": entity_of(xml),
                    "ticker": ticker,
                }
                return archive | metadata | self.metrics(root_of(xml))
        return None

    def failure(self, archive: dict) -> str | None:
        members = archive["members"]
        if not members:
            return "damaged" if members is None else "no_xbrl"
        if not any(map(root_of, members.values())):
            return "malformed"
        if not any(map(entity_of, members.values())):
            return "no_identifier"
        return None if self.record(archive) else "no_ticker"

    def listed_links(self) -> list[dict]:
        return [
            link | {"period": REPORTING_PERIODS[link["year"], link["period_code"]]}
            for link in extract_download_links(self.data_dir)
            if link["security_type"] == "Saham"
            and (link["year"], link["period_code"]) in REPORTING_PERIODS
        ]

    def listed_records(self) -> list[dict]:
        sorted_archives = sorted(
            self.archives, key=lambda r: (r["modified"], r["path"])
        )
        latest_by_url = {archive["source_url"]: archive for archive in sorted_archives}
        requests = {
            (link["year"], link["period"], link["url"]) for link in self.listed_links()
        }
        return [
            record | {"year": year, "period": period}
            for year, period, url in requests
            if url in latest_by_url and (record := self.record(latest_by_url[url]))
        ]
