"""Reference parsing of listings and articles with the standard library's event-based HTML parser."""

from html.parser import HTMLParser
from urllib.parse import urljoin

from boursework.sources import inputs
from tests.helpers import records_of

UNKNOWN = "Tidak Diketahui"
LINE_BREAK_TAGS = "br p div h1 h2 h3 h4 h5 h6 ul ol li table tr blockquote".split()


class HtmlEventRecorder(HTMLParser):
    """Records parser events as ``(kind, tag or text, attributes)`` tuples."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.events: list[tuple[str, str, dict]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.events.append(("start", tag, dict(reversed(attrs))))

    def handle_endtag(self, tag: str) -> None:
        self.events.append(("end", tag, {}))

    def handle_data(self, data: str) -> None:
        if self.cdata_elem is None:
            self.events.append(("text", data, {}))


def extract_body(html: str | None) -> tuple[str | None, str | None]:
    if html is None:
        return None, "no_html"
    lines, depth = [], 0
    for kind, value, attributes in HtmlEventRecorder(html).events:
        is_div = kind != "text" and value == "div"
        if not lines and not (is_div and attributes.get("id") == "zoomthis"):
            continue
        if kind == "text":
            lines[-1] += value
        elif value in LINE_BREAK_TAGS:
            lines.append("")
        depth += is_div * (1 if kind == "start" else -1)
        if depth == 0:
            break
    if not lines:
        return None, "no_body"
    return "\n".join(" ".join(line.split()) for line in lines if line.strip()), None


def parse_list_item_children(html: str) -> list[dict]:
    """Return the direct children of the news list items, each with its parent item and text."""
    stack, children = [], []
    for kind, value, attributes in HtmlEventRecorder(html).events:
        open_tags = [element["tag"] for element in stack]
        if kind == "text":
            for element in stack:
                element["text"] += value
        elif kind == "end" and value in open_tags:
            del stack[len(open_tags) - 1 - open_tags[::-1].index(value) :]
        elif kind == "start" and value not in ("br", "hr", "meta", "img"):
            if value == "li" and open_tags[-1:] == ["li"]:
                stack.pop()
            element = {"tag": value, "text": "", **attributes}
            ancestors = [(ancestor["tag"], ancestor.get("class")) for ancestor in stack]
            in_box = ("div", "box") in ancestors[:-2]
            if in_box and ancestors[-2] == ("ul", "news") and ancestors[-1][0] == "li":
                element["item"] = stack[-1]
                children.append(element)
            stack.append(element)
    return [
        element | {"text": " ".join(element["text"].split())} for element in children
    ]


def links(data_dir: str) -> list[dict]:
    """Return every link with its capture's columns, in crawl order."""
    result = []
    for capture in records_of(data_dir, inputs.NEWS_LISTINGS):
        children = parse_list_item_children(capture["html"] or "")
        dates = [child for child in children if child["tag"] == "b"]
        for pos, anchor in enumerate(
            child for child in children if child["tag"] == "a"
        ):
            sibling_dates = [
                date["text"] for date in dates if date["item"] is anchor["item"]
            ]
            link = {
                "pos": pos,
                "title": anchor["text"],
                "url": (
                    urljoin(capture["url"], anchor["href"])
                    if "href" in anchor
                    else None
                ),
                "date_text": dates[pos]["text"] if pos < len(dates) else UNKNOWN,
                "own_date": sibling_dates[0] if sibling_dates else UNKNOWN,
            }
            result.append(capture | link)
    return sorted(
        result, key=lambda r: (r["run_at"], r["page"], r["capture_id"], r["pos"])
    )


def get_deduplicated_links(data_dir: str) -> list[dict]:
    first_by_url = {}
    for link in links(data_dir):
        if link["url"] is not None:
            first_by_url.setdefault(link["url"], link | {"times_listed": 0})[
                "times_listed"
            ] += 1
    return list(first_by_url.values())


def get_unseen_links(data_dir: str) -> list[dict]:
    seen_urls = {row["url"] for row in records_of(data_dir, inputs.NEWS)}
    return [
        link
        for link in get_deduplicated_links(data_dir)
        if link["url"] not in seen_urls
    ]


def extract_bodies_by_url(data_dir: str) -> dict[str, tuple[str | None, str | None]]:
    return {
        row["url"]: extract_body(row["html"])
        for row in records_of(data_dir, inputs.ARTICLE_PAGES)
    }


def attach_bodies(data_dir: str, selected_links: list[dict]) -> list[dict]:
    bodies = {
        url: body
        for url, (body, _) in extract_bodies_by_url(data_dir).items()
        if body is not None
    }
    return [
        link | {"body": bodies[link["url"]]}
        for link in selected_links
        if link["url"] in bodies
    ]


def get_expected_failures(data_dir: str) -> list[tuple[str, str, str]]:
    all_links = links(data_dir)
    pages = extract_bodies_by_url(data_dir)
    capture_ids_with_links = {link["capture_id"] for link in all_links}
    failures = [
        (
            "listing",
            str(row["capture_id"]),
            "no_html" if row["html"] is None else "no_links",
        )
        for row in records_of(data_dir, inputs.NEWS_LISTINGS)
        if row["capture_id"] not in capture_ids_with_links
    ]
    for link in all_links:
        if link["url"] is None:
            failures.append(("link", f"{link['capture_id']}:{link['pos']}", "no_href"))
    for link in get_unseen_links(data_dir):
        if error := pages.get(link["url"], (None, "no_page"))[1]:
            failures.append(("article", link["url"], error))
    return failures


def extract_download_links(data_dir: str) -> list[dict]:
    result = []
    for listing in records_of(data_dir, inputs.FILING_LISTINGS):
        anchors = [
            a
            for _, tag, a in HtmlEventRecorder(listing["html"] or "").events
            if tag == "a"
        ]
        hrefs = [a["href"] for a in anchors if "instance.zip" in (a.get("href") or "")]
        for pos, href in enumerate(hrefs):
            url = (
                href if href.startswith("http") else "https://www.bursa.example" + href
            )
            result.append(listing | {"pos": pos, "href": href, "url": url})
    return result
