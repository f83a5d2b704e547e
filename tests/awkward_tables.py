"""Generate a small input dataset from edge-case values.

All data is synthetic, including the corrupt payloads, pages and archives. It has duplicate keys,
tied timestamps, timestamps on day boundaries, and a hot key with a third of each large table's rows.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from boursework.market import METRICS
from boursework.sources import inputs
from tests.helpers import (
    parse_jakarta_time,
    append_input_file,
    make_xbrl_report,
    make_zip,
)

TICKERS = ["AAB", "AA", "b1", "É", "Z.Z", "7", "AA", "NODATA"]
SYMBOLS = [f"{code}.JK" for code in TICKERS[:6]] + [
    "AA",
    "AA.JK.JK",
    "aa.JK",
    "UNLISTED.JK",
]
NUMBERS = [None, nan, inf, -inf, 0.0, -3.0, 1e-9, 1e12, *[1.0, 2.0, 2.5, 4.0] * 4]
PERIOD_BOUNDARIES = [
    parse_jakarta_time(day)
    for day in ("2024-01-01", "2025-01-01", "2025-05-01", "2025-06-01")
]

WORDS = [
    *TICKERS[:6],
    "(AA)",
    "AA.JK",
    "aa",
    "AAB1",
    "b1_",
    "kata",
    "lain.",
    "\xa0",
    "\x1c",
    "\n",
]
DATE_TEXTS = [
    "2024",
    "2025-5",
    " 2025-05-31T23:00Z",
    "2024-12-31 x",
    "01/06/25 - 00:00",
]
INVALID_DATE_TEXTS = [None, "", "2025-02-30", "31/04/25 - 10:00", "2 jam lalu"]

CONCEPTS = ["idx-cor:A", "idx-cor:B", "idx-cor:C", "idx-cor:XMember", "other"]
ATTRIBUTES = [
    "",
    ' contextRef="CurrentYear"',
    ' contextRef="PriorYear"',
    ' xmlns:x="u"',
]
VALUES = [
    "",
    "",
    " ",
    "1",
    " -2.5e3\n",
    "1_000",
    "1,000",
    "NaN",
    "<![CDATA[7]]>",
    "&amp;",
]


class EdgeCaseTableGenerator(random.Random):
    """Generates random rows for every input table."""

    def write(self, folder: Path) -> None:
        tag_map = [
            (metric, self.choice(CONCEPTS), priority)
            for metric in METRICS
            for priority in (5, -1)
        ]
        append_input_file(folder, inputs.WATCHLIST, enumerate(TICKERS, start=-2))
        append_input_file(folder, inputs.TAG_MAP, tag_map)
        for table, make_row, num_rows in [
            (inputs.PRICES, self.price, 6_000),
            (inputs.PRICE_FEED, self.response, 200),
            (inputs.NEWS, self.article, 300),
            (inputs.NEWS_LISTINGS, self.news_listing, 40),
            (inputs.ARTICLE_PAGES, self.article_page, 250),
            (inputs.FILING_LISTINGS, self.filing_listing, 40),
            (inputs.FILING_ARCHIVES, self.archive, 120),
            (
                inputs.PROCESSED_FILES,
                lambda _: (f"{self.skewed(120)}.zip", self.instant()),
                40,
            ),
            (inputs.XBRL_DOCS, lambda row_id: (str(row_id), self.document()), 200),
            (inputs.FINANCIALS, self.financial_record, 400),
        ]:
            append_input_file(
                folder, table, map(make_row, self.sample(range(num_rows), num_rows))
            )

    def skewed(self, limit: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(limit)

    def instant(self) -> datetime:
        if self.random() < 0.2:
            return self.choice(PERIOD_BOUNDARIES) + timedelta(
                microseconds=self.choice([-1, 0, 1])
            )
        return PERIOD_BOUNDARIES[0] + timedelta(
            days=self.randrange(-20, 517), hours=self.choice([0, 7])
        )

    def text(self, max_words: int) -> str | None:
        words = self.choices(WORDS, k=self.randrange(max_words + 1))
        return None if self.random() < 0.1 else " ".join(words)

    def price(self, row_id: int) -> tuple:
        bar_key = (
            ("AA.JK", PERIOD_BOUNDARIES[2])
            if row_id % 3 == 0
            else (self.choice(SYMBOLS), self.instant())
        )
        volume = self.choice([None, -5, 0, 0, 3, 2**40])
        split = self.choice([None, nan, inf, -2.0, 0.5, 2.0, *[0.0] * 60])
        seq = (row_id - 3_000) << 50
        return (
            seq,
            *bar_key,
            *self.choices(NUMBERS, k=4),
            volume,
            0.0,
            split,
            self.instant(),
        )

    def response(self, row_id: int) -> tuple:
        def make_bar() -> dict:
            fields = self.sample(
                ["Open", "Close", "Volume", "Stock Splits", "Repaired", "low"], 4
            )
            values = self.choices([1, 2.5, -7, None, "3", True, [1]], k=4)
            timestamp = self.choice(
                [self.instant().isoformat()] * 12 + [None, "2025-05-01"]
            )
            return {"Date": timestamp, **dict(zip(fields, values))}

        payload = json.dumps([make_bar() for _ in range(self.randrange(6))])
        payload = self.choice(
            [payload] * 8 + [payload[:-1], payload[1:-1], payload + "x", None]
        )
        error = self.choice([None] * 9 + [""])
        return (
            row_id,
            SYMBOLS[self.skewed(len(SYMBOLS))],
            self.choice(PERIOD_BOUNDARIES),
            error,
            payload,
        )

    def article(self, row_id: int) -> tuple:
        url = f"http://news.example/{self.skewed(150)}"
        date_text = self.choice(
            [*DATE_TEXTS, *INVALID_DATE_TEXTS, *[self.instant().isoformat()] * 5]
        )
        return (
            row_id - 100,
            self.text(2),
            url,
            date_text,
            self.text(300),
            self.choice(PERIOD_BOUNDARIES),
        )

    def news_listing(self, row_id: int) -> tuple:
        def make_child() -> str:
            link = f"<a href='../{299 - self.skewed(300)}'>t&nbsp;<i>{row_id}</i></a>"
            return self.choice(
                [link, link, f"<B> {self.choice(DATE_TEXTS)}</B>", "<a>none</a>"]
            )

        items = "".join(
            f"<li>{make_child()}{make_child()}" for _ in range(self.randrange(9))
        )
        html = self.choice(
            [f'<div class="box"><ul class="news">{items}</ul></div>'] * 9 + [None]
        )
        page = self.randint(1, 3)
        return (
            row_id,
            self.choice("a%"),
            self.choice(PERIOD_BOUNDARIES),
            page,
            "http://news.example/a/b",
            html,
        )

    def article_page(self, row_id: int) -> tuple:
        fragments = self.choices(
            ["<p>", "<br>", "<div>x</div>", "<!--c-->", "&lt;", *WORDS], k=9
        )
        page = f"<div id=zoomthis>{' '.join(fragments[: self.randrange(10)])}</div>tail"
        html = self.choice([page] * 6 + [page * 2, "<p>none", None])
        return f"http://news.example/{299 - row_id}", self.instant(), html

    def filing_listing(self, row_id: int) -> tuple:
        links = "".join(
            f'<a href="/{self.skewed(50)}/instance.zip">x</a>' for _ in range(8)
        )
        reporting_period = self.choice(
            [(2020, "audit"), (2023, "audit"), (2024, "audit"), (2025, "tw1")]
        )
        security_type = self.choice(["Saham", "Saham", "saham"])
        return (
            row_id,
            "page",
            *reporting_period,
            security_type,
            self.choice([links] * 5 + [None]),
        )

    def document(self) -> str | None:
        def make_element(name: str, inner_xml: str = "") -> str:
            return f"<{name}{self.choice(ATTRIBUTES)}>{inner_xml}{self.choice(VALUES)}</{name}>"

        def make_fact() -> str:
            children = "".join(
                map(make_element, self.choices("abc", k=self.randrange(4)))
            )
            return make_element(self.choice(CONCEPTS), children)

        identifier = self.choice(["aab", "x_aa", "é7", "z.z", "zxz", "b1", " "])
        xml = make_xbrl_report(
            identifier, "".join(make_fact() for _ in range(self.randrange(8)))
        )
        return self.choice(
            [xml] * 8 + [xml[:-1], xml.replace("xbrl", "other"), "", None]
        )

    def archive(self, row_id: int) -> tuple:
        names = self.sample(
            ["a.xbrl", "B.xbrl", "d/é.xbrl", "t.xsd"], self.randint(1, 3)
        )
        content = make_zip(*((name, self.document() or b"\xff") for name in names))
        path = f"{row_id}{self.choice(['.zip'] * 8 + ['.ZIP'])}"
        link = f"https://www.bursa.example/{self.skewed(45)}/instance.zip"
        url = self.choice([link] * 9 + [None])
        return (
            path,
            self.choice(PERIOD_BOUNDARIES),
            url,
            self.choice([content] * 8 + [content[:-9], b""]),
        )

    def financial_record(self, row_id: int) -> tuple:
        key = (
            TICKERS[self.skewed(6)],
            2024 - self.skewed(6),
            ["annual", "quarterly"][self.skewed(2)],
        )
        return (
            row_id,
            *key,
            self.choice(PERIOD_BOUNDARIES),
            *self.choices(NUMBERS, k=len(METRICS)),
        )
