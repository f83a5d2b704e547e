"""Constants and configuration for the exchange and the two source sites."""

from dataclasses import dataclass

TIME_ZONE = "Asia/Jakarta"

# The price provider's symbol for a company is its ticker plus this suffix.
PRICE_SUFFIX = ".JK"

METRICS = (
    "revenue",
    "gross_profit",
    "operating_profit",
    "net_profit",
    "cash",
    "total_assets",
    "short_term_borrowing",
    "long_term_borrowing",
    "total_equity",
    "cash_from_operating",
    "cash_from_investing",
    "cash_from_financing",
)


@dataclass(frozen=True)
class NewsSite:
    """URL and parsing settings for the news site. Paths use ElementTree's XPath subset."""

    listing_url: str = "http://kabar.example/news/%s/page,%d.html"
    item_path: str = ".//div[@class='box']//ul[@class='news']/li"
    body_path: str = ".//div[@id='zoomthis']"
    unknown_date: str = "Tidak Diketahui"
    date_formats: tuple[str, ...] = ("dd/MM/yy - HH:mm",)


@dataclass(frozen=True)
class FilingSite:
    """URLs and identifiers used by the exchange's report search and its XBRL documents."""

    origin: str = "https://www.bursa.example"
    link_marker: str = "instance.zip"
    security_type: str = "Saham"
    identifier_scheme: str = "http://www.bursa.example"
    identifier_domain: str = "bursa.example"
    core_prefix: str = "idx-cor:"


NEWS_SITE = NewsSite()
FILING_SITE = FilingSite()

# A crawl run covers listing pages 1 to this number.
MAX_LISTING_PAGE = 50

# The report search's code for each report type. "quarterly" means the first quarter.
PERIOD_CODES = {"annual": "audit", "quarterly": "tw1"}


@dataclass(frozen=True)
class ReportPeriod:
    """A reporting period: the annual or first-quarter reports for a year."""

    year: int
    period: str = "annual"

    def __post_init__(self) -> None:
        if self.period not in PERIOD_CODES:
            raise ValueError(
                f"period must be one of {sorted(PERIOD_CODES)}, not {self.period!r}"
            )

    @property
    def code(self) -> str:
        """The period code used by the report search."""
        return PERIOD_CODES[self.period]

    @property
    def label(self) -> str:
        """The name under which this period's records are published."""
        return (
            f"idx_{self.year}_q1" if self.period == "quarterly" else f"idx_{self.year}"
        )


ANNUAL_REPORTS = tuple(ReportPeriod(year) for year in range(2021, 2025))
QUARTERLY_REPORTS = (ReportPeriod(2025, "quarterly"),)
SCHEDULED_REPORTS = ANNUAL_REPORTS + QUARTERLY_REPORTS
