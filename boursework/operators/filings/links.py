"""Extract download links from captured result pages of the exchange's report search."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.formats import page
from boursework.functions.text import to_absolute_url
from boursework.market import FILING_SITE, FilingSite, ReportPeriod
from boursework.operators.common.rowwise import flat_map_rows, get_columns_except


def select_filings(
    listings: DataFrame, periods: Sequence[ReportPeriod], site: FilingSite = FILING_SITE
) -> DataFrame:
    """Keep share listings for the given reporting periods, adding ``period`` and ``label``."""
    in_periods = F.lit(False)
    period_info = F.lit(None).cast("struct<period string, label string>")
    for report in periods:
        is_match = (F.col("year") == report.year) & (
            F.col("period_code") == report.code
        )
        fields = F.struct(
            F.lit(report.period).alias("period"), F.lit(report.label).alias("label")
        )
        in_periods = in_periods | is_match
        period_info = F.when(is_match, fields).otherwise(period_info)
    shares = listings.filter(
        in_periods & (F.col("security_type") == site.security_type)
    )
    return shares.withColumns(
        {"period": period_info["period"], "label": period_info["label"]}
    )


def extract_instance_links(
    listings: DataFrame, limit: int | None = None, site: FilingSite = FILING_SITE
) -> DataFrame:
    """Return one row per download link, with its ``pos`` on the page, ``href`` and absolute ``url``.

    Set ``limit`` to keep only the first N links per page, e.g. for a trial run.
    """

    def extract_hrefs(html: str) -> Iterator[tuple[list[str | None]]]:
        yield ([anchor.get("href") for anchor in page.parse(html).iter("a")],)

    keep_cols = get_columns_except(listings, "html")
    captured = listings.filter(F.col("html").isNotNull())
    download_hrefs = F.filter("hrefs", lambda href: href.contains(site.link_marker))
    if limit is not None:
        download_hrefs = F.slice(download_hrefs, 1, limit)
    return (
        flat_map_rows(
            captured, extract_hrefs, ["html"], "hrefs array<string>", keep_cols
        )
        .select(*keep_cols, F.posexplode(download_hrefs).alias("pos", "href"))
        .withColumn("url", to_absolute_url(F.col("href"), site.origin))
    )
