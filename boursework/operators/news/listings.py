"""Extract article links from captured listing pages and find the URLs still to be fetched."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.formats import page
from boursework.market import MAX_LISTING_PAGE, NEWS_SITE, NewsSite
from boursework.operators.common.joins import anti_join
from boursework.operators.common.rowwise import flat_map_rows
from boursework.operators.common.versions import get_first_per_key

# Sort key that puts links in crawl order.
LISTING_ORDER = ("run_at", "page", "capture_id", "pos")

_ITEM_SCHEMA = (
    "anchors array<struct<title string, url string, own_date int>>, dates array<string>"
)


def generate_listing_urls(
    runs: DataFrame, max_page: int = MAX_LISTING_PAGE, site: NewsSite = NEWS_SITE
) -> DataFrame:
    """Expand each ``section`` row into ``page`` numbers 1 to ``max_page`` with their ``url``."""
    pages = runs.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.lit(max_page), F.lit(1)))
    )
    return pages.withColumn("url", F.format_string(site.listing_url, "section", "page"))


def find_missing_listing_urls(
    captures: DataFrame, max_page: int = MAX_LISTING_PAGE, site: NewsSite = NEWS_SITE
) -> DataFrame:
    """Find the pages missing from each crawl run, with the number of failed ``attempts``."""
    attempt_counts = captures.groupBy("section", "run_at", "page").agg(
        F.count("*").alias("attempts"), F.count("html").alias("captured")
    )
    return (
        generate_listing_urls(
            captures.select("section", "run_at").distinct(), max_page, site
        )
        .join(attempt_counts, ["section", "run_at", "page"], "left")
        .filter(F.zeroifnull("captured") == 0)
        .select(
            "section",
            "run_at",
            "page",
            "url",
            F.zeroifnull("attempts").alias("attempts"),
        )
    )


def parse_listing_items(captures: DataFrame, site: NewsSite = NEWS_SITE) -> DataFrame:
    """Parse each capture into ``anchors`` and ``dates`` arrays; both are null if ``html`` is null.

    An anchor's ``own_date`` is the index in ``dates`` of the first date in its parent list item.
    """
    item_path = site.item_path

    def parse_listing(
        url: str, html: str | None
    ) -> Iterator[tuple[list | None, list | None]]:
        if html is None:
            yield None, None
            return
        tree = page.parse(html)
        parent_map = {
            child: item for item in tree.iterfind(item_path) for child in item
        }
        dates = [element for element in tree.iter("b") if element in parent_map]
        first_date_idx = {
            parent_map[dates[index]]: index for index in reversed(range(len(dates)))
        }
        anchors = [
            (
                page.get_inline_text(link),
                page.resolve_link(link, url),
                first_date_idx.get(parent_map[link]),
            )
            for link in tree.iter("a")
            if link in parent_map
        ]
        yield anchors, [page.get_inline_text(element) for element in dates]

    keep_cols = ["capture_id", "run_at", "page"]
    return flat_map_rows(
        captures, parse_listing, ["url", "html"], _ITEM_SCHEMA, keep_cols
    )


def pair_link_dates(items: DataFrame, site: NewsSite = NEWS_SITE) -> DataFrame:
    """Return one row per link, with ``date_text`` matched by position on the page.

    An item with a missing or extra date misaligns all later pairs; ``own_date`` holds the date
    from the link's parent list item.
    """
    unknown_date = F.lit(site.unknown_date)
    # Attach dates before exploding to avoid copying the whole array to every link row.
    links = F.transform(
        "anchors",
        lambda anchor, pos: F.struct(
            pos.alias("pos"),
            anchor["title"].alias("title"),
            anchor["url"].alias("url"),
            F.coalesce(F.get("dates", pos), unknown_date).alias("date_text"),
            F.coalesce(F.get("dates", anchor["own_date"]), unknown_date).alias(
                "own_date"
            ),
        ),
    )
    return items.select("capture_id", "run_at", "page", F.inline(links))


def extract_listing_links(captures: DataFrame, site: NewsSite = NEWS_SITE) -> DataFrame:
    """Extract the title, URL and date of every article link on the captured pages."""
    return pair_link_dates(parse_listing_items(captures, site), site)


def find_misaligned_dates(links: DataFrame) -> DataFrame:
    """Find links whose positionally matched date differs from their list item's date."""
    return links.filter(F.col("date_text") != F.col("own_date")).select(
        "capture_id", "pos", "url", F.col("date_text").alias("paired_date"), "own_date"
    )


def get_first_link_per_url(links: DataFrame) -> DataFrame:
    """Return the first link per URL in crawl order, with a ``times_listed`` count."""
    return get_first_per_key(
        links.filter(F.col("url").isNotNull()).drop("own_date"),
        ["url"],
        F.struct(*LISTING_ORDER),
        F.count("*").alias("times_listed"),
    )


def find_new_links(links: DataFrame, news: DataFrame) -> DataFrame:
    """Return the first link for each URL not yet in ``news``, using exact URL matching."""
    return anti_join(get_first_link_per_url(links), news, ["url"])
