"""Extract numeric facts from filings, with their company, reporting period and unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.formats import xbrl
from boursework.functions.dates import parse_iso_date
from boursework.functions.numbers import to_number
from boursework.market import FILING_SITE, FilingSite
from boursework.operators.filings.documents import read_archives

_FACT_SCHEMA = (
    "pos int, concept string, context_ref string, unit string, "
    "text string, start_text string, end_text string"
)


def parse_facts(files: DataFrame, site: FilingSite = FILING_SITE) -> DataFrame:
    """Parse each XBRL member into one row whose ``facts`` include their context's period.

    Contexts are resolved during parsing, which avoids joining facts to contexts later.
    """
    archives = files.select("path", "source_url", "content")
    return read_archives(archives, xbrl.dated_facts, _FACT_SCHEMA, site)


def extract_numeric_facts(parsed: DataFrame, selected_members: DataFrame) -> DataFrame:
    """Return one row per numeric fact in ``selected_members``; missing or invalid dates are null."""
    return (
        parsed.join(selected_members, ["path", "member"])
        .select("path", "ticker", F.inline("facts"))
        .select(
            *("path", "pos", "ticker", "concept", "context_ref"),
            parse_iso_date(F.col("start_text")).alias("period_start"),
            parse_iso_date(F.col("end_text")).alias("period_end"),
            "unit",
            to_number(F.col("text")).alias("value"),
        )
        .filter(F.col("value").isNotNull())
    )
