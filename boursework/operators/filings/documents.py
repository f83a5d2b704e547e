"""Parse XBRL documents, flatten them into facts and identify the filing company.

All columns other than ``xml`` are treated as document metadata and passed through. Together they
must uniquely identify the document.
"""

import re
from collections.abc import Callable, Collection, Iterator
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.formats import xbrl
from boursework.functions.text import clean_text
from boursework.market import FILING_SITE, FilingSite
from boursework.operators.common.rowwise import flat_map_rows, get_columns_except
from boursework.operators.common.watchlist import Watchlist
from boursework.operators.filings.archives import (
    filter_completed_downloads,
    member_texts,
)

XBRL_ROOTS = ("xbrl", "xbrli:xbrl")

# Text shorter than this is never treated as a report, regardless of its content.
_MIN_REPORT_CHARACTERS = 100

_CONTENT_SCHEMA = "context_ref string, has_attributes boolean, value string"
_CHILD_SCHEMA = f"name string, is_repeated boolean, {_CONTENT_SCHEMA}"
_OCCURRENCE_SCHEMA = (
    f"pos int, {_CONTENT_SCHEMA}, children array<struct<{_CHILD_SCHEMA}>>"
)
_CONCEPT_SCHEMA = f"concept string, occurrences array<struct<{_OCCURRENCE_SCHEMA}>>"
_PARSED_SCHEMA = (
    "root string, identifier struct<text string, scheme string, has_attributes boolean>, "
    "facts array<struct<{fact}>>"
)

# Extracts the fact data that a job needs from a document's root element.
FactReader = Callable[[Element], list[tuple]]


def parse_xbrl(
    documents: DataFrame,
    concepts: Collection[str] | None = None,
    site: FilingSite = FILING_SITE,
) -> DataFrame:
    """Replace ``xml`` with its parsed ``root``, ``facts``, ``malformed`` flag and ``entity``.

    ``facts`` groups the root's children by concept, restricted to ``concepts`` if given. Both
    ``facts`` and ``entity`` are null for documents with a non-XBRL root.
    """

    def parse_row(xml: str | None) -> Iterator[tuple]:
        yield _parse_document(xml, _make_concept_reader(concepts))

    schema = _PARSED_SCHEMA.format(fact=_CONCEPT_SCHEMA)
    keep_cols = get_columns_except(documents, "xml")
    return _with_entity(
        flat_map_rows(documents, parse_row, ["xml"], schema, keep_cols), site
    )


def parse_archives(
    files: DataFrame,
    concepts: Collection[str] | None = None,
    site: FilingSite = FILING_SITE,
) -> DataFrame:
    """Combine ``extract_archive_members`` and ``parse_xbrl`` to avoid copying the extracted XML."""
    return read_archives(files, _make_concept_reader(concepts), _CONCEPT_SCHEMA, site)


def read_archives(
    files: DataFrame,
    fact_reader: FactReader,
    fact_schema: str,
    site: FilingSite = FILING_SITE,
) -> DataFrame:
    """Like ``parse_archives``, with a custom ``fact_reader`` whose tuples match ``fact_schema``."""

    def parse_archive(content: bytes) -> Iterator[tuple]:
        for member, xml, error in member_texts(content):
            yield member, error, *_parse_document(xml, fact_reader)

    schema = f"member string, error string, {_PARSED_SCHEMA.format(fact=fact_schema)}"
    keep_cols = get_columns_except(files, "content")
    return _with_entity(
        flat_map_rows(
            filter_completed_downloads(files),
            parse_archive,
            ["content"],
            schema,
            keep_cols,
        ),
        site,
    )


def is_xbrl() -> Column:
    """Check whether a parsed document is well-formed and has an XBRL root."""
    return F.col("root").isin(*XBRL_ROOTS)


def explode_concepts(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``facts`` into one row per document and ``concept``, with its ``occurrences``.

    With ``keep_empty``, a document with no facts produces one row with both columns null.
    """
    inline = F.inline_outer if keep_empty else F.inline
    return parsed.select(*get_columns_except(parsed, "facts"), inline("facts"))


def explode_xbrl_facts(parsed: DataFrame) -> DataFrame:
    """Explode ``facts`` into one row per root child (``child_pos`` -1) and per grandchild."""
    document_cols = get_columns_except(parsed, "facts")
    content_cols = ("context_ref", "has_attributes", "value")
    parent = F.struct(
        F.lit(None).alias("name"), F.lit(None).alias("is_repeated"), *content_cols
    )
    elements = F.posexplode(F.concat(F.array(parent), "children")).alias(
        "index", "element"
    )
    return (
        explode_concepts(parsed)
        .select(*document_cols, "concept", F.inline("occurrences"))
        .select(*document_cols, "pos", "concept", elements)
        .select(
            *document_cols,
            "pos",
            (F.col("index") - 1).alias("child_pos"),
            "concept",
            F.col("element.name").alias("child"),
            *(f"element.{name}" for name in content_cols),
        )
    )


def match_ticker(parsed: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Add the first watchlist ``ticker`` that occurs in each document's entity, or null."""
    return watchlist.match(parsed, F.col("entity"))


def sniff_ticker(
    documents: DataFrame, watchlist: Watchlist, site: FilingSite = FILING_SITE
) -> DataFrame:
    """Replace ``xml`` with a ``label``: its ticker, ``UNKNOWN(<identifier>)`` or null.

    The identifier is extracted from the raw text with a regex, so malformed documents are labelled
    too. The XML parser is only used as a fallback when the regex doesn't match.
    """
    scheme = re.escape(f'scheme="{site.identifier_scheme}"')
    # Each segment between two ">" is tried once with no backtracking, so matching is linear-time.
    start_tag = rf"(?:\A|>)(?>[^>]*?<identifier)(?>[^>]*?{scheme})[^>]*+>"
    identifier = F.regexp_extract("xml", f"{start_tag}([^<]++)</identifier>", 1)
    is_report = F.length(clean_text("xml")) >= _MIN_REPORT_CHARACTERS
    scanned = documents.withColumn("found", F.when(is_report, identifier)).withColumn(
        "xml", F.when(F.col("found") == "", F.col("xml"))
    )
    entity_name = F.when(F.col("found") != "", clean_text("found")).otherwise(
        F.col("entity")
    )
    document_cols = get_columns_except(documents, "xml")
    entities = parse_xbrl(scanned, (), site).select(
        *document_cols, entity_name.alias("name")
    )
    label = F.coalesce("ticker", F.concat(F.lit("UNKNOWN("), "name", F.lit(")")))
    return watchlist.match(entities, F.upper("name")).select(
        *document_cols, label.alias("label")
    )


def profile_concepts(parsed: DataFrame, site: FilingSite = FILING_SITE) -> DataFrame:
    """Return each document's core concepts with their first occurrence's value, dropping nulls."""
    concept = F.col("concept")
    is_core = concept.startswith(site.core_prefix) & ~concept.endswith("Member")
    first_value = F.col("occurrences")[0]["value"]
    return (
        explode_concepts(parsed)
        .filter(is_core & first_value.isNotNull())
        .withColumn("value", first_value)
        .drop("occurrences")
    )


def count_concept_usage(parsed: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Count occurrences and documents per concept, and flag the concepts in the tag map."""
    usage = (
        explode_concepts(parsed)
        .groupBy("concept")
        .agg(
            F.sum(F.size("occurrences")).alias("occurrence_count"),
            F.count("*").alias("document_count"),
        )
    )
    mapped_concepts = tag_map.select("concept", F.lit(True).alias("mapped")).distinct()
    return usage.join(mapped_concepts, "concept", "left").fillna({"mapped": False})


def _make_concept_reader(concepts: Collection[str] | None) -> FactReader:
    return lambda root: list(xbrl.extract_facts(root, concepts).items())


def _parse_document(xml: str | None, fact_reader: FactReader) -> tuple:
    root = xbrl.parse(xml)
    if root is None:
        return None, None, None
    if root.tag not in XBRL_ROOTS:
        return root.tag, None, None
    return root.tag, xbrl.extract_identifier(root), fact_reader(root)


def _with_entity(parsed: DataFrame, site: FilingSite) -> DataFrame:
    identifier = F.col("identifier")
    is_site_id = ~identifier["has_attributes"] | identifier["scheme"].contains(
        site.identifier_domain
    )
    entity = F.when(is_site_id, F.upper(identifier["text"]))
    return parsed.withColumns({"malformed": F.isnull("root"), "entity": entity}).drop(
        "identifier"
    )
