"""Select one value per concept in each document and map concepts to the twelve metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.functions.numbers import to_number
from boursework.market import METRICS
from boursework.operators.common.joins import can_broadcast, replicated_join
from boursework.operators.common.rowwise import get_columns_except
from boursework.operators.filings.documents import explode_concepts

# Context IDs containing this substring refer to the current reporting year.
CURRENT_CONTEXT = "CurrentYear"

_MAX_PUSHDOWN_CONCEPTS = 10_000


def collect_mapped_concepts(tag_map: DataFrame) -> set[str] | None:
    """Collect the concepts to push down to the parser; None (keep all) if the map is too large."""
    rows = tag_map.select("concept").take(_MAX_PUSHDOWN_CONCEPTS + 1)
    return (
        {row.concept for row in rows} if len(rows) <= _MAX_PUSHDOWN_CONCEPTS else None
    )


def current_value(occurrences: Column) -> Column:
    """Select a concept's raw value, preferring the current year.

    Uses the first non-null occurrence that is current-year or has no attributes, falling back to
    the first occurrence even if it is empty. If the only occurrence is empty, uses its first
    non-null, non-repeated child that has attributes, again preferring the current year.
    """

    def is_current(element: Column) -> Column:
        return element["context_ref"].contains(CURRENT_CONTEXT)

    def is_preferred(element: Column) -> Column:
        return element["value"].isNotNull() & (
            is_current(element) | ~element["has_attributes"]
        )

    def is_fallback(child: Column) -> Column:
        return (
            child["value"].isNotNull() & child["has_attributes"] & ~child["is_repeated"]
        )

    def get_first_value(elements: Column) -> Column:
        return F.get(elements, 0)["value"]

    fallbacks = F.when(
        F.size(occurrences) == 1, F.filter(occurrences[0]["children"], is_fallback)
    )
    return F.coalesce(
        get_first_value(F.filter(occurrences, is_preferred)),
        get_first_value(occurrences),
        get_first_value(F.filter(fallbacks, is_current)),
        get_first_value(fallbacks),
    )


def select_current_facts(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Select one ``value`` per document and ``concept`` without a shuffle."""
    concepts = explode_concepts(parsed, keep_empty)
    return concepts.withColumn("value", current_value(F.col("occurrences"))).drop(
        "occurrences"
    )


def extract_financial_metrics(parsed: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Replace each document's ``facts`` with the twelve metric columns.

    Each metric uses the first concept, in priority order, with a non-null value. If that value
    isn't numeric, the metric is null; it doesn't fall back to the next concept.
    """
    candidates = _join_tag_map(parsed, tag_map).withColumns(
        {
            "number": to_number(F.col("value")),
            "priority": F.when(F.col("value").isNotNull(), F.col("priority")),
        }
    )
    return candidates.groupBy(*get_columns_except(parsed, "facts")).agg(
        *(
            F.expr(
                f"min_by(number, priority) FILTER (WHERE metric = '{name}') AS {name}"
            )
            for name in METRICS
        )
    )


def compute_tag_coverage(parsed: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return the source concept and raw value for each document and ``metric``.

    If no concept has a value, ``found_tag`` is the last concept present, in priority order.
    """
    document_cols = get_columns_except(parsed, "facts")
    entry = F.when(
        F.col("metric").isNotNull(), F.struct("priority", "metric", "concept", "value")
    )
    matches = F.filter("entries", lambda x: x["metric"] == F.col("metric"))
    non_null = F.filter(matches, lambda x: x["value"].isNotNull())
    return (
        _join_tag_map(parsed, tag_map)
        .groupBy(*document_cols)
        # The list is bounded: each document has at most one entry per tag map row.
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("metrics", tag_map.agg(F.collect_set("metric")).scalar())
        .withColumn("metric", F.explode("metrics"))
        .withColumn(
            "found",
            F.coalesce(F.get(non_null, 0), F.try_element_at(matches, F.lit(-1))),
        )
        .select(
            *document_cols,
            "metric",
            F.col("found.concept").alias("found_tag"),
            "found.value",
        )
    )


def _join_tag_map(parsed: DataFrame, tag_map: DataFrame) -> DataFrame:
    facts = select_current_facts(parsed, keep_empty=True)
    if can_broadcast(tag_map):
        return facts.join(F.broadcast(tag_map), "concept", "left")
    return replicated_join(
        facts, tag_map, ["concept"], "left", get_columns_except(parsed, "facts")
    )
