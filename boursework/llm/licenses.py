"""Detect license text by diagonal voting, using only Spark's built-in functions.

Every word k-gram of a document is hashed and joined to its positions in the templates. Each hit
votes for its diagonal: the document position minus the template position. A verbatim copy puts all
its votes on one diagonal, and each inserted or deleted word shifts later hits to an adjacent one.
Nearby diagonals are therefore merged, and the resulting span is verified at the word level.

Only the hits are shuffled, and they are grouped by document, so common licenses don't cause skew.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boursework.llm.corpus import document_key
from boursework.llm.license_templates import STANDARD_TEMPLATES
from boursework.operators.common.joins import broadcast_if_small

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_TEMPLATE_COLUMNS = ["template", "label", "size", "k"]


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the names and notices of common licenses as a template DataFrame."""
    rows = F.array(
        *(F.struct(*map(F.lit, template)) for template in STANDARD_TEMPLATES)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("template", "label", "text")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    k: int = 3,
    max_drift: int = 6,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``spans``, ``labels`` and ``score`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    ``templates`` has a ``label`` and a ``text`` for each ``template``; templates of at most ``k``
    words must match exactly. Diagonals up to ``max_drift`` words apart are merged. A span is
    ``(start, end, template, label, score)``, with 0-based word positions and an exclusive end. Its
    score is the number of words matched in order, divided by the length of the span or template,
    whichever is longer. When similar templates match the same words, only the highest-scoring spans
    are kept, including ties. A document's ``labels`` are distinct and sorted, and its score is its
    highest span score, or 0 if it has no spans.

    Null and empty texts have no words and no spans. Duplicate rows each get the result of a single
    copy, and documents with null or duplicate ids stay separate. Templates without words or a label
    are ignored, as are any other input columns.
    """
    if templates is None:
        templates = load_standard_templates(docs.sparkSession)
    keyed_df = docs.select(
        document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )
    hits_df = _match_ngrams(keyed_df, _build_template_ngrams(templates, k), k)
    spans_df = _verify_candidates(
        _merge_diagonals(_find_candidate_diagonals(hits_df), max_drift)
    ).filter(F.col("score") >= min_score)
    span = F.struct("start", "end", "template", "label", "score")
    doc_spans_df = spans_df.groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    doc_spans_df = doc_spans_df.withColumn(
        "spans", _suppress_overlapping_spans(F.col("spans"))
    )

    word_count = F.size(_words("text")).cast("bigint")
    word_counts_df = keyed_df.select("key", word_count.alias("n_words"))
    result_df = word_counts_df.join(doc_spans_df, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return result_df.select(
        "key.doc_id",
        "n_words",
        "spans",
        F.sort_array(F.array_distinct("spans.label")).alias("labels"),
        F.zeroifnull(F.array_max("spans.score")).alias("score"),
    )


def _words(text_col: str) -> Column:
    """Tokenize with ``translate`` and a split on spaces, which is much faster than a regex."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(
        text_col, string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _explode_word_windows(df: DataFrame, k: int) -> DataFrame:
    """Explode ``words`` to a row per ``position``, with its k-word window in ``w0``, ``w1`` etc."""
    # With a non-outer explode, Spark would infer a non-empty filter that tokenizes the text again.
    exploded_df = df.select("*", F.posexplode_outer("words").alias("position", "w0"))
    next_words = {f"w{i}": F.get("words", F.col("position") + i) for i in range(1, k)}
    return exploded_df.withColumns(next_words).drop("words")


def _ngram_hash(length: int) -> Column:
    return F.xxhash64(*(f"w{i}" for i in range(length)), F.lit(length))


def _ngram_words(k: int) -> Column:
    return F.slice(F.array(*(f"w{i}" for i in range(k))), 1, "k")


def _build_template_ngrams(templates: DataFrame, k: int) -> DataFrame:
    labelled_df = (
        templates.select("template", "label", "text").dropna(subset="label").distinct()
    )
    tokenized_df = labelled_df.select(
        "template", "label", _words("text").alias("words")
    )
    nonempty_df = tokenized_df.withColumn("size", F.size("words")).filter(
        F.col("size") > 0
    )
    windows_df = _explode_word_windows(
        nonempty_df.withColumn("k", F.least("size", F.lit(k))), k
    )
    hashes = F.array(*(_ngram_hash(length) for length in range(1, k + 1)))
    return windows_df.filter(F.col("position") + F.col("k") <= F.col("size")).select(
        *_TEMPLATE_COLUMNS,
        F.col("position").alias("offset"),
        F.get(hashes, F.col("k") - 1).alias("hash"),
        _ngram_words(k).alias("gram"),
    )


def _match_ngrams(
    keyed_df: DataFrame, template_ngrams_df: DataFrame, k: int
) -> DataFrame:
    """Join document and template k-grams on hash, then compare words to rule out collisions."""
    lengths = sorted(
        length for [length] in template_ngrams_df.select("k").distinct().collect()
    ) or [k]
    windows_df = _explode_word_windows(
        keyed_df.select("key", _words("text").alias("words")), k
    )
    hashed_df = windows_df.withColumn(
        "hash", F.explode(F.array(*map(_ngram_hash, lengths)))
    )
    joined_df = hashed_df.join(broadcast_if_small(template_ngrams_df), "hash").filter(
        _ngram_words(k) == F.col("gram")
    )
    return joined_df.select("key", *_TEMPLATE_COLUMNS, "position", "offset")


def _find_candidate_diagonals(hits_df: DataFrame) -> DataFrame:
    """Return the diagonals that match a full template or have more than one hit."""
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    by_diagonal = hits_df.groupBy("key", *_TEMPLATE_COLUMNS, diagonal)
    diagonals_df = by_diagonal.agg(
        F.collect_set(F.struct("position", "offset")).alias("hits")
    )
    is_full_match = F.size("hits") == F.col("size") - F.col("k") + 1
    return diagonals_df.withColumn("whole", is_full_match).filter(
        is_full_match | (F.size("hits") > 1)
    )


def _merge_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into runs, except full matches, so adjacent copies stay separate."""
    window_spec = Window.partitionBy("key", *_TEMPLATE_COLUMNS, "whole").orderBy(
        "diagonal"
    )
    drift = F.col("diagonal") - F.lag("diagonal").over(window_spec)
    partitioned_df = diagonals_df.repartition("key")
    flagged_df = partitioned_df.withColumn(
        "opens", F.col("whole") | (drift > max_drift)
    )
    runs_df = flagged_df.withColumn("run", F.count_if("opens").over(window_spec))
    return runs_df.groupBy("key", *_TEMPLATE_COLUMNS, "whole", "run").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Score each run by counting the words matched in order in both document and template."""

    def extend_alignment(acc: Column, hit: Column) -> Column:
        end = hit["position"] + F.col("k")
        template_end = hit["offset"] + F.col("k")
        new_words = F.least("k", end - acc["end"], template_end - acc["template_end"])
        matched_words = (acc["agreed"] + new_words).alias("agreed")
        updated = F.struct(
            matched_words, end.alias("end"), template_end.alias("template_end")
        )
        return F.when(new_words > 0, updated).otherwise(acc)

    initial = F.expr("struct(0 AS agreed, 0 AS end, 0 AS template_end)")
    aligned_df = candidates_df.withColumn(
        "walk", F.aggregate("hits", initial, extend_alignment)
    )
    start = F.col("hits")[0]["position"].cast("bigint")
    end = F.col("walk.end").cast("bigint")
    score = F.col("walk.agreed") / F.greatest("size", end - start)
    return aligned_df.withColumns({"start": start, "end": end, "score": score})


def _suppress_overlapping_spans(spans: Column) -> Column:
    """Drop spans that are more than half covered by a higher-scoring span."""

    def is_suppressed(span: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            overlap = F.least(span["end"], other["end"]) - F.greatest(
                span["start"], other["start"]
            )
            return (other["score"] > span["score"]) & (
                2 * overlap > span["end"] - span["start"]
            )

        return F.when(span["score"] < 1, F.exists(spans, is_suppressed_by)).otherwise(
            False
        )

    return F.filter(spans, lambda span: ~is_suppressed(span))
