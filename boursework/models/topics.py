"""Cluster articles into topics with a multinomial mixture model, fitted by hard EM.

Each iteration counts terms per topic, joins those counts back to the articles' terms, and predicts
each article's most likely topic from leave-one-out counts. The fit is the share of articles whose
predicted topic matches their current one. Articles are reassigned in cells: groups with the same
current topic, predicted topic and hash bucket. Only aggregate sizes are collected to the driver.

The articles' terms are partitioned into blocks once and are not shuffled again. An iteration
shuffles only one row per article and one per distinct term in each block.

Without a constraint, a large topic attracts articles purely because of its size. Topic sizes are
therefore kept balanced at first, and the constraint is lifted once the fit stops improving.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boursework.operators.common.batches import union_batches
from boursework.operators.common.reuse import Workspace, cached, materialized
from boursework.operators.news.articles import filter_first_copies

# To be useful for browsing, no topic may exceed this share of articles, and enough must be in use.
MAX_SHARE = 0.4
MIN_USED_SHARE = 0.75

# Converged once the fit reaches this value, or after _PATIENCE iterations with no _STEP_SIZE gain.
CONVERGED_FIT = 0.98
_PATIENCE = 4
_STEP_SIZE = 0.005

# Reassigning all mismatched articles at once would oscillate, so only some hash buckets move.
_NUM_BUCKETS = 64
_MOVABLE_BUCKETS = 44
_CELL_KEYS = ["topic", "likeliest", "lot"]

# Topics count as balanced if their word counts differ by at most this fraction of the mean.
_SIZE_TOLERANCE = 0.02

# While sizes are kept balanced, moving a cell with more than this fraction of a topic's words
# would cause more mismatches than it fixes.
_LARGE_CELL_THRESHOLD = 0.035

# Log probabilities are summed in fixed point, so the result doesn't depend on partitioning.
_FIXED_POINT_UNIT = 1e-9

# Approximate maximum number of words per block.
BLOCK_WORDS = 4_000_000

# Each block stores its distinct terms and a document-term matrix in CSR format, sorted by ``text``.
# Consecutive ``offsets`` delimit a document's entries; each is an index into ``terms`` and a count.
_CSR_COLUMNS = ("offsets", "places", "counts")
_BAG_OF_WORDS_SCHEMA = ", ".join(
    ["block int", "terms array<string>", *(f"{name} binary" for name in _CSR_COLUMNS)]
)


def assign_news_topics(news: DataFrame, num_topics: int = 8) -> DataFrame:
    """Assign a zero-based ``topic`` to each article whose body has letters. Duplicates share one."""
    words = F.transform(
        F.regexp_extract_all("body", F.lit(r"\p{L}+"), 0), lambda w: F.lower(w)
    )
    tokenized = news.filter(F.col("body").rlike(r"\p{L}")).select(
        "news_id", words.alias("words")
    )
    normalized = tokenized.withColumns(
        {"length": F.size("words"), "words": F.array_join("words", " ")}
    )
    hashed = normalized.withColumn("text", F.md5("words"))
    with Workspace() as workspace:
        articles = workspace.table(filter_first_copies(hashed, news))
        docs = articles.groupBy("text").agg(F.count("*"), F.first("length"))
        seed_topics = dict.fromkeys(
            ("topic", "likeliest"), F.pmod(F.hash("text"), num_topics)
        )
        initial = workspace.table(
            _with_hash_bucket(
                docs.toDF("text", "copies", "length").withColumns(seed_topics), 0
            )
        )
        balanced = _reassign_cells(
            initial, _collect_cell_stats(initial), num_topics, held_equal=True
        )

        [total_words] = initial.agg(F.sum("length")).first()
        parallelism = news.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(parallelism, math.ceil((total_words or 0) / BLOCK_WORDS))
        block = F.pmod(F.xxhash64("text"), F.lit(num_blocks)).cast("int")
        unique_docs = articles.select("text", "words").dropDuplicates(["text"])
        with cached(
            _build_bags_of_words(unique_docs.withColumn("block", block), num_blocks)
        ) as bags:
            assignments = _refine_assignments(
                balanced.withColumn("block", block),
                bags,
                num_blocks,
                num_topics,
                workspace,
            )
        return materialized(
            articles.join(assignments, "text").select("news_id", "topic")
        )


def _build_bags_of_words(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Build one bag-of-words row per block, each in its own partition."""

    def encode_block(block: pa.Table) -> pa.Table:
        words = pc.split_pattern(block.sort_by("text")["words"].combine_chunks(), " ")
        encoded = words.flatten().dictionary_encode()
        num_terms = len(encoded.dictionary)
        pairs = (
            pc.list_parent_indices(words).to_numpy() * num_terms
            + encoded.indices.to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(words) + 1) * num_terms)
        matrix = (
            [array.astype("<i4").tobytes()]
            for array in (offsets, pairs % num_terms, counts)
        )
        terms = pa.ListArray.from_arrays([0, num_terms], encoded.dictionary)
        return pa.table(
            [block["block"][:1], terms, *matrix], ["block", "terms", *_CSR_COLUMNS]
        )

    grouped = docs.repartitionById(num_blocks, "block").groupBy("block")
    return grouped.applyInArrow(encode_block, _BAG_OF_WORDS_SCHEMA).repartitionById(
        num_blocks, "block"
    )


def _refine_assignments(
    docs: DataFrame,
    bags: DataFrame,
    num_blocks: int,
    num_topics: int,
    workspace: Workspace,
) -> DataFrame:
    """Reassign documents until the fit converges or stalls, and return the best assignment found."""
    vocab_size = bags.select(F.explode("terms")).distinct().count()
    best, best_score, stalled_iterations, held_equal = docs, (False, -1.0), 0, True
    history: list[DataFrame] = []
    for iteration in count(1):
        predictions = workspace.table(
            _with_predicted_topic(
                _with_hash_bucket(docs, iteration), bags, num_blocks, vocab_size
            )
        )
        history.append(predictions)
        workspace.release(
            *(previous for previous in history[:-1] if previous is not best)
        )
        cells = _collect_cell_stats(predictions)
        topic, predicted, _, article_counts, _ = (
            column.to_numpy() for column in cells.columns
        )
        sizes = np.bincount(topic, article_counts, num_topics)
        fit = (
            article_counts[topic == predicted].sum() / sizes.sum()
            if sizes.any()
            else 1.0
        )
        is_browsable = (
            sizes.max() <= MAX_SHARE * sizes.sum()
            and np.mean(sizes > 0) >= MIN_USED_SHARE
        )

        stalled_iterations = (
            0
            if (is_browsable, fit - _STEP_SIZE) > best_score
            else stalled_iterations + 1
        )
        if (is_browsable, fit) > best_score:
            best, best_score = predictions, (is_browsable, fit)
        if fit == 1 or (is_browsable and fit >= CONVERGED_FIT):
            break
        if stalled_iterations == _PATIENCE:
            if not held_equal:
                break
            stalled_iterations, held_equal = 0, False
        docs = _reassign_cells(predictions, cells, num_topics, held_equal)
    return best


def _with_predicted_topic(
    docs: DataFrame, bags: DataFrame, num_blocks: int, vocab_size: int
) -> DataFrame:
    """Add each document's predicted topic as the ``likeliest`` column."""
    totals = dict(
        docs.groupBy("topic").agg(F.expr("sum(copies * length)")).collect()
    ) or {0: 0}
    doc_columns = docs.columns
    count_columns = [f"n{k}" for k in totals]

    def count_terms(bag: pa.Table, block_docs: pa.Table) -> pa.Table:
        offsets, term_indices, counts = _decode_csr_arrays(bag)
        block_docs, terms = block_docs.sort_by("text"), bag["terms"][0].values
        topic, copies = (
            np.repeat(block_docs[name].to_numpy().astype(np.int64), np.diff(offsets))
            for name in ("topic", "copies")
        )
        sums = np.zeros((max(totals) + 1, len(terms)), np.int64)
        np.add.at(sums.ravel(), topic * len(terms) + term_indices, counts * copies)
        keys = (
            pa.repeat(bag["block"][0], len(terms)),
            np.arange(len(terms), dtype=np.int32),
            terms,
        )
        return pa.table(
            [*keys, *sums[list(totals)]], ["block", "place", "term", *count_columns]
        )

    def predict_block(bag: pa.Table, rows: pa.Table) -> pa.Table:
        block_docs = (
            rows.select(doc_columns).filter(rows["text"].is_valid()).sort_by("text")
        )
        count_rows = rows.filter(rows["text"].is_null()).sort_by("place")
        term_counts = {k: count_rows[f"n{k}"].to_numpy() for k in totals}
        predicted = _predict_topics(bag, block_docs, term_counts, totals, vocab_size)
        return block_docs.append_column("likeliest", [predicted])

    def apply_per_block(
        func: Callable[..., pa.Table], df: DataFrame, schema: str
    ) -> DataFrame:
        grouped = df.repartitionById(num_blocks, "block").groupBy("block")
        return bags.groupBy("block").cogroup(grouped).applyInArrow(func, schema)

    counts_schema = ", ".join(
        ["block int, place int, term string", *(f"{n} bigint" for n in count_columns)]
    )
    block_counts = apply_per_block(
        count_terms, docs.select("block", "text", "topic", "copies"), counts_schema
    )
    # A term has at most one row per block, so even the most frequent term doesn't skew the window.
    global_sums = (
        F.sum(name).over(Window.partitionBy("term")).alias(name)
        for name in count_columns
    )
    global_counts = block_counts.select("block", "place", *global_sums)
    output_schema = ", ".join([*map(" ".join, docs.dtypes), "likeliest int"])
    return apply_per_block(
        predict_block, union_batches(docs, global_counts), output_schema
    )


def _decode_csr_arrays(bag: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(bag[name][0].as_buffer(), "<i4") for name in _CSR_COLUMNS]


def _predict_topics(
    bag: pa.Table,
    docs: pa.Table,
    term_counts: dict[int, np.ndarray],
    totals: dict[int, int],
    vocab_size: int,
) -> np.ndarray:
    """Predict a block's document topics with add-one smoothing. Ties keep the current topic.

    For each topic in use, ``term_counts`` counts the block's terms and ``totals`` all its words.
    """
    offsets, term_indices, counts = _decode_csr_arrays(bag)
    topic = docs["topic"].to_numpy()
    length = docs["length"].to_numpy().astype(np.int64)
    predicted = topic.copy()
    best = np.full(len(topic), -np.inf)
    for k in sorted(totals):
        in_topic = topic == k
        log_counts = np.log(term_counts[k] + 1).take(term_indices)
        left_out = np.flatnonzero(np.repeat(in_topic, np.diff(offsets)))
        log_counts[left_out] = np.log(
            term_counts[k].take(term_indices[left_out]) - counts[left_out] + 1
        )
        scaled_sums = np.add.reduceat(
            (counts * log_counts / _FIXED_POINT_UNIT).astype(np.int64), offsets[:-1]
        )
        log_likelihood = scaled_sums * _FIXED_POINT_UNIT - length * np.log(
            totals[k] + vocab_size - length * in_topic
        )
        is_better = (log_likelihood > best) | (
            (log_likelihood == best) & (predicted != topic)
        )
        predicted[is_better], best[is_better] = k, log_likelihood[is_better]
    return predicted


def _with_hash_bucket(docs: DataFrame, seed: int) -> DataFrame:
    return docs.withColumn(
        "lot", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(_NUM_BUCKETS))
    )


def _collect_cell_stats(predictions: DataFrame) -> pa.Table:
    """Collect article and word counts per cell. There are at most topics^2 * buckets cells."""
    sums = F.expr("sum(copies) AS articles"), F.expr("sum(copies * length) AS words")
    cells = predictions.groupBy(*_CELL_KEYS).agg(*sums).toArrow()
    return cells.sort_by([(name, "ascending") for name in _CELL_KEYS])


def _reassign_cells(
    predictions: DataFrame, cells: pa.Table, num_topics: int, held_equal: bool
) -> DataFrame:
    """Move sampled cells to their predicted topics, capacity permitting; rebalance if ``held_equal``."""
    plan = _ReassignmentPlan(cells, num_topics)
    plan.move_drawn(_LARGE_CELL_THRESHOLD if held_equal else num_topics)
    rebalancing = held_equal
    while rebalancing:
        rebalancing = plan.even_out_by_choice() or plan.even_out_by_force()
    moves = cells.select(_CELL_KEYS).append_column("to", [plan.to])
    joined = predictions.join(
        F.broadcast(predictions.sparkSession.createDataFrame(moves)), _CELL_KEYS
    )
    return joined.drop(*_CELL_KEYS).withColumnRenamed("to", "topic")


class _ReassignmentPlan:
    """Tracks each cell's target topic in ``to``. No move takes a topic close to ``MAX_SHARE``.

    Each rebalancing step lowers the sum of squared topic sizes, so rebalancing terminates.
    """

    def __init__(self, cells: pa.Table, num_topics: int) -> None:
        columns = (column.to_numpy() for column in cells.columns)
        self._had, self._wanted, self._lot, self._articles, self._words = columns
        self._sizes = np.bincount(self._had, self._words, num_topics)
        article_counts = np.bincount(self._had, self._articles, num_topics)
        self._seats = 0.95 * MAX_SHARE * article_counts.sum() - article_counts
        self.to = self._had.copy()

    def move_drawn(self, max_cell_share: float) -> None:
        """Move sampled cells of up to ``max_cell_share`` of the mean topic size to their predicted topics."""
        eligible = (self._lot < _MOVABLE_BUCKETS) & (
            self._words <= max_cell_share * self._sizes.mean()
        )
        for cell in sorted(np.flatnonzero(eligible), key=self._lot.item):
            if self._articles[cell] <= self._seats[self._wanted[cell]]:
                self._move(cell, self._wanted[cell])

    def even_out_by_choice(self) -> bool:
        """Apply or revert the one predicted move that improves the balance most, if any does."""
        targets = np.where(self.to == self._wanted, self._had, self._wanted)
        return self._move_best(targets, min_gap=0, costs=1)

    def even_out_by_force(self) -> bool:
        """Move a cell to the smallest topic with capacity, maximizing the balance gain per article."""
        smallest_topic = np.where(self._seats >= 1, self._sizes, np.inf).argmin()
        min_gap = _SIZE_TOLERANCE * self._sizes.mean()
        return self._move_best(
            np.full_like(self.to, smallest_topic), min_gap, self._articles
        )

    def _move_best(
        self, targets: np.ndarray, min_gap: float, costs: np.ndarray | int
    ) -> bool:
        gaps = self._sizes[self.to] - self._sizes[targets]
        allowed = (gaps > min_gap) & (self._articles <= self._seats[targets])
        gains = allowed * self._words * (gaps - self._words) / costs
        if has_gain := gains.max(initial=0) > 0:
            self._move(gains.argmax(), targets[gains.argmax()])
        return has_gain

    def _move(self, cell: int, target: int) -> None:
        for topic, sign in ((self.to[cell], -1), (target, 1)):
            self._sizes[topic] += sign * self._words[cell]
            self._seats[topic] -= sign * self._articles[cell]
        self.to[cell] = target
