"""Reconstruct conversation threads from individual messages by matching their quoted text.

Quoted passages are joined by hash to their source messages. This is an as-of join: each quote
matches only the latest earlier source, so a greeting shared by a million messages produces at most
one row per quote. No window covers all rows of a passage or thread. Instead, messages are
range-partitioned into periods of roughly equal size, windows run within a period, and per-period
aggregates are carried forward.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boursework.llm.quoted_text import split_quotes
from boursework.operators.common.batches import union_batches
from boursework.operators.common.reuse import Workspace, materialized
from boursework.operators.common.rowwise import flat_map_rows

MESSAGES_PER_PART = 256

_PASSAGES_SCHEMA = "array<struct<hash: bigint, level: int, letters: int>>"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Assign each ``(message_id, sent, role, text)`` row to a thread and strip its quoted text.

    ``sent`` can be any type that sorts chronologically. A message's parent is the earlier message
    that contributed the most quoted text, with passages that have many sources weighted lower. Only
    the outermost quote level with a known source is used, so a missing parent falls back to the
    grandparent. Ties go to the latest candidate. Returns ``message_id``, ``sent``, ``role`` and:

    - ``thread``, a numeric thread key, and ``thread_id``, the id of the root message;
    - ``turn``, zero-based in time order so replies follow parents, and ``depth`` in the reply tree;
    - ``parent_id`` and the ``quote_level`` it was matched at, both null for the root message;
    - ``text``, with quotes and their attribution lines removed.

    Null text is treated as empty, and a message with no matched quote starts a new thread. Null
    timestamps sort first, and ties are ordered by id. Ids may be null or non-unique, identical rows
    are deduplicated, and other columns are ignored.
    """
    metadata_cols = ["message_id", "sent", "role"]
    sanitized = messages.select(*metadata_cols, F.make_valid_utf8("text").alias("raw"))
    parsed = flat_map_rows(
        sanitized,
        _parse_quotes,
        ["raw"],
        f"text string, passages {_PASSAGES_SCHEMA}",
        keep=metadata_cols,
    )
    with Workspace() as workspace:
        sort_keys = ["sent", "message_id", F.xxhash64("role", "text", "passages")]
        sequence_cols = {
            "number": F.monotonically_increasing_id(),
            "period": F.spark_partition_id(),
        }
        numbered = workspace.table(
            workspace.table(parsed.distinct())
            .orderBy(*sort_keys)
            .withColumns(sequence_cols)
        )
        parents = workspace.table(_find_parents(numbered))
        replies = numbered.select("number", "period").join(parents, "number", "left")
        threaded = _assign_turns(_assign_threads(replies, workspace))

        id_lookup = numbered.select("number", "message_id")
        with_ids = threaded.join(id_lookup.toDF("thread", "thread_id"), "thread")
        with_ids = with_ids.join(
            id_lookup.toDF("parent", "parent_id"), "parent", "left"
        )
        thread_cols = [
            "thread",
            "thread_id",
            "turn",
            "depth",
            "parent_id",
            "quote_level",
        ]
        return materialized(
            with_ids.join(numbered, "number").select(
                *metadata_cols, *thread_cols, "text"
            )
        )


def build_conversations(
    threaded: DataFrame, part_size: int = MESSAGES_PER_PART
) -> DataFrame:
    """Collect ``link_quotations`` output into per-thread ``messages`` in turn order, with roles.

    Long threads are split across rows with increasing ``part`` numbers to bound the row size.
    """
    message = F.struct("turn", "message_id", "parent_id", "depth", "role", "text")
    part = F.floor(F.col("turn") / part_size).alias("part")
    parts = threaded.groupBy("thread", "thread_id", part).agg(
        F.count("*").alias("n_messages"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )
    return parts.drop("thread")


def _parse_quotes(text: str | None) -> Iterator[tuple]:
    yield split_quotes(text or "")


def _find_parents(numbered: DataFrame) -> DataFrame:
    passages = numbered.select("number", "period", F.inline("passages"))
    passages = passages.withColumn(
        "author", F.when(F.col("level") == 0, F.col("number"))
    )

    hash_window = Window.partitionBy("hash")
    prior_periods_window = hash_window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    period_stats = passages.groupBy("hash", "period").agg(
        F.max("author").alias("latest"), F.count("author").alias("authors")
    )
    carried_forward = period_stats.select(
        "hash",
        "period",
        F.max("latest").over(prior_periods_window).alias("carried"),
        F.sum("authors").over(hash_window).alias("authors"),
    )

    period_window = Window.partitionBy("hash", "period").orderBy("number")
    latest_source = F.max("author").over(
        period_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    quotes = passages.withColumn("recent", latest_source).filter("level > 0")
    candidate_scores = (
        quotes.join(carried_forward, ["hash", "period"])
        .withColumn("parent", F.coalesce("recent", "carried"))
        .dropna(subset="parent")
        .groupBy("number", "level", "parent")
        .agg(F.expr("sum(letters * 1000000L div authors + 1)").alias("votes"))
    )
    ranking_key = F.struct(
        (-F.col("level")).alias("nearness"), "votes", "parent", "level"
    )
    best_candidates = candidate_scores.groupBy("number").agg(
        F.max(ranking_key).alias("best")
    )
    return best_candidates.selectExpr(
        "number", "best.parent", "best.level AS quote_level"
    )


def _assign_threads(replies: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``thread`` and ``depth`` by pointer jumping, doubling the jump distance each iteration.

    Both sides of the join are materialized so that adaptive query execution can handle the skew
    from messages with many replies.
    """
    is_root = F.col("parent").isNull()
    initial_cols = {
        "thread": F.coalesce("parent", "number"),
        "depth": (~is_root).cast("bigint"),
        "arrived": is_root,
    }
    state = workspace.table(replies.withColumns(initial_cols))
    while not (unresolved := state.filter("NOT arrived")).isEmpty():
        ancestors = state.selectExpr(
            "number AS thread", "struct(thread, depth, arrived) AS ahead"
        )
        jump_cols = {
            "thread": F.col("ahead.thread"),
            "depth": F.col("depth") + F.col("ahead.depth"),
            "arrived": F.col("ahead.arrived"),
        }
        updated = (
            unresolved.join(ancestors, "thread").withColumns(jump_cols).drop("ahead")
        )
        state, previous_state = (
            workspace.table(union_batches(state.filter("arrived"), updated)),
            state,
        )
        workspace.release(previous_state)
    return state


def _assign_turns(threaded: DataFrame) -> DataFrame:
    thread_window = Window.partitionBy("thread").orderBy("period")
    prior_periods_window = thread_window.rowsBetween(Window.unboundedPreceding, -1)
    period_counts = threaded.groupBy("thread", "period").count()
    period_offsets = period_counts.select(
        "thread", "period", F.sum("count").over(prior_periods_window).alias("before")
    )
    row_in_period = F.row_number().over(
        Window.partitionBy("thread", "period").orderBy("number")
    )
    with_offsets = threaded.join(period_offsets, ["thread", "period"])
    return with_offsets.withColumn(
        "turn", F.zeroifnull("before") + row_in_period - 1
    ).drop("period")
