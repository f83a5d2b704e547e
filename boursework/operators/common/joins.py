"""Joins that handle skewed keys.

Adaptive query execution can't split a hot key when the other side comes straight from an aggregate,
or detect skew when rows only become wide during the join. These joins salt such keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20

# Per-entry overhead of a broadcast hash table, excluding the values.
ENTRY_BYTES = 64

# Bloom filter size in 64-bit words. At 30 million keys it still rejects 5 in 6 non-matching rows.
BLOOM_WORDS = 1 << 21

_MIN_SALTS = 128
_SALT = "_salt"


def can_broadcast(rows: DataFrame) -> bool:
    """Check if the rows fit the broadcast limit. This runs a job, so they should be cached or cheap."""
    casts = ", ".join(f"CAST({name} AS string)" for name in rows.columns)
    [size_bytes] = rows.selectExpr(
        f"sum(octet_length(concat_ws('', {casts})) + {ENTRY_BYTES})"
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to cached or stored rows if they fit; otherwise a join shuffles them."""
    return F.broadcast(rows) if can_broadcast(rows) else rows


def anti_join(rows: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``known``, deduplicating its keys first to avoid skew."""
    return rows.join(known.select(*key).distinct(), list(key), "left_anti")


def anti_join_batch(
    batch: DataFrame, known: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``anti_join``, for a cached batch that is usually much smaller than ``known``.

    A small batch's keys are broadcast to filter ``known`` at the scan, avoiding a full shuffle.
    """
    batch_keys = batch.select(*key)
    if can_broadcast(batch_keys):
        known = known.join(F.broadcast(batch_keys), list(key), "left_semi")
    return anti_join(batch, known, key)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter the table to a cached batch's keys without shuffling it, allowing false positives.

    If the keys are too large to broadcast, a fixed-size Bloom filter is used instead. Callers
    should therefore reduce the result to what they need and then join it to the batch.
    """
    batch_keys = batch.select(*key).dropna()
    if can_broadcast(batch_keys):
        return table.join(F.broadcast(batch_keys), list(key), "left_semi")
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {BLOOM_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = batch_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def replicated_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join to a much smaller lookup table by replicating each of its rows once per salt.

    ``spread_by`` names the columns hashed into the salt, which should vary within a join key.
    """
    all_salts = F.sequence(F.lit(0), F.lit(_get_salt_count(rows) - 1))
    replicated = lookup.withColumn(_SALT, F.explode(all_salts))
    salted = rows.withColumn(_SALT, F.pmod(F.hash(*spread_by), F.size(all_salts)))
    return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(_SALT)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join to a large lookup table with unique keys, replicating rows only for the salts in use.

    Replicated rows never outnumber result rows. ``rows`` is read twice, so it should be cached.
    """
    salted = rows.withColumn(_SALT, salt(rows, spread_by))
    replicated = salted.select(*on, _SALT).distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def salt(rows: DataFrame, spread_by: Sequence[str]) -> Column:
    """Return a salt that spreads a key's rows over all cores and is stable across task retries."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(_get_salt_count(rows))).cast("int")


def _get_salt_count(rows: DataFrame) -> int:
    return max(_MIN_SALTS, rows.sparkSession.sparkContext.defaultParallelism)
