"""Helpers for broadcast, null-safe and skewed joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_HOT_KEYS = 2_000


def broadcast_if_small(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough; otherwise allow a shuffle.

    Pass `row_count` if it is known. Otherwise the table is materialized and counted.
    """
    if row_count is None:
        table = materialize(table)
        row_count = table.count()
    return F.broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Inner-join a DataFrame with a skewed join key to a lookup with one row per key.

    A small lookup is broadcast in full. For a large one, only hot keys are broadcast: those with
    more than 1 / `max_hot_keys` of the rows, so fewer than `max_hot_keys`. The rest are shuffled.
    """
    lookup = materialize(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key)
    counts = df.groupBy(key).count()
    hot_counts = counts.filter(
        F.col("count") * max_hot_keys > counts.agg(F.sum("count")).scalar()
    )
    hot_keys = F.broadcast(materialize(hot_counts.select(key)))
    broadcast_joined = df.join(
        F.broadcast(lookup.join(hot_keys, key, "left_semi")), key
    )
    shuffle_joined = df.join(hot_keys, key, "left_anti").join(lookup, key)
    return broadcast_joined.unionByName(shuffle_joined)
