"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.

Null is treated as a regular key. Rows with the same key get the same shard and consecutive slots.
All input columns are preserved, but an added column overwrites one with the same name. An empty
table produces an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import make_column_udf
from holdfast.llm.tables import checkpoint_table
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ranking import over

_REPEATS_PER_TASK = 10_000


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Compute the shard of each 64-bit key in about ln(`num_shards`) jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    state = keys.astype(np.uint64)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * 2862933555777941757 + 1
        next_shard = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        state = state[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def compute_shard(key: str | Column, num_shards: int) -> Column:
    """Return a key's zero-based shard. Keys are hashed as strings to tolerate type changes."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    def shard_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return make_column_udf(shard_batch, "int")(
        F.xxhash64(_to_column(key).cast("string"))
    )


def _to_column(key: str | Column) -> Column:
    return F.col(key) if isinstance(key, str) else key


def assign_shards(
    df: DataFrame, num_shards: int, key: str | Column = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and its `slot` in that shard, consecutive from 0 in key order.

    To avoid numbering a whole shard in one task, rows are range-partitioned into slices, and each
    slice's starting offset is computed from the cumulative slice sizes.
    """
    keyed_df = df.select(
        compute_shard(key, num_shards).alias("shard"),
        _to_column(key).alias("key"),
        F.struct("*").alias("row"),
    )
    sort_keys = ("shard", "key", F.xxhash64(F.col("row").cast("string")))
    partitioned_df = checkpoint_table(
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "shard",
            "row",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS serial",
        )
    )
    rows_before = f"sum(size) {over(['shard'], ['slice'])} - size"
    offsets_df = (
        partitioned_df.groupBy("shard", "slice")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .selectExpr("shard", "slice", f"{rows_before} - first AS shift")
    )
    joined_df = partitioned_df.join(broadcast_if_small(offsets_df), ["shard", "slice"])
    slot = F.col("serial") + F.col("shift")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return joined_df.select(row.alias("row")).select("row.*")


def assign_epochs(df: DataFrame) -> DataFrame:
    """Add an `epoch` column that numbers identical rows 0, 1, 2 and so on.

    Duplicates are counted before the shuffle and expanded again after it. Very large counts are
    split across several tasks.
    """
    counts_df = checkpoint_table(
        df.select(F.struct("*").alias("row")).groupBy("row").count()
    )
    chunk_starts = F.expr(f"explode(sequence(0, count - 1, {_REPEATS_PER_TASK}))")
    chunks_df = counts_df.withColumn("first", chunk_starts)
    is_skewed = F.col("count") > _REPEATS_PER_TASK
    chunks_df = chunks_df.filter(~is_skewed).union(
        chunks_df.filter(is_skewed).repartition("row", "first")
    )
    epochs = F.expr(
        f"explode(sequence(first, least(first + {_REPEATS_PER_TASK}, count) - 1))"
    )
    row_with_epoch = F.col("row").withField("epoch", F.col("epoch")).alias("row")
    return chunks_df.withColumn("epoch", epochs).select(row_with_epoch).select("row.*")


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 42) -> DataFrame:
    """Add `epoch`, `shard` and `slot` to a training mix, which may contain repeated documents.

    The shard key is a hash of the seed, `doc_id` and epoch, so copies of a document are placed
    independently of each other and the result is deterministic.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "epoch")
    return assign_shards(assign_epochs(df), num_shards, key)


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return only the rows that move when resharding, with their `shard` and `new_shard`."""
    shard_columns = {
        "shard": compute_shard(key, num_shards),
        "new_shard": compute_shard(key, new_num_shards),
    }
    return df.withColumns(shard_columns).filter("shard != new_shard")
