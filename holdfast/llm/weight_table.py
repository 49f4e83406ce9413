"""Model weights stored as a sharded table, so that no single machine holds them all.

Each row is one `block` of a `shard`'s weights. Work records are shuffled to their shard as rows
with the same schema. A shard with too much work for one task is replicated across several lanes.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import Columns, map_stream
from holdfast.llm.maxent import WIDTH, gradient_step
from holdfast.llm.parcels import pack

BLOCK_SCHEMA = "shard int, block int, data binary"
# Reserved block ids: shard metadata sorts before the weight blocks, and work records after them.
DESCRIPTION, WORK = -1, 2**31 - 1
LANE_RECORDS = 1 << 23

_ROWS_PER_BLOCK = 1 << 12
_RECORDS_PER_TASK = 700_000


def serialize_records(records: np.ndarray, shard_ids: np.ndarray) -> Columns:
    """Serialize records into work rows keyed by shard. Runs on executors."""
    packed = pack(records, shard_ids)
    block_ids = np.full(len(packed["group"]), WORK)
    return {"shard": packed["group"], "block": block_ids, "data": packed["records"]}


def serialize_counts(counts: np.ndarray, shard: int) -> Columns:
    """Serialize a shard's observed and expected counts into rows for `stepped`. Runs on executors."""
    starts = range(0, counts.shape[1], _ROWS_PER_BLOCK)
    data = [counts[:, start : start + _ROWS_PER_BLOCK].tobytes() for start in starts]
    return {"shard": [shard] * len(data), "block": range(len(data)), "data": data}


def load_block(weights: np.ndarray, block: int, data: bytes) -> None:
    """Deserialize a stored block into its slice of `weights`, in place."""
    rows = np.frombuffer(data, np.float16).reshape(-1, WIDTH)
    weights[block * _ROWS_PER_BLOCK :][: len(rows)] = rows


def sum_blocks(blocks: Iterable[bytes]) -> np.ndarray:
    """Sum the serialized partial counts for one block."""
    return sum(np.frombuffer(data, np.float32) for data in blocks)


def colocate_with_shards(
    shards_df: DataFrame, work_df: DataFrame, n_shards: int, n_records: int
) -> DataFrame:
    """Co-partition roughly `n_records` work records with their shards, sorted for `group_by_lane`.

    Any other row in `work_df` is colocated with the rows that share its lane, shard and block.
    """
    n_lanes = max(math.ceil(n_records / n_shards / LANE_RECORDS), 1)
    parallelism = work_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_records // _RECORDS_PER_TASK, n_shards * n_lanes), parallelism
    )
    replicas_df = shards_df.selectExpr(
        "*", "0 AS spread", f"explode(sequence(0, {n_lanes - 1})) AS lane"
    )
    # Assign whole input partitions to lanes, since a task retry may pack records into different rows.
    salted_df = work_df.selectExpr(
        "*",
        f"if(block = {WORK}, 0, block) AS spread",
        f"spark_partition_id() % {n_lanes} AS lane",
    )
    partition_id = F.expr(
        f"int(pmod(lane * {n_shards}L + shard + spread, {n_partitions}))"
    )
    partitioned_df = replicas_df.unionByName(salted_df).repartitionById(
        n_partitions, partition_id
    )
    return partitioned_df.sortWithinPartitions("shard", "lane", "block")


def _rows(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple]:
    for batch in batches:
        data = (value.as_buffer() for value in batch["data"])
        yield from zip(*(batch[key].to_pylist() for key in keys), data)


def group_by_lane(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[int, bytes]]]]:
    """Yield each lane's shard id and a lazy iterator over its blocks, in order.

    Runs on executors, on the output of `colocate_with_shards`.
    """
    rows = _rows(batches, "shard", "lane", "block")
    for (shard, _), lane_rows in itertools.groupby(rows, itemgetter(0, 1)):
        yield shard, map(itemgetter(2, 3), lane_rows)


def stepped(weights_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Sum the counts for each block and return the weights after one gradient step."""
    union_df = weights_df.withColumn("old", F.lit(True)).union(
        counts_df.withColumn("old", F.lit(False))
    )
    partitioned_df = union_df.repartition("shard", "block").sortWithinPartitions(
        "shard", "block"
    )
    return map_stream(partitioned_df, _step, BLOCK_SCHEMA)


def _step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = _rows(batches, "shard", "block", "old")
    for (shard, block), block_rows in itertools.groupby(rows, itemgetter(0, 1)):
        weights, counts = 0, 0
        for *_, is_weight_row, data in block_rows:
            if is_weight_row:
                weights = np.frombuffer(data, np.float16)
            else:
                counts += np.frombuffer(data, np.float32).reshape(2, -1)
        weights = weights + gradient_step(counts) if np.ndim(counts) else weights
        yield {
            "shard": [shard],
            "block": [block],
            "data": [weights.astype(np.float16).tobytes()],
        }
