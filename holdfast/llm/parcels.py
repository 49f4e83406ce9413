"""Shuffle one small record per word of a corpus.

A Spark row per record would cost several times the record's size. Instead, each batch packs its
records for a group into a single binary value.

A large corpus has more groups than a batch has records, which would leave one record in each
packed value. In that case records are routed through sqrt(groups) intermediate buckets and repacked
there. This adds a second shuffle but keeps packing effective in both. The final groups are the same.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    binary_array,
    flatten_binary_array,
    counts_to_offsets,
    find_runs,
    stable_argsort,
)
from holdfast.llm.batches import Columns, map_batches, map_groups

PACKED_RECORDS_SCHEMA = "group int, records binary"
GROUP_SIZE = 500_000
# At this many groups, a batch of text has little more than one word per group.
MAX_DIRECT_GROUPS = 250_000


def make_records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from equal-length columns. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray, group_ids: np.ndarray) -> Columns:
    """Pack records into one `PACKED_RECORDS_SCHEMA` row per non-empty group."""
    order = stable_argsort(group_ids)
    starts, counts = find_runs(group_ids[order])
    data = records.take(order).view(np.uint8)
    return {
        "group": group_ids[order[starts]],
        "records": binary_array(counts_to_offsets(counts) * records.itemsize, data),
    }


def _unpack(packed: pa.BinaryArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(flatten_binary_array(packed)[1], kind)


class RecordShuffle:
    """Shuffles approximately `expected` records of dtype `kind` into groups.

    `groups` is sized for about `group_size` records per group, with at least one group per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: np.dtype,
        expected: int,
        group_size: int = GROUP_SIZE,
    ) -> None:
        self.kind, self.group_size = kind, group_size
        self.groups = max(
            math.ceil(expected / group_size), spark.sparkContext.defaultParallelism
        )
        self._depots = math.isqrt(self.groups) if self.groups > MAX_DIRECT_GROUPS else 0
        self._addressed = np.dtype([("group", "i4"), ("record", kind)])

    def send(self, records: np.ndarray, keys: np.ndarray) -> Columns:
        """Partition records by hashed key into `PACKED_RECORDS_SCHEMA` rows. Runs in a task."""
        group_ids = keys % self.groups
        if not self._depots:
            return pack(records, group_ids)
        routed_records = make_records(self._addressed, group=group_ids, record=records)
        return pack(routed_records, group_ids % self._depots)

    def reduce(
        self,
        packed_df: DataFrame,
        reduce_fn: Callable[[np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed rows and reduce each group's unordered records to rows of `schema`."""

        def reduce_group(group: pa.Table) -> Columns:
            return reduce_fn(_unpack(group["records"].combine_chunks(), self.kind))

        routed_df = self._through_depots(packed_df) if self._depots else packed_df
        # Partition by id: groups are equal in size, and hashing their ids would introduce skew.
        num_partitions = min(
            self.groups,
            int(packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return map_groups(
            routed_df.repartitionById(num_partitions, "group"),
            ["group"],
            reduce_group,
            schema,
        )

    def _through_depots(self, packed_df: DataFrame) -> DataFrame:
        def repack(batch: pa.RecordBatch) -> Columns:
            routed_records = _unpack(batch["records"], self._addressed)
            return pack(routed_records["record"], routed_records["group"])

        # Salt each bucket by source partition, since a retry packs the same records differently.
        salted_df = packed_df.withColumn("lane", F.spark_partition_id() % self._depots)
        shuffled_df = salted_df.repartition("group", "lane").sortWithinPartitions(
            "group"
        )
        return map_batches(shuffled_df, repack, PACKED_RECORDS_SCHEMA, "records")
