"""Helpers for running NumPy code over a DataFrame in batches limited by byte size.

Spark splits Arrow batches by row count, but memory use in text processing scales with byte size.
A single value larger than the limit gets its own batch; values are never split.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.arrays import counts_to_offsets, find_runs
from holdfast.shipping import ship_library

BATCH_BYTES = 2 << 20

Columns = Mapping[str, Any]


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _slice_by_bytes(sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, end)
        start = end


def _sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], payload_col: str, scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `scale * BATCH_BYTES` bytes in `payload_col`."""
    for batch in batches:
        for row_slice in _slice_by_bytes(
            _sizes(batch[payload_col]), scale * BATCH_BYTES
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Like `rebatch_by_size`, but never split a group. Rows must be sorted by numeric `keys`."""
    pending: list[pa.RecordBatch] = []
    for batch in rebatch_by_size(batches, payload_col):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(*(combined[key].to_numpy() for key in keys))[0][-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's batches, producing zero or more with schema `ddl`."""
    schema = _arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(map_partition, ddl)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    payload_col: str = "text",
) -> DataFrame:
    """Apply `func` to each size-limited batch, producing one batch with schema `ddl`."""
    return map_stream(
        df, lambda batches: map(func, rebatch_by_size(batches, payload_col)), ddl
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each group, with output schema `ddl`. The caller must limit group size."""
    schema = _arrow_schema(ddl)

    def map_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), schema)

    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(map_group, ddl)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Like `map_groups` on `left`, but also pass `func` the rows of `right` with the same key."""
    schema = _arrow_schema(ddl)

    def map_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not len(left_group):
            return schema.empty_table()
        return pa.Table.from_pydict(func(left_group, right_group), schema)

    ship_library(left.sparkSession)
    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(map_cogroup, ddl)
    )


def make_column_udf(
    func: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps an array to an equal-length array of SQL type `kind`."""
    ship_library(SparkSession.active())
    return F.arrow_udf(func, kind)


def make_text_udf(
    func: Callable[[pa.Array], Columns], ddl: str, max_bytes: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct with the fields in `ddl`."""
    schema = _arrow_schema(ddl)

    def run(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[span]) for span in _slice_by_bytes(_sizes(texts), max_bytes)
        )
        batches = [pa.RecordBatch.from_pydict(columns, schema) for columns in results]
        return pa.concat_batches(batches).to_struct_array()

    return make_column_udf(run, f"struct<{ddl}>")
