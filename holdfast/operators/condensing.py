"""Compressed value counts for many columns, preserving exact values only within given ranges."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import quoted


def compress_outside_brackets(
    df: DataFrame,
    columns: Sequence[str],
    brackets: Mapping[int, Sequence[Sequence[float]]],
    group_expr: str = "0 AS _whole",
) -> DataFrame:
    """Unpivot like `melt_indexed`, compressing the output into rows weighted by `copies`.

    `brackets` maps each column index to closed ranges. Values in these ranges are preserved, as are
    null, NaN and infinities. Any other value may be counted under a representative from the same
    gap between ranges. Values are merged within each Arrow batch and `group_expr` group.
    """

    def compress_column(column: pa.Array, index: int) -> tuple[pa.Array, pa.Array]:
        values = np.sort(column.drop_null().to_numpy())
        is_run_start = np.zeros(len(values), dtype=bool)
        for low, high in [
            (-np.inf, -np.inf),
            *brackets.get(index, ()),
            (np.inf, np.inf),
        ]:
            is_run_start[
                values.searchsorted(low) : values.searchsorted(high, "right") + 1
            ] = True
        is_run_start[1:] &= values[1:] != values[:-1]
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff([*run_starts.tolist(), len(values), len(column)])
        run_values = pa.concat_arrays(
            [pa.array(values[run_starts]), pa.nulls(1, pa.float64())]
        )
        return run_values.filter(run_lengths > 0), pa.array(
            run_lengths[run_lengths > 0]
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).dictionary_encode(null_encoding="encode")
            for group_index, group in enumerate(groups.dictionary):
                rows = batch.filter(groups.indices.to_numpy() == group_index)
                values, counts = zip(
                    *map(compress_column, rows.columns[1:], range(len(columns)))
                )
                col_indices = np.arange(len(columns), dtype=np.int32).repeat(
                    list(map(len, values))
                )
                yield pa.record_batch(
                    {
                        key_col: pa.repeat(group, len(col_indices)),
                        "feature": col_indices,
                        "value": pa.concat_arrays(values),
                        "copies": pa.concat_arrays(counts),
                    }
                )

    cast_exprs = (
        f"double({quoted(name)}) AS _{index}" for index, name in enumerate(columns)
    )
    numeric_df = df.selectExpr(group_expr, *cast_exprs)
    key_col, key_type = numeric_df.dtypes[0]
    return numeric_df.mapInArrow(
        compress_batches,
        f"{key_col} {key_type}, feature int, value double, copies bigint",
    )
