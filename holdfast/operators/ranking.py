"""Ranks and running totals over groups of any size.

A standard window function processes each group in a single task, and all of a model's predictions
form one group. This module splits the rows into balanced range partitions instead, then combines
only the per-partition subtotals to compute each partition's starting offset.

`order_by` arguments are lists of column names, each optionally followed by ` DESC`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import aggregate
from holdfast.operators.joins import broadcast_if_small, join_null_safe
from holdfast.scratch import materialize

ROWS_FOR_ONE_TASK = 1_000_000


def _parse_sort_keys(order_by: Sequence[str]) -> list[Column]:
    return [
        F.desc(key[:-5]) if key.endswith(" DESC") else F.asc(key) for key in order_by
    ]


def over(by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build an OVER clause spanning the whole group, or a cumulative frame if `order_by` is set."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    frame_clause = (
        f"ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING" if order_by else ""
    )
    return f"OVER ({partition_clause} {frame_clause})"


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    counts: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add a running total `X_so_far` and a group total `X_total` for each column X in `counts`.

    The running total includes the current row. If the maximum group size is known, pass it as
    `largest_group` to skip range partitioning when every group fits in one task.
    """
    if largest_group is not None and largest_group <= ROWS_FOR_ONE_TASK:
        return df.selectExpr(
            "*",
            *(
                f"sum({count}) {over(by, order_by)} AS {count}_so_far"
                for count in counts
            ),
            *(f"sum({count}) {over(by)} AS {count}_total" for count in counts),
        )
    # Range boundaries are sampled, so materialize to give both downstream plans the same partitions.
    ranged_df = df.repartitionByRange(*_parse_sort_keys([*by, *order_by]))
    partitioned_df = materialize(
        ranged_df.selectExpr("*", "spark_partition_id() AS _slice")
    )
    partition_key = [*by, "_slice"]
    subtotals_df = aggregate(
        partitioned_df,
        partition_key,
        *(f"sum({count}) AS _{count}" for count in counts),
    )
    offsets_df = subtotals_df.selectExpr(
        *partition_key,
        "true AS _opening",
        *(
            f"sum(_{count}) {over(by, ['_slice'])} - _{count} AS {count}"
            for count in counts
        ),
        *(f"sum(_{count}) {over(by)} AS {count}_total" for count in counts),
    )
    partition_window = over(partition_key, ["_opening DESC", *order_by])
    combined_df = partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
    # Keep one range partition per task; hash partitioning would assign several to the same task.
    totals_df = combined_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    ).selectExpr(
        *df.columns,
        "_opening",
        *(f"sum({count}) {partition_window} AS {count}_so_far" for count in counts),
        *(
            f"max({count}_total) {partition_window} AS {count}_total"
            for count in counts
        ),
    )
    return totals_df.filter("_opening IS NULL").drop("_opening")


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group and the group size `n_total`.

    The input is shuffled once. `order_by` should order the rows without ties.
    """
    sort_keys = _parse_sort_keys([*by, *order_by])
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_key = [*by, "_slice"]
    sizes_df = aggregate(
        partitioned_df, partition_key, "count(*) AS _size", "min(_serial) AS _first"
    )
    offsets_df = sizes_df.selectExpr(
        *partition_key,
        f"sum(_size) {over(by, ['_slice'])} - _size + 1 - _first AS _shift",
        f"sum(_size) {over(by)} AS n_total",
    )
    joined_df = join_null_safe(
        partitioned_df, broadcast_if_small(offsets_df), partition_key
    )
    return joined_df.selectExpr(*df.columns, "_serial + _shift AS position", "n_total")


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows per group, with a 1-based rank in `rank_col`.

    Spark applies the limit before the shuffle.
    """
    if not by:
        df = df.orderBy(*_parse_sort_keys(order_by)).limit(count)
    ranked_df = df.selectExpr("*", f"row_number() {over(by, order_by)} AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {count}")
