"""Feature drift between the training data and recent months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import MONTH
from holdfast.functions.numeric import flag
from holdfast.functions.sql import array
from holdfast.operators.condensing import compress_outside_brackets
from holdfast.operators.frames import (
    aggregate,
    melt,
    create_small_table,
    union_all,
    with_columns,
)
from holdfast.operators.labels import months_of
from holdfast.operators.quantiles import collect_column_quantiles

_DECILES = {f"d{decile}": decile / 10 for decile in range(1, 10)}
_RECENT_MONTH_EXPR = f"IF(is_clean, NULL, {MONTH}) AS recent"


def _compute_decile_edges(train_df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Return each numeric feature's index and rounded deciles (null if it has no values)."""
    quantiles = collect_column_quantiles(train_df, numbers, _DECILES, interpolate=False)
    rows = (
        (
            index,
            *(
                quantiles[name][edge] if name in quantiles else None
                for edge in _DECILES
            ),
        )
        for index, name in enumerate(numbers)
    )
    schema = ", ".join(["feature int", *(f"{edge} double" for edge in _DECILES)])
    deciles = create_small_table(train_df.sparkSession, rows, schema)
    # Rounding is monotonic, so these are also the deciles of the rounded values.
    return with_columns(deciles, {edge: f"round({edge}, 6)" for edge in _DECILES})


def _count_by_decile(inputs: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Count rows per period, numeric feature and training decile bin. Nulls get a null bin."""
    edges = _compute_decile_edges(inputs.filter("is_clean"), numbers)
    # Rounding stops floating-point error from summation order moving a value across a bin edge.
    # It only matters just above an edge, so all other values can be pre-aggregated.
    brackets = {
        index: [(edge, edge + 2e-6) for edge in deciles if edge is not None]
        for index, *deciles in edges.collect()
    }
    values = compress_outside_brackets(
        inputs, numbers, brackets, _RECENT_MONTH_EXPR
    ).join(F.broadcast(edges), "feature")
    rounded = with_columns(values, {"value": "round(value, 6)"})
    bin_expr = " + ".join(flag(f"value > {edge}") for edge in _DECILES)
    group_exprs = ["recent", "feature", f"IF(value IS NULL, NULL, {bin_expr}) AS bin"]
    return aggregate(rounded, group_exprs, "sum(copies) AS n").selectExpr(
        "recent", f"{array(numbers)}[feature] AS feature", "string(bin) AS bin", "n"
    )


def _count_by_category(inputs: DataFrame, texts: Sequence[str]) -> DataFrame:
    values = melt(inputs, texts, [_RECENT_MONTH_EXPR], into="bin", kind="string")
    return aggregate(values, ["recent", "feature", "bin"], "count(*) AS n")


def compute_psi(
    inputs: DataFrame, texts: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and non-clean month.

    The baseline is all `is_clean` rows; the result is empty if there are none. `texts` are binned
    by category and `numbers` by decile, with a separate bin for nulls. Additive smoothing of 0.5
    per non-empty bin in both distributions keeps the PSI finite. Labels are not used. The input
    is scanned several times.
    """
    recent_months = months_of(inputs.filter("NOT is_clean"))
    counters = ((_count_by_category, texts), (_count_by_decile, numbers))
    counts = union_all(
        count_fn(inputs, features) for count_fn, features in counters if features
    )
    month_expr = (
        f"explode(IF(recent IS NULL, {array(recent_months)}, array(recent))) AS {MONTH}"
    )
    bin_counts = aggregate(
        counts.selectExpr("*", month_expr),
        [MONTH, "feature", "bin"],
        "sum(IF(recent IS NULL, n, 0)) AS trained",
        "sum(IF(recent IS NULL, 0, n)) AS seen",
    )
    window = f"OVER (PARTITION BY {MONTH}, feature)"
    proportions = bin_counts.selectExpr(
        "*",
        f"(trained + 0.5D) / sum(trained + 0.5D) {window} AS p",
        f"(seen + 0.5D) / sum(seen + 0.5D) {window} AS q",
    )
    return aggregate(
        proportions,
        [MONTH, "feature"],
        "sum(seen) AS n",
        "sum((q - p) * ln(q / p)) AS psi",
        "try_divide(sum(IF(bin IS NULL, seen, 0)), sum(seen)) AS null_share",
        "try_divide(sum(IF(bin IS NULL, trained, 0)), sum(trained)) AS train_null_share",
    ).filter("train_null_share IS NOT NULL")
