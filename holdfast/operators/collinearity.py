"""Pairwise feature correlations and collinearity checks."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.columns import REDUNDANT_FEATURES
from holdfast.functions.numeric import finite_or_null
from holdfast.functions.sql import is_in, literal, quoted
from holdfast.operators.frames import aggregate, melt_indexed, create_small_table
from holdfast.operators.quantiles import MEDIAN, collect_column_quantiles

_TIE_TOLERANCE = 1e-9


def _compute_pearson_matrix(centred_df: DataFrame) -> np.ndarray:
    """Compute correlations of approximately centred columns in one scan (MLlib needs two)."""
    size = len(centred_df.columns) + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            values = np.array([np.ones(len(batch)), *batch.columns])
            gram += values @ values.T
        yield pa.record_batch({"cell": np.arange(size * size), "product": gram.ravel()})

    cells = (
        centred_df.mapInArrow(sum_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    gram = np.array([total for _, total in sorted(cells.collect())]).reshape(size, size)
    scatter = gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) / gram[0, 0]
    return scatter / np.sqrt(np.outer(scatter.diagonal(), scatter.diagonal()))


def compute_correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise absolute Pearson correlations, imputing nulls with the median.

    The correlation is null if a feature is constant or empty. The input is scanned several times.
    """
    # One aggregate per feature and statistic would be too wide for whole-stage codegen.
    stats = aggregate(
        melt_indexed(df, features).selectExpr(
            "feature", f"{finite_or_null('value')} AS x"
        ),
        ["feature"],
        "avg(x) AS mean",
        "max(x) - min(x) AS span",
        "count(x) < count(*) AS gaps",
    )
    non_constant = dict(
        sorted((features[row.feature], row) for row in stats.collect() if row.span)
    )
    abs_corrs = {}
    if len(non_constant) > 1:
        impute_cols = [name for name, row in non_constant.items() if row.gaps]
        medians = (
            collect_column_quantiles(df, impute_cols, MEDIAN) if impute_cols else {}
        )
        centres = {name: row.mean for name, row in non_constant.items()}
        centres |= {name: row.median for name, row in medians.items()}
        # Centring on the median lets 0 impute nulls. Centring and scaling keep the sums accurate.
        scaled = df.selectExpr(
            *(
                f"coalesce({quoted(name)} - {literal(centres[name])}, 0) / {literal(row.span)}"
                for name, row in non_constant.items()
            )
        )
        matrix = _compute_pearson_matrix(
            scaled.toDF(*(f"x{i}" for i in range(len(non_constant))))
        )
        abs_corrs = {
            (a, b): min(abs(float(matrix[i, j])), 1.0)
            for (i, a), (j, b) in itertools.combinations(enumerate(non_constant), 2)
            if not math.isnan(matrix[i, j])
        }
    pairs = (
        (a, b, abs_corrs.get((a, b)))
        for a, b in itertools.combinations(sorted(features), 2)
    )
    schema = "feature_a string, feature_b string, abs_corr double"
    return create_small_table(df.sparkSession, pairs, schema)


def find_collinear_pairs(
    correlations: DataFrame,
    drop_cols: Sequence[str] = REDUNDANT_FEATURES,
    threshold: float = 0.95,
) -> DataFrame:
    """Return pairs correlated above `threshold`, flagging those with a feature in `drop_cols`."""
    return correlations.filter(f"abs_corr > {literal(threshold)}").selectExpr(
        "*",
        f"{is_in('feature_a', drop_cols)} OR {is_in('feature_b', drop_cols)} AS has_dropped",
    )


def find_most_correlated_features(
    correlations: DataFrame, drop_cols: Sequence[str] = REDUNDANT_FEATURES
) -> DataFrame:
    """Find each feature's most correlated retained feature, to help validate the drop list."""
    directed_pairs = correlations.selectExpr(
        "stack(2, feature_a, feature_b, feature_b, feature_a) AS (feature, other)",
        "abs_corr",
    ).selectExpr(
        "feature", "other", f"IF({is_in('other', drop_cols)}, NULL, abs_corr) AS r"
    )
    flagged_pairs = directed_pairs.selectExpr(
        "*",
        f"r >= max(r) OVER (PARTITION BY feature) - {literal(_TIE_TOLERANCE)} AS leads",
    )
    return aggregate(
        flagged_pairs,
        ["feature", f"{is_in('feature', drop_cols)} AS is_dropped"],
        "min(other) FILTER (WHERE leads) AS partner",
        "min_by(r, other) FILTER (WHERE leads) AS abs_corr",
    )
