"""Summary tables for exploratory data analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CUSTOMER, MONTH
from holdfast.functions.sql import literal, quoted
from holdfast.operators.frames import (
    aggregate,
    melt,
    create_small_table,
    union_all,
    fill_missing_keys,
)
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.quantiles import QUARTILES, exact_quantiles
from holdfast.operators.ranking import get_top_n_per_group
from holdfast.operators.validation import count_known_customer_rows
from holdfast.scratch import materialize

# 2^15 HyperLogLog registers estimate a distinct count with a standard error of about 0.6%.
_SKETCH_BITS = 15


def profile_sources(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return row counts and approximate distinct customer counts per source, monthly and overall.

    `sources` maps each name to a DataFrame and its date column. The overall estimate merges the
    monthly sketches, so each source is scanned once and customer IDs are never shuffled.
    """
    combined_df = union_all(
        df.selectExpr(
            f"{literal(name)} AS source_name",
            f"trunc({date_col}, 'month') AS m",
            CUSTOMER,
        )
        for name, (df, date_col) in sources.items()
    )
    monthly_df = aggregate(
        combined_df,
        ["source_name", "m"],
        "count(*) AS n_rows",
        f"hll_sketch_agg({CUSTOMER}, {_SKETCH_BITS}) AS ids",
    )
    periods_expr = "array(coalesce(date_format(m, 'yyyy-MM'), 'undated'), 'all')"
    per_period_df = monthly_df.selectExpr(
        "*", f"explode({periods_expr}) AS period_name"
    )
    zero_counts_df = create_small_table(
        combined_df.sparkSession,
        ((name, "all", 0) for name in sources),
        "source_name string, period_name string, n_rows bigint",
    )
    return aggregate(
        per_period_df.unionByName(zero_counts_df, allowMissingColumns=True),
        ["source_name", "period_name"],
        "sum(n_rows) AS n_rows",
        "hll_sketch_estimate(hll_union_agg(ids, true)) AS approx_customers",
    )


def profile_panel(panel: DataFrame) -> DataFrame:
    """Return a single row with the panel's size, date range and churn rates."""
    return panel.selectExpr(
        "count(*) AS n_rows",
        f"count(DISTINCT {CUSTOMER}) AS n_customers",
        f"min({MONTH}) AS first_month",
        f"max({MONTH}) AS last_month",
        f"count(DISTINCT {MONTH}) AS n_months",
        "avg(label) AS churn_rate",
        "avg(label) FILTER (WHERE is_clean) AS clean_churn_rate",
    )


def get_column_types(df: DataFrame) -> DataFrame:
    """Return the name and data type of each column."""
    return create_small_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )


def summarize_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and percentage for each of `columns` that contains nulls."""
    null_exprs = (
        f"count_if({quoted(name)} IS NULL) AS {quoted(name)}" for name in columns
    )
    counts_df = melt(
        df.selectExpr("count(*) AS _rows", *null_exprs),
        columns,
        ["_rows"],
        kind="bigint",
    )
    return counts_df.filter("value > 0").selectExpr(
        "feature AS column_name",
        "value AS n_missing",
        "bround(100 * value / _rows, 2) AS pct_missing",
    )


def summarize_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's count, mean, sample standard deviation, min, max and exact quartiles."""
    stat_exprs = [
        "avg(value) AS mean_value",
        "stddev_samp(value) AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
    ]
    values_df = melt(materialize(df.select(*features)), features)
    stats_df = exact_quantiles(values_df, ["feature"], QUARTILES, also=stat_exprs)
    return fill_missing_keys(stats_df, "feature", features).selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def summarize_by_label(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return box plot statistics and the mean of each feature, grouped by churn label."""
    by = ["feature", "label"]
    values_df = melt(materialize(panel.select("label", *features)), features, ["label"])
    stats_df = exact_quantiles(
        values_df, by, QUARTILES, also=["avg(value) AS mean_value"]
    )
    return aggregate(
        values_df.join(broadcast_if_small(stats_df), by),
        [*by, "n", "mean_value", *QUARTILES],
        "least(min(value) FILTER (WHERE value >= q1 - 1.5D * (q3 - q1)), q1) AS whisker_low",
        "greatest(max(value) FILTER (WHERE value <= q3 + 1.5D * (q3 - q1)), q3) AS whisker_high",
    )


def with_feature_totals(
    counts_df: DataFrame, by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Add aggregates computed over all of a feature's categories, regardless of cardinality.

    The broadcast side has one row per listed feature and data split, so it does not grow with the
    input.
    """
    return counts_df.join(F.broadcast(aggregate(counts_df, by, *agg_exprs)), list(by))


def compute_category_distribution(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each category's row count and its share of the feature's non-null rows."""
    non_null_df = melt(df, features, into="category", kind="string").filter(
        "category IS NOT NULL"
    )
    counts_df = aggregate(non_null_df, ["feature", "category"], "count(*) AS n")
    totals_df = with_feature_totals(counts_df, ["feature"], "sum(n) AS total")
    return totals_df.selectExpr("feature", "category", "n", "n / total AS share")


def compute_churn_by_category(
    panel: DataFrame, features: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Return each feature's `top_n` categories by churn rate, along with its category count."""
    categories_df = melt(panel, features, ["label"], into="category", kind="string")
    rates_df = aggregate(
        categories_df,
        ["feature", "category"],
        "count(*) AS n",
        "avg(label) AS churn_rate",
    )
    totals_df = with_feature_totals(
        materialize(rates_df), ["feature"], "count(*) AS n_categories"
    )
    top_df = get_top_n_per_group(
        totals_df, ["feature"], ["churn_rate DESC", "category"], top_n, "rate_rank"
    )
    return top_df.select(
        "feature", "category", "n", "churn_rate", "rate_rank", "n_categories"
    )


def compute_churn_by_month(panel: DataFrame) -> DataFrame:
    """Return each month's churn rate and censoring flag, plus the rate over all clean rows."""
    monthly_df = aggregate(
        panel, [MONTH, "is_clean"], "count(*) AS n", "sum(label) AS churners"
    )
    return monthly_df.selectExpr(
        MONTH,
        "n",
        "churners",
        "churners / n AS churn_rate",
        "NOT is_clean AS is_censored",
        """sum(IF(is_clean, churners, NULL)) OVER () / sum(IF(is_clean, n, NULL)) OVER ()
           AS clean_churn_rate""",
    )


def count_monthly_ceases(cease: DataFrame, customers: DataFrame) -> DataFrame:
    """Count known customers' cease orders by the month they were placed."""
    dated_df = cease.filter("cease_placed_date IS NOT NULL")
    return count_known_customer_rows(
        dated_df, customers, "trunc(cease_placed_date, 'month')", "cease_month"
    )


def get_top_cease_reasons(
    cease: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most frequent cease reasons among known customers."""
    non_null_df = cease.filter("reason_description_insight IS NOT NULL")
    counts_df = count_known_customer_rows(
        non_null_df, customers, "reason_description_insight", "reason"
    )
    return get_top_n_per_group(
        counts_df, [], ["n DESC", "reason"], top_n, "reason_rank"
    )


def flag_rare_labels(
    log_df: DataFrame, customers: DataFrame, column: str, threshold: float = 0.01
) -> DataFrame:
    """Compute each value's share of known customers' log rows and flag those below `threshold`.

    Nulls count towards the denominator but are excluded from the output.
    """
    counts_df = materialize(
        count_known_customer_rows(log_df, customers, column, column)
    )
    shares_df = counts_df.withColumn(
        "share", F.col("n") / counts_df.agg(F.sum("n")).scalar()
    )
    return shares_df.filter(f"{column} IS NOT NULL").selectExpr(
        "*", f"share < {literal(threshold)} AS is_rare"
    )
