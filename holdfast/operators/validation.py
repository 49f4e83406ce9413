"""Validation of customer IDs and the one-row-per-customer-and-month grain."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.columns import CUSTOMER, GRAIN
from holdfast.functions.sql import literal
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.joins import join_skewed


def get_customer_ids(customer_info: DataFrame) -> DataFrame:
    """Return the distinct IDs of known customers, meaning those with a snapshot in any month."""
    return customer_info.select(CUSTOMER).distinct()


def filter_summary_to_known_customers(
    summary_df: DataFrame, customers: DataFrame
) -> DataFrame:
    """Filter a pre-aggregated table, with only a few rows per ID, to known customers."""
    return summary_df.join(customers, CUSTOMER, "left_semi")


def filter_log_to_known_customers(log_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter a raw log, which may be heavily skewed by customer ID, to known customers."""
    return join_skewed(log_df, customers, CUSTOMER)


def count_known_customer_rows(
    log_df: DataFrame, customers: DataFrame, group_expr: str, alias: str
) -> DataFrame:
    """Count known customers' log rows per `group_expr`, pre-aggregating before validating IDs."""
    per_customer_df = aggregate(
        log_df, [CUSTOMER, f"{group_expr} AS {alias}"], "count(*) AS n"
    )
    return aggregate(
        filter_summary_to_known_customers(per_customer_df, customers),
        [alias],
        "sum(n) AS n",
    )


def _count_rows_per_id(sources: Mapping[str, DataFrame]) -> DataFrame:
    ids_df = union_all(
        df.selectExpr(f"{literal(name)} AS source_name", CUSTOMER)
        for name, df in sources.items()
    )
    return aggregate(ids_df, ["source_name", CUSTOMER], "count(*) AS n_rows")


def find_orphan_ids(
    sources: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Return each source's non-null IDs that match no known customer, with their row counts."""
    ids_df = _count_rows_per_id(sources).filter(f"{CUSTOMER} IS NOT NULL")
    return ids_df.join(customers, CUSTOMER, "left_anti").select(
        "source_name", CUSTOMER, "n_rows"
    )


def summarize_validation(
    sources: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Count the rows and IDs that pass and fail validation in each source."""
    ids_df = _count_rows_per_id(sources).join(
        customers.selectExpr("*", "true AS known"), CUSTOMER, "left"
    )
    source_literals = ", ".join(map(literal, sources))
    zero_counts_df = customers.sparkSession.sql(
        f"SELECT explode(array({source_literals})) AS source_name, 0L AS n_rows"
    )
    return aggregate(
        ids_df.unionByName(zero_counts_df, allowMissingColumns=True),
        ["source_name"],
        "sum(n_rows) AS rows_in",
        "sum(IF(known, n_rows, 0)) AS rows_kept",
        "sum(IF(known, 0, n_rows)) AS rows_rejected",
        "count(known) AS customers_kept",
        f"count_if(known IS NULL AND {CUSTOMER} IS NOT NULL) AS ids_rejected",
    )


def require_unique(df: DataFrame, key: Sequence[str] = GRAIN) -> DataFrame:
    """Return the same rows with a lazy assertion that fails the query on a duplicate key."""
    key_cols = ", ".join(key)
    error_expr = f"concat_ws(' ', 'More than one row for', {key_cols})"
    return (
        df.selectExpr(
            "*", f"row_number() OVER (PARTITION BY {key_cols} ORDER BY 1) AS _copy"
        )
        .filter(f"assert_true(_copy = 1, {error_expr}) IS NULL")
        .drop("_copy")
    )
