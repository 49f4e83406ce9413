"""Exploratory data analysis: profile the raw tables and labelled panel before modelling."""

from pyspark.sql import DataFrame

from holdfast.columns import SNAPSHOT_NUMBERS
from holdfast.customer_base import CustomerBase
from holdfast.operators import evidence, profiling
from holdfast.operators.features import with_missing_category
from holdfast.operators.histograms import clipped_histograms
from holdfast.operators.validation import require_unique
from holdfast.scratch import materialize
from holdfast.sources.store import Store

MIX_FEATURES = ["contract_status", "technology"]
RAW_CATEGORIES = ["contract_status", "technology", "sales_channel"]


def run_exploration(base: CustomerBase, store: Store) -> DataFrame:
    """Write the exploration tables and return a single-row summary of the labelled panel."""
    return base.inputs.bind(store).table(
        "exploration_report", lambda: _explore(base, store)
    )


def _explore(base: CustomerBase, store: Store) -> DataFrame:
    panel = materialize(require_unique(base.panel))
    customers = materialize(base.customers)
    filled_panel = with_missing_category(panel)
    tables = store.tables(
        {
            "woe_table": lambda: evidence.compute_woe_table(
                evidence.build_clean_segments(panel)
            ),
            "numeric_signal_by_label": lambda: profiling.summarize_by_label(
                panel, SNAPSHOT_NUMBERS
            ),
            "censoring_cutoff": base.cutoff,
            "column_types": profiling.get_column_types(panel),
            "missingness": profiling.summarize_nulls(panel, SNAPSHOT_NUMBERS),
            "monthly_ceases": profiling.count_monthly_ceases(base.cease, customers),
            "top_cease_reasons": profiling.get_top_cease_reasons(base.cease, customers),
            "category_mix": profiling.compute_category_distribution(
                base.customer_info, MIX_FEATURES
            ),
            "clipped_histograms": lambda: clipped_histograms(base.customer_info),
            "churn_by_month": profiling.compute_churn_by_month(panel),
            "churn_by_category": lambda: profiling.compute_churn_by_category(
                filled_panel, RAW_CATEGORIES
            ),
            "rare_call_types": lambda: profiling.flag_rare_labels(
                base.calls, customers, "call_type"
            ),
        }
    )
    iv_df = store.table(
        "iv_scan", evidence.compute_information_values(tables["woe_table"])
    )
    top_feature = iv_df.selectExpr(
        "min_by(struct(feature, iv), struct(-round(iv, 12), feature))"
    )
    summary_cols = {
        "data_end": tables["censoring_cutoff"].select("data_end").scalar(),
        "strongest": top_feature.scalar(),
    }
    profile = profiling.profile_panel(panel).withColumns(summary_cols)
    return profile.selectExpr(
        "n_rows",
        "n_customers",
        "first_month",
        "last_month",
        "n_months",
        "data_end",
        "churn_rate",
        "clean_churn_rate",
        "strongest.feature AS top_feature",
        "strongest.iv AS top_iv",
    )
