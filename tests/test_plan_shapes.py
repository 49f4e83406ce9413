"""Tests for physical plan properties that determine whether the jobs scale."""

import re

import pytest

from holdfast import CustomerBase
from holdfast.plans.diagnostics import queries as diagnostics
from holdfast.plans.evaluation import queries as evaluation
from holdfast.plans.exploration import queries as exploration
from holdfast.plans.features import queries as features
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def find_table_scans(plan: str, table: str) -> list[str]:
    scans = re.findall(rf"FileScan .*/{table}\b.*", plan)
    assert scans, f"{table} is not read"
    return scans


def test_label_scans_prune_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(exploration.churn_by_month(spark, awkward_dir))
    assert not any(
        "contract_status" in scan for scan in find_table_scans(plan, "customer_info")
    )
    assert not any(
        "reason_description" in scan for scan in find_table_scans(plan, "cease")
    )


def test_sources_are_aggregated_before_repartitioning_by_customer(spark, awkward_dir):
    plan = get_physical_plan(features.model_inputs(spark, awkward_dir))
    # Each source shuffles once to aggregate and once to repartition by customer.
    # Ceases only need the second shuffle.
    assert plan.count("Exchange") == 7
    scan_stages = [stage for stage in plan.split("Exchange") if "FileScan" in stage]
    assert len(scan_stages) == 4 and all("partial_" in stage for stage in scan_stages)


def test_cutoff_filter_is_pushed_down_to_score_and_snapshot_scans(spark, awkward_dir):
    plan = get_physical_plan(evaluation.pooled_predictions(spark, awkward_dir))
    cutoff = CustomerBase(spark, awkward_dir).cutoff.first()
    pushed_filter = f"LessThanOrEqual(datevalue,{cutoff.data_end})"
    for table in ("model_scores", "customer_info"):
        assert all(pushed_filter in scan for scan in find_table_scans(plan, table))


def test_correlation_matrix_reads_one_spool_and_computes_only_required_medians(
    spark, executed_plans, awkward_dir
):
    diagnostics.correlation_matrix(spark, awkward_dir)
    assert len(set(re.findall(r"/spool-\w+", "".join(executed_plans)))) == 1
    (sketch_plan,) = (plan for plan in executed_plans if "kll_sketch_agg" in plan)
    assert not any("is_ooc" in scan for scan in find_table_scans(sketch_plan, "spool"))


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_curve,
        evaluation.paired_model_comparison,
    ],
)
def test_score_windows_are_partitioned_by_slice(
    spark, executed_plans, awkward_dir, query
):
    query(spark, awkward_dir).collect()
    windows = re.findall(
        r"windowspecdefinition\((.*?)specified", "".join(executed_plans)
    )
    assert windows
    assert all(
        "_slice" in window
        for window in windows
        if re.search("score|identifier", window)
    )


def test_top_category_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(exploration.churn_by_category(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
