"""Snapshot-level features and the master table that joins all features."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import GRAIN, MODEL_INPUTS, MONTH, SNAPSHOT_TEXTS
from holdfast.functions import categories, packages
from holdfast.functions.numeric import clip, flag
from holdfast.operators.calls import calls_monthly, with_monthly_call_features
from holdfast.operators.frames import aggregate, with_columns
from holdfast.operators.usage import with_usage_features
from holdfast.settings import DEFAULTS

TOP_PACKAGES = 10
PACKAGE_NAME = categories.fill_missing_category("crm_package_name")


def with_missing_category(snapshots: DataFrame) -> DataFrame:
    """Fill null status, technology, channel and package values with the category 'Missing'."""
    return with_columns(
        snapshots,
        {name: categories.fill_missing_category(name) for name in SNAPSHOT_TEXTS},
    )


def with_business_groups(snapshots: DataFrame) -> DataFrame:
    """Recode contract status, technology and sales channel into groups and flags."""
    technology = categories.technology_group("technology")
    channel = categories.channel_group("sales_channel")
    return snapshots.selectExpr(
        "*",
        f"{categories.normalize_contract_status('contract_status')} AS contract_status_clean",
        f"{categories.contract_band('contract_status')} AS contract_status_risk",
        f"{categories.fill_missing_category('technology')} AS technology_clean",
        f"{technology} AS technology_group",
        f"int({technology} = 'legacy') AS is_legacy_tech",
        f"{channel} AS sales_channel_group",
        f"int({channel} = 'Online') AS is_digital_acquisition",
        f"int({channel} = 'Migrated_Customer') AS is_migrated",
    )


def with_contract_speed_features(snapshots: DataFrame) -> DataFrame:
    """Add speed shortfall, out-of-contract and payment features."""
    return snapshots.selectExpr(
        "*",
        "line_speed - speed AS speed_gap",
        "try_divide(line_speed, speed) AS speed_ratio",
        f"{clip('try_divide(speed - line_speed, speed)', -1.0, 1.0)} AS speed_underperformance",
        f"{flag('ooc_days > 0')} AS is_ooc",
        f"{clip('ooc_days', 0, 365)} AS ooc_days_capped",
        f"{flag('contract_dd_cancels > 0')} AS has_dd_cancel",
        "tenure_days / 365.25D AS tenure_years",
        "(0D - ooc_days) / 30.44D AS months_to_ooc",
    )


def get_top_packages(snapshots: DataFrame, top_n: int, weight: str = "1") -> DataFrame:
    """Return the `top_n` most frequent package names, breaking ties in code point order."""
    counts = aggregate(snapshots, [f"{PACKAGE_NAME} AS name"], f"sum({weight}) AS n")
    return counts.orderBy(F.desc("n"), "name").limit(top_n).select("name")


def with_parsed_package_name(snapshots: DataFrame) -> DataFrame:
    """Extract the speed, technology and bundle type from the package name."""
    attribute_exprs = {
        "package_speed": packages.package_speed("_folded"),
        "package_tech": packages.package_tech("_folded"),
        "package_bundle_type": packages.package_bundle("_folded"),
    }
    lowercased = snapshots.selectExpr(
        "*", f"{packages.lowercase_ascii(PACKAGE_NAME)} AS _folded"
    )
    return with_columns(lowercased, attribute_exprs).drop("_folded")


def with_package_attributes(snapshots: DataFrame, weight: str = "1") -> DataFrame:
    """Parse the package name and group all but the most frequent packages into one category.

    The grouping uses every input row, so it is for diagnostics. Models fit theirs on training rows.
    """
    top_names = (
        get_top_packages(snapshots, TOP_PACKAGES, weight)
        .agg(F.collect_list("name"))
        .scalar()
    )
    name = F.expr(PACKAGE_NAME)
    grouped = F.when(F.array_contains(top_names, name), name).otherwise(
        packages.OTHER_PACKAGE
    )
    return with_parsed_package_name(snapshots).withColumn(
        "crm_package_grouped", grouped
    )


def with_categorical_features(snapshots: DataFrame, weight: str = "1") -> DataFrame:
    """Add all categorical features. `weight` is the number of snapshots each row represents."""
    return with_business_groups(
        with_package_attributes(with_missing_category(snapshots), weight)
    )


def build_master_table(
    panel: DataFrame,
    calls: DataFrame,
    usage_monthly: DataFrame,
    lookback_months: int = DEFAULTS.lookback_months,
) -> DataFrame:
    """Add all features to the labelled panel, using only activity before the snapshot month.

    The logs need no prior ID validation because the joins keep only the panel's customers.
    """
    return build_master_from_monthly(
        panel, calls_monthly(calls), usage_monthly, lookback_months
    )


def build_master_from_monthly(
    panel: DataFrame,
    monthly_calls: DataFrame,
    usage_monthly: DataFrame,
    lookback_months: int,
) -> DataFrame:
    """Build the same table as `build_master_table` from calls pre-aggregated by month."""
    snapshot_features = with_contract_speed_features(with_categorical_features(panel))
    with_calls = with_monthly_call_features(
        snapshot_features, monthly_calls, lookback_months
    )
    return with_usage_features(with_calls, usage_monthly, lookback_months)


def model_inputs(master: DataFrame, latest_month: datetime.date | None) -> DataFrame:
    """Select the 40 model inputs, with flags marking the training and scoring rows."""
    is_latest = F.col(MONTH) == F.lit(latest_month)
    return master.withColumn("is_latest", is_latest).selectExpr(
        *GRAIN, "is_clean", "is_latest", "label", *MODEL_INPUTS
    )
