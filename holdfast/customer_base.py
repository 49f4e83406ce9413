"""Raw source tables and standard derived tables for a single provider."""

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import MONTH
from holdfast.functions.sql import literal
from holdfast.operators import calls, features, labels, scores, usage, validation
from holdfast.operators.trailing import filter_lookback_window
from holdfast.scratch import spool
from holdfast.session import WIDE_PLAN_CONF, default_options
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.tables import InputFolder

# Delete shuffle files as soon as an action ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CustomerBase:
    """The tables of a churn study, as lazy DataFrames over one input folder.

    Only the tables that a query references need to exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        cast_types: bool = False,
        one_line_records: bool = False,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.inputs = InputFolder(spark, folder, cast_types, one_line_records)

    @cached_property
    def customer_info(self) -> DataFrame:
        """Raw monthly customer snapshots."""
        return self.inputs.read("customer_info")

    @cached_property
    def cease(self) -> DataFrame:
        """Raw cease (service cancellation) orders."""
        return self.inputs.read("cease")

    @cached_property
    def calls(self) -> DataFrame:
        """Raw contact centre call records."""
        return self.inputs.read("calls")

    @cached_property
    def daily_usage(self) -> DataFrame:
        """Raw daily usage records."""
        return self.inputs.read("daily_usage")

    @cached_property
    def model_scores(self) -> DataFrame:
        """Raw score log from the production models."""
        return self.inputs.read("model_scores")

    @cached_property
    def customers(self) -> DataFrame:
        """Distinct customer ids with at least one snapshot."""
        return validation.get_customer_ids(self.customer_info)

    @cached_property
    def _usage_is_monthly(self) -> bool:
        return not self.inputs.has("daily_usage") and self.inputs.has("usage_monthly")

    @cached_property
    def rolled_up_usage(self) -> DataFrame:
        """Usage aggregated by customer id and month. Validated sources are pre-aggregated."""
        if self._usage_is_monthly:
            return self.inputs.read("usage_monthly")
        return usage.usage_monthly(self.daily_usage)

    @cached_property
    def usage_monthly(self) -> DataFrame:
        """Monthly usage aggregates, filtered to known customers."""
        return validation.filter_summary_to_known_customers(
            self.rolled_up_usage, self.customers
        )

    @cached_property
    def calls_monthly(self) -> DataFrame:
        """Monthly call aggregates, filtered to known customers."""
        return validation.filter_summary_to_known_customers(
            calls.calls_monthly(self.calls), self.customers
        )

    @cached_property
    def cutoff(self) -> DataFrame:
        """Single-row DataFrame with the last month of uncensored labels. Triggers a Spark job."""
        cutoff = labels.censoring_cutoff(
            self.cease, self.customers, self.settings.horizon_days
        )
        return self.spark.createDataFrame(cutoff.toArrow())

    @cached_property
    def panel(self) -> DataFrame:
        """Labelled panel with one row per at-risk customer and month."""
        horizon_days = self.settings.horizon_days
        return labels.labelled_panel(
            self.customer_info, self.cease, self.cutoff, horizon_days
        )

    @cached_property
    def master(self) -> DataFrame:
        """Labelled panel joined with all features."""
        lookback_months = self.settings.lookback_months
        return features.build_master_table(
            self.panel, self.calls, self.rolled_up_usage, lookback_months
        )

    def spooled(self, snapshots: DataFrame) -> DataFrame:
        """Materialize panel rows as Parquet partitioned by month, for repeated filtered reads."""
        return labels.with_clean_flag(
            spool(snapshots.drop("is_clean"), [MONTH]), self.cutoff
        )

    def settled(self, snapshots: DataFrame) -> DataFrame:
        """Materialize panel rows as unpartitioned Parquet, for jobs that scan nearly all months.

        Unlike `spooled`, this avoids shuffling the wide rows by month after the join.
        """
        with default_options(self.spark, WIDE_PLAN_CONF | _SHUFFLE_CLEANUP_CONF):
            return labels.with_clean_flag(
                spool(snapshots.drop("is_clean")), self.cutoff
            )

    @cached_property
    def predictions(self) -> DataFrame:
        """Logged scores joined to their observed labels."""
        return scores.join_scores_to_labels(self.model_scores, self.panel)

    @cached_property
    def banded_predictions(self) -> DataFrame:
        """Same as `predictions`, plus each snapshot's `contract_status_risk`."""
        banded_panel = features.with_business_groups(self.panel)
        return scores.join_scores_to_labels(
            self.model_scores, banded_panel, "contract_status_risk"
        )

    @cached_property
    def latest_month(self) -> datetime.date | None:
        """Latest month in the panel. Triggers a Spark job."""
        return labels.latest_month(self.panel)

    @cached_property
    def current(self) -> DataFrame:
        """Panel rows for the latest month, i.e. customers who can still be retained."""
        return self.panel.filter(f"{MONTH} = {literal(self.latest_month)}")

    def _recent(self, df: DataFrame, date_col: str) -> DataFrame:
        return filter_lookback_window(
            df, date_col, self.latest_month, self.settings.lookback_months
        )

    @cached_property
    def recent_calls(self) -> DataFrame:
        """Calls within the latest month's lookback window."""
        return self._recent(self.calls, "event_date")

    @cached_property
    def recent_usage(self) -> DataFrame:
        """Monthly usage within the latest month's lookback window."""
        if self._usage_is_monthly:
            return self._recent(self.rolled_up_usage, "year_month")
        return usage.usage_monthly(self._recent(self.daily_usage, "calendar_date"))
