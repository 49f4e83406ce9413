"""Queries that fit a preprocessing step on the `is_clean` rows and apply it to all rows.

Each saves its fitted step as `preparation` in its output folder, for use with `FittedStep.load`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import (
    CAPPED_MEASURES,
    CATEGORICAL_FEATURES,
    GRAIN,
    MEASURES,
    MODEL_INPUTS,
    PREPARED_FEATURES,
    TEXT_INPUTS,
)
from holdfast.customer_base import CustomerBase
from holdfast.ml.encoders import PackageGrouper, RareLabelEncoder
from holdfast.ml.pipelines import (
    build_categorical_preprocessor,
    build_mean_encoding,
    build_woe_encoding,
)
from holdfast.ml.scalers import MedianImputer, Standardizer, Winsorizer
from holdfast.ml.steps import StepChain, FittedStep, Step
from holdfast.operators.features import with_business_groups
from holdfast.operators.quantiles import approx_quartiles
from holdfast.sources.store import Store


class _PreparationResult(NamedTuple):
    """A fitted step, the rows to transform, and the store where the step was saved."""

    fitted: FittedStep
    rows: DataFrame
    store: Store

    def result(self, output_cols: Sequence[str]) -> DataFrame:
        return self.fitted.transform(self.rows).selectExpr(*GRAIN, *output_cols)


def _fit(
    step: Step,
    input_cols: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> _PreparationResult:
    base = CustomerBase(spark, data_dir)
    store = base.inputs.bind(Store(spark, output_dir))
    source_df = (
        with_business_groups(base.panel) if input_cols == TEXT_INPUTS else base.master
    )
    input_df = base.spooled(source_df.select(*GRAIN, "label", *input_cols))
    fitted_step = step.fit(input_df.filter("is_clean"))
    store.model("preparation", fitted_step)
    return _PreparationResult(fitted_step, input_df, store)


def package_grouper(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map package names to a technology, a bundle and a group based on the training top ten."""
    output_cols = ["package_tech", "package_bundle_type", "crm_package_grouped"]
    return _fit(PackageGrouper(), TEXT_INPUTS, spark, data_dir, output_dir).result(
        output_cols
    )


def rare_label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group categories that are rare in the training data into one category per feature."""
    step = build_categorical_preprocessor(RareLabelEncoder)
    return _fit(step, TEXT_INPUTS, spark, data_dir, output_dir).result(
        CATEGORICAL_FEATURES
    )


def mean_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the categorical features with training churn rates, for the tree models."""
    step = build_mean_encoding()
    return _fit(step, TEXT_INPUTS, spark, data_dir, output_dir).result(
        CATEGORICAL_FEATURES
    )


def woe_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the categorical features as weights of evidence, for the linear model."""
    step = build_woe_encoding()
    return _fit(step, TEXT_INPUTS, spark, data_dir, output_dir).result(
        CATEGORICAL_FEATURES
    )


def winsorize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cap 20 numeric features at three interquartile ranges beyond their training quartiles."""
    step = Winsorizer(CAPPED_MEASURES)
    return _fit(step, CAPPED_MEASURES, spark, data_dir, output_dir).result(
        CAPPED_MEASURES
    )


def median_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the numeric features with their training medians."""
    return _fit(MedianImputer(MEASURES), MEASURES, spark, data_dir, output_dir).result(
        MEASURES
    )


def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and impute the inputs, then standardize all 42 features using training statistics."""
    step = StepChain(
        [build_woe_encoding(), MedianImputer(MEASURES), Standardizer(PREPARED_FEATURES)]
    )
    return _fit(step, MODEL_INPUTS, spark, data_dir, output_dir).result(
        PREPARED_FEATURES
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate numeric features' training quartiles in one scan, when exact ones cost too much."""
    return approx_quartiles(
        CustomerBase(spark, data_dir).master.filter("is_clean"), MEASURES
    )
