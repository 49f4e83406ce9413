"""Queries that evaluate production models' logged scores against observed outcomes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.customer_base import CustomerBase
from holdfast.operators import comparison, metrics, scores
from holdfast.operators.scores import CHAMPION, filter_by_model
from holdfast.scratch import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import SCORED_SOURCES


def pooled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged scores that have a known outcome, with their labels, across all months."""
    return CustomerBase(spark, data_dir).predictions


def _load_champion_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_model(pooled_predictions(spark, data_dir), CHAMPION)


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC and average precision per model and month."""
    return metrics.compute_monthly_metrics(pooled_predictions(spark, data_dir))


def model_metric_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each model's monthly metrics."""
    return metrics.summarize_monthly_metrics(monthly_model_metrics(spark, data_dir))


def pooled_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC and average precision, pooled across all months."""
    return metrics.compute_ranking_metrics(
        metrics.rank_scores(pooled_predictions(spark, data_dir))
    )


def approx_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pooled ROC AUC (within 0.002) and average precision (within 0.005) without a sort."""
    return metrics.approx_ranking_metrics(pooled_predictions(spark, data_dir))


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model pair's difference in ROC AUC is statistically significant."""
    return comparison.compare_model_pairs(pooled_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve."""
    return metrics.compute_roc_curve(
        metrics.rank_scores(pooled_predictions(spark, data_dir))
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve."""
    return metrics.compute_pr_curve(
        metrics.rank_scores(pooled_predictions(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of churners and non-churners scored by the champion model."""
    return metrics.compute_class_balance(_load_champion_predictions(spark, data_dir))
