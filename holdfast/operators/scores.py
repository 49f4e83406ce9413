"""Join logged model scores to snapshots and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import GRAIN
from holdfast.operators.frames import aggregate

CHAMPION = "champion"


def get_valid_scores(model_scores: DataFrame) -> DataFrame:
    """Return the highest score in [0, 1] per model, customer and month, dropping failed scores."""
    valid_df = model_scores.filter("score BETWEEN 0 AND 1")
    return aggregate(valid_df, ["model", *GRAIN], "max(score) AS score")


def filter_by_model(scores: DataFrame, model: str) -> DataFrame:
    """Return the rows for the given model."""
    return scores.filter(F.col("model") == model)


def join_scores_to_labels(
    model_scores: DataFrame, panel: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return valid scores with a known outcome, with the label and `extra_cols` from the panel."""
    labels_df = panel.filter("is_clean").select(*GRAIN, "label", *extra_cols)
    joined_df = get_valid_scores(model_scores).join(labels_df, GRAIN)
    return joined_df.select("model", *GRAIN, "label", "score", *extra_cols)


def with_logged_score(
    snapshots: DataFrame, model_scores: DataFrame, model: str = CHAMPION
) -> DataFrame:
    """Add the model's logged score as `churn_score`, dropping snapshots without a valid score."""
    scores_df = get_valid_scores(filter_by_model(model_scores, model))
    return snapshots.join(scores_df.selectExpr(*GRAIN, "score AS churn_score"), GRAIN)
