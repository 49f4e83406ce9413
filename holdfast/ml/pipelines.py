"""The study's three models and their preprocessing pipelines."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from holdfast.columns import (
    CAPPED_MEASURES,
    CATEGORICAL_FEATURES,
    GRAIN,
    MEASURES,
    MODEL_INPUTS,
    PREPARED_FEATURES,
    TEXT_INPUTS,
)
from holdfast.ml.classifiers import BalancedLogistic, BoostedTrees
from holdfast.ml.encoders import (
    COUNT_COLUMN,
    MeanEncoder,
    PackageGrouper,
    RareLabelEncoder,
    PreAggregatedSteps,
    WoeEncoder,
)
from holdfast.ml.power import YeoJohnson
from holdfast.ml.scalers import MedianImputer, Standardizer, Winsorizer
from holdfast.ml.steps import StepChain, Step
from holdfast.settings import DEFAULTS, Settings

MAIN_MODEL = "boosted"
MODELS = (MAIN_MODEL, "shallow_boosted", "logistic")


class ModelFamily(NamedTuple):
    """Classifiers, keyed by model name, that share the same preprocessing."""

    preparation: Step
    classifiers: Mapping[str, Step]


def build_categorical_preprocessor(*encoders: Callable[..., Step]) -> Step:
    """Build a step that parses the package name, then runs each encoder on all categoricals."""
    steps = [encoder(CATEGORICAL_FEATURES, weight=COUNT_COLUMN) for encoder in encoders]
    return PreAggregatedSteps(
        TEXT_INPUTS, [PackageGrouper(weight=COUNT_COLUMN), *steps]
    )


def build_mean_encoding() -> Step:
    """Build a step that groups rare categories, then encodes categories by training churn rate."""
    return build_categorical_preprocessor(RareLabelEncoder, MeanEncoder)


def build_woe_encoding() -> Step:
    """Build a step that groups rare categories, then applies weight-of-evidence encoding."""
    return build_categorical_preprocessor(RareLabelEncoder, WoeEncoder)


def build_model_families(settings: Settings = DEFAULTS) -> list[ModelFamily]:
    """Build the main boosted model, a shallower cross-check and an interpretable baseline."""
    make_gbt = partial(
        BoostedTrees,
        PREPARED_FEATURES,
        max_trees=settings.max_trees,
        max_bins=settings.max_bins,
        training_tasks=settings.training_tasks,
        seed=settings.seed,
    )
    logistic = BalancedLogistic(
        PREPARED_FEATURES, training_tasks=settings.training_tasks
    )
    tree_classifiers = {
        # MLlib grows trees level by level; six levels give at most 64 leaves.
        MAIN_MODEL: make_gbt(max_depth=6, min_leaf_rows=50, patience=20),
        "shallow_boosted": make_gbt(max_depth=5, min_child_weight=50, churn_weight=7.0),
    }
    tree_steps = [build_mean_encoding(), Winsorizer(CAPPED_MEASURES)]
    logistic_steps = [
        build_woe_encoding(),
        MedianImputer(MEASURES),
        YeoJohnson(MEASURES),
        Standardizer(PREPARED_FEATURES),
    ]
    return [
        ModelFamily(StepChain(tree_steps), tree_classifiers),
        ModelFamily(StepChain(logistic_steps), {"logistic": logistic}),
    ]


def get_model_family(model_name: str, settings: Settings = DEFAULTS) -> ModelFamily:
    """Return a family containing only the named model, which must be one of `MODELS`."""
    for preprocessor, classifiers in build_model_families(settings):
        if model_name in classifiers:
            return ModelFamily(preprocessor, {model_name: classifiers[model_name]})
    raise ValueError(f"Unknown model {model_name!r}; choose from {', '.join(MODELS)}")


def build_pipeline(model_name: str, settings: Settings = DEFAULTS) -> Pipeline:
    """Build a two-stage pipeline (preprocessing, then classifier) for one of `MODELS`."""
    preprocessor, classifiers = get_model_family(model_name, settings)
    return Pipeline(stages=[preprocessor, classifiers[model_name]])


def select_modelling_columns(master_df: DataFrame) -> DataFrame:
    """Select the master table columns needed for training and scoring."""
    return master_df.selectExpr(*GRAIN, "is_clean", "label", *MODEL_INPUTS)


def fit_deployment_model(
    clean_df: DataFrame, settings: Settings = DEFAULTS
) -> PipelineModel | None:
    """Fit the main model on all fully labelled history. Return None if either class is missing."""
    if not clean_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return build_pipeline(MAIN_MODEL, settings).fit(clean_df)
