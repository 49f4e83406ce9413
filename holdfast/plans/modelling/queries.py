"""Queries that train, backtest and explain the classifiers."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import GRAIN
from holdfast.customer_base import CustomerBase
from holdfast.ml.pipelines import (
    MAIN_MODEL,
    fit_deployment_model,
    select_modelling_columns,
    build_pipeline,
)
from holdfast.operators.frames import create_small_table
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.store import Store
from holdfast.sources.tables import InputFolder


class _TrainingResult(NamedTuple):
    """A fitted model (None if the data is insufficient) and the rows to apply it to."""

    rows: DataFrame
    model: PipelineModel | None


def _inputs(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    base = CustomerBase(spark, data_dir, settings)
    return base.spooled(select_modelling_columns(base.master))


def _load_history(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    base = CustomerBase(spark, data_dir, settings)
    return base.settled(select_modelling_columns(base.master))


def _store(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Store:
    store = InputFolder(spark, data_dir).bind(Store(spark, output_dir))
    store.claim(settings)
    return store
