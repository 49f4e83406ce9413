"""Queries that select customers to contact, using logged scores or a newly trained model."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import CUSTOMER, GRAIN, MONTH
from holdfast.concurrency import run_concurrently
from holdfast.customer_base import CustomerBase
from holdfast.ml.pipelines import MAIN_MODEL, get_model_family
from holdfast.operators import campaigns, features, replay
from holdfast.operators.calls import with_call_features
from holdfast.operators.scores import CHAMPION, filter_by_model, with_logged_score
from holdfast.scratch import materialize, spool
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.store import Store
from holdfast.sources.tables import SCORED_SOURCES


def outreach_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the reach of monthly calls to the top decile, with and without a 90-day cooldown.

    All simulated contacts are written to `replayed_contacts`.
    """
    base = CustomerBase(spark, data_dir)
    store = base.inputs.bind(Store(spark, output_dir), SCORED_SOURCES)
    predictions = spool(filter_by_model(base.predictions, CHAMPION).drop("model"))
    contacts = store.table(
        "replayed_contacts", lambda: replay.replay_contacts(predictions)
    )
    return replay.summarize_replay(contacts, predictions)
