"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from holdfast.columns import MONTH
from holdfast.customer_base import CustomerBase
from holdfast.jobs import scoring
from holdfast.jobs.backtest import run_backtest
from holdfast.jobs.diagnostics import run_diagnostics
from holdfast.jobs.evaluation import run_evaluation
from holdfast.jobs.exploration import run_exploration
from holdfast.jobs.ingestion import store_validated_sources
from holdfast.jobs.master import store_master
from holdfast.jobs.merges import StoredCalls, StoredPanel
from holdfast.jobs.outreach import run_outreach
from holdfast.jobs.refresh import Delivery, StoredMaster
from holdfast.jobs.study import evaluate_backtest, run_study
from holdfast.ml.pipelines import select_modelling_columns
from holdfast.operators.scores import CHAMPION
from holdfast.session import build_session
from holdfast.settings import Settings
from holdfast.sources.deliveries import read_lines
from holdfast.sources.store import Store
from holdfast.sources.tables import SCORED_SOURCES
from holdfast.streaming.live_tables import KnownCustomers, get_live_tables

Job = Callable[[CustomerBase, Store, argparse.Namespace], DataFrame]


def _study(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Run or resume the full pipeline, from the raw tables to the call list."""
    return run_study(base, store)


def _validate(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Write the four source tables, filtered to known customers."""
    return store_validated_sources(base, store)


def _explore(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Profile the raw tables and the labelled panel."""
    return run_exploration(base, store)


def _features(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Store the master table and audit its features."""
    return run_diagnostics(store_master(base, store), store)


def _backtest(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Refit and evaluate the three models on every fold."""
    store_master(base, store)
    return run_backtest(store, base.settings)


def _evaluate(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Evaluate the predictions of a stored backtest."""
    return evaluate_backtest(base.inputs.bind(store), base.settings)


def _evaluate_log(
    base: CustomerBase, store: Store, options: argparse.Namespace
) -> DataFrame:
    """Evaluate the logged scores of the production models."""
    results_store = base.inputs.bind(store.within("score_log"), SCORED_SOURCES)
    return run_evaluation(
        base.banded_predictions, options.main_model, results_store, base.settings
    )


def _call_list(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Score the latest month and export the call list. Requires a stored backtest."""
    return run_outreach(base.inputs.bind(store), base.settings)


def _train(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Fit the deployment model on all clean rows and store it."""
    base.inputs.bind(store)
    clean_df = base.spooled(select_modelling_columns(base.master).filter("is_clean"))
    scoring.train(clean_df, store, base.settings)
    return clean_df.groupBy("label").count()


def _score(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Log the stored model's scores for the later months that it has not scored yet."""
    if not store.has(scoring.MODEL):
        raise FileNotFoundError(
            f"{store.folder} holds no model; run the train job first"
        )
    return scoring.score_later_months(base.master, store).groupBy(MONTH).count()


def _refresh(base: CustomerBase, store: Store, _: argparse.Namespace) -> DataFrame:
    """Merge an incremental input folder (new rows only) into the live master table."""
    stored_master = StoredMaster(store.within("live_master"), base.settings)
    return stored_master.refresh(Delivery.of(base)).groupBy("merge_action").count()


def _merge_calls(
    base: CustomerBase, store: Store, options: argparse.Namespace
) -> DataFrame:
    """Merge delivered call files into the stored monthly call table."""
    stored_calls = StoredCalls(store.within("calls_monthly"))
    stored_calls.initialise(base.calls_monthly)
    stored_calls.merge(read_lines(base.spark, options.files), base.customers)
    return stored_calls.read().groupBy("merge_action").count()


def _merge_ceases(
    base: CustomerBase, store: Store, options: argparse.Namespace
) -> DataFrame:
    """Apply delivered cease files to the stored labelled panel."""
    stored_panel = StoredPanel(
        store.within("labelled_panel"), base.settings.horizon_days
    )
    stored_panel.initialise(base.panel, base.cutoff)
    changes = stored_panel.merge(read_lines(base.spark, options.files), base.customers)
    return changes.groupBy("merge_action").count()


def _stream(base: CustomerBase, store: Store, options: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from Parquet files arriving in a folder."""
    live_table = get_live_tables(base.settings)[options.table]
    target = store.within(f"live_{options.table}")
    stream_df = live_table.file_stream(base.spark, options.files)
    customers = KnownCustomers(base.inputs)
    live_table.maintain(
        stream_df, customers, target, options.interval
    ).awaitTermination()
    return live_table.read(target)


JOBS: dict[str, Job] = {
    "study": _study,
    "validate": _validate,
    "explore": _explore,
    "features": _features,
    "backtest": _backtest,
    "evaluate": _evaluate,
    "evaluate-log": _evaluate_log,
    "call-list": _call_list,
    "train": _train,
    "score": _score,
    "refresh": _refresh,
    "merge-calls": _merge_calls,
    "merge-ceases": _merge_ceases,
    "stream": _stream,
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder with the raw tables")
    common.add_argument(
        "--output", required=True, help="folder for the results; reuse to resume"
    )
    common.add_argument(
        "--one-line-records",
        action="store_true",
        help="let many tasks share a CSV file; a line break inside a field is then an error",
    )
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        common.add_argument(
            flag, type=int, default=setting.default, help="default: %(default)s"
        )

    parser = argparse.ArgumentParser(
        "holdfast", description="Churn analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    job_parsers = {
        name: subparsers.add_parser(name, parents=[common], help=job.__doc__)
        for name, job in JOBS.items()
    }
    for name in ("merge-calls", "merge-ceases", "stream"):
        job_parsers[name].add_argument(
            "--files", required=True, help="folder that the files arrive in"
        )
    job_parsers["stream"].add_argument(
        "--table", required=True, choices=list(get_live_tables())
    )
    job_parsers["stream"].add_argument(
        "--interval", help="keep polling this often, such as '5 minutes'"
    )
    job_parsers["evaluate-log"].add_argument(
        "--main-model", default=CHAMPION, help="default: %(default)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    spark = build_session()
    store = Store(spark, options.output)
    store.claim(settings)
    base = CustomerBase(
        spark,
        options.input,
        settings,
        cast_types=True,
        one_line_records=options.one_line_records,
    )
    JOBS[options.job](base, store, options).show(50, truncate=False)
