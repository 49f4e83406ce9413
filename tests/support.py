"""Helpers for building small inputs and comparing results."""

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import joins, ranking
from holdfast.operators.frames import create_small_table
from holdfast.plans.statements import build_statement
from holdfast.sources.schemas import CUSTOMER_INFO, to_ddl
from holdfast.sources.tables import RAW_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

parse_date = datetime.date.fromisoformat


def make_snapshot_row(customer: str, month: str, **column_values: object) -> tuple:
    """Build a customer_info row, leaving unspecified columns null."""
    return (
        customer,
        parse_date(month),
        *(column_values.get(name) for name in list(CUSTOMER_INFO)[2:]),
    )


def cease(customer: str | None, placed_date: str | None) -> tuple:
    """Build a cease row, populating only the columns that labels depend on."""
    return customer, placed_date and parse_date(placed_date), None, None, None


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named raw table."""
    return create_small_table(spark, rows, to_ddl(RAW_TABLES[name]))


def make_raw_file_lines(file_name: str, *records: str) -> list[tuple]:
    """Build (file name, line number, text) rows for a raw file, including its header."""
    return [
        (file_name, line_number, text)
        for line_number, text in enumerate(["a,b,c,d,e", *records], 1)
    ]


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session options, restoring them on exit."""
    original_options = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)


@contextmanager
def planned_for_scale(spark: SparkSession) -> Iterator[None]:
    """Plan small inputs like large ones: multiple partitions and no small-table optimizations."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with (
        configured(spark, options),
        patch.object(joins, "MAX_BROADCAST_ROWS", 10),
        patch.object(ranking, "ROWS_FOR_ONE_TASK", 200),
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under the directory, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def compute_pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.array(list(labels))
    scores = np.array(list(scores), dtype=float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all raw tables to the directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        records = [dict(zip(schema, row, strict=True)) for row in tables.get(name, ())]
        fields = [(column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named query's reference SQL in DuckDB and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_statement(name)).df(date_as_object=True)


def _is_finite_float(value: object) -> bool:
    return isinstance(value, float) and math.isfinite(value)


def _sort_key(row: Sequence) -> tuple:
    """Sort by exactly comparable values first, so floating-point error cannot reorder rows."""
    exact_values = ["" if _is_finite_float(value) else repr(value) for value in row]
    return exact_values, [
        float(f"{value:.9g}") for value in row if _is_finite_float(value)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if _is_finite_float(actual) and _is_finite_float(expected):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected or repr(actual) == repr(expected) == "nan"


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for `sql` over `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(result_df, expected.fetchall())
