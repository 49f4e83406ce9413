"""Tests for write-once results, keyed tables and the shared scratch folder."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from holdfast import Store
from holdfast.operators.frames import create_small_table
from holdfast.scratch import recorded_spools, release, get_shared_folder, spool
from holdfast.sources.files import Location
from tests.support import assert_rows_equal


def inject_write_failure(df):
    """Add a filter that raises at execution time, so writing the DataFrame fails."""
    return df.repartition(1).filter(
        "assert_true(rand() < 0, 'simulated failure') IS NULL"
    )


def test_committed_table_is_not_rebuilt(spark, tmp_path):
    Store(spark, str(tmp_path)).table("numbers", spark.range(3))
    reloaded_df = Store(spark, str(tmp_path)).table(
        "numbers", lambda: pytest.fail("built twice")
    )
    assert_rows_equal(reloaded_df, [(0,), (1,), (2,)])


def test_uncommitted_files_are_ignored_but_not_deleted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    spark.range(100).write.parquet(str(tmp_path / "numbers"))
    uncommitted_files = set((tmp_path / "numbers").iterdir())
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")
    assert_rows_equal(store.table("numbers", spark.range(1)), [(0,)])
    assert set((tmp_path / "numbers").iterdir()) == uncommitted_files


@pytest.mark.parametrize("size", [0, 5])
def test_partitioned_table_preserves_schema(spark, tmp_path, size):
    df = spark.range(size).selectExpr(
        "date_add(DATE'2024-01-01', int(id % 2)) AS month", "id"
    )
    stored_df = Store(spark, str(tmp_path)).table("monthly", df, partition_by=["month"])
    assert stored_df.dtypes == df.dtypes
    assert_rows_equal(stored_df, df)


def test_csv_report_round_trips_as_single_file(spark, tmp_path):
    rows = [(3, ' "odd", é\\\n'), (2, ""), (1, None)]
    store = Store(spark, str(tmp_path))
    report_dir = store.csv(
        "report", create_small_table(spark, rows, "rank int, note string")
    )
    assert len(list(Path(report_dir.path).glob("*.csv"))) == 1
    assert [tuple(row) for row in store.read("report").collect()] == rows


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_release_deletes_only_recorded_spools(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    source_df = spark.read.parquet(str(tmp_path / "mine"))
    earlier_spool = spool(spark.range(3))
    with recorded_spools() as outer, recorded_spools() as inner:
        recorded_spool = spool(source_df)
    result_df = spool(recorded_spool)
    spool_files = recorded_spool.inputFiles()
    assert outer == inner == [recorded_spool]

    release(*outer, *inner, source_df, earlier_spool.filter("id > 0"))
    assert spool_files and not any(
        Location(spark, file).exists() for file in spool_files
    )
    assert source_df.count() == earlier_spool.count() == result_df.count() == 3
