"""Tests that incrementally merging delivered files matches a full rebuild."""

import pytest

from holdfast import Store
from holdfast.cli import main
from holdfast.jobs.merges import StoredCalls, StoredPanel
from tests.support import (
    assert_rows_equal,
    cease,
    parse_date,
    make_snapshot_row,
    table,
    write_tables,
)


def test_cli_merges_files_from_disk(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"customer_info": [make_snapshot_row("a", "2024-01-01")]}
    )
    records = {"calls": "a,2024-01-09,Tech,5,1", "ceases": "a,2024-02-01,,,"}
    for source, record in records.items():
        (tmp_path / source).mkdir()
        (tmp_path / source / "desk.csv").write_text(f"header\n{record}\n")
        path_args = ["--input", data_dir, "--output", str(tmp_path / "out")]
        main([f"merge-{source}", *path_args, "--files", str(tmp_path / source)])
    store = Store(spark, str(tmp_path / "out"))
    monthly_calls_df = StoredCalls(store.within("calls_monthly")).read()
    assert_rows_equal(
        monthly_calls_df.select("call_month", "merge_action"),
        [(parse_date("2024-01-01"), "inserted")],
    )
    assert_rows_equal(
        StoredPanel(store.within("labelled_panel")).read().select("label"), [(1,)]
    )
