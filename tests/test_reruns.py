"""Tests that reruns into the same output folder resume on unchanged input and reject changed input."""

import shutil

import pyarrow.parquet as pq
import pytest
from holdfast.plans.ingestion.queries import read_calls_csv, read_cease_csv
from holdfast.plans.outreach.queries import outreach_replay
from holdfast.plans.preparation.queries import mean_encode
from tests.support import assert_rows_equal, get_file_mtimes


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (outreach_replay, "model_scores"),
        (read_calls_csv, "calls_csv"),
        (read_cease_csv, "cease_csv"),
        (mean_encode, "customer_info"),
    ],
)
def test_rerun_requires_unchanged_input(spark, awkward_dir, tmp_path, query, source):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    first_run_rows = query(spark, str(data_dir), str(output_dir)).collect()
    original_mtimes = get_file_mtimes(output_dir)
    assert_rows_equal(query(spark, str(data_dir), str(output_dir)), first_run_rows)

    source_path = data_dir / f"{source}.parquet"
    pq.write_table(pq.read_table(source_path).slice(3), source_path)
    with pytest.raises(ValueError, match=f"other {source} files"):
        query(spark, str(data_dir), str(output_dir))
    assert get_file_mtimes(output_dir) == original_mtimes
