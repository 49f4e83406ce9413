"""Tests for training on the sample tables, and for interrupting and resuming the full study.

Small ensembles and a long training window, which leaves only two folds, keep these tests fast.
"""

import numpy as np
import pytest

from holdfast import CustomerBase, Settings
from holdfast.cli import main
from holdfast.columns import GRAIN
from tests.support import assert_rows_equal

FAST_SETTINGS = Settings(train_months=17, max_trees=6, call_list_size=100)


class SimulatedInterrupt(Exception):
    """Raised to simulate the application being killed."""


def raise_interrupt(*_):
    raise SimulatedInterrupt


def test_training_and_scoring_are_separate_commands(spark, awkward_dir, tmp_path):
    options = ["--input", awkward_dir, "--output", str(tmp_path), "--max-trees", "1"]
    with pytest.raises(FileNotFoundError, match="train"):
        main(["score", *options])
    main(["train", *options])
    main(["score", *options])
    censored_df = CustomerBase(spark, awkward_dir).panel.filter("NOT is_clean")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/score_history/*")[GRAIN], censored_df[GRAIN]
    )
