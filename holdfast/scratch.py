"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import quoted
from holdfast.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_spool_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_recordings: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "recordings", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if posixpath.normpath(urlparse(configured_dir).path or "/") not in (
            current_dir or ""
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder to avoid recomputing it on each read."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def spool(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet, which allows column pruning and predicate pushdown.

    The files are deleted by `release`, or otherwise when the application exits.
    """
    spark = table.sparkSession
    folder = Location(spark, new_scratch_path(spark, "spool"))
    if partition_by:
        table = table.hint("rebalance", *partition_by)
    table.write.parquet(
        folder.path, partitionBy=list(partition_by) or None, compression="zstd"
    )
    folder.remove_at_exit()
    spooled_df = spark.read.schema(table.schema).parquet(folder.path)
    spooled_df = spooled_df.select(*map(quoted, table.columns))
    _spool_folders[spooled_df] = folder
    for recording in _recordings.get():
        recording.append(spooled_df)
    return spooled_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing spooled DataFrames that will not be read again.

    Only the exact objects returned by `spool` are released; other DataFrames are ignored.
    """
    for table in tables:
        if folder := _spool_folders.pop(table, None):
            folder.remove()


@contextmanager
def recorded_spools() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread spools inside the block, so they can be released later."""
    spooled_dfs: list[DataFrame] = []
    token = _recordings.set((*_recordings.get(), spooled_dfs))
    try:
        yield spooled_dfs
    finally:
        _recordings.reset(token)
