"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import quoted
from holdfast.scratch import spool

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_TASK = 1_000_000


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when an action ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def checkpoint_table(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Checkpoint the result of a job phase to shared storage and delete its shuffle files.

    Later phases survive executor loss, and only one phase's shuffle files are on disk at a time.
    The session's partition count is sized for the full corpus, so a narrow table built from at
    most `max_rows` rows is coalesced to the number of tasks that those rows need.
    """
    if max_rows is not None:
        df = df.coalesce(estimate_num_tasks(df, max_rows, _NARROW_ROWS_PER_TASK))
    with releasing_shuffles(df.sparkSession):
        return spool(df)


def estimate_num_tasks(df: DataFrame, total_size: float, size_per_task: float) -> int:
    """Return a task count giving about `size_per_task` each, and at least the default parallelism."""
    return max(
        int(total_size // size_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, avoiding clashes with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row with the greatest text.

    Only the ids are shuffled unless there are duplicates.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    keyed_docs = valid_docs.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("preference")
    )
    return (
        keyed_docs.groupBy("doc_id")
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def sample_rows(
    df: DataFrame, size: int, seed: int = 0, row_count: int | None = None
) -> DataFrame:
    """Sample up to `size` distinct rows for model fitting, taking those with the smallest hashes.

    A prefilter keeps about `2 * size` rows in total, which bounds the final task's input
    regardless of the number of partitions. Pass `row_count` if it is already known.
    """
    row_hash = F.xxhash64(F.lit(seed), *map(quoted, df.columns))
    sample_key = F.shiftrightunsigned(row_hash, 11) / 2.0**53
    fraction = 2 * size / max(df.count() if row_count is None else row_count, 1)
    return df.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(size)
