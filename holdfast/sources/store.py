"""A write-once store of named results, which makes jobs restartable."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.concurrency import map_concurrently
from holdfast.scratch import new_scratch_path
from holdfast.settings import Settings
from holdfast.sources.files import Location

_RECEIPT_FILE = "_receipt.json"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A callable defers any work triggered by building the DataFrame, so a restart can skip it.
Content = DataFrame | Callable[[], DataFrame]


class Store:
    """The output folder of one run.

    Result NAME is written to `folder/NAME` and is committed only once its receipt file exists.
    Committed results are never recomputed. Nothing is overwritten or deleted: after an interrupted
    write, the next attempt uses `folder/NAME.retry1`, and so on. Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Use `folder`, or a new one below `spark.checkpoint.dir`."""
        self.spark = spark
        self.folder = Location(spark, folder or new_scratch_path(spark, "results"))
        self._resumable = bool(folder)

    def within(self, name: str) -> "Store":
        """Return a store rooted at the given subfolder."""
        return Store(self.spark, (self.folder / name).path)

    def remember(self, name: str, value: Any) -> Any:
        """Save `value` as JSON unless any run has already set `name`; return the stored value."""
        metadata_file = self.folder / f"_{name}.json"
        if not metadata_file.exists():
            metadata_file.write_json(value)
        return metadata_file.read_json()

    def claim(self, settings: Settings) -> None:
        """Record the settings, or raise if they changed, so a restart cannot mix two studies."""
        stored_settings = self.remember("settings", asdict(settings))
        if stored_settings != asdict(settings):
            raise ValueError(
                f"{self.folder} was started with other settings: {stored_settings}"
            )

    def claim_inputs(self, inputs: Mapping[str, Location]) -> None:
        """Record input fingerprints, or raise if they changed, so no stale result is reused."""

        def check_fingerprint(name: str) -> None:
            fingerprint = inputs[name].fingerprint()
            if self.remember(f"input_{name}", fingerprint) != fingerprint:
                raise ValueError(
                    f"{self.folder} was made from other {name} files; use a new one"
                )

        if self._resumable:
            map_concurrently(self.spark, check_fingerprint, inputs)

    def _attempts(self, name: str) -> Iterator[Location]:
        yield self.folder / name
        for retry in itertools.count(1):
            yield self.folder / f"{name}.retry{retry}"

    def _finished(self, name: str) -> Location | None:
        attempts = itertools.takewhile(Location.exists, self._attempts(name))
        return next(
            (attempt for attempt in attempts if (attempt / _RECEIPT_FILE).exists()),
            None,
        )

    def has(self, name: str) -> bool:
        """Return whether the result has been committed."""
        return self._finished(name) is not None

    def locate(self, name: str) -> Location:
        """Return the folder of a committed result."""
        location = self._finished(name)
        if location is None:
            raise FileNotFoundError(
                f"{self.folder} holds no finished result named {name}"
            )
        return location

    def receipt(self, name: str) -> Any:
        """Return the metadata in a committed result's receipt file."""
        return (self.locate(name) / _RECEIPT_FILE).read_json()

    def publish(self, name: str, write: Callable[[str], Any]) -> Location:
        """If uncommitted, call `write` on a new folder and save its return value as the receipt."""
        location = self._finished(name)
        if location is None:
            location = next(
                itertools.filterfalse(Location.exists, self._attempts(name))
            )
            (location / _RECEIPT_FILE).write_json(write(location.path))
        return location

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        location = self.locate(name)
        receipt = (location / _RECEIPT_FILE).read_json()
        reader = self.spark.read.schema(StructType.fromJson(receipt["schema"]))
        if receipt["format"] == "csv":
            # With the default `nullValue`, a quoted empty string would also be read as null.
            return reader.csv(
                location.path, multiLine=True, nullValue="\0", **CSV_OPTIONS
            )
        columns = [field["name"] for field in receipt["schema"]["fields"]]
        df = reader.parquet(location.path)
        return df if df.columns == columns else df.select(columns)

    def table(
        self, name: str, content: Content, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored Parquet table, building and writing it first if needed."""

        def write(path: str) -> dict:
            df = content() if callable(content) else content
            if partition_by:
                # Splits large partitions and coalesces small ones; `repartition` would cause skew.
                df = df.hint("rebalance", *partition_by)
            df.write.parquet(path, partitionBy=list(partition_by) or None)
            return {"format": "parquet", "schema": df.schema.jsonValue()}

        self.publish(name, write)
        return self.read(name)

    def tables(self, contents: Mapping[str, Content]) -> dict[str, DataFrame]:
        """Build and store several independent tables concurrently, and return them by name."""
        stored_dfs = map_concurrently(
            self.spark, lambda item: self.table(*item), contents.items()
        )
        return dict(zip(contents, stored_dfs))

    def csv(self, name: str, report: DataFrame) -> Location:
        """Write a small, sorted report as a single CSV file with a header, preserving row order."""

        def write(path: str) -> dict:
            report.coalesce(1).write.csv(path, **CSV_OPTIONS)
            return {"format": "csv", "schema": report.schema.jsonValue()}

        return self.publish(name, write)

    def model(self, name: str, fitted_model: MLWritable) -> Location:
        """Save a fitted model so it can be restored with its class's `load` method."""
        return self.publish(name, fitted_model.write().session(self.spark).save)
