"""Making the library importable in Spark's Python workers."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from holdfast.scratch import new_scratch_path
from holdfast.sources.files import Location

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors, once per application."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            _add_library_archive(spark)
            _shipped_contexts.add(spark.sparkContext)


def _add_library_archive(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(files(__package__), __package__):
            archive.writestr(name, source)
    archive_file = Location(spark, new_scratch_path(spark, __package__) + ".zip")
    archive_file.write_bytes(buffer.getvalue())
    archive_file.remove_at_exit()
    spark.sparkContext.addPyFile(archive_file.uri())
