"""Locating and reading the input tables in a folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.parsing import nullify_missing_token
from holdfast.sources import schemas
from holdfast.sources.files import Location
from holdfast.sources.store import Store

RAW_TABLES = {
    "customer_info": schemas.CUSTOMER_INFO,
    "cease": schemas.CEASE,
    "calls": schemas.CALLS,
    "daily_usage": schemas.DAILY_USAGE,
    "model_scores": schemas.MODEL_SCORES,
    "calls_csv": schemas.DELIVERED_LINES,
    "cease_csv": schemas.DELIVERED_LINES,
}
_SCHEMAS = RAW_TABLES | {"usage_monthly": schemas.USAGE_MONTHLY}
_TABLE_ALIASES = {"daily_usage": ("usage",)}
_CSV_SUFFIXES = (".csv", ".csv.gz")
# Disable column pruning so a wrong field count is detected regardless of the selected columns.
_SINGLE_LINE_CSV_OPTIONS = {"mode": "FAILFAST", "columnPruning": False}
# A plain cast would also accept '2024' as a date. A trailing time component is allowed.
_FULL_DATE_PATTERN = r"\A\s*\d{4}-\d\d?-\d"

# The tables that the master table is built from.
SOURCES = ("customer_info", "cease", "calls", "daily_usage", "usage_monthly")
SCORED_SOURCES = (*SOURCES, "model_scores")


def read_table(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    cast_types: bool = False,
    one_line_records: bool = False,
) -> DataFrame:
    """Read a file or folder with a declared schema: as CSV if it has a CSV suffix, else Parquet.

    CSV columns are matched by header; null tokens and unparseable values become null. Parquet is
    expected to have the declared types. With `cast_types`, its schema is inferred and then cast,
    which suits extracts that store dates as timestamps or counts as floats.

    A quoted CSV field may span lines, so each file is read by one task. For large files without
    multiline fields, `one_line_records` splits a file across tasks and fails on malformed records.
    """
    if path.endswith(_CSV_SUFFIXES):
        reader = spark.read.options(
            **(_SINGLE_LINE_CSV_OPTIONS if one_line_records else {"multiLine": True})
        )
        df = reader.csv(path, header=True, escape='"', enforceSchema=False)
        return df.selectExpr(
            *(_cast_from_string_expr(name, dtype) for name, dtype in schema.items())
        )
    if cast_types:
        cast_exprs = (
            f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
        )
        return spark.read.parquet(path).selectExpr(*cast_exprs)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _cast_from_string_expr(name: str, dtype: str) -> str:
    expr = nullify_missing_token(name)
    if dtype == "bigint":
        # Integers in a column with nulls are often exported as '3.0'.
        expr = f"try_cast({expr} AS DECIMAL(38, 9))"
    elif dtype == "date":
        expr = f"IF({name} RLIKE r'{_FULL_DATE_PATTERN}', {name}, NULL)"
    return f"try_cast({expr} AS {dtype}) AS {name}"


class InputFolder:
    """A folder with one `NAME.parquet`, `NAME.csv` or `NAME/` per input table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cast_types: bool = False,
        one_line_records: bool = False,
    ) -> None:
        self._store = Store(spark, path)
        self._options = cast_types, one_line_records

    def _find(self, table_name: str) -> Location | None:
        for name in (table_name, *_TABLE_ALIASES.get(table_name, ())):
            for suffix in (".parquet", *_CSV_SUFFIXES, ""):
                candidate = self._store.folder / (name + suffix)
                if candidate.exists():
                    # After an interrupted write, the table may be committed in a retry folder.
                    is_committed = not suffix and self._store.has(name)
                    return self._store.locate(name) if is_committed else candidate
        return None

    def has(self, table_name: str) -> bool:
        """Return whether the table exists."""
        return self._find(table_name) is not None

    def locate(self, table_name: str) -> Location:
        """Return the table's location."""
        location = self._find(table_name)
        if location is None:
            raise FileNotFoundError(
                f"No Parquet or CSV table {table_name} in {self._store.folder}"
            )
        return location

    def read(self, table_name: str) -> DataFrame:
        """Read the table with its declared schema."""
        location = self.locate(table_name)
        return read_table(
            location.spark, location.path, _SCHEMAS[table_name], *self._options
        )

    def bind(self, store: Store, table_names: Iterable[str] = SOURCES) -> Store:
        """Record the tables' fingerprints in `store` and return it. Raise if they have changed."""
        store.claim_inputs(
            {name: self.locate(name) for name in table_names if self.has(name)}
        )
        return store
