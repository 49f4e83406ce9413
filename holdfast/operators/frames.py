"""General DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.sql import array, quoted


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, group_exprs: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate a DataFrame using SQL expressions."""
    return df.groupBy(*map(F.expr, group_exprs)).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_by_row_count(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Size partitions by row count, for compute-heavy work where byte size understates the cost."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, df.count() // rows_per_task), key)


def melt_indexed(
    df: DataFrame,
    features: Sequence[str],
    id_exprs: Sequence[str] = (),
    into: str = "value",
    kind: str = "double",
) -> DataFrame:
    """Unpivot like `melt`, but with `feature` as a list index, which is cheaper to group by."""
    # `stack` would allocate a row object per value and generate code too long to JIT-compile.
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS {kind})" for name in features)
    return df.selectExpr(
        *id_exprs, f"posexplode(array({cast_exprs})) AS (feature, {into})"
    )


def melt(
    df: DataFrame,
    features: Sequence[str],
    id_exprs: Sequence[str] = (),
    into: str = "value",
    kind: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and feature, so one aggregation covers all features."""
    indexed = melt_indexed(df, features, id_exprs, into, kind)
    return with_columns(indexed, {"feature": f"{array(features)}[feature]"})


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted state with known size statistics."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fill_missing_keys(summary: DataFrame, key: str, names: Iterable[str]) -> DataFrame:
    """Add an all-null row for each name missing from a summary with at most one row per name."""
    all_keys = create_small_table(
        summary.sparkSession, ([name] for name in names), f"{key} string"
    )
    return all_keys.join(summary, key, "left")


def with_bucket(
    df: DataFrame, column: str, edges: Sequence[float], into: str
) -> DataFrame:
    """Add a bucket index by binary search: the count of ascending `edges` at or below the value."""
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    splits = [float("-inf"), *(edge + 0.0 for edge in edges), float("inf")]
    normalized = df.selectExpr("*", f"{column} + 0D AS _sought")
    bucketizer = Bucketizer(
        splits=splits, inputCol="_sought", outputCol="_found", handleInvalid="keep"
    )
    return bucketizer.transform(normalized).selectExpr(
        *df.columns, f"int(_found) AS {into}"
    )
