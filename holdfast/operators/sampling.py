"""Deterministic fixed-size sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import GRAIN
from holdfast.settings import DEFAULTS


def seeded_sample(
    df: DataFrame, size: int, seed: int = DEFAULTS.seed, key: Sequence[str] = GRAIN
) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest hashes of seed and key, so the result is independent of
    input order. A pre-filter keeps about ten standard deviations more rows than needed, so the
    final sort scales with the sample size rather than the table size.
    """
    hash_expr = f"xxhash64({seed}, {', '.join(key)}) / pow(2, 64) + 0.5D AS _draw"
    oversample_size = size + 10 * math.sqrt(size) + 100
    row_count = df.selectExpr("count(*)").scalar()
    candidates_df = df.selectExpr("*", hash_expr).filter(
        F.col("_draw") * row_count <= oversample_size
    )
    return candidates_df.orderBy("_draw", *key).limit(size).drop("_draw")
