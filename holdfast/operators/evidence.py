"""Weight of evidence (WoE), information value (IV) and their stability over time.

Inputs are segments: pre-aggregated rows representing `n` snapshots, of which `events` are churners.
Segments are built in one scan of the panel, so package names are parsed once per segment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.columns import CATEGORICAL_FEATURES, MONTH, SNAPSHOT_TEXTS
from holdfast.functions.numeric import correlation
from holdfast.functions.sql import literal
from holdfast.operators.features import with_categorical_features
from holdfast.operators.frames import aggregate, melt
from holdfast.operators.profiling import with_feature_totals
from holdfast.operators.ranking import get_top_n_per_group
from holdfast.operators.splits import VALIDATION_MONTHS, with_split
from holdfast.scratch import materialize

# Conventional IV strength bands, as (exclusive upper bound, label).
IV_BANDS = (
    (0.02, "not predictive"),
    (0.10, "weak"),
    (0.30, "medium"),
    (0.50, "strong"),
)

MIN_STABLE_IV_RATIO = 0.5
MIN_STABLE_RHO = 0.7


def classify_iv(iv: str) -> str:
    """Return a SQL expression that maps an information value to its strength band."""
    clauses = " ".join(
        f"WHEN {iv} < {literal(limit)} THEN '{band}'" for limit, band in IV_BANDS
    )
    return f"CASE WHEN {iv} IS NULL THEN 'n/a' {clauses} ELSE 'suspicious' END"


def build_clean_segments(panel: DataFrame) -> DataFrame:
    """Aggregate the panel's clean rows into monthly segments with the six categorical features."""
    segments = aggregate(
        panel,
        [MONTH, "is_clean", *SNAPSHOT_TEXTS],
        "count(*) AS n",
        "sum(label) AS events",
    )
    return with_categorical_features(materialize(segments), weight="n").filter(
        "is_clean"
    )


def _count_by_category(
    segments: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    categories = melt(
        segments, features, [*by, "n", "events"], into="category", kind="string"
    )
    return aggregate(
        categories,
        [*by, "feature", "category"],
        "sum(n) AS n",
        "sum(events) AS events",
        "sum(events) / sum(n) AS mean_target",
    )


def compute_woe_table(
    segments: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    by: Sequence[str] = (),
    smoothing: float = 0.5,
) -> DataFrame:
    """Compute churn rate, smoothed WoE (positive = lower risk) and IV contribution per category."""
    counts = _count_by_category(segments, features, by)
    churners = f"(events + {literal(smoothing)})"
    stayers = f"(n - events + {literal(smoothing)})"
    proportions = with_feature_totals(
        counts,
        [*by, "feature"],
        f"sum{churners} AS all_churners",
        f"sum{stayers} AS all_stayers",
    ).selectExpr(
        "*", f"{churners} / all_churners AS p", f"{stayers} / all_stayers AS q"
    )
    return proportions.selectExpr(
        *counts.columns, "ln(q / p) AS woe", "(q - p) * ln(q / p) AS iv_contrib"
    )


def compute_information_values(woe: DataFrame) -> DataFrame:
    """Compute each feature's IV, band and category count from the output of `compute_woe_table`."""
    return aggregate(
        woe,
        ["feature"],
        "sum(iv_contrib) AS iv",
        f"{classify_iv('sum(iv_contrib)')} AS band",
        "count(*) AS n_categories",
    )


def _pivot_splits(split_stats: DataFrame, **columns: str) -> DataFrame:
    """Pivot to one row per category, with `train_NAME` and `val_NAME` for each named column."""
    pivot_exprs = (
        f"max({column}) FILTER (WHERE split_name = '{split}') AS {prefix}_{name}"
        for name, column in columns.items()
        for prefix, split in (("train", "train"), ("val", "validation"))
    )
    return aggregate(split_stats, ["feature", "category"], *pivot_exprs)


def _shared_category_rank_expr(rate_col: str) -> str:
    """Return SQL for a rate's average rank among a feature's categories present in both splits."""
    window = f"OVER (PARTITION BY feature, shared ORDER BY {rate_col})"
    return f"IF(shared, (rank() {window} + count(*) {window}) / 2, NULL)"


def compute_iv_stability(
    segments: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    validation_months: int = VALIDATION_MONTHS,
) -> DataFrame:
    """Compare each feature's IV and category ranking between training and validation months.

    Intended for low-cardinality features: a single task ranks all categories of a feature.
    """
    woe = compute_woe_table(
        with_split(segments, validation_months), features, by=["split_name"]
    )
    ranked = (
        _pivot_splits(woe, rate="mean_target", iv="iv_contrib")
        .selectExpr("*", "train_rate IS NOT NULL AND val_rate IS NOT NULL AS shared")
        .selectExpr(
            "*",
            f"{_shared_category_rank_expr('train_rate')} AS train_rank",
            f"{_shared_category_rank_expr('val_rate')} AS val_rank",
        )
    )
    stability = aggregate(
        ranked,
        ["feature"],
        "count(train_rate) AS n_categories",
        "sum(train_iv) AS iv_train",
        "sum(val_iv) AS iv_val",
        "try_divide(sum(val_iv), sum(train_iv)) AS iv_ratio",
        f"{correlation('train_rank', 'val_rank')} AS spearman_rho",
    )
    low_iv_ratio = f"round(iv_ratio, 9) < {literal(MIN_STABLE_IV_RATIO)}"
    low_rank_corr = f"round(spearman_rho, 9) < {literal(MIN_STABLE_RHO)}"
    return stability.filter("iv_train IS NOT NULL AND iv_val IS NOT NULL").selectExpr(
        "*",
        f"{classify_iv('iv_train')} AS band_train",
        f"{classify_iv('iv_val')} AS band_val",
        f"coalesce({low_iv_ratio} OR {low_rank_corr}, false) AS needs_review",
    )


def compute_category_drift(
    segments: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    validation_months: int = VALIDATION_MONTHS,
    top_n: int = 12,
) -> DataFrame:
    """Return both splits' churn rates for each feature's top categories by training churn rate."""
    counts = _count_by_category(
        with_split(segments, validation_months), features, ["split_name"]
    )
    rates = _pivot_splits(counts, rate="mean_target").filter("train_rate IS NOT NULL")
    top_categories = get_top_n_per_group(
        rates, ["feature"], ["train_rate DESC", "category"], top_n, "rate_rank"
    )
    return top_categories.select(
        "feature", "category", "rate_rank", "train_rate", "val_rate"
    )
