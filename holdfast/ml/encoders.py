"""Pipeline steps that encode categorical features.

Each takes a `weight`: a SQL expression for the number of training rows that a row represents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from holdfast.functions import packages
from holdfast.functions.sql import is_in, literal, quoted, recode
from holdfast.ml.steps import StepChain, FittedChain, FittedStep, Step
from holdfast.operators.features import (
    PACKAGE_NAME,
    TOP_PACKAGES,
    get_top_packages,
    with_parsed_package_name,
)
from holdfast.operators.frames import aggregate, melt, with_columns
from holdfast.operators.profiling import with_feature_totals
from holdfast.scratch import materialize

RARE_LABEL = "Rare"
COUNT_COLUMN = "_tally"


@dataclass(eq=False)
class PreAggregatedSteps(Step):
    """Fits several categorical steps from a single scan.

    Training rows are grouped by `columns` and label, with row counts stored in `COUNT_COLUMN`.
    Each step must use that column as its weight.
    """

    columns: Sequence[str]
    steps: Sequence[Step]

    def _fit(self, dataset: DataFrame) -> FittedChain:
        counts_df = aggregate(
            dataset, [*self.columns, "label"], f"count(*) AS {COUNT_COLUMN}"
        )
        return StepChain(self.steps).fit(materialize(counts_df))


@dataclass(eq=False)
class PackageGrouperModel(FittedStep):
    """Replaces the package name with its technology, its bundle and a grouped name."""

    kept: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        other_label = literal(packages.OTHER_PACKAGE)
        group_expr = (
            f"IF({is_in(PACKAGE_NAME, self.kept)}, {PACKAGE_NAME}, {other_label})"
        )
        parsed_df = with_columns(
            with_parsed_package_name(dataset), {"crm_package_grouped": group_expr}
        )
        return parsed_df.drop("crm_package_name", "package_speed")


@dataclass(eq=False)
class PackageGrouper(Step):
    """Learns the most frequent package names."""

    top: int = TOP_PACKAGES
    weight: str = "1"

    def _fit(self, dataset: DataFrame) -> PackageGrouperModel:
        top_packages_df = get_top_packages(dataset, self.top, self.weight)
        return PackageGrouperModel([row.name for row in top_packages_df.collect()])


def _melt_categories(
    dataset: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    melted_df = melt(dataset, columns, id_exprs, into="category", kind="string")
    return melted_df.filter("category IS NOT NULL")


def _group_by_feature(
    rows: Sequence[Row], columns: Sequence[str]
) -> dict[str, list[Row]]:
    grouped: dict[str, list[Row]] = {name: [] for name in columns}
    for row in sorted(rows):
        grouped[row.feature].append(row)
    return grouped


@dataclass(eq=False)
class RareLabelEncoderModel(FittedStep):
    """Replaces categories not in `kept` with 'Rare'. Nulls are preserved."""

    kept: dict[str, list[str]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def encode_rare(column: str, frequent: list[str]) -> str:
            return f"IF({column} IS NULL OR {is_in(column, frequent)}, {column}, {literal(RARE_LABEL)})"

        return with_columns(
            dataset,
            {
                name: encode_rare(quoted(name), frequent)
                for name, frequent in self.kept.items()
            },
        )


@dataclass(eq=False)
class RareLabelEncoder(Step):
    """Learns which categories account for at least `min_share` of the rows.

    A column with at most `few` categories keeps them all. Either way the fitted state stays small.
    """

    columns: Sequence[str]
    min_share: float = 0.02
    few: int = 5
    weight: str = "1"

    def _fit(self, dataset: DataFrame) -> RareLabelEncoderModel:
        melted_df = _melt_categories(dataset, self.columns, f"{self.weight} AS n")
        counts_df = aggregate(melted_df, ["feature", "category"], "sum(n) AS n")
        totals_df = with_feature_totals(
            counts_df, ["feature"], "sum(n) AS total", "count(*) AS kinds"
        )
        frequent_df = totals_df.filter(
            f"kinds <= {self.few} OR n / total >= {literal(self.min_share)}"
        )
        grouped = _group_by_feature(
            frequent_df.select("feature", "category").collect(), self.columns
        )
        return RareLabelEncoderModel(
            {name: [row.category for row in rows] for name, rows in grouped.items()}
        )


@dataclass(eq=False)
class TargetEncoderModel(FittedStep):
    """Replaces each known category with its encoded value, and any other value with `unseen`."""

    codes: dict[str, dict[str, float]]
    unseen: float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = {
            name: f"double({recode(quoted(name), codes, self.unseen)})"
            for name, codes in self.codes.items()
        }
        return with_columns(dataset, encoded)


@dataclass(eq=False)
class _TargetEncoder(Step):
    """Base class for encoders that learn one value per category from the labels.

    Encodings are collected to the driver, so exceeding `max_categories` across all columns raises
    an error instead of truncating.
    """

    columns: Sequence[str]
    weight: str = "1"
    max_categories: int = 2_000

    def _class_counts(self, dataset: DataFrame) -> dict[str, list[Row]]:
        counts_df = aggregate(
            _melt_categories(dataset, self.columns, "label", f"{self.weight} AS n"),
            ["feature", "category"],
            "sum(n * label) AS churners",
            "sum(n * (1 - label)) AS stayers",
        )
        rows = counts_df.take(self.max_categories + 1)
        if len(rows) > self.max_categories:
            raise ValueError(
                f"More than {self.max_categories} categories to encode; "
                "raise max_categories, or merge the rare ones with RareLabelEncoder first"
            )
        return _group_by_feature(rows, self.columns)


@dataclass(eq=False)
class MeanEncoder(_TargetEncoder):
    """Learns each category's churn rate. Unseen categories become null."""

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        rates = {
            name: {
                row.category: row.churners / (row.churners + row.stayers)
                for row in rows
            }
            for name, rows in self._class_counts(dataset).items()
        }
        return TargetEncoderModel(rates, unseen=None)


@dataclass(eq=False)
class WoeEncoder(_TargetEncoder):
    """Learns each category's weight of evidence; positive means higher risk, unseen is 0."""

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        counts = self._class_counts(dataset)
        return TargetEncoderModel(
            {name: _evidence(rows) for name, rows in counts.items()}, unseen=0.0
        )


def _evidence(rows: Sequence[Row]) -> dict[str, float]:
    """Compute each category's weight of evidence, replacing zero counts with 0.5 to keep it finite."""
    positives = sum(row.churners for row in rows)
    negatives = sum(row.stayers for row in rows)
    if not positives or not negatives:
        return {}
    return {
        row.category: math.log(
            (row.churners or 0.5) / positives / ((row.stayers or 0.5) / negatives)
        )
        for row in rows
    }
