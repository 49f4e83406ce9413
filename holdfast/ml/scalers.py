"""Pipeline steps that winsorize, impute and scale numeric columns. All outputs are doubles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.numeric import clip, is_finite
from holdfast.functions.sql import literal, quoted
from holdfast.ml.steps import FittedStep, Step
from holdfast.operators.frames import aggregate, melt, with_columns
from holdfast.operators.quantiles import MEDIAN, collect_column_quantiles


@dataclass(eq=False)
class WinsorizerModel(FittedStep):
    """Clips each column to its fitted bounds, if it has any. Nulls are preserved."""

    bounds: dict[str, list[float] | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        capped = {
            name: f"double({clip(quoted(name), *bounds) if bounds else quoted(name)})"
            for name, bounds in self.bounds.items()
        }
        return with_columns(dataset, capped)


@dataclass(eq=False)
class Winsorizer(Step):
    """Learns clipping bounds at `reach` interquartile ranges (IQR) beyond the exact quartiles.

    A column with zero IQR is not clipped, since that would make it constant.
    """

    columns: Sequence[str]
    reach: float = 3.0

    def _fit(self, dataset: DataFrame) -> WinsorizerModel:
        bounds = dict.fromkeys(self.columns)
        for name, row in collect_column_quantiles(
            dataset, self.columns, {"q1": 0.25, "q3": 0.75}
        ).items():
            if row.q3 > row.q1:
                margin = self.reach * (row.q3 - row.q1)
                bounds[name] = [row.q1 - margin, row.q3 + margin]
        return WinsorizerModel(bounds)


@dataclass(eq=False)
class MedianImputerModel(FittedStep):
    """Fills nulls in each column with its fitted median, if it has one."""

    values: dict[str, float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed = {
            name: f"coalesce(double({quoted(name)}), {literal(value)})"
            for name, value in self.values.items()
        }
        return with_columns(dataset, imputed)


@dataclass(eq=False)
class MedianImputer(Step):
    """Learns exact, interpolated medians, unlike MLlib's `Imputer`, which approximates them."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        stats = collect_column_quantiles(dataset, self.columns, MEDIAN)
        return MedianImputerModel(
            {
                name: stats[name].median if name in stats else None
                for name in self.columns
            }
        )


@dataclass(eq=False)
class StandardizerModel(FittedStep):
    """Converts each column to z-scores. A column with no fitted mean becomes null."""

    centres: dict[str, float | None]
    spreads: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = {
            name: f"(double({quoted(name)}) - {literal(mean)}) / {literal(self.spreads[name])}"
            for name, mean in self.centres.items()
        }
        return with_columns(dataset, scaled)


@dataclass(eq=False)
class Standardizer(Step):
    """Learns means and population standard deviations, ignoring nulls. Constants get scale 1."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        moments = aggregate(
            melt(dataset, self.columns).filter(is_finite("value")),
            ["feature"],
            "IF(min(value) = max(value), min(value), avg(value)) AS centre",
            "IF(min(value) < max(value), stddev_pop(value), NULL) AS spread",
        ).collect()
        return StandardizerModel(
            dict.fromkeys(self.columns) | {row.feature: row.centre for row in moments},
            dict.fromkeys(self.columns, 1.0)
            | {row.feature: row.spread or 1.0 for row in moments},
        )
