"""Base classes for preprocessing steps and step chains.

A step's `fit` is a distributed aggregation that produces a small state, and its `transform` is a
projection. Steps are standard `pyspark.ml` stages that can be added to a `Pipeline` and persisted
with it. Subclasses are dataclasses; a fitted step's fields are its JSON-serializable state.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from holdfast.sources.files import Location


class Step(Estimator):
    """Base estimator for a preprocessing step that is fitted on training data."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStep(Model, MLReadable, MLWritable):
    """Base model that holds a step's fitted state and applies it to a DataFrame."""

    _kinds: ClassVar[dict[str, type["FittedStep"]]] = {}

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        FittedStep._kinds[cls._kind()] = cls

    def __post_init__(self) -> None:
        Model.__init__(self)

    @classmethod
    def _kind(cls) -> str:
        return f"{cls.__module__}.{cls.__name__}"

    def _state(self) -> Any:
        return asdict(self)

    @classmethod
    def _from_state(cls, state: Any) -> "FittedStep":
        return cls(**state)

    def describe(self) -> dict[str, Any]:
        """Serialize the step's class name and state to a dict."""
        return {"class": self._kind(), "state": self._state()}

    @staticmethod
    def restore(metadata: dict[str, Any]) -> "FittedStep":
        """Deserialize a step from the output of `describe`."""
        return FittedStep._kinds[metadata["class"]]._from_state(metadata["state"])

    def write(self) -> MLWriter:
        """Return a writer that saves the state as a single JSON file."""
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads a step saved by `write`."""
        return _StateReader()


class _StateWriter(MLWriter):
    def __init__(self, step: FittedStep) -> None:
        super().__init__()
        self._step = step

    def saveImpl(self, path: str) -> None:
        (Location(self.sparkSession, path) / "metadata").write_json(
            self._step.describe()
        )


class _StateReader(MLReader):
    def load(self, path: str) -> FittedStep:
        return FittedStep.restore(
            (Location(self.sparkSession, path) / "metadata").read_json()
        )


@dataclass(eq=False)
class FittedChain(FittedStep):
    """A sequence of fitted steps, applied in order."""

    steps: list[FittedStep]

    def _state(self) -> list[dict[str, Any]]:
        return [step.describe() for step in self.steps]

    @classmethod
    def _from_state(cls, state: list[dict[str, Any]]) -> "FittedChain":
        return cls([FittedStep.restore(metadata) for metadata in state])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for step in self.steps:
            dataset = step.transform(dataset)
        return dataset


@dataclass(eq=False)
class StepChain(Step):
    """A sequence of steps, each fitted on the output of the preceding steps."""

    steps: Sequence[Step]

    def _fit(self, dataset: DataFrame) -> FittedChain:
        fitted_steps: list[FittedStep] = []
        for step in self.steps:
            if fitted_steps:
                dataset = fitted_steps[-1].transform(dataset)
            fitted_steps.append(step.fit(dataset))
        return FittedChain(fitted_steps)
