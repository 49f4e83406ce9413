"""Configuration for a churn study."""

from dataclasses import asdict, dataclass

_ZERO_ALLOWED_FIELDS = (
    "embargo_months",
    "false_alarm_cost",
    "missed_churner_cost",
    "seed",
    "training_tasks",
)


@dataclass(frozen=True)
class Settings:
    """Study parameters.

    Attributes:
        horizon_days: A snapshot is labelled as churn if a cease follows within this many days.
        lookback_months: Calendar months of call and usage history in each snapshot's features.
        train_months: Months in a backtest fold's training window.
        embargo_months: Months excluded between training and test, so that no training label
            window overlaps the test month.
        false_alarm_cost: Cost of contacting a customer who would have stayed (false positive).
        missed_churner_cost: Cost of not contacting a customer who churns (false negative).
        seed: Seed for all random operations.
        max_trees: Maximum number of trees in a boosted model.
        max_bins: Maximum number of bins per feature when a boosted model searches for splits.
        training_tasks: Number of tasks per training pass. 0 derives it from the number of
            training rows and cores. Any other value makes training reproducible across clusters.
        call_list_size: Number of customers on the exported call list.
    """

    horizon_days: int = 90
    lookback_months: int = 3
    train_months: int = 12
    embargo_months: int = 3
    false_alarm_cost: int = 6
    missed_churner_cost: int = 300
    seed: int = 42
    max_trees: int = 300
    max_bins: int = 255
    training_tasks: int = 0
    call_list_size: int = 1000

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            minimum = 0 if name in _ZERO_ALLOWED_FIELDS else 1
            if value < minimum:
                raise ValueError(f"{name} must be at least {minimum}, got {value}")


DEFAULTS = Settings()
