"""Business rules and model settings. Every job takes these as parameters; the values here are the defaults."""

from dataclasses import dataclass


def _validate_fractions(settings: object, *names: str) -> None:
    for name in names:
        if not 0 <= getattr(settings, name) <= 1:
            raise ValueError(
                f"{name} must lie between 0 and 1, got {getattr(settings, name)}"
            )


@dataclass(frozen=True)
class Bins:
    """Labelled, left-closed intervals: a value equal to an edge belongs to the bin above it."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("bins need rising edges and one more label than edges")


# Age, utilization and delinquency buckets used to group the reports.
AGE_BINS = Bins((30, 45, 60), ("under_30", "30_44", "45_59", "60_plus"))
UTILIZATION_BINS = Bins((0.30, 0.70), ("Low (<30%)", "Medium (30-70%)", "High (>70%)"))
DELINQUENCY_BUCKETS = ("0", "1-2", "3-5", "6+")

# Risk tiers in ascending order of risk.
LOW, MEDIUM, HIGH = TIERS = ("Low", "Medium", "High")

# Synthetic durations are capped at the label's two-year observation window.
OBSERVATION_MONTHS = 24


@dataclass(frozen=True)
class CleaningRules:
    """The quantile used to cap ratios and the data-entry sentinel codes found in late-payment counts."""

    cap_quantile: float = 0.99
    late_codes: tuple[int, ...] = (96, 98)

    def __post_init__(self) -> None:
        _validate_fractions(self, "cap_quantile")


@dataclass(frozen=True)
class TierPolicy:
    """Score quantiles that define the lower bounds of the Medium and High tiers."""

    medium_quantile: float = 0.70
    high_quantile: float = 0.90

    def __post_init__(self) -> None:
        _validate_fractions(self, "medium_quantile", "high_quantile")
        if self.medium_quantile > self.high_quantile:
            raise ValueError("the Medium tier cannot begin above the High tier")

    @property
    def quantiles(self) -> list[float]:
        return [self.medium_quantile, self.high_quantile]


@dataclass(frozen=True)
class Training:
    """Holdout split settings and hyperparameters for the logistic baseline and gradient-boosted trees."""

    holdout_share: float = 0.20
    seed: int = 42
    logistic_iterations: int = 1000
    logistic_tolerance: float = 1e-6
    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    min_leaf_weight: float = 5.0
    max_bins: int = 32

    def __post_init__(self) -> None:
        _validate_fractions(
            self, "holdout_share", "learning_rate", "row_share", "feature_share"
        )


@dataclass(frozen=True)
class OutreachAssumptions:
    """Assumed cost and effectiveness of outreach. These are planning estimates, not measured recoveries.

    The data has no balances, so ``balance_months`` of debt payments are used as a proxy. A debt ratio at or
    above ``debt_ratio_limit`` is assumed to be a dollar amount rather than a ratio and gets no balance estimate.
    """

    cost_per_attempt: float = 15.0
    attempts: int = 2
    contact_fraction: float = 1.0
    success_rate: float = 0.20
    loss_given_default: float = 0.70
    balance_months: int = 6
    debt_ratio_limit: float = 5.0

    def __post_init__(self) -> None:
        _validate_fractions(
            self, "contact_fraction", "success_rate", "loss_given_default"
        )
