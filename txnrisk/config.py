"""Configuration for the fraud rules and anomaly injection."""

from dataclasses import dataclass

VELOCITY = "VELOCITY"
IMPOSSIBLE_GEO = "IMPOSSIBLE_GEO"
AMOUNT_ANOMALY = "AMOUNT_ANOMALY"

# Alert reasons, in the order of their enum index in binary alert records.
REASONS = (VELOCITY, IMPOSSIBLE_GEO, AMOUNT_ANOMALY)

# Short name of each rule, as used in column names such as `geo_alert`.
RULE_NAMES = {VELOCITY: "velocity", AMOUNT_ANOMALY: "amount", IMPOSSIBLE_GEO: "geo"}

MAX_WINDOW_MINUTES = 1_000_000

# Key for the persisted window length of a deployment's incremental loads and streaming detector, which share state.
RULES_WINDOW_KEY = "rules.window_minutes"


@dataclass(frozen=True)
class RuleSettings:
    """Parameters for the three fraud rules. An extreme value effectively disables the corresponding rule.

    Attributes:
        velocity_threshold: minimum number of transactions in one window that triggers the velocity rule.
        window_minutes: length of the epoch-aligned velocity windows.
        z_threshold: the amount rule triggers beyond this many standard deviations from the account's mean.
        max_travel_minutes: the travel rule triggers when the country changes in fewer whole minutes than this.
    """

    velocity_threshold: int = 5
    window_minutes: int = 2
    z_threshold: float = 3.0
    max_travel_minutes: int = 60

    def __post_init__(self) -> None:
        if not 1 <= self.window_minutes <= MAX_WINDOW_MINUTES:
            raise ValueError(
                f"window_minutes must be from 1 to {MAX_WINDOW_MINUTES}, not {self.window_minutes}"
            )


DEFAULT_RULES = RuleSettings()


@dataclass(frozen=True)
class InjectionSettings:
    """Fractions of transactions that receive an injected amount or location anomaly, and the sampling seed."""

    amount_rate: float = 0.02
    geo_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.amount_rate <= 1 and 0 <= self.geo_rate <= 1):
            raise ValueError("injection rates must be from 0 to 1")


DEFAULT_INJECTION = InjectionSettings()
