"""Physically plausible ranges for each measure, and default forecasts for devices without history."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from motecast.functions.literals import double_literal, build_lookup_expr
from motecast.measures import GASES, MEASURES

FALLBACK_DEFAULT_FORECAST = 50.0


@dataclass(frozen=True)
class Limits:
    """Valid ranges and default forecasts by measure. A measure without a range is unbounded.

    There is at most one entry per measure, so limits are inlined into query plans as literals to avoid a join.
    """

    ranges: Mapping[str, tuple[float, float]]
    default_forecasts: Mapping[str, float] = field(default_factory=dict)

    def is_below(self, measure: str, value: str | None = None) -> str:
        """Check whether ``value`` (by default the measure's column) is below the lower bound."""
        if measure not in self.ranges:
            return "false"
        return f"{value or measure} < {double_literal(self.ranges[measure][0])}"

    def is_outside(self, measure: str, value: str | None = None) -> str:
        """Check whether ``value`` is out of range. Both bounds are inclusive."""
        if measure not in self.ranges:
            return "false"
        return f"({self.is_below(measure, value)} OR {value or measure} > {double_literal(self.ranges[measure][1])})"

    def any_outside(self) -> str:
        """Check whether any measure in the row is out of range."""
        return f"({' OR '.join(self.is_outside(measure) for measure in MEASURES)})"

    def clip(self, measure: str, value: str | None = None) -> str:
        """Clip ``value`` to the measure's range, preserving nulls."""
        value = value or measure
        if measure not in self.ranges:
            return value
        lower, upper = map(double_literal, self.ranges[measure])
        return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"

    def clip_gas(self, value: str) -> str:
        """Clip ``value`` to the range of the gas in the row's ``gas`` column."""
        return build_lookup_expr(
            "gas", {gas: self.clip(gas, value) for gas in GASES}, otherwise=value
        )

    def default_forecast(self) -> str:
        """Look up the default forecast for the row's ``gas`` column, used when a series has no history."""
        defaults = {
            gas: self.default_forecasts.get(gas, FALLBACK_DEFAULT_FORECAST)
            for gas in GASES
        }
        return build_lookup_expr(
            "gas", {gas: double_literal(value) for gas, value in defaults.items()}
        )


# Plausible ranges and default forecasts for fleets without their own limits table.
STANDARD_LIMITS = Limits(
    ranges={
        "so2": (0, 1000),
        "pm25": (0, 500),
        "pm10": (0, 500),
        "no2": (0, 1000),
        "nh3": (0, 100),
        "co": (0, 50),
        "o3": (0, 300),
        "temperature": (-40, 60),
        "humidity": (0, 100),
        "pressure": (900, 1100),
        "aqi": (0, 500),
    },
    default_forecasts={
        "pm25": 50,
        "pm10": 60,
        "so2": 100,
        "no2": 50,
        "nh3": 5,
        "co": 0.5,
        "o3": 30,
    },
)
