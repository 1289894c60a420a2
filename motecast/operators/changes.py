"""Detect device-day changes caused by new readings: revised means, and raised or cleared alerts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from motecast.functions.literals import build_named_struct, text_literal
from motecast.measures import MEASURES
from motecast.operators.daily import DEVICE_DAY_KEYS
from motecast.operators.particles import SUSPECT_PERCENT_HIGHER


@dataclass(frozen=True)
class AlertRule:
    """An alert that is active while ``counter`` exceeds ``percent`` percent of a device-day's readings.

    The day must have at least ``min_readings``, since the percentage is unreliable for small samples.
    """

    name: str
    counter: str
    percent: float = 0
    min_readings: int = 1

    def holds(self, counters: str) -> str:
        """Return a SQL predicate for whether the alert is active for a struct of quality counters (false if null)."""
        flagged = f"{counters}.{self.counter}"
        total = f"{counters}.n_readings"
        return f"(({total} >= {self.min_readings} AND 100 * {flagged} > {self.percent} * {total}) IS TRUE)"


DEFAULT_ALERT_RULES = (
    AlertRule("very_high_pm25", "pm25_over_200"),
    AlertRule("very_high_pm10", "pm10_over_200"),
    AlertRule(
        "swapped_particles", "pm25_above_pm10", SUSPECT_PERCENT_HIGHER, min_readings=10
    ),
    AlertRule("out_of_range", "n_out_of_range", 5, min_readings=10),
)


def join_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Left join ``after`` to ``before`` on device-day, with each side as a struct. ``before`` is null for new keys."""
    before_structs = before.selectExpr(*DEVICE_DAY_KEYS, "struct(*) AS before")
    return after.selectExpr(*DEVICE_DAY_KEYS, "struct(*) AS after").join(
        before_structs, DEVICE_DAY_KEYS, "left"
    )


def detect_revisions(averages: DataFrame) -> DataFrame:
    """Return one row per changed mean, given daily averages joined by ``join_before_after``.

    ``n_late`` readings changed the mean from ``previous`` to ``revised``; ``sample_count`` is the new total.
    Means that are unchanged at two decimal places produce no row.
    """
    mean_structs = [
        build_named_struct(
            {
                "measure": text_literal(name),
                "previous": f"before.{name}",
                "revised": f"after.{name}",
            }
        )
        for name in MEASURES
    ]
    return averages.selectExpr(
        *DEVICE_DAY_KEYS,
        f"inline(array({', '.join(mean_structs)}))",
        "after.sample_count - coalesce(before.sample_count, 0) AS n_late",
        "after.sample_count",
    ).where("previous IS DISTINCT FROM revised")


def detect_alert_events(
    counters: DataFrame, rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return each ``raised`` or ``cleared`` alert with its counts, given counters joined by ``join_before_after``."""

    def build_event_struct(rule: AlertRule) -> str:
        was_active = rule.holds("before")
        is_active = rule.holds("after")
        event = f"CASE WHEN {was_active} = {is_active} THEN NULL WHEN {is_active} THEN 'raised' ELSE 'cleared' END"
        return build_named_struct(
            {
                "alert": text_literal(rule.name),
                "event": event,
                "n_flagged": f"after.{rule.counter}",
            }
        )

    events = counters.selectExpr(
        *DEVICE_DAY_KEYS,
        f"inline(array({', '.join(map(build_event_struct, rules))}))",
        "after.n_readings",
    )
    return events.where("event IS NOT NULL")
