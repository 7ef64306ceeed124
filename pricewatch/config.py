"""Default settings of the monitor and helpers for durations."""

from __future__ import annotations

import re

# Monitor settings: a 3-hour window sliding every 5 minutes, alerting on a
# move of more than 10% against the window mean.
WINDOW = "180 minutes"
SLIDE = "5 minutes"
THRESHOLD = 0.1

# The business-case window: 7 days, sliding every 5 minutes, alerting at 30%.
LONG_WINDOW = "7 days"
LONG_THRESHOLD = 0.3

# Names used on the wire and in the notification index.
TOPIC = "auction-topic"
NOTIFICATION_INDEX = "auction/notification"
SUMMARY_TYPE = "auction-item-batch"
ALERT_TYPE = "auction-notification"
SLOPE_DOWN = "negative"
SLOPE_UP = "positive"

_UNITS_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(text: str) -> int:
    """Parse a duration such as ``"180 minutes"`` or ``"7 days"`` into microseconds."""
    total = 0
    parts = re.findall(r"(\d+)\s*([a-zA-Z]+)", text)
    if not parts:
        raise ValueError(f"cannot parse duration {text!r}")
    for amount, unit in parts:
        unit = unit.lower().rstrip("s")
        if unit not in _UNITS_MICROS:
            raise ValueError(f"unknown unit {unit!r} in duration {text!r}")
        total += int(amount) * _UNITS_MICROS[unit]
    return total


def panes_per_window(window: str, slide: str) -> tuple[int, int]:
    """Return ``(slide_micros, k)`` where the window spans ``k`` slides exactly."""
    w, s = duration_micros(window), duration_micros(slide)
    if s <= 0 or w < s or w % s:
        raise ValueError(f"window {window!r} must be a positive multiple of slide {slide!r}")
    return s, w // s
