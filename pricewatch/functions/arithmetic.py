"""The monitor's arithmetic, with its quirks kept.

* The window mean is a floating-point sum over count, truncated to BIGINT.
* The change is ``lastAvg / accumAvg - 1`` in double, in that order, so a mean
  of 100 and a latest price of 110 give 0.10000000000000009 and alert at 10%.
* A zero mean gives +Infinity when the latest price is positive, -Infinity
  when it is negative, and NULL (never NaN) when it is zero.  Some reports
  leave infinite drops out.
* The reported percentage is the truncated absolute change, capped at the
  integer maximum, and positive for drops too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647


def window_mean(total: Column, n: Column) -> Column:
    return (total.cast("double") / n.cast("double")).cast("bigint")


def price_change(accum_avg: Column, last_avg: Column, infinite_drops: bool = True) -> Column:
    """Relative change of the latest price; a price below a zero mean is NULL without ``infinite_drops``."""
    change = (
        F.when(accum_avg != 0, last_avg.cast("double") / accum_avg.cast("double") - F.lit(1.0))
        .when(last_avg > 0, F.lit(float("inf")))
    )
    return change.when(last_avg < 0, F.lit(float("-inf"))) if infinite_drops else change


def change_percent(change: Column) -> Column:
    return F.least(F.abs(change) * F.lit(100.0), F.lit(float(INT_MAX))).cast("int")


def is_drop(change: Column, threshold: float) -> Column:
    return (change < 0) & (F.abs(change) > F.lit(float(threshold)))


def is_rise(change: Column, threshold: float) -> Column:
    return (change > 0) & (F.abs(change) > F.lit(float(threshold)))
