"""Window summaries, price changes, alerts and the notification feed.

A summary is written for every item and window.  An alert is added when the
latest price differs from the window mean by more than the threshold; it
repeats at every slide while the condition holds.  Every document is stamped
with its window end, so reruns give identical output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions import arithmetic as A
from pricewatch.functions.keys import notification_doc_id
from pricewatch.operators.windows import with_window_mean


def window_summaries(stats: DataFrame, keys: Sequence[str] = ("item",)) -> DataFrame:
    """One summary per key and window: ``accumAvg, lastAvg, notificationType, timeStamp``."""
    s = with_window_mean(stats)
    return s.select(
        *keys, "accumAvg", "lastAvg", F.lit(config.SUMMARY_TYPE).alias("notificationType"),
        F.col("window_end").alias("timeStamp"),
    )


def price_changes(stats: DataFrame, keys: Sequence[str] = ("item",), infinite_drops: bool = True) -> DataFrame:
    """Per key and window: ``timeStamp, accumAvg, lastAvg, change`` (NULL for 0 against 0).

    Against a zero mean, a negative latest price is an infinite drop, or NULL without
    ``infinite_drops``.
    """
    s = with_window_mean(stats)
    return s.select(
        *keys,
        F.col("window_end").alias("timeStamp"),
        "accumAvg",
        "lastAvg",
        A.price_change(F.col("accumAvg"), F.col("lastAvg"), infinite_drops).alias("change"),
    )


def _slope(change: Column) -> Column:
    return F.when(change < 0, F.lit(config.SLOPE_DOWN)).otherwise(F.lit(config.SLOPE_UP))


def _alert_columns(keys: Sequence[str]) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        A.change_percent(F.col("change")).alias("percentageIncrease"),
        _slope(F.col("change")).alias("slope"),
        F.col("accumAvg"),
        F.col("lastAvg"),
        F.lit(config.ALERT_TYPE).alias("notificationType"),
        F.col("timeStamp"),
    ]


def price_drop_alerts(changes: DataFrame, threshold: float = config.THRESHOLD, keys: Sequence[str] = ("item",)) -> DataFrame:
    """Windows whose latest price is more than ``threshold`` below the mean, strictly."""
    return changes.where(A.is_drop(F.col("change"), threshold)).select(*_alert_columns(keys))


def price_rise_alerts(changes: DataFrame, threshold: float = config.THRESHOLD, keys: Sequence[str] = ("item",)) -> DataFrame:
    """Windows whose latest price is more than ``threshold`` above the mean, strictly."""
    return changes.where(A.is_rise(F.col("change"), threshold)).select(*_alert_columns(keys))


def threshold_alerts(changes: DataFrame, threshold: float, keys: Sequence[str] = ("item",)) -> DataFrame:
    """Drops and rises together."""
    c = F.col("change")
    return changes.where(A.is_drop(c, threshold) | A.is_rise(c, threshold)).select(*_alert_columns(keys))


def _documents(changes: DataFrame, threshold: float) -> tuple[Column, Column, Column]:
    c = F.col("change")
    is_alert = A.is_drop(c, threshold) | A.is_rise(c, threshold)
    summary = F.struct(
        F.lit(None).cast("int").alias("percentageIncrease"),
        F.lit(None).cast("string").alias("slope"),
        F.col("accumAvg"),
        F.col("lastAvg"),
        F.lit(config.SUMMARY_TYPE).alias("notificationType"),
        F.col("timeStamp"),
    )
    alert = F.struct(
        A.change_percent(c).alias("percentageIncrease"),
        _slope(c).alias("slope"),
        F.col("accumAvg"),
        F.col("lastAvg"),
        F.lit(config.ALERT_TYPE).alias("notificationType"),
        F.col("timeStamp"),
    )
    return summary, alert, is_alert


def with_doc_id(docs: DataFrame) -> DataFrame:
    """Add ``doc_id``, which stays the same whenever a window's document is made again."""
    return docs.withColumn("doc_id", notification_doc_id(F.col("item"), F.col("timeStamp"), F.col("notificationType")))


def notification_feed(stats: DataFrame, threshold: float = config.THRESHOLD, doc_ids: bool = True) -> DataFrame:
    """Summaries and alerts as one feed of documents, in a single pass over the statistics.

    Each window yields its summary and, when it alerts, one alert; the two are
    emitted with ``inline`` over a two-element array, so the aggregate feeding
    both runs once.  ``doc_id`` is a hash of item, window end and type.
    """
    summary, alert, is_alert = _documents(price_changes(stats), threshold)
    docs = price_changes(stats).select(
        "item", F.inline(F.array_compact(F.array(summary, F.when(is_alert, alert)))),
    )
    docs = docs.select(
        "item", "percentageIncrease", "slope", "accumAvg", "lastAvg", "notificationType", "timeStamp"
    )
    return with_doc_id(docs) if doc_ids else docs


def monitor_rows(stats: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """One document per window: the alert when it alerts, else the summary.

    A negative latest price against a zero mean is no alert here.  Columns: ``item, timeStamp,
    accumAvg, lastAvg, slope, percentageIncrease, notificationType``.
    """
    changes = price_changes(stats, infinite_drops=False)
    summary, alert, is_alert = _documents(changes, threshold)
    doc = F.when(is_alert, alert).otherwise(summary)
    out = changes.select("item", doc.alias("d"))
    return out.select(
        "item",
        F.col("d.timeStamp").alias("timeStamp"),
        F.col("d.accumAvg").alias("accumAvg"),
        F.col("d.lastAvg").alias("lastAvg"),
        F.col("d.slope").alias("slope"),
        F.col("d.percentageIncrease").alias("percentageIncrease"),
        F.col("d.notificationType").alias("notificationType"),
    )


def notification_time(stats: DataFrame, window: str = config.WINDOW) -> DataFrame:
    """Per item and window: ``window_start`` and ``timeStamp`` (the window end)."""
    w_us = config.duration_micros(window)
    return stats.select(
        "item",
        F.timestamp_micros(F.unix_micros("window_end") - w_us).alias("window_start"),
        F.col("window_end").alias("timeStamp"),
    )
