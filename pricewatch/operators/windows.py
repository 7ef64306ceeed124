"""Sliding event-time window statistics per item: sum, count and latest price.

Windows are ``[e - W, e)`` for every window end ``e`` that is a multiple of
the slide ``S`` since the epoch (UTC).  A price at ``t`` belongs to the
``k = W / S`` windows ending after it.  One row is produced per key and
window that holds at least one price: ``total``, ``n`` and ``lastAvg``, the
price with the greatest ordering tuple (event time, then arrival).

The plan never copies a price into its ``k`` windows (``F.window`` would, and
so would ``explode(sequence(...))``; at a 7-day window that is 2,016 copies).
Instead ("No Pane, No Gain", Li et al., SIGMOD Record 2005):

1. aggregate prices per key and slide-sized pane - a partial aggregate, so a
   hot item collapses map-side before the shuffle;
2. emit each pane once as an *add* at its own index and once as a *drop*
   ``k`` panes later;
3. per key, in pane order, running sums of the adds and drops give the
   statistics of the window ending at each change point, and the last
   non-NULL pane maximum gives the latest price;
4. each change point is expanded to the window ends up to the next change.

Step 3 shuffles only the panes by key and makes their adds and drops where they
arrive, so one hot item costs at most one row per pane.  Running sums add each
pane once and subtract it once, so every partial sum is a real window total
and cannot overflow unless a window total does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.arithmetic import window_mean
from pricewatch.functions.keys import floor_div


def pane_stats(
    prices: DataFrame,
    slide: str = config.SLIDE,
    keys: Sequence[str] = ("item",),
    order: Sequence[str] = ("event_ts", "seq"),
    tasks: int | None = None,
) -> DataFrame:
    """Per key and pane of one slide: ``pane, total, n, latest`` (latest by ``order``).

    ``tasks`` sets how many tasks share the panes, else the session does.
    """
    slide_us = config.duration_micros(slide)
    placed = prices.withColumn("pane", floor_div(F.unix_micros("event_ts"), slide_us))
    if tasks:
        placed = placed.repartition(tasks, *keys, "pane")
    return placed.groupBy(*keys, "pane").agg(
        F.sum("price").alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct(*order, "price"))["price"].alias("latest"),
    )


def stats_from_panes(
    panes: DataFrame,
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    keys: Sequence[str] = ("item",),
    tasks: int | None = None,
) -> DataFrame:
    """Combine pane statistics into sliding-window rows ``keys, window_end, total, n, lastAvg``.

    ``tasks`` sets how many tasks share the keys, else the session does.
    """
    slide_us, k = config.panes_per_window(window, slide)
    if k == 1:
        return panes.select(
            *keys,
            F.timestamp_micros((F.col("pane") + 1) * slide_us).alias("window_end"),
            "total",
            "n",
            F.col("latest").alias("lastAvg"),
        )
    # Each pane yields its add and its drop in one pass (no union, so the
    # input is computed once), after the panes of a key have been brought together.
    panes = panes.repartition(*([tasks] if tasks else []), *keys)
    add = F.struct(
        F.col("pane").alias("q"), F.col("total"), F.col("n"), F.col("latest"), F.lit(1).alias("__kind")
    )
    drop = F.struct(
        (F.col("pane") + k).alias("q"),
        (-F.col("total")).alias("total"),
        (-F.col("n")).alias("n"),
        F.lit(None).cast("bigint").alias("latest"),
        F.lit(0).alias("__kind"),
    )
    events = panes.select(*keys, F.inline(F.array(add, drop)))
    ordered = Window.partitionBy(*keys).orderBy("q", "__kind")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = events.select(
        *keys,
        "q",
        F.sum("total").over(running).alias("total"),
        F.sum("n").over(running).alias("n"),
        F.last("latest", ignorenulls=True).over(running).alias("lastAvg"),
        F.lead("q").over(ordered).alias("__next"),
    )
    live = steps.where((F.col("__next") > F.col("q")) & (F.col("n") > 0))
    expanded = live.select(
        *keys, F.explode(F.sequence(F.col("q"), F.col("__next") - 1)).alias("__last_pane"), "total", "n", "lastAvg"
    )
    return expanded.select(
        *keys,
        F.timestamp_micros((F.col("__last_pane") + 1) * slide_us).alias("window_end"),
        "total",
        "n",
        "lastAvg",
    )


def window_stats(
    prices: DataFrame,
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    keys: Sequence[str] = ("item",),
    order: Sequence[str] = ("event_ts", "seq"),
    tasks: int | None = None,
) -> DataFrame:
    """Sliding-window ``total``, ``n`` and ``lastAvg`` per key and window end.

    ``prices`` needs ``keys``, ``event_ts``, ``price`` and the ``order``
    columns, which must identify a price within a key.  For many prices, ``tasks`` spreads the
    work over more tasks than the session's shuffles have.
    """
    return stats_from_panes(pane_stats(prices, slide, keys, order, tasks), window, slide, keys, tasks)


def with_window_mean(stats: DataFrame) -> DataFrame:
    """Add ``accumAvg``: the truncated mean of the window's prices."""
    return stats.withColumn("accumAvg", window_mean(F.col("total"), F.col("n")))


def tumbling_stats(
    prices: DataFrame,
    width: str = "60 minutes",
    keys: Sequence[str] = ("item",),
    order: Sequence[str] = ("event_ts", "seq"),
) -> DataFrame:
    """Non-overlapping windows (window equal to slide) with ``accumAvg``."""
    return with_window_mean(window_stats(prices, width, width, keys, order))
