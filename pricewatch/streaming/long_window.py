"""The 7-day window kept current on a live stream, with its closed 5-minute panes and its alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.arithmetic import window_mean
from pricewatch.operators import alerts as AL
from pricewatch.streaming.pane_windows import pane_windows, window_rows


def long_window_stream(prices: DataFrame, window: str = config.LONG_WINDOW, slide: str = config.SLIDE) -> DataFrame:
    """Closed panes and final window rows of a watermarked price stream (``kind`` tells them apart)."""
    return pane_windows(prices, window, slide)


def long_window_alerts(
    prices: DataFrame,
    window: str = config.LONG_WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.LONG_THRESHOLD,
) -> DataFrame:
    """Alerts of a watermarked price stream against its long window's mean, with ``doc_id``.

    Each alert comes out once, when its window has closed.
    """
    stats = window_rows(long_window_stream(prices, window, slide))
    return AL.with_doc_id(AL.threshold_alerts(AL.price_changes(stats, infinite_drops=False), threshold))


def split_batch(panes_path: str, windows_path: str):
    """``foreachBatch`` sink: closed panes and window rows to their tables, idempotent per batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            batch = f"batch_id={batch_id}"
            df.where("kind = 'pane'").select(
                "item", F.timestamp_micros("end_us").alias("pane_end"), "total", "n", F.col("latest").alias("lastAvg")
            ).write.mode("overwrite").parquet(os.path.join(panes_path, batch))
            df.where("kind = 'window'").select(
                "item", F.timestamp_micros("end_us").alias("window_end"), "total", "n",
                F.col("latest").alias("lastAvg"), window_mean(F.col("total"), F.col("n")).alias("accumAvg"),
            ).write.mode("overwrite").parquet(os.path.join(windows_path, batch))
        finally:
            df.unpersist()

    return write


def read_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    return spark.read.parquet(windows_path).select("item", "window_end", "total", "n", "lastAvg", "accumAvg")
