"""The continuous monitor: item messages in, window statistics and notifications out.

Records are decoded, reduced to prices, and each topic position is counted once
per item in panes of one slide, from which sliding event-time
windows are made.  A window is emitted once, when the watermark passes its
end; a record older than the watermark is dropped as late.  Offsets (or
source files) and pane state live in the checkpoint, so a restarted query
neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricewatch import config
from pricewatch.functions.keys import floor_div, utc_date
from pricewatch.operators import alerts as AL
from pricewatch.operators.messages import decode_messages
from pricewatch.operators.prices import mean_buyout
from pricewatch.operators.windows import stats_from_panes
from pricewatch.plans.monitor import write_notifications
from pricewatch.sources.sinks import upsert_by_key
from pricewatch.streaming.pane_windows import WATERMARK_MARGIN_MS, pane_windows, window_rows


def stream_prices(records: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Prices of a stream of topic records, with a watermark ``delay`` on the record time.

    A record read twice gives its price twice; what follows drops the copies by
    topic position, so JSON values are never shuffled.  Late means earlier than the newest time minus
    ``delay``.  Spark also drops records equal to the watermark, which would lose
    the rest of a snapshot that spans two micro-batches, so it is set 1 ms lower.
    """
    watermarked = records.withWatermark("timestamp", f"{delay} {WATERMARK_MARGIN_MS} milliseconds")
    return mean_buyout(decode_messages(watermarked, distinct=False))


def window_stats_stream(
    prices: DataFrame, window: str = config.WINDOW, slide: str = config.SLIDE
) -> DataFrame:
    """Final ``total, n, lastAvg`` per item and sliding window, once each when it has closed."""
    return window_rows(pane_windows(prices, window, slide))


def open_panes(prices: DataFrame, slide: str = config.SLIDE) -> DataFrame:
    """``total, n, latest`` of every pane of one slide that a micro-batch changes (update mode)."""
    latest = F.max(F.struct("event_ts", "seq", "partition", "price"))
    agg = prices.groupBy("item", F.window("event_ts", slide).alias("w")).agg(
        F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"), latest.alias("__l")
    )
    pane = floor_div(F.unix_micros("w.start"), config.duration_micros(slide))
    return agg.select("item", pane.alias("pane"), "total", "n", F.col("__l.price").alias("latest"))


def changed_windows(panes: DataFrame, changed: DataFrame, window: str = config.WINDOW, slide: str = config.SLIDE) -> DataFrame:
    """Statistics of the windows from each item's first changed pane to the last that holds one.

    ``panes`` has all panes and ``changed`` those that are new.
    """
    slide_us, k = config.panes_per_window(window, slide)
    span = changed.groupBy("item").agg(F.min("pane").alias("__from"), F.max("pane").alias("__to"))
    span = span.withColumnRenamed("item", "__item")
    same = F.col("item").eqNullSafe(F.col("__item"))
    near = F.col("pane").between(F.col("__from") - (k - 1), F.col("__to") + (k - 1))
    stats = stats_from_panes(panes.join(span, same & near, "left_semi"), window, slide)
    last_pane = floor_div(F.unix_micros("window_end"), slide_us) - 1
    return stats.join(span, same & last_pane.between(F.col("__from"), F.col("__to") + (k - 1)), "left_semi")


def notification_stream(
    records: DataFrame,
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.THRESHOLD,
    delay: str = "0 seconds",
) -> DataFrame:
    """The notification feed of a record stream: summaries and alerts with ``doc_id``."""
    return AL.notification_feed(window_stats_stream(stream_prices(records, delay), window, slide), threshold)


def index_writer(
    path: str, window: str = config.WINDOW, slide: str = config.SLIDE, threshold: float = config.THRESHOLD
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that keeps the notification table at ``path`` current.

    It takes the panes that a micro-batch changed and merges them into a table beside the index,
    ``<path>_panes``, from which the windows that hold them are made.  Their documents replace
    earlier ones by ``doc_id``, and alerts that no longer hold are removed.  Repeating a batch
    changes nothing.
    """
    slide_us, k = config.panes_per_window(window, slide)
    panes_path = f"{path.rstrip('/')}_panes"

    def day(pane: Column) -> Column:
        return utc_date(F.timestamp_micros(pane * slide_us))

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()  # comes from the streaming state
        try:
            first, last = changed.agg(F.min(day(F.col("pane") - k)), F.max(day(F.col("pane") + k))).first()
            if first is None:
                return
            upsert_by_key(spark, changed.withColumn("day", day(F.col("pane"))), panes_path, ("item", "pane"), "day")
            panes = spark.read.parquet(panes_path).where(F.col("day").between(F.lit(first), F.lit(last)))
            stats = changed_windows(panes, changed, window, slide)
            write_notifications(spark, AL.notification_feed(stats, threshold), path)
        finally:
            changed.unpersist()

    return write


def live_index(
    records: DataFrame,
    path: str,
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.THRESHOLD,
    delay: str = "0 seconds",
) -> DataStreamWriter:
    """The monitor writing to a notification table in every micro-batch (not yet started).

    Documents appear before their window closes and are corrected as later messages arrive.
    """
    prices = stream_prices(records, delay).dropDuplicatesWithinWatermark(["topic", "partition", "seq"])
    panes = open_panes(prices, slide)
    return panes.writeStream.outputMode("update").foreachBatch(index_writer(path, window, slide, threshold))


def start_monitor(
    records: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.THRESHOLD,
    delay: str = "0 seconds",
):
    """Start the live monitor: a micro-batch every ``trigger``, documents appended per batch.

    ``records`` is a stream with the topic's record schema, for example
    ``sources.topic.stream_topic(spark, servers)``.  Each micro-batch writes
    its documents to ``sink_path/batch_id=N``; a replayed batch replaces its
    own folder, so documents are never duplicated, and offsets and window
    state live in ``checkpoint``.
    """
    from pricewatch.streaming.replay import batch_writer, use_rocksdb_state

    use_rocksdb_state(records.sparkSession)
    docs = notification_stream(records, window, slide, threshold, delay)
    return (
        docs.writeStream.foreachBatch(batch_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )
