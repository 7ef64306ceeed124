"""Named streaming jobs run over landed history: ``(spark, tables_dir) -> DataFrame``.

Each job lands its input as files in a fresh source folder under the
session's shared checkpoint folder, runs the continuous query to completion
with ``availableNow`` (restarting from its checkpoint between runs), and
returns the rows its sink holds at the end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.plans.monitor import read_notifications
from pricewatch.sources import tables
from pricewatch.sources.paths import run_dir, ship_package
from pricewatch.sources.topic import published_messages
from pricewatch.streaming import ingest as SI
from pricewatch.streaming import long_window as LW
from pricewatch.streaming import monitor as SM
from pricewatch.streaming.freshness import assess_polls
from pricewatch.streaming.replay import (
    batch_writer,
    land,
    read_batches,
    replay_messages,
    run_available_now,
    use_rocksdb_state,
)


def _poll_halves(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Polls split at the median seq: earlier polls land first, later ones after a restart."""
    polls = tables.read_polls(spark, tables_dir)
    middle = polls.agg(F.percentile_approx("seq", 0.5)).first()[0]
    if middle is None:
        return [polls]
    return [polls.where(F.col("seq") <= F.lit(middle)), polls.where(F.col("seq") > F.lit(middle))]


def fresh_snapshots_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "fresh_snapshots_stream")
    landing, sink, ckpt = (os.path.join(out, p) for p in ("landing", "fresh", "checkpoint"))
    # Each half is processed by its own run, which restarts from the checkpoint.
    for half in _poll_halves(spark, tables_dir):
        land(half, landing)
        polls = spark.readStream.schema(schemas.POLLS).parquet(landing)
        assessed = assess_polls(SI.decoded_first_files(polls))
        fresh = assessed.where("fresh").select("feed", "seq", "url", "lastModified")
        run_available_now(fresh.writeStream.foreachBatch(batch_writer(sink)).option("checkpointLocation", ckpt))
    return read_batches(spark, sink).select("feed", "seq", "url", "lastModified")


def ingest_snapshots_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "ingest_snapshots_stream")
    landing, ckpt = os.path.join(out, "landing"), os.path.join(out, "checkpoint")
    listings, rejects = os.path.join(out, "listings"), os.path.join(out, "rejects")
    feeds = tables.read_feeds(spark, tables_dir)
    for half in _poll_halves(spark, tables_dir):
        land(half, landing)
        polls = spark.readStream.schema(schemas.POLLS).parquet(landing)
        run_available_now(SI.start_ingest(polls, feeds, lambda: tables.read_bodies(spark, tables_dir), listings, rejects, ckpt))
    return SI.read_stream_listings(spark, listings)


def load_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the item messages of each newly accepted snapshot while polls arrive."""
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "load_topic_stream")
    landing, ckpt, topic = (os.path.join(out, p) for p in ("landing", "checkpoint", "topic"))
    feeds = tables.read_feeds(spark, tables_dir)
    for half in _poll_halves(spark, tables_dir):
        land(half, landing)
        polls = spark.readStream.schema(schemas.POLLS).parquet(landing)
        run_available_now(
            SI.start_ingest(
                polls, feeds, lambda: tables.read_bodies(spark, tables_dir),
                os.path.join(out, "listings"), os.path.join(out, "rejects"), ckpt, SI.topic_publisher(topic),
            )
        )
    return published_messages(spark, topic)


def window_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "window_stats_stream")
    sink, ckpt = os.path.join(out, "stats"), os.path.join(out, "checkpoint")

    def start(source: DataFrame):
        stats = SM.window_stats_stream(SM.stream_prices(source))
        return stats.writeStream.foreachBatch(batch_writer(sink)).option("checkpointLocation", ckpt)

    replay_messages(spark, tables.read_messages(spark, tables_dir), os.path.join(out, "landing"), start)
    return read_batches(spark, sink).select("item", "window_end", "total", "n", "lastAvg")


def price_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "price_monitor")
    sink, ckpt = os.path.join(out, "notifications"), os.path.join(out, "checkpoint")

    def start(source: DataFrame):
        docs = SM.notification_stream(source)
        return docs.writeStream.foreachBatch(batch_writer(sink)).option("checkpointLocation", ckpt)

    replay_messages(spark, tables.read_messages(spark, tables_dir), os.path.join(out, "landing"), start)
    return read_batches(spark, sink).select(*schemas.NOTIFICATION_COLUMNS)


def long_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "long_window_stream")
    panes, windows = os.path.join(out, "panes"), os.path.join(out, "windows")
    ckpt = os.path.join(out, "checkpoint")

    def start(source: DataFrame):
        rows = LW.long_window_stream(SM.stream_prices(source))
        return rows.writeStream.foreachBatch(LW.split_batch(panes, windows)).option("checkpointLocation", ckpt)

    replay_messages(spark, tables.read_messages(spark, tables_dir), os.path.join(out, "landing"), start)
    return LW.read_windows(spark, windows)


def weekly_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts against the 7-day mean, raised while messages stream in."""
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "weekly_alerts_stream")
    sink, ckpt = os.path.join(out, "notifications"), os.path.join(out, "checkpoint")

    def start(source: DataFrame):
        # The id is a hash of other columns and hardly compresses; readers of the table can add it.
        alerts = LW.long_window_alerts(SM.stream_prices(source)).drop("doc_id")
        return alerts.writeStream.foreachBatch(batch_writer(sink)).option("checkpointLocation", ckpt)

    replay_messages(spark, tables.read_messages(spark, tables_dir), os.path.join(out, "landing"), start)
    return read_batches(spark, sink)


def live_notification_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification table as the monitor keeps it current with every micro-batch."""
    ship_package(spark)
    use_rocksdb_state(spark)
    out = run_dir(spark, "live_notification_index")
    landing, index, ckpt = (os.path.join(out, p) for p in ("landing", "index", "checkpoint"))
    land(tables.read_messages(spark, tables_dir), landing)
    source = spark.readStream.schema(schemas.MESSAGES).parquet(landing)
    run_available_now(SM.live_index(source, index).option("checkpointLocation", ckpt))
    return read_notifications(spark, index)
