"""Find item messages that never reached the topic and publish them again.

A send can fail for good after its retries.  The listings archive still holds every snapshot, so
the messages that should exist are known without any record of the failures.  Topic and archive
are compared by feed, snapshot, time and item alone; listings are encoded only for lost messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators.messages import publish_messages
from pricewatch.sources.sinks import try_read
from pricewatch.sources.topic import published_messages, write_topic_files

MESSAGE_KEY = ["feed", "seq", "event_ts", "item"]


def lost_listings(listings: DataFrame, published: DataFrame) -> DataFrame:
    """Listings whose item message is missing among ``published (feed, seq, timestamp, item)``."""
    there = published.select("feed", "seq", F.col("timestamp").alias("event_ts"), "item")
    lost = listings.select(*MESSAGE_KEY).distinct().join(there, MESSAGE_KEY, "left_anti")
    return listings.join(lost, MESSAGE_KEY, "left_semi")


def republish_lost_messages(spark: SparkSession, listings: DataFrame, topic_dir: str) -> DataFrame:
    """Append the messages that the topic folder lacks as one new batch, and return that batch.

    After it, the topic holds every message of the archive; running it again finds nothing and
    writes nothing.  A run that stops before its batch is complete leaves the topic as it was.
    """
    written = try_read(spark, topic_dir)
    if written is None:
        batch, lost = 0, listings
    else:
        batch = written.agg(F.max("batch")).first()[0] + 1
        lost = lost_listings(listings, published_messages(spark, topic_dir))
        if lost.isEmpty():
            return published_messages(spark, topic_dir).limit(0)
    write_topic_files(publish_messages(lost), topic_dir, batch_id=batch, headers=("feed", "seq"))
    return published_messages(spark, topic_dir, batch)
