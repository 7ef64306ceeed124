"""The snapshot ingest as a continuous job over polls arriving as files.

Polls stream in; bodies and feeds are lookups that land before the polls
naming them.  Per micro-batch:

1. manifests are decoded (stateless) and their first file taken;
2. each feed's polls are assessed against its freshness mark, kept in the
   checkpointed state store (``freshness.assess_polls``);
3. in ``foreachBatch``, fresh files are checked against the feed's allowed
   text, looked up among the bodies by URL and version, decoded strictly and
   flattened; listings and rejects are written to ``batch_id=N`` folders, so
   a replayed batch replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.functions.keys import utc_date
from pricewatch.operators import manifests as M
from pricewatch.operators import snapshots as S
from pricewatch.operators.messages import publish_messages
from pricewatch.plans.ingest import URL_REFUSED, reject_rows, assess_snapshots
from pricewatch.schemas import LISTING_COLUMNS
from pricewatch.sources.paths import shared_dir
from pricewatch.sources.topic import write_topic_files
from pricewatch.streaming.freshness import assess_polls


def decoded_first_files(polls: DataFrame) -> DataFrame:
    """Decoded polls with their first file (NULL when rejected or without files)."""
    decoded = M.decode_manifests(polls.select("feed", "seq", "received_at", "body"))
    first = F.get(F.col("files"), 0)
    return decoded.select(
        "feed", "seq", "received_at", first["url"].alias("url"), first["lastModified"].alias("lastModified"),
        "reject_reason",
    )


def ingest_batch(
    feeds: DataFrame,
    read_bodies: Callable[[], DataFrame],
    listings_path: str,
    rejects_path: str,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` step: resolve, decode and write one micro-batch of assessed polls.

    ``read_bodies`` opens the bodies table anew for each micro-batch, so documents that landed
    after the query started are found.  Only the span of versions that the batch names is read.
    ``publish`` is called with each micro-batch's listings and number; it must replace what an
    earlier try of the same batch sent.
    """

    def run(assessed: DataFrame, batch_id: int) -> None:
        shared_dir(assessed.sparkSession)  # sets the checkpoint folder when the session has none
        assessed = assessed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fresh = assessed.where("fresh").select("feed", "seq", "received_at", "url", "lastModified")
            checked = M.check_urls(fresh, feeds)
            low, high = fresh.agg(F.min("lastModified"), F.max("lastModified")).first()
            bodies = read_bodies().where(F.col("lastModified").between(F.lit(low), F.lit(high)))
            # Both tables below come from the decoded snapshots; they are decoded once.
            snaps = assess_snapshots(checked.where("allowed_ok").drop("allowed_ok"), bodies).checkpoint(eager=True)
            listings = S.flatten_listings(snaps, keys=("feed", "seq")).select(*LISTING_COLUMNS)
            rejects = (
                reject_rows(assessed.where(F.col("reject_reason").isNotNull()), F.col("reject_reason"), False)
                .unionByName(reject_rows(checked.where(~F.col("allowed_ok")), F.lit(URL_REFUSED)))
                .unionByName(reject_rows(snaps.where(F.col("reject_reason").isNotNull()), F.col("reject_reason")))
            )
            batch = f"batch_id={batch_id}"
            (
                listings.withColumn("event_date", utc_date(F.col("event_ts")))
                .write.mode("overwrite").partitionBy("event_date")
                .parquet(os.path.join(listings_path, batch))
            )
            rejects.write.mode("overwrite").parquet(os.path.join(rejects_path, batch))
            if publish is not None:
                publish(listings, batch_id)
        finally:
            assessed.unpersist()

    return run


def start_ingest(
    polls_stream: DataFrame,
    feeds: DataFrame,
    read_bodies: Callable[[], DataFrame],
    listings_path: str,
    rejects_path: str,
    checkpoint: str,
    publish: Callable[[DataFrame, int], None] | None = None,
):
    """The stream writer of the continuous ingest (not yet started)."""
    assessed = assess_polls(decoded_first_files(polls_stream))
    return (
        assessed.writeStream.foreachBatch(ingest_batch(feeds, read_bodies, listings_path, rejects_path, publish))
        .option("checkpointLocation", checkpoint)
    )


def topic_publisher(folder: str) -> Callable[[DataFrame, int], None]:
    """Publish each micro-batch's listings to a topic folder, one message per item and snapshot."""

    def publish(listings: DataFrame, batch_id: int) -> None:
        write_topic_files(publish_messages(listings), folder, batch_id, headers=("feed", "seq"))

    return publish


def read_stream_listings(spark: SparkSession, listings_path: str) -> DataFrame:
    return spark.read.parquet(listings_path).select(*LISTING_COLUMNS)


def read_stream_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Rejects of all batches; a poll landed twice in different batches counts once."""
    return spark.read.parquet(rejects_path).drop("batch_id").dropDuplicates(["feed", "seq"])
