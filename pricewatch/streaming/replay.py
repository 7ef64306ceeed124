"""Run a continuous job over finite history, and idempotent micro-batch sinks.

A backfill or a test feeds landed history to the same streaming query that
runs live: the files are landed in the query's source folder, the query runs
with ``availableNow`` (one or more micro-batches, then it stops), and a
*sentinel* record far in the future is appended and the query run again.  The
sentinel moves the watermark past every real window, so append-mode outputs
emit all of them; its own windows never close, so it never shows in output.
Each run restarts from the checkpoint, which is also how a live query resumes
after a stop.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricewatch import config, schemas
from pricewatch.functions.keys import item_to_key

SENTINEL_TIME = datetime(2200, 1, 1, tzinfo=timezone.utc)
SENTINEL_ITEM = -1
SENTINEL_VALUE = (
    '[{"auc":0,"item":-1,"owner":"","ownerRealm":"","bid":0,"buyout":0,'
    '"quantity":1,"timeLeft":"","rand":0,"seed":0,"context":0}]'
)


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another state store.

    Window and deduplication state grows with items and windows; RocksDB keeps
    it off the JVM heap and commits incrementally.  A checkpoint keeps the
    provider it was created with, so a restarted query is unaffected.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current in (None, "", DEFAULT_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def land(df: DataFrame, folder: str) -> None:
    """Append rows to a stream's source folder as new files."""
    df.write.mode("append").parquet(folder)


def sentinel_message(spark: SparkSession, topic: str = config.TOPIC) -> DataFrame:
    """A valid one-listing message far in the future, keyed by item -1."""
    from pyspark.sql import functions as F

    row = spark.createDataFrame(
        [(SENTINEL_ITEM, SENTINEL_VALUE, topic, 0, 0, SENTINEL_TIME)],
        "item long, text string, topic string, partition int, offset long, timestamp timestamp",
    )
    return row.select(
        item_to_key(F.col("item")).alias("key"),
        F.encode("text", "UTF-8").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available, then stop; raise if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def batch_writer(path: str, partition_col: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that writes batch ``N`` to ``path/batch_id=N``, replacing it.

    A micro-batch replayed after a failure overwrites its own folder, so the
    table never holds a batch twice.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches written by ``batch_writer``, without the batch column; None when empty."""
    from pricewatch.sources.sinks import try_read

    df = try_read(spark, path)
    return None if df is None else df.drop("batch_id")


def replay_messages(
    spark: SparkSession,
    messages: DataFrame,
    landing: str,
    start: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Feed ``messages`` through a streaming job to completion.

    ``start`` builds the job's writer (with its checkpoint) from the source
    stream.  The history is landed and processed, then a sentinel closes every
    window in a second run from the same checkpoint.
    """
    land(messages, landing)
    source = spark.readStream.schema(schemas.MESSAGES).parquet(landing)
    run_available_now(start(source))
    land(sentinel_message(spark), landing)
    source = spark.readStream.schema(schemas.MESSAGES).parquet(landing)
    run_available_now(start(source))
