"""The item topic: read and write records keyed by item.

With the Kafka connector on the classpath the topic is read and written with
``format("kafka")``.  Without it, a folder of Parquet files with the topic's
record schema stands in for the topic; it is the landed copy of the topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config, schemas
from pricewatch.functions.keys import key_to_item
from pricewatch.sources.sinks import try_read


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = config.TOPIC,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Batch read of the whole topic (a replay), with the record schema of ``messages``.

    Offsets are never committed to the broker; a stream keeps them in its
    checkpoint.  An event-time header, when present, replaces the broker time.
    """
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    return _from_kafka(raw)


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = config.TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic; a restarted query resumes from its checkpointed offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .option("enable.auto.commit", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _from_kafka(reader.load())


def _from_kafka(raw: DataFrame) -> DataFrame:
    event_ts = F.expr(
        "try_element_at(filter(headers, h -> h.key = 'event_ts'), 1).value"
    )
    return raw.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.coalesce(F.timestamp_millis(F.conv(F.hex(event_ts), 16, 10).cast("bigint")), F.col("timestamp")).alias("timestamp"),
    )


def with_event_time_header(records: DataFrame) -> DataFrame:
    """Carry ``timestamp`` in an ``event_ts`` header, since the Kafka sink sets its own time."""
    millis = F.expr("CAST(unix_millis(timestamp) AS BIGINT)")
    header = F.struct(F.lit("event_ts").alias("key"), F.unhex(F.lpad(F.hex(millis), 16, "0")).alias("value"))
    return records.withColumn("headers", F.array(header))


def write_topic_kafka(records: DataFrame, bootstrap_servers: str, topic: str = config.TOPIC) -> None:
    """Publish ``key, value, timestamp`` records with acknowledged, idempotent delivery."""
    (
        with_event_time_header(records)
        .select("key", "value", "headers")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .save()
    )


def write_topic_files(
    records: DataFrame,
    folder: str,
    batch_id: int,
    partitions: int = 12,
    topic: str = config.TOPIC,
    headers: tuple[str, ...] = (),
) -> str:
    """Write one batch of records to a topic folder, idempotently.

    Records are placed in topic partitions by a hash of the key, so all of an
    item's records share a partition.  Offsets are unique and rise in write
    order without funnelling a partition through one task: each Spark task
    numbers its own rows (``monotonically_increasing_id``) above the highest
    offset of all earlier batches, so a batch written again keeps its start.  Columns named in
    ``headers`` travel as record headers (UTF-8 text), as on the topic.  A
    batch overwrites its own sub-folder, so writing it again leaves one copy.
    """
    written = try_read(records.sparkSession, folder)
    last = None if written is None else written.where(F.col("batch") < batch_id).agg(F.max("offset")).first()[0]
    first = 0 if last is None else last + 1
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    header_col = F.array(*[
        F.struct(F.lit(h).alias("key"), F.encode(F.col(h).cast("string"), "UTF-8").alias("value")) for h in headers
    ]) if headers else F.lit(None).cast("array<struct<key:string,value:binary>>")
    out = records.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (F.lit(first).cast("bigint") + F.monotonically_increasing_id()).alias("offset"),
        "timestamp",
        header_col.alias("headers"),
    )
    path = os.path.join(folder, f"batch={batch_id}")
    out.write.mode("overwrite").parquet(path)
    return path


def read_topic_files(spark: SparkSession, folder: str, with_headers: bool = False, batch_id: int | None = None) -> DataFrame:
    """Read back a topic folder written by ``write_topic_files``, or one batch of it."""
    df = spark.read.parquet(os.path.join(folder, "batch=*" if batch_id is None else f"batch={batch_id}"))
    cols = list(schemas.MESSAGE_COLUMNS) + (["headers"] if with_headers else [])
    return df.select(*cols)


def header(name: str) -> "F.Column":
    """The text of a record header, NULL when absent."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.decode(F.get(found, 0)["value"], "UTF-8")


def published_messages(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Item messages of a topic folder, or of one batch, with their ``item``, ``feed`` and ``seq``."""
    back = read_topic_files(spark, folder, with_headers=True, batch_id=batch_id)
    return back.select(
        "key", "value", "timestamp",
        key_to_item(F.col("key")).alias("item"),
        header("feed").alias("feed"),
        header("seq").cast("bigint").alias("seq"),
    )
