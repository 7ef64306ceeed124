"""Readers for the landed tables, always with an explicit schema.

Each table lands raw and may hold identical copies of a row (a response
landed twice, a record read twice).  The ``scan_*`` readers drop those copies
by the table's identifying columns, which Spark plans as a partial (map-side)
aggregate followed by one shuffle on the key.  ``first_copies`` does the same
for tables of long texts without shuffling them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewatch import schemas
from pricewatch.sources.paths import shared_dir


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a Parquet table with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files with a fixed schema, in file order."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def read_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "feeds"), schemas.FEEDS)


def read_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "polls"), schemas.POLLS)


def read_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "bodies"), schemas.BODIES)


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "listings"), schemas.LISTINGS)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "messages"), schemas.MESSAGES)


def scan_manifests(polls: DataFrame) -> DataFrame:
    """One row per poll: ``feed, seq, received_at, body``; the body stays raw text."""
    return polls.select("feed", "seq", "received_at", "body").dropDuplicates(["feed", "seq"])


def scan_snapshots(bodies: DataFrame) -> DataFrame:
    """One row per snapshot version: ``url, lastModified, body``, the body whole."""
    return bodies.select("url", "lastModified", "body").dropDuplicates(["url", "lastModified"])


BROADCAST_COPIES = 100_000


def first_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop landed copies, which repeat ``keys``, without moving the rows themselves.

    ``rows`` must come straight from files.  One narrow scan compares keys and file positions; the
    first position of each repeated key then filters the full scan where it runs.  So long texts
    never cross a shuffle, as long as few keys repeat; beyond ``BROADCAST_COPIES`` of them, rows
    are joined by key instead.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    placed = rows.select("*", place.alias("__place"))
    repeated = placed.groupBy(*keys).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__n")).where("__n > 1")
    shared_dir(rows.sparkSession)  # sets the checkpoint folder when the session has none
    repeated = repeated.select(*(F.col(k).alias(f"__{k}") for k in keys), "__first").checkpoint(eager=True)
    if repeated.count() <= BROADCAST_COPIES:
        repeated = F.broadcast(repeated)
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
    found = placed.join(repeated, same, "left")
    return found.where(F.col("__first").isNull() | (F.col("__place") == F.col("__first"))).select(*rows.columns)


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Listings with landed copies removed; a listing is identified by feed, seq and pos."""
    return listings.dropDuplicates(["feed", "seq", "pos"])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Topic records with records read twice removed."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def scan_manifest_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Manifest responses landed as raw files under ``feed=<name>/seq=<n>/``.

    Each file is one poll's response, read whole (``wholetext``), so a body
    spanning lines stays one value; the feed and poll number come from the
    partition folders and ``received_at`` is the file's modification time.
    With ``stream=True`` new files are picked up as they land.
    """
    schema = "value string, feed string, seq bigint"
    if stream:
        raw = spark.readStream.schema(schema).text(folder, wholetext=True)
    else:
        raw = spark.read.schema(schema).text(folder, wholetext=True)
    return raw.select(
        "feed", "seq", F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("body")
    )


def scan_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot documents landed as raw files under ``url=<escaped url>/lastModified=<ms>/``.

    The layout is the one ``partitionBy("url", "lastModified")`` writes (the URL
    escaped in the folder name).  Each document is read whole, byte for byte.
    """
    from pyspark.sql import functions as F

    raw = spark.read.schema("value string, url string, lastModified bigint").text(folder, wholetext=True)
    return raw.select("url", "lastModified", F.col("value").alias("body"))
