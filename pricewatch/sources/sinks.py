"""Output tables: date-partitioned writes and idempotent upserts by key.

Tables are Parquet folders partitioned by a date column.  Rewrites use
dynamic partition overwrite, so only the dates present in the new rows are
replaced and a rerun over the same input leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist or has no files yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def upsert_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    replaces: Column | None = None,
) -> None:
    """Merge ``updates`` into the table at ``path`` by ``keys``: replace or insert.

    The table is created when absent.  Only the partitions the updates touch
    are read (a semi-join on the partition column, pruned at run time) and
    rewritten; within them a row whose keys appear in the updates is replaced.
    ``replaces`` narrows this to pairs that meet a condition on the columns of
    ``old`` and ``new``.  Running the same merge twice leaves the table unchanged.
    Keys must not move between partitions (the partition is derived from the
    keys).  A dynamic partition overwrite swaps the new files in when all of
    them are written, so the table can be read while it is rewritten, and no
    copy of the merged rows is needed.
    """
    existing = try_read(spark, path)
    if existing is None:
        overwrite_partitions(updates, path, partition_col)
        return
    updates = updates.persist()  # used three times below
    try:
        current = existing.join(updates.select(partition_col).distinct(), on=partition_col, how="left_semi")
        same = reduce(and_, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys))
        kept = current.alias("old").join(updates.alias("new"), same if replaces is None else same & replaces, "left_anti")
        overwrite_partitions(kept.unionByName(updates.select(*existing.columns)), path, partition_col)
    finally:
        updates.unpersist()


def with_day(df: DataFrame, ts_col: str, name: str = "day") -> DataFrame:
    from pricewatch.functions.keys import utc_date

    return df.withColumn(name, utc_date(F.col(ts_col)))
