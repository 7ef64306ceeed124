"""Ordered scans per group that stay balanced when one group is huge.

Several steps need, for every row, an aggregate over the *earlier* rows of its
group: the freshness mark of a feed is the largest version seen before, a
record is late against the newest record before it in its topic partition.
A window function partitioned by the group alone would send a hot feed or a
hot topic partition to a single task.  Here the ordering column is cut into
chunks of ``chunk`` consecutive values (the ordering values are unique within
a group, so a chunk holds at most ``chunk`` rows):

1. aggregate each chunk (one small row per chunk),
2. carry the aggregates across earlier chunks with a window over the small
   chunk table,
3. finish inside each chunk with a window partitioned by group and chunk,
   which spreads a hot group over many tasks.

The result equals the plain window ``rowsBetween(unboundedPreceding, -1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.keys import floor_div

DEFAULT_CHUNK = 1 << 16


def running_before(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    maxima: dict[str, str],
    count_as: str | None = None,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add, per row, the maximum of columns over strictly earlier rows of its group.

    ``maxima`` maps an output name to the column whose running maximum it
    holds (NULL for a group's first row).  ``count_as``, when given, names a
    column with the number of earlier rows.  ``order`` must be an integral
    column whose values are unique within a group.
    """
    by = list(by)
    chunk_col = "__chunk"
    staged = df.withColumn(chunk_col, floor_div(F.col(order), chunk))

    chunk_aggs: list[Column] = [F.max(src).alias(f"__cmax_{out}") for out, src in maxima.items()]
    chunk_aggs.append(F.count(F.lit(1)).alias("__ccount"))
    per_chunk = staged.groupBy(*by, chunk_col).agg(*chunk_aggs)

    before_chunk = Window.partitionBy(*by).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        *by,
        chunk_col,
        *[F.max(f"__cmax_{out}").over(before_chunk).alias(f"__base_{out}") for out in maxima],
        F.coalesce(F.sum("__ccount").over(before_chunk), F.lit(0)).alias("__base_count"),
    )

    within = Window.partitionBy(*by, chunk_col).orderBy(order)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    joined = staged.join(carried, on=[*by, chunk_col], how="inner")
    cols = [F.col(c) for c in df.columns]
    for out, src in maxima.items():
        inner = F.max(src).over(earlier)
        base = F.col(f"__base_{out}")
        cols.append(
            F.when(base.isNull(), inner).when(inner.isNull(), base).otherwise(F.greatest(base, inner)).alias(out)
        )
    if count_as:
        cols.append((F.col("__base_count") + F.row_number().over(within) - 1).alias(count_as))
    return joined.select(*cols)
