"""Interleave sources so that every stretch of the mix follows its target weights.

Each source is cut into blocks of equal text length, and each block takes one slot of the mix.
The ideal mix draws from all sources at once, by their exact weights; a source that runs out
leaves its share to the others.  A block may be placed from the slot in which the ideal mix
begins it, and must be by the slot in which the ideal mix ends it (Pfair windows; Baruah et al.,
"Proportionate Progress", 1996).  Placing the released block with the earliest deadline keeps
every source within one block of the ideal mix at any point, however long the corpus is.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
CHUNK_ROWS = 1 << 16


def _windows(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First slot and deadline of every block, source by source.

    At level ``v`` the ideal mix has drawn ``min(v * weight, blocks)`` from each source.
    """
    order = np.argsort(blocks / weights, kind="stable")
    levels = (blocks / weights)[order]
    drained = np.concatenate([[0], np.cumsum(blocks[order])])
    active = np.concatenate([np.cumsum(weights[order][::-1])[::-1], [0]])
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)

    def time(drawn: np.ndarray) -> np.ndarray:
        level = drawn / np.repeat(weights, blocks)
        out = np.searchsorted(levels, level)
        # Times that are whole but for rounding errors count as whole.
        return np.round(drained[out] + level * active[out], 6)

    return np.floor(time(number)).astype(np.int64), np.ceil(time(number + 1)).astype(np.int64)


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """Slots of each source's blocks, by earliest deadline among released blocks."""
    if not blocks:
        return {}
    counts = np.array(list(blocks.values()), dtype=np.int64)
    release, deadline = _windows(counts, np.array([weights[s] for s in blocks], dtype=np.float64))
    urgent = np.argsort(deadline, kind="stable")
    rank = np.empty_like(urgent)
    rank[urgent] = np.arange(len(urgent))
    order = np.argsort(release, kind="stable")
    waiting, ready, placed, n = zip(release[order].tolist(), rank[order].tolist()), [], [], len(order)
    start, block = next(waiting)
    for slot in range(n):
        while start <= slot or not ready:
            heappush(ready, block)
            start, block = next(waiting, (n, -1))
        placed.append(heappop(ready))
    slots = np.empty(n, dtype=np.int64)
    slots[urgent[placed]] = np.arange(n)
    return dict(zip(blocks, np.split(slots, np.cumsum(counts)[:-1])))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Order documents so that text is drawn from the sources by their target weights.

    ``weights`` names every source's weight; without it, a source weighs the square root of its
    text length, which lifts small sources.  Sources without a positive weight are an error.  There
    may be any number of sources.  A null source counts as the source ``""``.  Within a source,
    documents come in a fixed random order by id.  Null and empty texts take no room and
    stay beside their neighbours.  Every row is kept, with all its columns and ``mix_slot`` (which
    replaces a column of that name); rows are returned sorted by it.
    """
    order = F.xxhash64(id_col, text_col)
    room = F.coalesce(F.length(text_col), F.lit(0)).cast("long")
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(source_col, F.lit("")).alias("source"), order.alias("order"), room.alias("room"))
    totals = named.groupBy("source").agg(F.sum("room").alias("chars"), F.count(F.lit(1)).alias("rows")).collect()
    chars = {r.source: r.chars for r in totals}
    weights = weights or {s: max(1, n) ** 0.5 for s, n in chars.items()}
    if missing := [s for s in chars if not weights.get(s, 0) > 0]:
        raise ValueError(f"no positive weight for sources {missing}")

    # Offsets within a source: sums per chunk of the random order, carried over, then inside chunks.
    chunks = 1 + sum(r.rows for r in totals) // CHUNK_ROWS
    chunk = F.floor((order / F.lit(2.0**64) + 0.5) * chunks)
    source = F.coalesce(F.col(source_col), F.lit(""))
    staged = docs.drop("mix_slot").select("*", source.alias("__source"), chunk.alias("__chunk"), order.alias("__order"), room.alias("__room"))
    before = Window.partitionBy("__source").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged.groupBy("__source", "__chunk").agg(F.sum("__room").alias("__sum")).select(
        "__source", "__chunk", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base")
    )
    within = Window.partitionBy("__source", "__chunk").orderBy("__order").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("__base") + F.coalesce(F.sum("__room").over(within), F.lit(0))

    blocks = {s: max(1, ceil(n / block_chars)) for s, n in chars.items()}
    slots = schedule(blocks, weights)
    ends = np.cumsum([0, *map(len, slots.values())])
    flat = np.concatenate([np.zeros(0, np.int64), *slots.values()])
    lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat, pa.int64()))
    plan = docs.sparkSession.createDataFrame(pa.table({"__source": pa.array(list(slots), pa.string()), "__slots": lists}))
    block = F.least(F.floor(F.col("__offset") / block_chars), F.size("__slots") - 1)
    placed = staged.join(carried, ["__source", "__chunk"]).withColumn("__offset", offset)
    mixed = placed.join(F.broadcast(plan), "__source").withColumn("mix_slot", F.get("__slots", block.cast("int")))
    kept = [c for c in docs.columns if c != "mix_slot"]
    return mixed.repartitionByRange("mix_slot", "__offset").sortWithinPartitions("mix_slot", "__offset").select(*kept, "mix_slot")
