"""Connected components of a graph held as a table of links.

Alternating star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014).  Each round links every node's larger neighbours to its smallest one, then every node's
smaller neighbours likewise, until the links form stars.  Rounds grow with the logarithm of the
component size.  Minima are aggregated before they are joined back, so a node with very many
links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricewatch.llm.tables import Workspace


def _toward_minimum(links: DataFrame, keep_self: bool) -> DataFrame:
    """Join each (node, other) link with the smallest neighbour of ``node``."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    joined = links.join(lowest, "node").withColumn("low", F.least("node", "low"))
    pairs = F.array(F.struct(F.col("other").alias("a"), F.col("low").alias("b")))
    if keep_self:
        pairs = F.concat(pairs, F.array(F.struct(F.col("node").alias("a"), F.col("low").alias("b"))))
    return joined.select(F.explode(pairs).alias("p")).select("p.a", "p.b").where("a <> b")


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two orderable columns, taken as the ends of undirected links.  Links from a
    node to itself, repeated links and links with a null end add nothing.  Returns
    ``(node, component)`` for nodes with at least one link to another node.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    now, before, turn = work.keep(now.distinct(), f"{name}-links"), None, 0
    while True:
        both = now.select(F.col("a").alias("node"), F.col("b").alias("other")).union(now.select("b", "a"))
        large = _toward_minimum(both, keep_self=False).where("a > b")
        down = large.select(F.col("a").alias("node"), F.col("b").alias("other")).distinct()
        small = _toward_minimum(down, keep_self=True).distinct()
        seen = Observation()
        state = (F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("h"))
        now = work.keep(small.observe(seen, *state), f"{name}-{turn}")
        after = (seen.get["n"], seen.get["h"])
        if after == before or after[0] == 0:
            break
        before, turn = after, turn + 1
    ends = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(now.select("b", "b")).distinct()


def with_component(rows: DataFrame, links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` that each row's class can reach by links.

    ``rows`` has ``id`` and ``class``; rows of one class belong together, and ``links`` joins
    classes.  A row without a class is its own component.
    """
    classes = connected_components(links, work, name).toDF("class", "joined")
    joined = rows.join(classes, "class", "left").withColumn("joined", F.coalesce("joined", "class"))
    lowest = joined.where("joined is not null").groupBy("joined").agg(F.min("id").alias("low"))
    return joined.join(lowest, "joined", "left").withColumn("component_id", F.coalesce("low", "id")).drop("joined", "low")
