"""Find near-copies among labelled embedding vectors by cosine similarity.

Vectors are scaled to length 1 and turned so that their leading dimensions vary most (PCA).
Within a label they are cut into tiles along the first dimension, and tiles too far apart there are
never compared.  Two tiles are compared dimension block by dimension block: the dot product so
far plus the product of the remaining norms bounds the cosine, and a comparison stops when no
pair can still reach the threshold.

Equal vectors are one class throughout, so copies are counted but never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.components import with_component
from pricewatch.llm.tables import Workspace

TILE = 2048
STEPS = (8, 16, 32)
FEW = 0.02
SLACK = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the axes of ``unit`` vectors from most to least variance."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            for size in np.unique(sizes):
                part = _matrix(batch.column(1).filter(pa.array(sizes == size)))
                part = np.hstack([part, np.ones((len(part), 1))])
                sums[int(size)] = sums.get(int(size), 0) + part.T @ part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["size", "sums"]
        )

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_buffer()) for s in parts["sums"])
        return pa.table({"size": parts["size"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema, axes = "size int, sums binary", {}
    for row in vectors.select("size", "unit").mapInArrow(moments, schema).groupBy("size").applyInArrow(add, schema).collect():
        sums = np.frombuffer(row["sums"]).reshape(row["size"] + 1, row["size"] + 1)
        mean = sums[-1, :-1] / sums[-1, -1]
        axes[row["size"]] = np.linalg.eigh(sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean))[1][:, ::-1].copy()
    return axes


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of rows of ``a`` and ``b`` whose dot product reaches ``threshold``."""
    dots, done, width = np.zeros((len(a), len(b))), 0, a.shape[1]
    for step in (*(s for s in STEPS if s < width), width):
        dots += a[:, done:step] @ b[:, done:step].T
        done = step
        rest = np.outer(np.linalg.norm(a[:, done:], axis=1), np.linalg.norm(b[:, done:], axis=1))
        i, j = np.nonzero(dots + rest >= threshold - SLACK)
        if done < width and len(i) <= FEW * dots.size:
            exact = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
            return i[exact >= threshold], j[exact >= threshold]
    return np.nonzero(dots >= threshold)


def forest(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` links that connect the same nodes as the links ``i``-``j``."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, low[i])
        new = new[new]
        if (new == low).all():
            return np.flatnonzero(low != np.arange(n)), low[low != np.arange(n)]
        low = new


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Link vectors with the same label and a cosine of at least ``threshold``.

    Null and zero vectors, vectors with null or non-finite components and vectors without a label
    link with nothing; vectors of different length never link.  Returns one row per input row:
    ``id_col, n_links`` (other rows linked directly), ``component_id`` (smallest id reachable by
    links, the row's own included) and ``kept`` (whether that is the row itself).
    """
    work = Workspace(vectors.sparkSession, "embedding-dedup")
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), values.alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col("label").isNotNull() & (F.size("v") > 0) & norm.isNotNull() & (norm > 0) & (norm < float("inf"))
    unit = F.transform("v", lambda x: x / F.col("norm"))
    rows = rows.withColumn("norm", F.when(sound, norm)).select(
        "id", "label", F.when(F.col("norm").isNotNull(), F.xxhash64("label", "v")).alias("class"), F.when(F.col("norm").isNotNull(), unit).alias("unit")
    )
    rows = work.keep(rows, "rows")
    distinct = rows.where("class is not null").groupBy("class").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies")
    ).withColumn("size", F.size("unit"))
    distinct = work.keep(distinct, "distinct")
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(distinct))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned, first = [], []
            for size, v in zip(batch.column(3).to_pylist(), batch.column(4)):
                point = np.asarray(v.values) @ axes.value[size]
                turned.append(point)
                first.append(point[0])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(turned, pa.list_(pa.float64())), pa.array(first, pa.float64())],
                ["class", "label", "copies", "size", "point", "first"],
            )

    kind = rows.schema["label"].dataType.simpleString()
    schema = f"class long, label {kind}, copies long, size int, point array<double>, first double"
    points = work.keep(distinct.select("class", "label", "copies", "size", "unit").mapInArrow(turn, schema), "points")

    # Tiles hold about as many vectors each: cut points are percentiles of the first dimension.
    largest = points.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 1
    most = -(-largest // TILE)
    cuts = points.groupBy("label", "size").agg(F.percentile_approx("first", [k / most for k in range(1, most)] or [1.0], 10_000).alias("cuts"))
    tile = F.size(F.filter("cuts", lambda c: c < F.col("first"))) if most > 1 else F.lit(0)
    placed = points.join(F.broadcast(cuts), ["label", "size"]).withColumn("tile", tile).drop("cuts")
    spans = placed.groupBy("label", "size", "tile").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    other = spans.toDF("o_label", "o_size", "o_tile", "o_low", "o_high")
    near = (F.col("label") == F.col("o_label")) & (F.col("size") == F.col("o_size"))
    near &= (F.col("low") - F.col("o_high") <= reach) & (F.col("o_low") - F.col("high") <= reach)
    meets = spans.join(other, near).select("label", "size", "tile", F.least("tile", "o_tile").alias("t1"), F.greatest("tile", "o_tile").alias("t2"))

    def compare(unit_rows: pa.Table) -> pa.Table:
        unit_rows = unit_rows.combine_chunks()
        points = _matrix(unit_rows["point"].combine_chunks())
        names, copies, tile = (unit_rows[c].to_numpy() for c in ("class", "copies", "tile"))
        first, second = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        i, j = similar_pairs(points[first], points[second], threshold)
        i, j = first[i], second[j]
        if tile.min() == tile.max():
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(names)) + np.bincount(j, copies[i], len(names))
        a, b = forest(i, j, len(names))
        hit = np.flatnonzero(links)
        return pa.table(
            {
                "a": np.concatenate([names[hit], names[a]]),
                "b": np.concatenate([names[hit], names[b]]),
                "n": np.concatenate([links[hit], np.zeros(len(a))]).astype(np.int64),
            }
        )

    dealt = placed.join(F.broadcast(meets), ["label", "size", "tile"])
    found = work.keep(dealt.groupBy("label", "size", "t1", "t2").applyInArrow(compare, "a long, b long, n long"), "links")
    direct = found.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    counted = rows.select("id", "class").join(distinct.select("class", "copies"), "class", "left").join(direct, "class", "left")
    counted = counted.withColumn("n_links", F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0)))
    result = with_component(counted.select("id", "class", "n_links"), found.where("a <> b").select("a", "b"), work, "components")
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", kept.alias("kept"))
