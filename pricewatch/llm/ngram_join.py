"""Jaccard similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two documents link when their sets of word shingles are similar enough.  The join is exact and
follows the adaptive prefix scheme of Wang, Li and Feng ("Can We Beat the Prefix Filtering?",
SIGMOD 2012):

1. Estimate how common every shingle is, from fixed-size counts over all documents, and order
   shingles from rare to common.
2. A set of ``n`` shingles may differ from a similar one in ``spare`` of them.  It keeps its
   first ``spare + m`` shingles in that order; two similar documents then share at least
   ``min(m, m')`` of these prefix shingles.  A longer prefix costs rows, a short one candidates.
   Each document takes the ``m`` that costs least by the estimated counts of its own shingles:
   one with rare words asks for few matches, one made of widespread passages for many.
3. Documents whose prefix has too few shingles in common with any others drop out.  Pairs that
   share enough rare shingles, and documents around a common one, form neighbourhoods.  Each
   is compared inside tasks, in tiles of bounded size: prefix matches first, whole sets only
   for pairs that have enough.  A tile returns a spanning forest of its links, never all pairs.
4. Links are closed into components.

Documents with equal shingle sets are one class throughout, so copies cost one comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.components import connected_components, with_component
from pricewatch.llm.hashing import Shingles, mix, text_slices, word_hashes, word_shingles
from pricewatch.llm.tables import Workspace

WORD_SLOTS = 1 << 17
SHINGLE_SLOTS = 1 << 16
SHINGLE_ROWS = 4
TILE = 1024
"""Documents in one tile of a large neighbourhood; a task compares two tiles at a time."""
MATRIX_CELLS = 1 << 23
COMMON = 32
"""A shingle in more documents than this is compared in tiles, not as a list of pairs."""
PEELINGS = 2
FILTER_BITS = 27
"""Texts to compare are marked among 2**27 bits; a text that shares a bit only costs time."""
LEVEL_OF_ONE = 64
"""Level of a shingle expected in one document; four levels up is twice as common."""


class ShingleFrequencies:
    """Estimated document counts of shingles, from fixed-size counts over the whole corpus.

    A shingle is common when its words are (as if words came independently) or when the
    shingle itself was counted far above the noise of its slots (a shared passage).
    """

    def __init__(self, words: np.ndarray, shingles: np.ndarray):
        self.total = max(1.0, float(words.sum()))
        self.word_share = np.log2(np.maximum(words, 1) / self.total).astype(np.float32)
        counts = shingles.reshape(SHINGLE_ROWS, SHINGLE_SLOTS).astype(np.float64)
        noise = counts.mean(axis=1, keepdims=True)
        self.above = np.maximum(0, counts - noise - 8 * np.sqrt(noise + 1)).astype(np.float32)

    def ordered(self, words: np.ndarray, shingles: Shingles, size: int) -> np.ndarray:
        """Shingle keys that sort from rare to common.

        The top 8 bits hold the level of the estimated count, the rest the hash.
        """
        expected = np.full(len(shingles.hashes), np.log2(self.total), dtype=np.float32)
        share = self.word_share[_word_slot(words)]
        for k in range(size):
            expected += share[np.minimum(shingles.first_word + k, len(words) - 1)]
        expected[shingles.first_word < 0] = 0
        seen = self.above[0][_slot(shingles.hashes, 0)]
        for row in range(1, SHINGLE_ROWS):
            seen = np.minimum(seen, self.above[row][_slot(shingles.hashes, row)])
        level = LEVEL_OF_ONE + np.round(4 * np.maximum(np.log2(np.maximum(seen, 2.0**-20)), expected))
        return (np.clip(level, 0, 127).astype(np.uint64) << np.uint64(56)) | (shingles.hashes >> np.uint64(8))


def _word_slot(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(WORD_SLOTS - 1)).astype(np.int64)


def _slot(shingles: np.ndarray, row: int) -> np.ndarray:
    return ((shingles >> np.uint64(16 * row)) & np.uint64(SHINGLE_SLOTS - 1)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, size: int) -> ShingleFrequencies:
    """Count hashed words and shingles of column ``text`` over all rows, into fixed-size tables."""
    slots, part = WORD_SLOTS + SHINGLE_ROWS * SHINGLE_SLOTS, 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, dtype=np.int32)
        for batch in batches:
            for rows in text_slices(batch.column(0)):
                words, bounds = word_hashes(rows)
                counts[:WORD_SLOTS] += np.bincount(_word_slot(words), minlength=WORD_SLOTS).astype(np.int32)
                shingles = word_shingles(words, bounds, size).hashes
                for row in range(SHINGLE_ROWS):
                    first = WORD_SLOTS + row * SHINGLE_SLOTS
                    found = np.bincount(_slot(shingles, row), minlength=SHINGLE_SLOTS)
                    counts[first : first + SHINGLE_SLOTS] += found.astype(np.int32)
        if counts.any():
            pieces = [counts[i : i + part].astype(np.int64).tobytes() for i in range(0, slots, part)]
            numbers = pa.array(range(len(pieces)), pa.int32())
            yield pa.RecordBatch.from_arrays([numbers, pa.array(pieces, pa.binary())], ["part", "counts"])

    def add(pieces: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), dtype=np.int64) for counts in pieces["counts"])
        return pa.table({"part": pieces["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    counts = np.zeros(slots, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        counts[row.part * part : (row.part + 1) * part] = np.frombuffer(row.counts, dtype=np.int64)
    return ShingleFrequencies(counts[:WORD_SLOTS], counts[WORD_SLOTS:])


def needed_overlap(n: int, percent: int) -> int:
    """Fewest shingles that a set of ``n`` shares with any set at ``percent`` similarity or more."""
    return -(-n * percent // 100)


def most_matches(n: int, percent: int) -> int:
    """Most prefix shingles that a set of ``n`` asks to share; never falls with ``n``."""
    least = needed_overlap(n, percent)
    return 1 + least - needed_overlap(least, percent)


def least_matches(n: int, percent: int) -> int:
    """Fewest prefix shingles that a set of ``n`` asks to share; never falls with ``n``.

    Passages in a few hundred documents hide below the noise of the counts, so that estimates
    alone would ask for too little.
    """
    return 1 + (most_matches(n, percent) - 1) // 3


def asked_matches(keys: np.ndarray, percent: int) -> int:
    """Prefix shingles that the set with these ordered keys must share with a similar one.

    Every match more lengthens the prefix by one.  Documents that share at least ``m`` of it number
    at most its summed counts over ``m``, and each costs a comparison of whole sets.
    """
    n = len(keys)
    matches = np.arange(least_matches(n, percent), most_matches(n, percent) + 1)
    lengths = n - needed_overlap(n, percent) + matches
    levels = (keys[: lengths[-1]] >> np.uint64(56)).astype(np.float64)
    holders = np.cumsum(np.exp2((levels - LEVEL_OF_ONE) / 4))
    return int(matches[np.argmin(lengths + n * holders[lengths - 1] / matches)])


def prefix_of(keys: np.ndarray, asked: int, percent: int) -> np.ndarray:
    """The shingles that a set keeps, so that similar sets share what the less demanding one asks."""
    return keys[: len(keys) - needed_overlap(len(keys), percent) + asked]


def _signatures(docs: DataFrame, size: int, percent: int, shared: Broadcast[ShingleFrequencies]) -> DataFrame:
    """Add to each row its set size, class (a hash of the set), matches to ask for and prefix."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, asked, prefixes = [], [], [], []
            for rows in text_slices(batch.column(2)):
                words, bounds = word_hashes(rows)
                shingles = word_shingles(words, bounds, size)
                for keys in shingles.rows(shared.value.ordered(words, shingles, size)):
                    n = len(keys)
                    sizes.append(n)
                    classes.append(int(mix(keys).sum(dtype=np.uint64).astype(np.int64)) if n else None)
                    asked.append(asked_matches(keys, percent) if n else 0)
                    prefixes.append(prefix_of(keys, asked[-1], percent).astype(np.int64))
            lengths = np.cumsum([0, *map(len, prefixes)])
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(asked, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat, pa.int64())),
                ],
                ["id", "digest", "n", "class", "matches", "prefix"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, digest long, n long, class long, matches int, prefix array<long>")


def _links_within(sets: list[np.ndarray], prefixes: list[np.ndarray], asked: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among documents, as pairs of their positions."""
    enough = _shared(prefixes) >= np.minimum.outer(asked, asked)
    np.fill_diagonal(enough, False)
    rows = np.flatnonzero(enough.any(axis=1))
    if not len(rows):
        return
    n = np.array([len(sets[i]) for i in rows], dtype=np.int64)
    both = _shared([sets[i] for i in rows]).astype(np.int64)
    linked = enough[np.ix_(rows, rows)] & (100 * both >= percent * (n[:, None] + n[None, :] - both))
    left = np.ones(len(rows), dtype=bool)
    while left.any():
        edge = np.zeros(len(rows), dtype=bool)
        root = int(np.argmax(left))
        edge[root], left[root] = True, False
        while edge.any():
            reached = linked[edge].any(axis=0) & left
            for i in np.flatnonzero(reached):
                yield int(rows[root]), int(rows[i])
            left &= ~reached
            edge = reached


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets shares.

    Values in few sets are counted pair by pair, values in many by a matrix product.
    """
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    _, number, counts = np.unique(values, return_inverse=True, return_counts=True)
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)

    few = (counts[number] > 1) & (counts[number] <= COMMON)
    value, owner = number[few], owners[few]
    for step in range(1, COMMON):
        same = value[step:] == value[:-step]
        if not same.any():
            break
        np.add.at(total, (owner[:-step][same], owner[step:][same]), 1)
    total += total.T

    many = counts[number] > COMMON
    value, owner = number[many], owners[many]
    kinds, value = np.unique(value, return_inverse=True)
    width = max(1, MATRIX_CELLS // len(sets))
    for first in range(0, len(kinds), width):
        here = (value >= first) & (value < first + width)
        cells = np.zeros((len(sets), min(width, len(kinds) - first)), dtype=np.float32)
        cells[owner[here], value[here] - first] = 1
        total += cells @ cells.T
    return total


def _verify(members: DataFrame, size: int, percent: int, shared: Broadcast[ShingleFrequencies]) -> DataFrame:
    """Compare the documents of each area within a ``unit``; return links between classes."""

    def compare(unit: pa.Table) -> pa.Table:
        unit = unit.combine_chunks()
        sets, prefixes, asked = [], [], []
        for rows in text_slices(unit["text"]):
            words, bounds = word_hashes(rows)
            shingles = word_shingles(words, bounds, size)
            sets += shingles.rows(shingles.hashes)
            for keys in shingles.rows(shared.value.ordered(words, shingles, size)):
                asked.append(asked_matches(keys, percent))
                prefixes.append(prefix_of(keys, asked[-1], percent))
        asked = np.array(asked)
        classes, group = unit["class"].to_numpy(), unit["area"].to_numpy()
        order = np.argsort(group, kind="stable")
        links = []
        for where in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(where) > 1:
                found = _links_within([sets[i] for i in where], [prefixes[i] for i in where], asked[where], percent)
                links += [(classes[where[i]], classes[where[j]]) for i, j in found]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return members.groupBy("unit").applyInArrow(compare, "a long, b long")


def _areas(signed: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Classes that may be similar to others, as ``(class, area, n)``; the rest are left out.

    Similar documents always share an area, so only areas need comparing.
    """
    sizes = signed.where("class is not null").groupBy("class").agg(F.first("n").alias("n"), F.first("matches").alias("matches"))
    # No similar set asks for fewer matches than the smallest one may, nor than any that was met.
    smallest = F.ceil(F.col("n") * percent / 100)
    least = F.ceil(smallest * percent / 100)
    fewest = sizes.select("class", (1 + F.floor((least - F.ceil(least * percent / 100)) / 3)).alias("fewest"))
    postings = signed.select("class", "matches", F.explode("prefix").alias("shingle")).where("class is not null")
    for turn in range(PEELINGS):
        # Dealt by shingle once: counting and joining back share that exchange.
        dealt = postings.repartition("shingle")
        shared = dealt.groupBy("shingle").agg(
            F.min("class").alias("low"), F.max("class").alias("high"), F.min("matches").alias("least")
        )
        shared = shared.where("low < high").select("shingle", "least")
        met = work.keep(dealt.join(shared, "shingle").distinct(), f"met-{turn}")
        counts = met.groupBy("class").agg(F.count(F.lit(1)).alias("met"), F.min("least").alias("least"))
        enough = counts.join(fewest, "class").where("met >= greatest(fewest, least)")
        postings = work.keep(met.drop("least").join(enough.select("class"), "class"), f"postings-{turn}")

    documents = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"), F.min("class").alias("low"))
    spread = postings.drop("matches").join(documents, "shingle").join(sizes, "class")
    around = spread.where(F.col("documents") > COMMON).select(F.col("class").alias("a"), F.col("low").alias("b")).distinct()
    rare = spread.where(F.col("documents") <= COMMON).select("shingle", "class", "n", "matches")
    other = rare.toDF("shingle", "other", "other_n", "other_matches")
    similar_size = (F.col("n") * 100 >= F.col("other_n") * percent) & (F.col("other_n") * 100 >= F.col("n") * percent)
    pairs = rare.join(other, "shingle").where((F.col("class") < F.col("other")) & similar_size)
    pairs = pairs.groupBy("class", "other").agg(
        F.count(F.lit(1)).alias("met"), F.first(F.least("matches", "other_matches")).alias("asked")
    )
    close = pairs.where("met >= asked").select(F.col("class").alias("a"), F.col("other").alias("b"))
    areas = connected_components(around.union(close), work, "areas").toDF("class", "area")
    return areas.join(sizes.select("class", "n"), "class")


def _by_size(areas: DataFrame, percent: int) -> DataFrame:
    """Cut areas larger than a tile by set size, as ``(class, area)``.

    Similar sets lie in the same band of sizes or in neighbouring ones, so each part holds two
    bands and each class goes into two parts.
    """
    members = areas.groupBy("area").agg(F.count(F.lit(1)).alias("members"))
    # A little wider than the largest ratio of sizes, so that rounding never puts a band between.
    band = F.floor(F.log("n") / (math.log(100 / percent) + 0.001))
    parts = F.array(F.xxhash64("area", band), F.xxhash64("area", band + 1))
    chosen = F.when(F.col("members") > TILE, parts).otherwise(F.array("area"))
    return areas.join(members, "area").select("class", F.explode(chosen).alias("area"))


def _units(areas: DataFrame) -> DataFrame:
    """Deal areas to tasks: small ones share a unit, large ones are cut into pairs of tiles."""
    sizes = areas.groupBy("area").agg(F.count(F.lit(1)).alias("members"))
    total = areas.count()
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    other = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile"))
    pair = F.transform(other, lambda t: F.concat_ws("-", "area", F.least(t, "tile"), F.greatest(t, "tile")))
    small = F.array(F.pmod(F.xxhash64("area"), F.lit(1 + total // TILE)).cast("string"))
    return (
        areas.join(sizes, "area")
        .withColumn("tiles", tiles)
        .withColumn("tile", F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int"))
        .select("class", "area", F.explode(F.when(F.col("tiles") > 1, pair).otherwise(small)).alias("unit"))
    )


def _marked(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Leave out most texts that ``rows`` doesn't name, where they lie, by bits in a table of fixed size."""
    place = F.xxhash64("row_id", "row_digest").bitwiseAND(F.lit(2**FILTER_BITS - 1)) + 1
    blocks = rows.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros((2**FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in blocks.collect():
        marks[row.block - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(marks.ravel())

    @F.pandas_udf("boolean")
    def marked(keys: pd.Series) -> pd.Series:
        places = keys.to_numpy() & (2**FILTER_BITS - 1)
        return pd.Series((shared.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1)

    return texts.where(marked(F.xxhash64("id", "digest")))


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` similar.

    Words are runs of non-white-space characters with A-Z lower-cased.  A text with fewer words
    than ``size`` has one shingle, its whole word sequence.  Null, empty and blank texts have
    none and link with nothing.  Returns one row per input row, ``(id_col, n_shingles,
    component_id)``, where ``component_id`` is the smallest id reachable by links, the row's own
    included.  Rows with equal texts link, also when they repeat an id; null ids take part but
    are never a ``component_id`` unless all ids of a component are null.
    """
    work = Workspace(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(texts, size))
    signed = work.keep(_signatures(texts, size, percent, shared), "signatures")

    areas = work.keep(_areas(signed, percent, work), "area-members")
    chosen = signed.join(areas.select("class"), "class").groupBy("class").agg(F.min(F.struct("id", "digest")).alias("row"))
    chosen = chosen.select("class", F.col("row.id").alias("row_id"), F.col("row.digest").alias("row_digest"))
    compared = work.keep(chosen.join(_units(_by_size(areas, percent)), "class"), "compared")
    found = _marked(texts, compared).join(compared, F.col("id").eqNullSafe(F.col("row_id")) & (F.col("digest") == F.col("row_digest")))
    links = _verify(found.select("class", "area", "unit", "text"), size, percent, shared)
    rows = with_component(signed.select("id", "n", "class"), links, work, "links")
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")
