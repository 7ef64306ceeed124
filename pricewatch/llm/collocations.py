"""Find phrases whose words belong together, such as fixed expressions and names.

A phrase counts as often as it occurs.  All phrases up to ``LONGEST`` words are the upper part of
a suffix tree over the words of the corpus, which is built in groups that fit in memory (after
Mansour, Allam, Skiadopoulos and Kalnis, "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings", 2011):

1. count all prefixes of one and two words, and drop those that are too rare to start a phrase;
2. divide the frequent prefixes into groups by a memory budget; a prefix that is too frequent for a
   group is extended to all its words first;
3. gather each group's suffixes, cut to ``LONGEST`` words, and build their subtree on its own; the
   leaves below a node add up to the count of its phrase.

Words are 64-bit hashes of their language and letters until the phrases are known.  Tasks send
their counts in packed blocks, already added up over many texts, so a very common word
weighs no more than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.llm.hashing import ASCII_LOWER, BASE, mix, prefix_sums, range_hashes, text_slices
from pricewatch.llm.tables import Workspace

LONGEST = 4
GROUP_SUFFIXES = 500_000
"""Memory budget of a group: so many suffixes of four 8-byte words and a count."""
FILTER_BITS = 27
"""Frequent pairs are marked among 2**27 bits; a pair that shares a bit only costs time."""
PART_BYTES = 8_000_000
"""Tasks add up counts over about this much text at a time; one longer text forms its own part."""

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_OUTSIDE = _BREAKS.copy()
_OUTSIDE[[9, 32]] = True

RANKED_PARTS = 256

BLOCK_SCHEMA = "group long, keys binary, counts binary"
SUFFIX_SCHEMA = BLOCK_SCHEMA + ", root long, lang string, words array<string>"
SPELLING = [pa.int64(), pa.string(), pa.list_(pa.string())]


@dataclass
class _Words:
    """The words of a batch of texts, in order."""

    ids: np.ndarray
    joined: np.ndarray
    """Whether a word and the next one stand in the same piece of text."""
    language: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def pairs(self) -> np.ndarray:
        """A key for each word together with the next one."""
        return _pair_keys(self.ids, np.append(self.ids[1:], np.uint64(0)))

    def strings(self, words: np.ndarray) -> pa.Array:
        """The words at the given places as text."""
        sizes = self.ends[words] - self.starts[words]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(offsets[-1]) + np.repeat(self.starts[words] - offsets[:-1], sizes)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[source])]
        return pa.LargeStringArray.from_buffers(len(words), buffers[1], buffers[2]).cast(pa.string())


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(BASE) + second)


def _root(language: str) -> int:
    """The key of a language, which stands for the root of its tree."""
    return int.from_bytes(hashlib.sha256(language.encode()).digest()[:8], "little")


def _read_words(texts: pa.Array, language: np.ndarray, roots: np.ndarray) -> _Words:
    """Split texts into words; ``language`` gives each text's place in ``roots``."""
    parts, offset = [], 0
    for rows in text_slices(texts):
        lowered = ASCII_LOWER[rows.data]
        inside = ~_OUTSIDE[lowered]
        edge = np.zeros(len(lowered) + 1, dtype=bool)
        edge[rows.offsets] = True
        before, here = np.append(False, inside), np.append(inside, False)
        starts, ends = np.flatnonzero(here & (edge | ~before)), np.flatnonzero(before & (edge | ~here))
        piece = np.cumsum(_BREAKS[lowered] | edge[:-1])[starts]
        spoken = language[rows.first + np.searchsorted(rows.offsets, starts, side="right") - 1]
        ids = mix(range_hashes(prefix_sums(lowered), starts, ends) + roots[spoken])
        joined = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        parts.append((np.maximum(ids, np.uint64(1)), joined, spoken, lowered, starts + offset, ends + offset))
        offset += len(lowered)
    return _Words(*(np.concatenate(column) for column in zip(*parts)))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, list[str], np.ndarray]]:
    """The words of each part of the rows ``(language, text)`` with its languages and their keys."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // PART_BYTES
        bounds = [*_runs([part]).tolist(), batch.num_rows]
        for first, last in zip(bounds, bounds[1:]):
            rows = batch.slice(first, last - first)
            spoken = rows.column(0).dictionary_encode()
            names = spoken.dictionary.to_pylist()
            roots = np.array([_root(name) for name in names], dtype=np.uint64)
            yield _read_words(rows.column(1), spoken.indices.to_numpy(), roots), names, roots


def _blocks(group: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """Pack the rows of each group into one binary value."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    bounds = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else np.zeros(1, np.int64)
    arrays = [pa.array(group[bounds[:-1]].astype(np.int64))]
    for values in (keys[order], counts[order].astype(np.int32)):
        arrays.append(_binary(values, bounds))
    return arrays


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds."""
    width = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    buffers = [None, pa.py_buffer(bounds * width), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _runs(columns: list[np.ndarray]) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _frequent_prefixes(docs: DataFrame, groups: int, least: int) -> DataFrame:
    """How often each language, word and pair of words occurs, as ``(id, n)``, from ``least`` on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, roots in _batches(batches):
            found = [np.unique(keys, return_counts=True) for keys in (words.ids, words.pairs()[words.joined])]
            found.append((roots, np.bincount(words.language, minlength=len(roots))))
            keys, counts = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(_blocks(keys % np.uint64(groups), keys, counts), ["group", "keys", "counts"])

    def total(blocks: pa.Table) -> pa.Table:
        keys, counts = _unpacked(blocks["keys"], np.uint64), _unpacked(blocks["counts"], np.int32)
        order = np.argsort(keys)
        keys, first = keys[order], _runs([keys[order]])
        sums = np.add.reduceat(counts[order], first, dtype=np.int64)
        often = sums >= least
        return pa.table({"id": keys[first[often]].view(np.int64), "n": sums[often]})

    return docs.mapInArrow(count, BLOCK_SCHEMA).groupBy("group").applyInArrow(total, "id long, n long")


def _marked(prefixes: DataFrame) -> np.ndarray:
    """One bit for each frequent prefix, in a table of fixed size."""
    place = F.col("id").bitwiseAND(F.lit(2**FILTER_BITS - 1)) + 1
    blocks = prefixes.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros((-(-(2**FILTER_BITS) // 32768), 4096), dtype=np.uint8)
    for row in blocks.collect():
        marks[row.block - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return marks.reshape(-1)


def _suffix_blocks(docs: DataFrame, groups: int, marks: np.ndarray, extended: np.ndarray) -> DataFrame:
    """Suffixes that begin with a frequent pair, packed by group, and the words in them.

    A suffix ends before the first pair that is rare, since no phrase reaches over it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((marks, extended))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, extended = shared.value
        for words, languages, roots in _batches(batches):
            pairs = words.pairs()
            place = pairs & np.uint64(2**FILTER_BITS - 1)
            open_ = words.joined & ((marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            at = np.flatnonzero(open_)
            suffixes = np.zeros((len(at), LONGEST), dtype=np.uint64)
            suffixes[:, 0] = words.ids[at]
            reaches = np.ones(len(at), dtype=bool)
            whole = np.zeros(len(at), dtype=np.uint64)
            for k in range(1, LONGEST):
                reaches &= open_[np.minimum(at + k - 1, len(open_) - 1)]
                suffixes[reaches, k] = words.ids[at[reaches] + k]
                whole = _pair_keys(whole, suffixes[:, k])
            whole = _pair_keys(whole, suffixes[:, 0])
            order = np.argsort(whole)
            first = _runs([suffixes[order, k] for k in range(LONGEST)])
            counts = np.diff(np.append(first, len(order)))
            kept = order[first]
            prefix = pairs[at[kept]]
            group = np.where(np.isin(prefix, extended), whole[kept], prefix) % np.uint64(groups)
            blocks = _blocks(group, suffixes[kept], counts)
            yield pa.RecordBatch.from_arrays([*blocks, *(pa.nulls(len(blocks[0]), t) for t in SPELLING)], names)

            used = open_.copy()
            used[1:] |= open_[:-1]
            used = np.flatnonzero(used)
            ids, one = np.unique(words.ids[used], return_index=True)
            spoken, group = words.language[used[one]], ids % np.uint64(groups)
            order = np.lexsort((group, spoken))
            ids, spoken, group, one = ids[order], spoken[order], group[order], one[order]
            first = _runs([spoken, group])
            bounds = np.append(first, len(ids))
            spelled = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.strings(used[one]))
            columns = [pa.array(group[first].view(np.int64)), _binary(ids, bounds), pa.nulls(len(first), pa.binary())]
            columns += [pa.array(roots[spoken[first]].view(np.int64)), pa.array(languages, pa.string()).take(pa.array(spoken[first])), spelled]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [field.split()[0] for field in SUFFIX_SCHEMA.split(", ")]
    return docs.mapInArrow(gather, SUFFIX_SCHEMA)


def _spelled(blocks: pa.Table) -> pa.Table:
    """Each word of a group once, as ``(id, root, lang, word)``."""
    ids, one = np.unique(_unpacked(blocks["keys"], np.int64), return_index=True)
    words = blocks["words"].combine_chunks()
    row = pa.array(np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())[one])
    return pa.table({"id": ids, "root": blocks["root"].take(row), "lang": blocks["lang"].take(row), "word": words.flatten().take(pa.array(one))})


def _subtree(least: int, extended: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """A function that builds a group's subtree and returns its phrases as ``(phrase, n)``."""

    def build(blocks: pa.Table) -> pa.Table:
        suffixes = _unpacked(blocks["keys"], np.uint64).reshape(-1, LONGEST)
        order = np.lexsort(suffixes.T[::-1])
        words = [column[order] for column in suffixes.T]
        counts = _unpacked(blocks["counts"], np.int32)[order]
        spread = np.isin(_pair_keys(words[0], words[1]), extended)
        tables = []
        for depth in range(2, LONGEST + 1):
            first = _runs(words[:depth])
            sums = np.add.reduceat(counts, first, dtype=np.int64)
            # Other groups may hold more leaves of an extended prefix.
            kept = (words[depth - 1][first] != 0) & ((sums >= least) | spread[first])
            nodes = np.stack([column[first[kept]] for column in words[:depth]], axis=1).view(np.int64)
            phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * depth), pa.array(nodes.reshape(-1)))
            tables.append(pa.table({"phrase": phrases, "n": sums[kept]}))
        return pa.concat_tables(tables)

    return build


def _share(a: Column, parts: Column) -> Column:
    """``2,000,000 * a / parts`` rounded down; exact also where the product passes 64 bits."""
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * a.cast("decimal(19,0)"), parts)


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Score the phrases among ``counts (phrase, n)`` by their weakest cut, without parts of others.

    Returns ``(phrase, a, l, r, score)``.  A phrase of ``a`` occurrences that is cut into parts of
    ``l`` and ``r`` scores ``2,000,000 * a / (l + r)``; the cut with the lowest score counts, the
    first of equal ones.  A phrase goes when a longer one that holds it has 80% of its occurrences.
    """
    size = F.size("phrase")
    phrases = counts.where(size > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("phrase", "a", "k", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size).alias("right"))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    score = _share(F.col("a"), F.col("l").cast("decimal(19,0)") + F.col("r"))
    weakest = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(size > 2).select("phrase", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("words"))
    longer = longer.select("phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - F.col("words") + 1)).alias("at"))
    parts = longer.groupBy(F.slice("phrase", F.col("at"), F.col("words")).alias("phrase")).agg(F.max("a").alias("within"))
    covered = F.col("within").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * 80
    kept = weakest.join(parts, "phrase", "left").where(F.col("within").isNull() | ~covered)
    return kept.select("phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    least: int = 30,
    best: int = 2000,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``best`` phrases of two to ``LONGEST`` words in each language that occur ``least`` times.

    Words are separated by blanks; line ends and ``.,;:!?`` also end a phrase.  A-Z count as a-z.
    Returns ``(lang, rank, phrase, a, l, r, n, score)``: see :func:`scored_phrases`; ``n`` is the
    number of words in the language.  Equal scores are ordered by occurrences, then by phrase.
    A null language is ``und``, null and empty texts hold no words, and repeated rows count each
    time.  Texts in a language without frequent phrases give no rows.
    """
    work = Workspace(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Words take two bytes at least and about six on average.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // (6 * group_suffixes) + 1
    prefixes = work.keep(_frequent_prefixes(docs, groups, least), "prefixes")
    # At most 16 prefixes a group can be as frequent as this, so the list stays short.
    extended = prefixes.where(F.col("n") > group_suffixes // 8).select("id").toPandas()["id"].to_numpy(np.int64).view(np.uint64)
    blocks = work.keep(_suffix_blocks(docs, groups, _marked(prefixes), extended), "suffixes")
    suffixes = blocks.where("counts is not null").select("group", "keys", "counts")
    nodes = suffixes.groupBy("group").applyInArrow(_subtree(least, extended), "phrase array<long>, n long")
    phrases = nodes.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    named = blocks.where("words is not null").select("group", "keys", "root", "lang", "words")
    named = named.groupBy("group").applyInArrow(_spelled, "id long, root long, lang string, word string")
    words = work.keep(named.join(prefixes, "id"), "words")
    counts = work.keep(phrases.unionAll(words.select(F.array("id"), "n")), "counts")

    found = scored_phrases(counts)
    spelled = found.select("*", F.posexplode("phrase").alias("at", "id")).join(words.drop("n"), "id")
    spelled = spelled.groupBy("phrase", "a", "l", "r", "score").agg(
        F.min("root").alias("root"), F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")
    )
    spelled = spelled.withColumn("phrase", F.array_join(F.col("words.word"), " "))
    # The best of each of many parts come first, so that no task ranks all phrases of a language.
    ranked = spelled.withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS)))
    for part in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    roots = prefixes.select(F.col("id").alias("root"), "n")
    return ranked.join(roots, "root").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
