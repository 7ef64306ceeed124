"""Remove every byte that lies in a long string occurring more than once in the corpus.

A string of ``LENGTH`` bytes counts as repeated when it also starts anywhere else, in any
document.  Suffix arrays find all repeats, but one array over the whole corpus would not fit a
task, so equal strings are first brought together:

1. Every string has an anchor, the 64 bytes inside it with the smallest hash.  Equal strings have
   equal anchors (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).  Neighbouring
   strings mostly share theirs, so a document is a short list of segments, one per anchor.
2. Segments whose anchor occurs once hold no repeat and are left out.  Of equal segments one is
   kept, with their number.
3. The remaining segments are dealt to shards by anchor.  Each shard builds a suffix array by
   induced sorting; common prefixes of ``LENGTH`` bytes or more mark the repeated strings.
4. Marks return to the documents, where overlapping ones merge.

An anchor with very many different segments (the edge of a passage that countless documents
quote) is too much for one shard.  Its strings are told apart one by one, by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.hashing import prefix_sums, range_hashes, text_slices
from pricewatch.llm.suffix_array import repeated_starts
from pricewatch.llm.tables import Workspace

LENGTH = 400
GRAM = 64
SHARD_SEGMENTS = 512
"""Segments in a shard on average; one segment has at most ``2 * LENGTH`` bytes."""
MANY_SEGMENTS = 4096

_POSITION_BITS = np.uint64(28)
_POSITION = np.uint64((1 << 28) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut rows into runs of strings with the same anchor.

    Returns, per segment, its row, anchor hash, content hash, first string and number of strings.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none, none
    sums = prefix_sums(data)
    grams = np.arange(len(data) - GRAM + 1)
    hashes = range_hashes(sums, grams, grams + GRAM)
    keys = (hashes & ~_POSITION) | grams.astype(np.uint64)
    anchors = (_sliding_minimum(keys, length - GRAM + 1) & _POSITION).astype(np.int64)
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(strings)), strings)
    starts = np.arange(len(rows)) + np.repeat(offsets[:-1] - (np.cumsum(strings) - strings), strings)
    if not len(rows):
        return none, none, none, none, none
    anchor = anchors[starts]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])]))
    count = np.diff(np.append(first, len(rows)))
    begin = starts[first]
    content = range_hashes(sums, begin, begin + count + length - 1)
    row = rows[first]
    return row, hashes[anchor[first]].astype(np.int64), content.astype(np.int64), begin - offsets[row], count


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))


def cut_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Segments of ``texts (row, text)``: ``(row, anchor, content, start, strings)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                row, anchor, content, start, strings = _segments(part.data, part.offsets, length)
                yield _batch({"row": names[part.first + row], "anchor": anchor, "content": content, "start": start, "strings": strings})

    return texts.mapInArrow(cut, "row long, anchor long, content long, start long, strings long")


def _repeats_in_shards(segments: DataFrame, length: int) -> DataFrame:
    """Repeated strings of each segment, as runs ``(anchor, content, first, end)``."""

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        anchor, content, copies, strings = (shard[c].to_numpy() for c in ("anchor", "content", "copies", "strings"))
        pieces = [np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in shard["bytes"]]
        begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in pieces])])
        text = np.zeros(begins[-1], dtype=np.int16)  # 0 stands between segments
        for piece, at in zip(pieces, begins):
            text[at : at + len(piece)] = piece
            text[at : at + len(piece)] += 1
        found = repeated_starts(text, length, 3 * length)
        out = [(i, a, b) for i in range(len(pieces)) for a, b in zip(*_runs(found[begins[i] : begins[i] + strings[i]] | (copies[i] > 1)))]
        which = np.array([i for i, _, _ in out], dtype=np.int64)
        return pa.table(
            {
                "anchor": anchor[which],
                "content": content[which],
                "first": np.array([a for _, a, _ in out], dtype=np.int64),
                "end": np.array([b for _, _, b in out], dtype=np.int64),
            }
        )

    return segments.groupBy("shard").applyInArrow(search, "anchor long, content long, first long, end long")


def _repeats_one_by_one(segments: DataFrame, length: int) -> DataFrame:
    """The same result for anchors with very many segments, from hashes of single strings."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, content, copies, count = (batch.column(i).to_numpy() for i in range(4))
            for part in text_slices(batch.column(4)):
                sums = prefix_sums(part.data)
                own = np.arange(part.first, part.first + len(part))
                which = np.repeat(own, count[own])
                at = np.arange(len(which)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
                begin = part.offsets[which - part.first] + at
                string = range_hashes(sums, begin, begin + length).astype(np.int64)
                yield _batch({"anchor": anchor[which], "content": content[which], "copies": copies[which], "first": at, "string": string})

    single = segments.select("anchor", "content", "copies", "strings", "bytes").mapInArrow(
        strings, "anchor long, content long, copies long, first long, string long"
    )
    often = single.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1")
    return single.join(often, "string").select("anchor", "content", "first", (F.col("first") + 1).alias("end"))


def repeated_ranges(texts: DataFrame, length: int, work: Workspace) -> DataFrame:
    """Repeated strings of ``texts (row, text)``, as byte ranges ``(row, first, end)`` to remove."""
    segments = work.keep(cut_into_segments(texts, length), "segments")
    often = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = work.keep(segments.join(often, "anchor"), "shared-segments")

    distinct = shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "strings")).alias("one")
    )
    distinct = work.keep(distinct.select("anchor", "content", "copies", "one.*"), "distinct-segments")
    wanted = distinct.groupBy("row").agg(F.collect_list(F.struct("anchor", "content", "copies", "start", "strings")).alias("wanted"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, text in zip(batch.column(0), batch.column(1)):
                data, columns = text.as_buffer(), wanted.values.flatten()
                anchor, content, copies, start, strings = (c.to_numpy() for c in columns)
                pieces = [data.slice(a, n + length - 1).to_pybytes() for a, n in zip(start.tolist(), strings.tolist())]
                yield _batch({"anchor": anchor, "content": content, "copies": copies, "strings": strings, "bytes": pa.array(pieces, pa.binary())})

    # Rows with the same id and text would give the same segments; one of them is enough.
    sources = texts.join(wanted, "row").select("wanted", "text")
    segments = sources.mapInArrow(take, "anchor long, content long, copies long, strings long, bytes binary")
    segments = work.keep(segments, "segment-bytes")

    per_anchor = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    crowded = per_anchor.where(F.col("n") > MANY_SEGMENTS).select("anchor")
    shards = 1 + distinct.count() // SHARD_SEGMENTS
    usual = segments.join(crowded, "anchor", "left_anti").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    repeats = _repeats_in_shards(usual, length).union(_repeats_one_by_one(segments.join(crowded, "anchor"), length))
    placed = shared.join(repeats.distinct(), ["anchor", "content"])
    return placed.select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end") - 1 + length).alias("end"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are taken as UTF-8, null as empty.  Strings are judged on the input, so no occurrence
    stays; matches never cross documents.  Returns one row per input row: ``id_col, n_bytes,
    n_removed, n_spans`` (separate stretches removed) and ``kept``, the remaining bytes.  Rows
    that repeat both id and text are occurrences like any others.
    """
    work = Workspace(docs.sparkSession, "passage-dedup")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), text.alias("text"))
    ranges = repeated_ranges(texts.select("row", "text"), length, work).distinct()
    gone = ranges.groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("gone"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, gone in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if gone.is_valid:
                    first, end = (c.to_numpy() for c in gone.values.flatten())
                    np.add.at(edges, first, 1)
                    np.add.at(edges, end, -1)
                inside = np.cumsum(edges[:-1]) > 0
                sizes.append(len(data))
                removed.append(int(inside.sum()))
                spans.append(len(_runs(inside)[0]))
                kept.append(data[~inside].tobytes())
            numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = texts.join(gone, "row", "left").select("id", "text", "gone")
    result = rows.mapInArrow(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_col)
