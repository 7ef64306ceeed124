"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of ten words, kept as one small table with a checked size.
A document's words are scanned in one pass: the longest word of each window is its anchor, and
only where a document has an anchor word is the full window compared.  Everything runs in
generated JVM code; a document's text is never shuffled while it is scanned.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
"""ASCII characters that are neither digits nor letters; all other characters form words."""
WINDOW = 10
BROADCAST_WINDOWS = 1_000_000
"""Benchmark windows up to this number (about 200 MB) are sent to every executor."""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every run of ``window`` words of every item, with its anchor word.

    An item with fewer words, but not none, is one window.  Returns ``(item, anchor, offset,
    length, window)``: ``offset`` words of the window come before the anchor.
    """
    words = items.select(F.col(id_col).alias("item"), words_of(lower_ascii(F.col(text_col))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = words.where(F.size("words") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("run"))
    ranked = F.transform("run", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("anchor"), (-i).alias("at")))
    return runs.select("item", "run", F.array_max(ranked).alias("best")).select(
        "item",
        F.col("best.anchor").alias("anchor"),
        (-F.col("best.at")).alias("offset"),
        F.size("run").alias("length"),
        F.array_join("run", " ").alias("window"),
    )


def locate(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Occurrences of ``known`` windows in ``docs (id, digest, text)``.

    Returns ``(id, digest, words, start, length, window)``: the document's words, and where the
    window starts in them, counted from 1.  Further columns of ``known`` follow.
    """
    more = [c for c in known.columns if c not in ("anchor", "offset", "length", "window")]
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    scanned = docs.select("id", "digest", words_of(F.col("text")).alias("words"))
    placed = scanned.select("id", "digest", "words", F.posexplode("words").alias("pos", "word"))
    start = F.col("pos") - F.col("offset") + 1
    whole = lower_ascii(F.array_join(F.slice("words", F.greatest(start, F.lit(1)), F.col("length")), " "))
    met = placed.join(known, (lower_ascii(F.col("word")) == F.col("anchor")) & (start >= 1) & (whole == F.col("window")))
    return met.select("id", "digest", "words", start.alias("start"), "length", "window", *more)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every occurrence of an item's windows in ``docs (id, digest, text)``, without the words."""
    known = benchmark_windows(items, "item", "text", window).drop("item").distinct()
    return locate(docs, known).drop("words")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Report per document how much of it lies inside benchmark passages.

    Words are compared with A-Z lower-cased.  Returns one row per input row: ``id_col, n_words,
    n_hit`` (words inside any occurrence), ``items`` (sorted ids, as strings, of the items that
    occur).  Null and empty texts have no words.  Rows that repeat an id are reported each by
    their own text; null item ids and items without words are never found.  ``items`` has the
    columns ``item_id`` and ``text``.
    """
    items = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    keyed = keyed_texts(docs, id_col, text_col)
    found = find_passages(keyed, items, window).distinct()
    names = benchmark_windows(items, "item", "text", window).select("item", "window").distinct()
    which = found.select("id", "digest", "window").distinct().join(names, "window").groupBy("id", "digest").agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )
    inside = found.select("id", "digest", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("at"))
    hit = inside.distinct().groupBy("id", "digest").agg(F.count(F.lit(1)).alias("n_hit"))
    report = hit.withColumnsRenamed({"id": "hit_id", "digest": "hit_digest"}).join(
        which, F.col("hit_id").eqNullSafe(F.col("id")) & (F.col("hit_digest") == F.col("digest"))
    ).select("hit_id", "hit_digest", "n_hit", "items")
    rows = keyed.select("id", "digest", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(report, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest")), "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Drop the documents that hold a benchmark passage; the others keep all their columns."""
    items = items.where("item_id is not null").select(F.col("item_id").alias("item"), "text")
    found = find_passages(keyed_texts(docs, id_col, text_col), items, window).select(
        F.col("id").alias("__hit_id"), F.col("digest").alias("__hit_digest")
    ).distinct()
    same = docs[id_col].eqNullSafe(F.col("__hit_id")) & (F.xxhash64(docs[text_col]) == F.col("__hit_digest"))
    return docs.join(found, same, "left_anti")
