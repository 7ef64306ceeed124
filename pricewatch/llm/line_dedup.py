"""Remove passages of three or more lines that stand earlier in the corpus.

Every run of three consecutive lines is a window.  A window that occurs more than once keeps its
first occurrence, by document id and line; the lines of later ones are removed.  Overlapping
windows merge, so a repeated passage of any length goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Lines to remove from ``docs (id, digest, text)``, as ``(id, digest, covered)``.

    ``covered`` lists line numbers from 0.  Documents without any are left out.
    """
    lines = docs.where("text is not null").select("id", "digest", F.split("text", "\n").alias("lines"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("lines") - window + 1, F.lit(1)))
    run = F.transform(starts, lambda i: F.array_join(F.transform(F.slice("lines", i, window), F.trim), "\n"))
    # Two hashes together keep chance matches out even among very many windows.
    hashes = F.transform(run, lambda r: F.when(F.trim(F.translate(r, "\n", " ")) != "", F.struct(F.xxhash64(r).alias("h1"), F.hash(r).alias("h2"))))
    windows = lines.select("id", "digest", F.size("lines").alias("n"), F.posexplode(hashes).alias("at", "h")).where("h is not null")
    windows = windows.select("id", "digest", "n", "at", "h.h1", "h.h2")
    place = F.struct("id", "digest", "at")
    first = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = windows.join(first.drop("last"), ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    taken = F.sequence(F.col("at"), F.least(F.col("at") + window, F.col("n")) - 1)
    return later.select("id", "digest", F.explode(taken).alias("line")).groupBy("id", "digest").agg(F.collect_set("line").alias("covered"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove lines that belong to an earlier repeated passage; other columns stay as they are.

    Lines are compared without surrounding blanks; windows of blank lines never count.  A text of
    fewer lines is one window, so a short text goes when it stood before in full.  Adds
    ``n_removed_lines``.  Null and empty texts stay; rows with the same id and the same text are
    one document and keep the same lines.  Each table row gives one result row.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    gone = repeated_lines(keyed, window).toDF("__id", "__digest", "__covered")
    same = docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text_col]) == F.col("__digest"))
    lines = F.split(docs[text_col], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__covered"))
    text = F.when(F.col("__covered").isNull(), docs[text_col]).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    )
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    removed = F.when(F.col("__covered").isNull(), 0).otherwise(F.size("__covered"))
    return docs.join(gone, same, "left").select(*columns, removed.alias("n_removed_lines"))
