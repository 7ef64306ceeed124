"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut twice at random and its parts are put in a new order behind markers.  The cuts
are counted in units: characters, words or lines.  A batch of texts is divided into blocks of
``BLOCK`` bytes, and two Fenwick trees (Fenwick, "A New Data Structure for Cumulative Frequency
Tables", 1994) store how many units and how many code points begin in each block.  A descent by
halving steps finds the block of every cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.hashing import WHITE_SPACE, TextSlice, text_slices

BLOCK = 256
MARKERS = ("<P>", "<S>", "<M>")
"""Written before the prefix, the suffix and the middle."""
CUTS = "n_units long, prefix_chars long, middle_chars long"


def _code_points(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _words(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    blank = WHITE_SPACE[data]
    return first | (~blank & np.append(True, blank[:-1]))


def _lines(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    return first | np.append(True, data[:-1] == 10)


UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {"characters": _code_points, "words": _words, "lines": _lines}
"""Where units begin, given the bytes and which of them are a text's first.

A word keeps the white space behind it, a line its line end.
"""


class BlockCounts:
    """How many marked bytes lie before a place, and where the n-th one is."""

    def __init__(self, marks: np.ndarray):
        blocks = len(marks) // BLOCK + 1
        self.size = len(marks)
        self.marks = np.zeros((blocks, BLOCK), dtype=bool)
        self.marks.reshape(-1)[: len(marks)] = marks
        sums = np.concatenate([[0], np.cumsum(self.marks.sum(axis=1))])
        node = np.arange(blocks + 1)
        self.tree = sums - sums[node & (node - 1)]

    def before(self, places: np.ndarray) -> np.ndarray:
        """Marks before each byte position."""
        block, within = np.divmod(places, BLOCK)
        count = (self.marks[block] & (np.arange(BLOCK) < within[:, None])).sum(axis=1)
        node = block.copy()
        while node.any():
            count += self.tree[node]
            node &= node - 1
        return count

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """Position of the mark that has ``ranks`` others before it, or the end when there is none."""
        node, left = np.zeros_like(ranks), ranks.copy()
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            ahead = node + step
            inside = ahead < len(self.tree)
            count = self.tree[np.where(inside, ahead, 0)]
            go = inside & (count <= left)
            node, left = np.where(go, ahead, node), np.where(go, left - count, left)
            step >>= 1
        places = np.full_like(ranks, self.size)
        found = node < len(self.marks)
        reached = np.cumsum(self.marks[node[found]], axis=1) > left[found, None]
        places[found] = node[found] * BLOCK + reached.argmax(axis=1)
        return places


def cut_texts(rows: TextSlice, unit: str, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text and the code points of its prefix and middle.

    A text of ``n`` units is cut after ``draw % (n + 1)`` units for each of the two draws.
    """
    first = np.zeros(len(rows.data), dtype=bool)
    first[rows.offsets[:-1][np.diff(rows.offsets) > 0]] = True
    units = BlockCounts(UNITS[unit](rows.data, first))
    points = units if unit == "characters" else BlockCounts(_code_points(rows.data, first))
    bounds = units.before(rows.offsets)
    n = np.diff(bounds)
    a, b = (draw % (n + 1) for draw in draws)
    starts = points.before(rows.offsets[:-1])
    cuts = [points.before(units.find(bounds[:-1] + cut)) - starts for cut in (np.minimum(a, b), np.maximum(a, b))]
    return n, cuts[0], cuts[1] - cuts[0]


def _cuts(unit: str) -> Callable[..., Column]:
    @F.arrow_udf(CUTS)
    def cut(text: pa.Array, draw_a: pa.Array, draw_b: pa.Array) -> pa.Array:
        draws = [d.to_numpy(zero_copy_only=False) for d in (draw_a, draw_b)]
        found = [np.zeros((3, 0), dtype=np.int64)]
        for rows in text_slices(text):
            part = slice(rows.first, rows.first + len(rows))
            found.append(np.stack(cut_texts(rows, unit, (draws[0][part], draws[1][part]))))
        columns = np.concatenate(found, axis=1)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_units", "prefix_chars", "middle_chars"])

    return cut


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "characters",
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Rearrange ``rearranged_percent`` of the documents, some of them with the suffix first.

    Returns ``(id_col, n_units, form, prefix_chars, middle_chars, output)``, one row per input
    row.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``; plain texts are unchanged and have no parts.  Null texts count as empty; empty
    texts and those that hold a marker stay plain.  All draws come from the seed and the
    document's id, so a second run gives the same result, and rows that share an id and a text
    are cut alike.  A null id draws like an empty one.
    """
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"), digest.alias("__digest"))
    draws = [F.conv(F.substring("__digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    rows = rows.select(id_col, "__text", *(draw.alias(f"__draw{k}") for k, draw in enumerate(draws)))
    rows = rows.withColumn("__cut", _cuts(unit)("__text", "__draw0", "__draw1"))
    marked = F.contains("__text", before_prefix) | F.contains("__text", before_suffix) | F.contains("__text", before_middle)
    plain = (F.col("__text") == "") | marked | (F.col("__draw2") % 100 >= rearranged_percent)
    suffix_first = F.col("__draw3") % 100 < suffix_first_percent
    rows = rows.withColumn("form", F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm"))
    in_parts = F.col("form") != "plain"
    to_middle, to_suffix = F.col("__cut.prefix_chars"), F.col("__cut.prefix_chars") + F.col("__cut.middle_chars")
    text, rest = F.col("__text"), F.lit(2**31 - 1)
    prefix = before_prefix, F.substr(text, F.lit(1), to_middle.cast("int"))
    middle = before_middle, F.substr(text, (to_middle + 1).cast("int"), F.col("__cut.middle_chars").cast("int"))
    suffix = before_suffix, F.substr(text, (to_suffix + 1).cast("int"), rest)
    output = (
        F.when(F.col("form") == "psm", F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    return rows.select(
        id_col,
        F.col("__cut.n_units").alias("n_units"),
        "form",
        F.when(in_parts, to_middle).alias("prefix_chars"),
        F.when(in_parts, F.col("__cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document's text, put together again from a rearranged one."""
    parts = F.split(output, "|".join(re.escape(marker) for marker in markers), -1)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = output
    for name, order in in_order.items():
        text = F.when(form == name, F.concat(*(F.get(parts, F.lit(k)) for k in order))).otherwise(text)
    return text
