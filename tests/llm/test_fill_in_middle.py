"""Rearranged documents against a plain version that cuts each text on its own."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, form string, output string, n_units long"
TEXTS = [
    None, "", "a", "é", "Plain words, twice.\nSecond line.\n\n", "x" * 5000, "día €5 😀 " * 700, "holds <S> already",
    "ends with <", "<S", "P>", "same", "same", " leading and   wide  gaps ", "\n\n\n", "long " * 60_000,
]
UNIT = {"characters": r"(?s).", "words": r"(?s)^\s+|\S+\s*", "lines": r"[^\n]*\n|[^\n]+"}


def _expected(doc_id, text, unit, seed):
    text = text or ""
    units = re.findall(UNIT[unit], text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or "<S>" in text or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", fim.UNITS)
def test_equals_plain_cuts_and_restores(spark, unit):
    rows = [(i, t, "extra", "extra", 0) for i, t in enumerate(TEXTS * 4)] + [(None, "no id", "", "", 0), (3, "é", "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    done = fim.fill_in_middle(docs, unit=unit, seed=7)
    got = done.withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()
    expected = [(r[0], *_expected(r[0], r[1], unit, 7), r[1] or "") for r in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_block_counts_find_every_mark():
    rng = np.random.default_rng(3)
    for size in (0, 1, 255, 256, 257, 5000):
        marks = rng.random(size) < 0.3
        counts = fim.BlockCounts(marks)
        places = np.arange(size + 1)
        assert counts.before(places).tolist() == [int(marks[:p].sum()) for p in places]
        found = np.flatnonzero(marks).tolist() + [size]
        assert counts.find(np.arange(len(found))).tolist() == found
