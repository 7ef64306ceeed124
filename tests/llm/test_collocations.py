"""Collocations against a plain version that counts every phrase in a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pricewatch.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, id string"


def _expected(rows, least, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for p, a in phrases.items():
        for k in range(2, len(p) - 1):
            parts = {(p[0], *p[i : i + k]) for i in range(1, len(p) - k + 1)}
            covered |= {part for part in parts if 100 * a >= 80 * counts[part]}
    found = {}
    for p in phrases.keys() - covered:
        cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, (left, right) = min((2_000_000 * phrases[p] // (sum(cut)), k, cut) for k, cut in enumerate(cuts))
        found.setdefault(p[0], []).append((-score, -phrases[p], " ".join(p[1:]).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, some in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(some)[:best], 1)
    )


@pytest.mark.parametrize("group_suffixes", [1_000_000, 64])
def test_equals_plain_counts(spark, group_suffixes):
    draw = random.Random(1)
    words = ["New", "york", "the", "of", "Zürich", "über", "a", "x" * 40, "don't", "naïve"]
    blanks = [" "] * 20 + ["  ", "\t", ". ", "\n", ",", "\r\n", " \x0b", "\xa0", "?!"]

    def text(n):
        some = draw.choices(words, weights=[8, 2, 9, 6, 1, 1, 9, 1, 1, 1], k=n)
        return "".join(w + (" York " if w == "New" else draw.choice(blanks)) for w in some)

    rows = [(text(draw.randint(0, 60)), draw.choice(["en", "en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("...", "fr"), ("one fixed set phrase", "it"), (text(9000), "de")] + [("one fixed set phrase", "it")] * 40
    docs = spark.createDataFrame([(i, t, lang, "extra", 1, "x") for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = collocations.collocations(docs, least=12, best=40, group_suffixes=group_suffixes).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 12, 40)


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3 * 10**18 + 7
    counts = spark.createDataFrame([([1], big), ([2], big + 5), ([1, 2], big - 11)], "phrase array<long>, n long")
    (row,) = collocations.scored_phrases(counts).collect()
    assert tuple(row) == ([1, 2], big - 11, big, big + 5, 2_000_000 * (big - 11) // (2 * big + 5))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
