"""Find license notices in documents, also when their wording was changed a little.

Documents are read in windows of words that overlap by half.  Their lengths follow the notices, so
every notice, from a single word to a full license text, lies whole in a window not much longer
than itself.  MinHash bands over a window's 5-word shingles retrieve the templates that it may
hold; exact containment of the template's shingles then decides.  A notice of fewer words than a
shingle must occur word for word; its windows are its occurrences.

A band is one of ``HASHES`` minimum hashes.  A window holds at most four times the words of the
notice it is meant for, so a notice that keeps 80% of its shingles has a Jaccard similarity of at
least 0.13 with the window, and all bands miss it with a probability below 1e-4.  Windows
without any shingle of a notice of their length cannot match and are left out before hashing.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.decontamination import benchmark_windows, keyed_texts, locate, lower_ascii, words_of

SHINGLE = 5
HASHES = 64
PERCENT = 80

# Public license notices and the short phrases by which texts refer to a license.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All-Rights-Reserved", "All rights reserved."),
)


def _shingles(words: Column) -> Column:
    """Distinct hashed shingles; fewer words than a shingle form one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " "))))


def _span(n: Column) -> Column:
    """Step of the windows for a notice of ``n`` words: ``n`` up to a shingle, then the next power of two."""
    return F.when(n <= SHINGLE, n).otherwise(F.pow(F.lit(2), F.length(F.bin(n - 1)))).cast("int")


def _anchored(known: DataFrame) -> DataFrame:
    """Shingles of ``known (text, span)`` to look for, each with the words that may come ``before`` it.

    After one of these words, the shingle continues another one of the same span.
    """
    shingles = benchmark_windows(known, "span", "text", SHINGLE).withColumnRenamed("item", "span").distinct()
    words = F.split("window", " ")
    long = shingles.where(F.col("length") == SHINGLE)
    earlier = long.groupBy("span", F.array_join(F.slice(words, 2, SHINGLE - 1), " ").alias("head")).agg(F.collect_set(words[0]).alias("before"))
    return shingles.withColumn("head", F.array_join(F.slice(words, 1, SHINGLE - 1), " ")).join(earlier, ["span", "head"], "left").drop("head")


def _bands(shingles: Column) -> Column:
    """The minimum of each of ``HASHES`` hash functions over the shingles, with its number."""
    numbers = F.sequence(F.lit(1), F.lit(HASHES))
    return F.transform(numbers, lambda k: F.struct(k.alias("k"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, k))).alias("h")))


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the licenses whose notices occur in each document.

    ``notices`` has the columns ``license`` and ``text``; without it the built-in ones are used.
    A notice occurs where a window holds at least 80% of its distinct 5-word shingles, or all of
    its words in a row if it has fewer than 5; words are compared with A-Z lower-cased.  Returns one row per input row: ``id_col``, ``licenses``
    (sorted, empty if none) and ``n_notices`` (different notices found).  Null and empty texts
    have none; notices without words are never found.
    """
    if notices is None:
        notices = docs.sparkSession.sql("SELECT inline(array(" + ", ".join(f"struct({_quoted(n)} AS license, {_quoted(t)} AS text)" for n, t in NOTICES) + "))")
    words = words_of(lower_ascii(F.col("text")))
    known = notices.select("license", "text", F.xxhash64("text").alias("notice"), words.alias("words")).where(F.size("words") > 0)
    known = known.select("license", "notice", "text", _span(F.size("words")).alias("span"), _shingles(F.col("words")).alias("wanted"))
    banded = known.select("license", "notice", "wanted", "span", F.explode(_bands(F.col("wanted"))).alias("band"))

    keyed = keyed_texts(docs, id_col, text_col)
    met = locate(keyed, _anchored(known))
    # Windows [k * span, (k + 2) * span) overlap by half; a word lies in two of each length.
    at, short = F.col("start") - 1, F.col("span") < SHINGLE
    block = F.floor(at / F.col("span")) * F.col("span")
    # Of shingles that follow each other, the first in a block stands for all.
    follows = F.array_contains("before", lower_ascii(F.get("words", at - 1))) & (at > block)
    placed = met.where(short | ~F.coalesce(follows, F.lit(False))).withColumn(
        "first", F.explode(F.when(short, F.array(at.cast("long"))).otherwise(F.array(block - F.col("span"), block)))
    )
    cut = F.slice("words", (F.col("first") + 1).cast("int"), F.when(short, F.col("span")).otherwise(2 * F.col("span")))
    windows = placed.where("first >= 0").select("id", "digest", "span", F.transform(cut, lower_ascii).alias("cut")).distinct()
    hashed = windows.select("id", "digest", "span", _shingles(F.col("cut")).alias("held"))
    candidates = hashed.select("id", "digest", "span", "held", F.explode(_bands(F.col("held"))).alias("band")).join(banded, ["span", "band"])
    enough = F.size(F.array_intersect("wanted", "held")) * 100 >= F.size("wanted") * PERCENT
    found = candidates.where(enough).groupBy("id", "digest").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"), F.count_distinct("notice").alias("n_notices")
    )
    found = found.withColumnsRenamed({"id": "hit_id", "digest": "hit_digest"})
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
    return keyed.select("id", "digest").join(found, same, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"),
    )


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
