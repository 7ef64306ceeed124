"""Vector near-copies against all pairs, with several tiles per label."""

from __future__ import annotations

import numpy as np

from pricewatch.llm import embedding_dedup


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 64))
    vectors = [list(map(float, centres[i % 30] + rng.normal(size=64) * 0.25)) for i in range(200)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1.0, 2.0]]
    labels = [i % 30 % 3 for i in range(200)] + [0, 0, 0, 1, None] + [0] * 6
    rows = [(i, v, l) for i, (v, l) in enumerate(zip(vectors, labels))]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    sound = [i for i, v, l in rows if v and l is not None and None not in v and np.isfinite(v).all() and any(v) and len(v) == 64]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in sound}
    near = {i: [j for j in sound if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93] for i in sound}
    low = list(range(len(rows)))
    for _ in rows:
        for i in sound:
            low[i] = min([low[i], *(low[j] for j in near[i])])
    expected = {i: (len(near.get(i, [])), low[i], low[i] == i) for i in range(len(rows))}
    assert sum(n for n, _, _ in expected.values()) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == expected


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicates(empty).collect() == []
