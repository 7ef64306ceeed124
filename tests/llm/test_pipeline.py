"""Every stage of the corpus pipeline on small rows: repeated and null ids, odd texts, empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_removed_lines string, digest long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "tor") for b in ("ra", "vel", "din", "pos", "qua")]


def _text(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "kept", "kept", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """Invented labels: toxic texts are those that hold the made-up word ``vrank``."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, _text(i, 30) + (" vrank vrank" if i % 2 else "")) for i in range(400)]
    _docs(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", _text(901, 12)), (None, "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _kept(stage, spark, docs, tables_dir):
    done = stage(spark, docs, tables_dir)
    assert done.columns[: len(docs.columns)] == docs.columns
    rows = done.collect()
    assert all((r.score, r.n_removed_lines, r.digest) == ("kept", "kept", 7) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def _same(rows):
    return sorted(rows, key=repr)


def test_toxic_rows_go(spark, tables_dir):
    clean = [(1, _text(501)), (1, _text(502)), (None, _text(503)), (4, None), (5, ""), (6, _text(504)), (6, _text(504))]
    toxic = [(1, _text(505, 30) + " vrank vrank"), (None, _text(506, 30) + " vrank vrank")]
    assert _kept(corpus_pipeline.drop_toxic, spark, _docs(spark, clean + toxic), tables_dir) == _same(clean)


def test_repeated_lines_go(spark, tables_dir):
    passage = "\n".join(_text(k, 5) for k in (601, 602, 603))
    rows = [(1, passage + "\nfirst"), (2, "own\n" + passage), (3, passage), (None, None), (4, ""), (5, "alone")]
    expected = [(1, passage + "\nfirst"), (2, "own"), (None, None), (4, ""), (5, "alone")]
    assert _kept(corpus_pipeline.drop_repeated_lines, spark, _docs(spark, rows), tables_dir) == _same(expected)


def test_one_row_of_each_group_stays(spark, tables_dir):
    a, b, c, d = (_text(k) for k in (701, 702, 703, 704))
    near = a + " " + WORDS[0]
    rows = [(1, a), (1, a), (2, near), (3, b), (3, a), (4, c), (None, c), (None, d), (None, d), (None, near), (5, None), (6, "")]
    expected = [(1, a), (3, b), (4, c), (None, d), (5, None), (6, "")]
    assert _kept(corpus_pipeline.keep_one_of_similar, spark, _docs(spark, rows), tables_dir) == _same(expected)


def test_benchmark_leaks_go(spark, tables_dir):
    leak = _text(801, 20) + " " + _text(901, 12) + " " + _text(802, 20)
    clean = [(1, _text(803)), (2, _text(804)), (None, _text(805)), (3, None), (4, "")]
    docs = _docs(spark, [*clean, (2, leak), (None, leak)])
    assert _kept(corpus_pipeline.drop_contaminated, spark, docs, tables_dir) == _same(clean)


def test_mixing_keeps_every_row(spark, tables_dir):
    rows = [(1, _text(1)), (1, _text(1)), (None, None), (2, ""), (None, _text(2))]
    assert _kept(corpus_pipeline.mix, spark, _docs(spark, rows), tables_dir) == _same(rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_tables(spark, tables_dir, stage):
    assert stage(spark, _docs(spark, []), tables_dir).count() == 0
