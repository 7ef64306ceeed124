"""Text operators against plain Python versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from pricewatch.llm import decontamination, html_text, license_scan, line_dedup, mixing, ngram_join, passage_dedup, token_counts, toxicity
from pricewatch.llm.suffix_array import repeated_starts, suffix_array

SCHEMA = "doc_id long, text string, source string, class long, id string, digest string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "tor") for b in ("ra", "vel", "din", "pos", "qua")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """Rows with extra columns whose names the operators use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, "s", 7, "x", None) for i, t in zip(ids, texts)], SCHEMA)


def test_suffix_array_sorts_suffixes_and_finds_repeats():
    rng = np.random.default_rng(5)
    for size in range(1, 120, 7):
        text = rng.integers(0, 3, size).astype(np.int16)
        text = np.concatenate([text, text[: size // 2]])
        plain = text.tolist()
        assert suffix_array(text, 10**6).tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
        seen = Counter(tuple(plain[i : i + 4]) for i in range(len(plain) - 3))
        assert repeated_starts(text, 4, 10**6).tolist() == [i < len(plain) - 3 and seen[tuple(plain[i : i + 4])] > 1 for i in range(len(plain))]


@pytest.mark.parametrize("many", [4096, 0])
def test_passage_dedup_removes_what_repeats(spark, monkeypatch, many):
    monkeypatch.setattr(passage_dedup, "MANY_SEGMENTS", many)  # 0 takes the way for crowded anchors
    shared = _text(1, 120)
    texts = [_text(2, 90) + shared + _text(3, 50), "é" + shared, _text(4, 200), shared, shared, None, "", "x" * 900, "y"]
    docs = _docs(spark, texts, [1, 2, 3, 4, 4, 5, None, 7, 8])
    got = sorted(((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passage_dedup.without_repeats(docs).collect()))
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    expected = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = [True] * 400
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        expected.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    assert got == sorted(expected)


@pytest.mark.parametrize("tile", [1024, 3])
def test_similar_documents_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)
    monkeypatch.setattr(ngram_join, "COMMON", 32 if tile > 32 else 2)
    base = [_text(i, 80) for i in range(6)]
    texts = base + [b.replace("kara", "KARA") for b in base] + [b + " end of text" for b in base] + ["one two", "One  two", "", None, " \t"]
    rng = random.Random(3)
    for b in base:
        words = b.split()
        words[rng.randrange(80)] = "changed"
        texts.append("\n".join(words))
    rows = ngram_join.similar_documents(_docs(spark, texts), size=3, percent=80).collect()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), low[i]) for i in range(len(texts))}


def test_matches_grow_with_the_estimated_candidates():
    def asked(level: int) -> int:
        keys = (np.uint64(level) << np.uint64(56)) | np.arange(200, dtype=np.uint64)
        return ngram_join.asked_matches(keys, 80)

    found = [asked(level) for level in range(0, 128, 16)]
    assert found == sorted(found)
    assert found[0] == ngram_join.least_matches(200, 80) and found[-1] == ngram_join.most_matches(200, 80)


def test_contamination_counts_hit_words(spark):
    item = _text(11, 14)
    texts = [f"{_text(12, 5)}; {item.upper()}! {_text(13, 5)}", _text(14, 40), "short-item here", None, "", item.split(" ", 5)[5]]
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, " "), (None, texts[1])], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(_docs(spark, texts), items).collect()}
    assert found == {0: (24, 14, ["1"]), 1: (40, 0, []), 2: (3, 2, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (9, 0, [])}
    assert {r.doc_id for r in decontamination.without_contaminated(_docs(spark, texts), items).collect()} == {1, 3, 4, 5}


def test_line_dedup_keeps_the_first_occurrence(spark):
    passage = "a b\nc d\ne f\ng h"
    texts = [f"top\n{passage}\nend", f"other\n{passage}", "a b\nc d", "a b\nc d", None, "", "\n\n\n\n", "x\n\n\n\n\ny"]
    rows = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.without_repeated_lines(_docs(spark, texts)).collect()}
    assert rows[0] == (texts[0], 0) and rows[1] == ("other", 4) and rows[2] == (texts[2], 0) and rows[3] == ("", 2)
    assert [rows[i] for i in range(4, 8)] == [(t, 0) for t in texts[4:]]


@pytest.mark.parametrize("weights", [{"a": 0.7, "b": 0.2, "c": 0.05, "d": 0.05}, {"a": 5.0, "b": 3.0, "c": 2.0, "d": 0.7}, {"a": 1.0, "b": 1e-3, "c": 1 / 3}])
def test_mixing_stays_within_one_block_of_the_targets(weights):
    blocks = {s: 400 + int(20_000 * w / sum(weights.values())) for s, w in weights.items()}
    placed = mixing.schedule(blocks, weights)
    assert sorted(slot for slots in placed.values() for slot in slots) == list(range(sum(blocks.values())))
    ends = min(blocks[s] / w for s, w in weights.items()) * sum(weights.values())  # no source has run out before
    assert ends > 10_000
    for source, slots in placed.items():
        assert list(slots) == sorted(slots)
        t = np.arange(int(ends))
        assert abs(np.searchsorted(slots, t) - t * weights[source] / sum(weights.values())).max() < 1


def test_mixing_shares_the_slots_of_sources_that_ran_out():
    placed = mixing.schedule({"a": 100, "b": 3000, "c": 1000}, {"a": 2.0, "b": 3.0, "c": 1.0})
    assert 297 <= placed["a"][-1] <= 300  # a third of the slots
    t = np.arange(300, 4000)
    assert abs(np.searchsorted(placed["b"], t) - (150 + (t - 300) * 0.75)).max() < 1


def test_mixing_keeps_every_row(spark):
    rows = [(i % 50, None if i % 17 == 0 else _text(i, i % 90), "abc"[i % 3] if i % 5 else None, 1, "", "") for i in range(200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), block_chars=500)
    assert sorted(map(str, mixed.drop("mix_slot").collect())) == sorted(map(str, spark.createDataFrame(rows, SCHEMA).collect()))


def test_mixing_takes_any_number_of_sources(spark):
    rows = [(i, "x" * 40, f"site{i % 700}", 1, "", "") for i in range(1400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), block_chars=40).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(1400))
    assert sorted(r.mix_slot for r in mixed) == list(range(1400))
    assert len({r.source for r in mixed if r.mix_slot < 700}) == 700


def test_toxicity_scores_separate_held_out_rows(spark):
    # Made up for the test: "grobbel..." stands for abuse, in changing inflections.
    texts = [_text(i, 60) + (f" grobbel{WORDS[i % 30]} grobbel{WORDS[i % 7]}" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None), (None, 1)], "doc_id long, toxic int")
    docs = _docs(spark, texts)
    scored = toxicity.score_documents(docs, toxicity.learn(docs, labels)).withColumn("out", toxicity.held_out("doc_id"))
    rows = scored.where("out or text is null or text = ''").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in rows)


def test_nearest_examples_are_exact():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["badaa", "badbb", "badcc", "baddd", "fine"], k=6)) for _ in range(300)] + ["fine calm"] * 300
    model = toxicity.ToxicityModel.fit(list(range(600)), texts, [1] * 300 + [0] * 300, {})
    vectors = [model.vector(t) for t in texts]
    for query in vectors[:20]:
        cosines = np.array([sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors])
        assert np.allclose(model.nearest(query)[1], np.sort(cosines)[::-1][: toxicity.NEIGHBOURS])


def test_token_counts_equal_the_library_and_are_stored(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's  a\ttest\nof 123 tokens!", "<|endoftext|> <|ENDOFTEXT|>", "Ünï cödé ΣΑΣ \x1c x", "é ́", None, "", " ", _text(1, 500)]
    cache = os.path.join(scratch, "counts")
    for _ in range(2):
        counted = token_counts.count_tokens(_docs(spark, texts), path, cache, blank_separated=True)
        expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == expected
        assert spark.read.parquet(cache).count() == 7  # null and empty text are one


def test_main_text_leaves_out_page_furniture(spark):
    body = "<h1>Title &amp; more</h1><p>First  <b>line</b> of the text.<br>Second line here.</p><p>Last.</p>"
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='cookie notice'>We use cookies on this page for many good reasons</div>{}"
        "<section id=comments><p>What a great article this is</p></section><footer>Imprint</footer></body></html>"
    )
    pages = [page.format(f"<article>{body}</article>")] * 3 + [page.format(f"<div>{body}</div>"), None, "", "<p", "plain words only"]
    rows = html_text.extract_text(spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    text = "Title & more\nFirst line of the text.\nSecond line here.\nLast."
    found = {r.page_id: r.text for r in rows.collect()}
    assert found == {0: text, 1: text, 2: text, 3: text, 4: "", 5: "", 6: "", 7: "plain words only"}


def test_license_notices_are_found_when_reworded(spark):
    mit = next(t for n, t in license_scan.NOTICES if n == "MIT" and len(t) > 200)
    texts = [_text(1, 300) + " " + mit.replace("copies", "COPIES").replace("merge", "join") + _text(2, 30), "x\nReleased under the MIT license\ny", mit[:90], None, ""]
    rows = {r.doc_id: r.licenses for r in license_scan.find_licenses(_docs(spark, texts)).collect()}
    assert rows == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: []}


def test_license_notices_of_any_length_are_found(spark):
    # Made up for the test: invented words stand for license texts.
    long, other = (" ".join(f"{w}{i % 97}" for i, w in enumerate(_text(seed, n).split())) for seed, n in ((21, 3000), (22, 1500)))
    notices = spark.createDataFrame([("long", long), ("other", other), ("two", "Free Use"), ("one", "Copyleft")], "license string, text string")
    changed = long.split()
    changed[::100] = ["changed"] * 30
    texts = [_text(23, 700) + " " + " ".join(changed) + " " + _text(24, 50), "for FREE use, copyleft", "free of use", other, " ".join(long.split()[:2000])]
    rows = {r.doc_id: (r.licenses, r.n_notices) for r in license_scan.find_licenses(_docs(spark, texts), notices).collect()}
    assert rows == {0: (["long"], 1), 1: (["one", "two"], 2), 2: ([], 0), 3: (["other"], 1), 4: ([], 0)}
    reserved = license_scan.find_licenses(_docs(spark, ["(c) 2020 X. All rights reserved.", "all rights are reserved"])).collect()
    assert {r.doc_id: r.licenses for r in reserved} == {0: ["All-Rights-Reserved"], 1: []}


def test_empty_tables_give_empty_results(spark, scratch):
    docs = _docs(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        passage_dedup.without_repeats(docs),
        ngram_join.similar_documents(docs),
        decontamination.contamination(docs, items),
        line_dedup.without_repeated_lines(docs),
        mixing.mix_sources(docs),
        toxicity.score_documents(docs, toxicity.learn(docs, labels)),
        token_counts.count_tokens(docs, path, os.path.join(scratch, "none")),
        license_scan.find_licenses(docs),
        html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.collect() == []
