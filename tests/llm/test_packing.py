"""Packed sequences: exact token ids, no gaps or overlaps, and few sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from pricewatch.llm import packing
from pricewatch.llm.tables import Workspace

SCHEMA = "doc_id long, text string, length long, offset string, shard int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    draw = random.Random(2)
    words = ["the", "Über", "naïve", "x1", "don't", "😀", "\n", "  ", "<|endoftext|>", "1234", "...", " ", "mill"]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    return [None, "", "a", *made, *made[:5], "word " * 3000, "z" * 20_000, " " * 3000]


def test_encoder_gives_the_ids_of_the_tokenizer_library():
    with open(TOKENIZER, "rb") as file:
        got = packing.encoder(file.read())([t or "" for t in _texts()])
    library = Tokenizer.from_file(TOKENIZER)
    assert [ids.tolist() for ids in got] == [library.encode(t or "", add_special_tokens=False).ids for t in _texts()]


def test_other_tokenizers_run_on_their_own_library():
    words = Tokenizer(models.WordLevel({"a": 5, "b": 6, "?": 7}, unk_token="?"))
    words.pre_tokenizer = pre_tokenizers.Whitespace()
    assert [ids.tolist() for ids in packing.encoder(words.to_str().encode())(["a b", "c"])] == [[5, 6], [7]]


def test_documents_are_packed_whole(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "extra", 2) for i, t in enumerate(texts)] + [(None, "a b", 1, "", 2)] * 2, SCHEMA)
    packed = packing.pack_documents(docs, TOKENIZER, 256, with_ids=True)
    rows = packed.collect()
    library = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 256)))
        assert all(r.length == 256 for r in pieces[1:])
        for r in pieces:
            data = np.array(ids[r.start : r.start + r.length], dtype="<u4").tobytes()
            assert (bytes(r.ids), r.ids_crc32) == (data, zlib.crc32(data))
        assert sum(r.length for r in pieces) == len(ids)
    assert sum(r.doc_id is None for r in rows) == 2
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    for r in rows:
        assert whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in rows)
    assert len(whole) <= -(-sum(r.length for r in rows) // 256) + 1


@pytest.mark.parametrize("shard_pieces", [100_000, 700])
def test_shards_leave_no_more_sequences(spark, shard_pieces):
    work = Workspace(spark, "packing-test")
    lengths = np.random.default_rng(4).integers(1, 60, 5000).tolist()
    pieces = work.keep(spark.createDataFrame([(n, "kept") for n in lengths], "length long, note string"), "pieces")
    rows = packing.pack(pieces, 100, work, shard_pieces).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100
    assert len(filled) <= -(-sum(lengths) // 100) + 2


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER, 256).count() == 0


def test_exchanges_empty_bins_that_best_fit_leaves():
    draw = np.random.default_rng(5)
    for low, high in ((30, 37), (20, 45), (26, 34)):
        lengths = draw.integers(low, high, 2000).tolist()
        first = packing.best_fit(lengths, 100)
        bins = packing.fill_by_exchange([list(b) for b in first], 100)
        assert sorted(n for b in bins for n in b) == sorted(lengths)
        assert max(map(sum, bins)) <= 100
        assert sum(sum(b) ** 2 for b in bins) >= sum(sum(b) ** 2 for b in first)
        assert len(bins) <= len(first)


@pytest.mark.parametrize(
    "bins, left",
    [
        ([[5, 3], [2, 2]], 2),  # move a 2
        ([[6, 3], [4, 4]], 2),  # exchange the 3 for a 4
        ([[5, 4], [3, 2]], 2),  # exchange the 4 for 3 and 2
        ([[5, 3], [4, 4], [2, 2]], 2),
    ],
)
def test_each_kind_of_exchange_fills_a_bin(bins, left):
    done = packing.fill_by_exchange([list(b) for b in bins], 10)
    assert len(done) == left and max(map(sum, done)) == 10
    assert sorted(n for b in done for n in b) == sorted(n for b in bins for n in b)
