"""Pack tokenised documents into sequences of a fixed length, leaving as little room as possible.

Documents longer than a sequence are cut so that only the first piece is shorter than a sequence.
The pieces are dealt to shards, and each shard packs its own:

1. best fit, longest first: each piece goes into the fullest sequence that has room for it;
2. local search: the fullest sequence with room left takes pieces from emptier ones.  It moves one
   in, exchanges one of its own for a longer one, or one for two, whichever fills it most.  Every
   step raises the sum of squared fills, so the search ends, and emptied sequences disappear.

The emptiest sequences of each shard are then packed again together, until one shard holds them.
Only the number of pieces ever reaches Spark's driver.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.tables import Workspace

END = 0
SHARD_PIECES = 100_000
REOPENED = 8
"""So many of a shard's emptiest sequences are packed again with those of other shards."""

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where byte-level BPE tokenizers divide a text before they merge bytes."""

Encode = Callable[[list[str]], list[np.ndarray]]


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes, when ranks alone tell how a byte-level tokenizer merges."""
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    plain = not spec.get("normalizer") and not any(model.get(k) for k in ("dropout", "unk_token", "ignore_merges"))
    whole_words = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    if model.get("type") != "BPE" or not plain or not whole_words:
        return None
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in pairs]
    if merged != sorted(set(merged)):
        return None
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"] for token in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


def encoder(content: bytes) -> Encode:
    """A function that gives the token ids of texts by the tokenizer in a ``.json`` file.

    Special strings inside texts become their special tokens; no others are added.  Byte-level
    vocabularies run on a faster encoder that gives the same ids.
    """
    spec = json.loads(content)
    ranks = _byte_ranks(spec)
    if ranks is not None and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        import tiktoken

        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        fast = tiktoken.Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        return lambda texts: [fast.encode_to_numpy(text, allowed_special="all") for text in texts]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    return lambda texts: [np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Token ids of every whole text and a closing ``END``, in pieces of at most ``capacity``.

    Returns ``(id_col, piece, start, length, ids_crc32)`` and, if asked for, ``ids``: unsigned
    32-bit little-endian numbers.  Null and empty texts have one piece that holds ``END`` alone.
    """
    with open(tokenizer_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums, blobs = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode([text.as_py() or ""])[0], END).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    data = ids[a:b].tobytes()
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(data))
                    if with_ids:
                        blobs.append(data)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
            columns += [pa.array(values, pa.int64()) for values in (starts, lengths, sums)]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(blobs, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has r left
    for length in sorted(lengths, reverse=True):
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(length)
        else:
            room, at = capacity, len(bins)
            bins.append([length])
        left = room - length
        if left:
            by_room[left].append(at)
            rooms |= 1 << left
    return bins


class _Offers:
    """Lengths that the emptier bins could give away, and the bins that hold them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.holders: list[dict[int, int]] = [{} for _ in range(capacity + 1)]
        self.present = 0  # bit n is set while length n is on offer
        self.mirrored = 0  # bit capacity - n likewise

    def add(self, length: int, owner: int) -> None:
        held = self.holders[length]
        if not held:
            self.present |= 1 << length
            self.mirrored |= 1 << (self.capacity - length)
        held[owner] = held.get(owner, 0) + 1

    def remove(self, length: int, owner: int) -> None:
        held = self.holders[length]
        held[owner] -= 1
        if not held[owner]:
            del held[owner]
        if not held:
            self.present ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)

    def owner(self, length: int) -> int:
        held = self.holders[length]
        owner, count = held.popitem()
        held[owner] = count
        return owner

    def longest(self, most: int) -> int:
        """The greatest length on offer up to ``most``, or 0."""
        return max((self.present & ((2 << most) - 1)).bit_length() - 1, 0)

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two lengths on offer that add up to ``total``."""
        both = self.present & (self.mirrored >> (self.capacity - total))
        while both:
            a = both.bit_length() - 1
            if 2 * a != total or sum(self.holders[a].values()) > 1:
                return a, total - a
            both ^= 1 << a
        return None


def _best_step(own: list[int], room: int, offers: _Offers) -> tuple[int, list[int]] | None:
    """What a bin should give (0: nothing) and take to fill most of its room."""
    best, step = 0, None
    for given in {0, *own}:
        taken = offers.longest(given + room)
        if taken - given > best:
            best, step = taken - given, (given, [taken])
    if best == room or not offers.present:
        return step
    least = 2 * ((offers.present & -offers.present).bit_length() - 1)
    for gain in range(room, best, -1):
        for given in set(own):
            if given + gain >= least and (pair := offers.pair(given + gain)):
                return given, list(pair)
    return step


def fill_by_exchange(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange lengths between bins with room while that raises the sum of squared fills."""
    full = [b for b in bins if sum(b) == capacity]
    bins = [b for b in bins if sum(b) < capacity]
    fills = [sum(b) for b in bins]
    improved = True
    while improved:
        improved = False
        offers = _Offers(capacity)
        for at, own in enumerate(bins):
            for length in own:
                offers.add(length, at)
        waiting = [(-fill, at) for at, fill in enumerate(fills) if fill]
        heapq.heapify(waiting)
        while waiting:
            fill, at = heapq.heappop(waiting)
            if -fill != fills[at]:
                if fills[at]:
                    heapq.heappush(waiting, (-fills[at], at))
                continue
            for length in bins[at]:
                offers.remove(length, at)
            while fills[at] < capacity and (step := _best_step(bins[at], capacity - fills[at], offers)):
                given, taken = step
                owners = []
                for length in taken:
                    owners.append(offers.owner(length))
                    offers.remove(length, owners[-1])
                after = {at: fills[at] + sum(taken) - given}
                for length, owner in zip(taken, owners):
                    after[owner] = after.get(owner, fills[owner]) - length
                back = min(owners, key=after.__getitem__)
                after[back] += given
                gain = sum(new * new - fills[b] * fills[b] for b, new in after.items())
                if after[back] > capacity or gain <= 0:
                    for length, owner in zip(taken, owners):
                        offers.add(length, owner)
                    break
                for length, owner in zip(taken, owners):
                    bins[owner].remove(length)
                    bins[at].append(length)
                if given:
                    bins[at].remove(given)
                    bins[back].append(given)
                    offers.add(given, back)
                for b, new in after.items():
                    fills[b] = new
                improved = True
    return full + [b for b in bins if b]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each length's bin and its offset there, and how full each bin is."""
    bins = fill_by_exchange(best_fit(lengths.tolist(), capacity), capacity)
    sizes = np.array([len(b) for b in bins], dtype=np.int64)
    placed = np.array([length for b in bins for length in b], dtype=np.int64)
    number = np.repeat(np.arange(len(bins)), sizes)
    ends = np.cumsum(placed)
    fills = np.bincount(number, placed, minlength=len(bins)).astype(np.int64)
    offsets = ends - placed - np.repeat(np.cumsum(fills) - fills, sizes)
    # Equal lengths are interchangeable, so rows take the places of their length in any order.
    rows, places = np.argsort(lengths, kind="stable"), np.argsort(placed, kind="stable")
    bin_of, offset_of = np.empty_like(number), np.empty_like(offsets)
    bin_of[rows], offset_of[rows] = number[places], offsets[places]
    return bin_of, offset_of, fills


def pack(pieces: DataFrame, capacity: int, work: Workspace, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and the ``offset`` where it begins there.

    Reads each row's ``length`` (1 to ``capacity``) and keeps all columns.  Rows of a sequence
    follow each other without gaps.  Repeated rows are packed like any others.  ``pieces`` should
    be a stored table, since its rows are dealt to shards by their place in it.
    """
    columns = pieces.columns

    def packed(level: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
            bins, offsets, fills = pack_lengths(shard["length"].to_numpy(), capacity)
            emptiest = np.zeros(len(fills), dtype=bool)
            emptiest[np.argsort(fills)[:REOPENED]] = True
            ids = bins + (level << 56) + (key[0].as_py() << 28)
            added = {"sequence_id": pa.array(ids), "offset": pa.array(offsets), "reopened": pa.array(emptiest[bins])}
            shard = shard.select(columns)
            for name, values in added.items():
                shard = shard.append_column(name, values)
            return shard

        return pack_shard

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", sequence_id long, offset long, reopened boolean"
    done, rest, level = [], pieces, 0
    while True:
        shards = -(-rest.count() // shard_pieces)
        shard = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(shards, 1)))
        result = work.keep(rest.withColumn("shard", shard).groupBy("shard").applyInArrow(packed(level), schema), f"packed-{level}")
        if shards <= 1:
            done.append(result)
            break
        done.append(result.where("not reopened"))
        rest, level = result.where("reopened").select(columns), level + 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionAll(part)
    return whole.select(*columns, "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``, one row per piece.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.keep(token_pieces(docs, tokenizer_path, capacity, id_col, text_col, with_ids), "pieces")
    return pack(pieces, capacity, work)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, as ``(sequence_id, n_tokens, ids)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), whole.alias("ids"))
