"""Suffix arrays by induced sorting, and the repeats they reveal.

The array of a byte string is built in three steps (Nong, Zhang and Chan, "Linear Suffix Array
Construction by Almost Pure Induced-Sorting", 2009), each a series of numpy passes:

1. classify every suffix as smaller or larger than its right neighbour, and find the
   leftmost-smaller positions, which cut the string into short substrings;
2. sort these substrings and name them by rank, then name pairs of neighbouring names in turn,
   until all names differ or stand for more bytes than a match needs;
3. induce the order of all other suffixes from these, bucket by bucket, in linear time.

Longest common prefixes are then computed in text order, where a value is at least its
predecessor minus one, so only few positions need comparing (Karkkainen, Manzini and Puglisi,
"Permuted Longest-Common-Prefix Array", 2009).
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 257
_CODE_BITS = 10
_CODES = 6


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before its right neighbour; the last one does not."""
    n = len(text)
    differs = np.append(text[1:] != text[:-1], True)
    nearest = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    rises = np.append(text[:-1] < text[1:], False)
    return rises[nearest]


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense ranks of the keys and how many differ."""
    order = np.argsort(keys)
    new = np.empty(len(keys), dtype=np.int64)
    sorted_keys = keys[order]
    new[order] = np.cumsum(np.concatenate([[0], sorted_keys[1:] != sorted_keys[:-1]]))
    return new, int(new[order[-1]]) + 1


def _sorted_leftmost(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, enough: int) -> np.ndarray:
    """The leftmost-smaller positions in the order of their suffixes' first ``enough`` symbols."""
    n, count = len(text), len(starts)
    ends = np.append(starts[1:], n - 1)
    code = np.zeros(n + _CODES, dtype=np.int64)
    code[:n] = 2 * text.astype(np.int64) + smaller + 1
    packed = np.zeros(n, dtype=np.int64)
    for k in range(_CODES):
        packed = (packed << _CODE_BITS) | code[k : k + n]
    names = np.zeros(count, dtype=np.int64)
    for first in range(0, int((ends - starts).max()) + 1, _CODES):
        longer = np.flatnonzero(starts + first <= ends)
        at = starts[longer] + first
        beyond = np.maximum(_CODES - 1 - (ends[longer] - at), 0) * _CODE_BITS
        step = np.zeros(count, dtype=np.int64)
        step[longer] = _ranks(packed[at] >> beyond << beyond)[0] + 1
        names, _ = _ranks(names * (count + 2) + step)
    # From here a name is the number of smaller ones, so names that differ from all stay as they are.
    names = np.searchsorted(np.sort(names), names)
    alone = np.bincount(names, minlength=count) == 1
    reach = 1
    while reach * 2 < enough:  # a name covers two symbols at least
        tied = np.flatnonzero(~alone[names])
        if not len(tied):
            break
        after = np.where(tied + reach < count, names[np.minimum(tied + reach, count - 1)] + 1, 0)
        keys = names[tied] * (count + 2) + after
        order = np.argsort(keys)
        keys, group = keys[order], names[tied[order]]
        at = np.arange(len(keys))
        first_of_key = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), at, 0))
        first_of_group = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), at, 0))
        names[tied[order]] = group + first_of_key - first_of_group
        alone = np.bincount(names, minlength=count) == 1
        reach *= 2
    return starts[np.argsort(names)]


def suffix_array(text: np.ndarray, enough: int) -> np.ndarray:
    """Suffixes of ``text`` (symbols 0 to 256) ordered by at least their first ``enough`` symbols."""
    n = len(text)
    smaller = _smaller(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _sorted_leftmost(text, smaller, starts, enough) if len(starts) else starts
    sizes = np.bincount(text, minlength=SYMBOLS)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    array = np.full(n, -1, dtype=np.int64)

    def place(positions: np.ndarray, free: np.ndarray, step: int) -> None:
        symbols = text[positions]
        by = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[by], positions[by]
        counts = np.bincount(symbols, minlength=SYMBOLS)
        rank = np.arange(len(symbols)) - (np.cumsum(counts) - counts)[symbols]
        array[free[symbols] + step * rank] = positions
        free += step * counts

    # Larger suffixes, in rising order, from the start of each bucket.
    heads = begins[:-1].copy()
    bounds = np.searchsorted(text[order], np.arange(SYMBOLS + 1))
    place(np.array([n - 1]), heads, 1)
    for symbol in range(SYMBOLS):
        done = begins[symbol]
        while done < heads[symbol]:
            found, done = array[done : heads[symbol]] - 1, heads[symbol]
            found = found[found >= 0]
            place(found[~smaller[found]], heads, 1)
        if bounds[symbol] < bounds[symbol + 1]:
            place(order[bounds[symbol] : bounds[symbol + 1]] - 1, heads, 1)
    # Smaller suffixes, in falling order, from the end of each bucket.
    tails = begins[1:] - 1
    for symbol in range(SYMBOLS - 1, -1, -1):
        done = begins[symbol + 1] - 1
        while done > tails[symbol]:
            found, done = array[tails[symbol] + 1 : done + 1][::-1] - 1, tails[symbol]
            found = found[found >= 0]
            place(found[smaller[found]], tails, -1)
        found = array[begins[symbol] : heads[symbol]][::-1] - 1
        found = found[found >= 0]
        place(found[smaller[found]], tails, -1)
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's predecessor in the array and the length of their common prefix.

    Lengths are in text order; comparing stops at ``most`` symbols.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[array[1:]] = array[:-1]
    here = np.arange(n)
    follows = (before > 0) & (here > 0)
    follows[follows] = text[here[follows] - 1] == text[before[follows] - 1]
    # A position whose predecessor is the shifted predecessor of its left neighbour is implied.
    follows[1:] &= before[1:] == before[:-1] + 1
    compared = np.flatnonzero(~follows & (before >= 0))
    padded = np.concatenate([text, np.full(8, SYMBOLS, text.dtype)]).astype(np.uint64)
    words = np.zeros(n + 1, dtype=np.uint64)
    for k in range(7):  # seven 9-bit symbols a word
        words[:n] = (words[:n] << np.uint64(9)) | padded[k : k + n]
    length = np.zeros(n, dtype=np.int64)
    a, b = compared, before[compared]
    reached = 0
    while len(a) and reached < most:
        same = (np.maximum(a, b) + reached + 7 <= n) & (words[np.minimum(a + reached, n)] == words[np.minimum(b + reached, n)])
        stop_a, stop_b = a[~same], b[~same]
        extra, going = np.zeros(len(stop_a), dtype=np.int64), np.ones(len(stop_a), dtype=bool)
        for k in range(7):
            i, j = stop_a + reached + k, stop_b + reached + k
            going &= (i < n) & (j < n)
            going[going] = text[i[going]] == text[j[going]]
            extra += going
        length[stop_a] = reached + extra
        a, b = a[same], b[same]
        reached += 7
    length[a] = reached
    # An implied value is its left neighbour's minus one.
    ends = np.where(follows, 0, length + here)
    last = np.maximum.accumulate(np.where(follows, 0, here))
    return before, np.maximum(ends[last] - here, 0)


def repeated_starts(text: np.ndarray, length: int, most: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position also start at another one."""
    before, common = common_prefixes(text, suffix_array(text, length), most)
    long = common >= length
    found = long.copy()
    found[before[long]] = True
    return found
