"""Sliding windows on a live stream, from panes of one slide each.

Spark's sliding ``window`` copies every price into each window that holds it: 36 state rows a
price for 3 hours every 5 minutes, 2,016 for 7 days.  Here the state of an item is its panes (sum,
count and latest price of one slide) and the totals of its last closed window:

* panes are kept in blocks of ``BLOCK_PANES``, since each access to the state costs far more than
  the few numbers of a pane;
* the prices of a micro-batch change each block once;
* beside its panes a block holds the topic positions of their prices until they close, so a record
  read twice counts once, without state of its own for every record;
* a timer fires when the next window closes.  Its totals are those of the window before, plus the
  newest pane, minus the pane that left; so closing a window reads two blocks, however long it is;
* when the watermark jumps over many windows, as in a replay, they are computed in one pass;
* panes that no later window needs are dropped when their block changes, and blocks of such panes
  are removed.

Closed panes come out too, with the statistics of ``operators.windows.pane_stats``, so a batch job
can rebuild any window from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pricewatch import config
from pricewatch.streaming.replay import use_rocksdb_state

WATERMARK_MARGIN_MS = 1
OUT_SCHEMA = "kind string, item long, end_us long, total long, n long, latest long"
BLOCK_PANES = 1024
BLOCK_SCHEMA = "panes binary, seen binary"
WINDOW_SCHEMA = "last long, total long, n long, latest long"

# Panes are rows of a matrix: number, sum, count, then time, arrival and partition of the latest
# price, and the price itself.
PANE, TOTAL, N, LATEST, WIDTH = 0, 1, 2, 6, 7
NO_PANES = np.zeros((0, WIDTH), dtype=np.int64)

# Records are rows of time, arrival, partition and topic, which tell them apart; new ones have their price too.
POSITION = ["event_us", "seq", "partition", "topic"]
NO_RECORDS = np.zeros((0, len(POSITION)), dtype=np.int64)


def merged(*parts: np.ndarray) -> np.ndarray:
    """One row per pane, in their order, from rows that may share panes."""
    rows = np.concatenate(parts)
    if not len(rows):
        return rows
    rows = rows[np.lexsort((*rows[:, :N:-1].T, rows[:, PANE]))]
    starts = np.flatnonzero(np.append(True, rows[1:, PANE] != rows[:-1, PANE]))
    panes = rows[np.append(starts[1:], len(rows)) - 1]
    panes[:, TOTAL : N + 1] = np.add.reduceat(rows[:, TOTAL : N + 1], starts)
    return panes


def unseen(records: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each record once, without those whose position is among ``seen``."""
    positions = np.concatenate([seen, records[:, : len(POSITION)]])
    order = np.lexsort(positions.T)  # keeps the order of equal ones, so those seen before come first
    positions = positions[order]
    first = np.append(True, (positions[1:] != positions[:-1]).any(axis=1))
    return records[np.sort(order[first & (order >= len(seen))]) - len(seen)]


def price_panes(records: np.ndarray, slide_us: int) -> np.ndarray:
    """Statistics of each pane that the prices touch."""
    time, seq, part, _, price = records.T
    return merged(np.stack([time // slide_us, price, np.ones_like(price), time, seq, part, price], axis=1))


def windows_between(panes: np.ndarray, first: int, last: int, k: int) -> np.ndarray:
    """Windows of ``k`` panes whose last pane is ``first`` to ``last`` and that hold a price.

    Rows are ``last pane, total, n, latest``.
    """
    at = panes[:, PANE]
    # A pane is the newest one of each window that ends from there to the next pane, or until it leaves.
    begin = np.maximum(at, first)
    end = np.minimum(np.minimum(np.append(at[1:], last + 1), at + k), last + 1)
    length = np.maximum(end - begin, 0)
    newest = np.repeat(np.arange(len(at)), length)
    ends = np.arange(len(newest)) + np.repeat(begin - np.cumsum(length) + length, length)
    sums = np.concatenate([np.zeros((1, 2), dtype=np.int64), np.cumsum(panes[:, TOTAL : N + 1], axis=0)])
    total, n = (sums[newest + 1] - sums[np.searchsorted(at, ends - k, side="right")]).T
    return np.stack([ends, total, n, panes[newest, LATEST]], axis=1)


def _rows_of(stored: bytes, width: int) -> np.ndarray:
    return np.frombuffer(stored, dtype=np.int64).reshape(-1, width)


class PaneWindows(StatefulProcessor):
    """Closed panes and windows of one item."""

    def __init__(self, slide_us: int, k: int):
        self.slide_us = slide_us
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.blocks = handle.getMapState("blocks", "block long", BLOCK_SCHEMA)
        self.window = handle.getValueState("window", WINDOW_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = np.concatenate([prices[[*POSITION, "price"]].to_numpy(np.int64) for prices in rows])
        window = self.window.get()
        last = window[0] if window else self._closed(timerValues)
        pane = new[:, 0] // self.slide_us
        new, pane = new[pane > last], pane[pane > last]  # others are late by less than the margin: their windows are out
        if len(new):
            blocks = pane // BLOCK_PANES
            for block in np.unique(blocks).tolist():
                # An item without a window has no stored panes.
                held = self.blocks.getValue((block,)) if window else None
                before, seen = (_rows_of(held[0], WIDTH), _rows_of(held[1], len(POSITION))) if held else (NO_PANES, NO_RECORDS)
                before = before[before[:, PANE] > last - self.k]
                seen = seen[seen[:, 0] // self.slide_us > last]
                fresh = unseen(new[blocks == block], seen)
                if len(fresh):
                    panes = merged(before, price_panes(fresh, self.slide_us))
                    seen = np.concatenate([seen, fresh[:, : len(POSITION)]])
                    self.blocks.updateValue((block,), (panes.tobytes(), seen.tobytes()))
            if not window:
                self.window.update((last, 0, 0, 0))
            self._wake(int(pane.min()))
        yield from ()

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        window, closed = self.window.get(), self._closed(timerValues)
        if not window or closed <= window[0]:
            return
        last, total, n, latest = window
        if closed == last + 1:
            held = {b: self._block(b) for b in sorted({(closed - self.k) // BLOCK_PANES, closed // BLOCK_PANES})}
            panes = np.concatenate([*held.values()])
            for pane in panes[panes[:, PANE] == closed].tolist():
                total, n, latest = total + pane[TOTAL], n + pane[N], pane[LATEST]
            for pane in panes[panes[:, PANE] == closed - self.k].tolist():
                total, n = total - pane[TOTAL], n - pane[N]
            windows = np.array([[closed, total, n, latest]] if n else [], dtype=np.int64).reshape(-1, 4)
        else:
            held = self._all_blocks()
            panes = np.concatenate([NO_PANES, *held.values()])
            windows = windows_between(panes, last + 1, closed, self.k)
            at_end = len(windows) and windows[-1, 0] == closed
            total, n, latest = windows[-1, 1:].tolist() if at_end else (0, 0, 0)
        if n:
            self._forget(held, closed - self.k)
            self.window.update((closed, total, n, latest))
            self._wake(closed + 1)
        else:
            self._rest(closed, self._all_blocks() if closed == last + 1 else held)
        closing = panes[(panes[:, PANE] > last) & (panes[:, PANE] <= closed)][:, [PANE, TOTAL, N, LATEST]]
        for kind, found in (("pane", closing), ("window", windows)):
            if len(found):
                yield self._rows(kind, int(key[0]), found)

    def _block(self, block: int) -> np.ndarray:
        held = self.blocks.getValue((block,))
        return _rows_of(held[0], WIDTH) if held else NO_PANES

    def _all_blocks(self) -> dict[int, np.ndarray]:
        held = {b[0]: _rows_of(v[0], WIDTH) for b, v in self.blocks.iterator()}
        return dict(sorted(held.items()))

    def _forget(self, held: dict[int, np.ndarray], until: int) -> None:
        """Remove the blocks that hold no pane after ``until``, nor can get one."""
        for block, panes in held.items():
            if len(panes) and (block + 1) * BLOCK_PANES - 1 <= until:
                self.blocks.removeKey((block,))

    def _rest(self, closed: int, held: dict[int, np.ndarray]) -> None:
        """Drop what no window needs any more, and wait for the next pane that holds a price."""
        later = [int(p) for panes in held.values() for p in panes[panes[:, PANE] > closed, PANE][:1]]
        if not later:
            self.blocks.clear()
            self.window.clear()
            return
        self._forget(held, closed)
        self.window.update((closed, 0, 0, 0))
        self._wake(later[0])

    def _closed(self, timers) -> int:
        """The last pane that ended at the watermark or before."""
        return (int(timers.getCurrentWatermarkInMs()) + WATERMARK_MARGIN_MS) * 1000 // self.slide_us - 1

    def _wake(self, pane: int) -> None:
        """Fire when ``pane`` closes."""
        self.handle.registerTimer((pane + 1) * self.slide_us // 1000 - WATERMARK_MARGIN_MS)

    def _rows(self, kind: str, item: int, found: np.ndarray) -> pd.DataFrame:
        ends, total, n, latest = found.T
        return pd.DataFrame({"kind": kind, "item": item, "end_us": (ends + 1) * self.slide_us, "total": total, "n": n, "latest": latest})


def pane_windows(prices: DataFrame, window: str, slide: str) -> DataFrame:
    """Closed panes and final window rows of a watermarked price stream (``kind`` tells them apart).

    A record that the stream holds twice, by topic, partition and ``seq``, counts once.
    Maps and timers need a state store with column families; the session is set to RocksDB.
    """
    use_rocksdb_state(prices.sparkSession)
    slide_us, k = config.panes_per_window(window, slide)
    staged = prices.select("item", "event_ts", F.unix_micros("event_ts").alias("event_us"), "seq", "partition", F.xxhash64("topic").alias("topic"), "price")
    return staged.groupBy("item").transformWithStateInPandas(PaneWindows(slide_us, k), OUT_SCHEMA, "append", "eventTime")


def window_rows(closed: DataFrame) -> DataFrame:
    """The windows among the rows of :func:`pane_windows`: ``item, window_end, total, n, lastAvg``."""
    end = F.timestamp_micros("end_us").alias("window_end")
    return closed.where("kind = 'window'").select("item", end, "total", "n", F.col("latest").alias("lastAvg"))
