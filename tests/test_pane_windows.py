"""Windows from panes: state kept in memory, watermarks that creep or jump, against plain sums."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from pricewatch.streaming.pane_windows import WATERMARK_MARGIN_MS, PaneWindows

SLIDE_US = 1_000_000


class _Map(dict):
    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.pop
    iterator = dict.items


class _Value:
    held = None

    def get(self):
        return self.held

    def update(self, value):
        self.held = value

    def clear(self):
        self.held = None


class _Handle:
    """An item's state and timers, as the streaming engine would keep them."""

    def __init__(self):
        self.timers: set[int] = set()
        self.map, self.value = _Map(), _Value()

    def getMapState(self, *_):
        return self.map

    def getValueState(self, *_):
        return self.value

    def registerTimer(self, at_ms):
        self.timers.add(at_ms)


class _Clock:
    now_ms = 0

    def getCurrentWatermarkInMs(self):
        return self.now_ms


def _run(batches: list[list[tuple]], k: int) -> tuple[list[tuple], list[tuple], _Handle]:
    """Feed batches of ``(time in ms, seq, price)``; the watermark follows the newest price."""
    handle, clock, out = _Handle(), _Clock(), []
    processor = PaneWindows(SLIDE_US, k)
    processor.init(handle)
    newest = 0
    for batch in [*batches, [], []]:
        if batch:
            rows = pd.DataFrame([(t * 1000, seq, 0, 0, price) for t, seq, price in batch], columns=["event_us", "seq", "partition", "topic", "price"])
            out += processor.handleInputRows((5,), iter([rows[:2], rows[2:]]), clock)
            newest = max(newest, *(t for t, _, _ in batch))
        else:
            newest += 10**9
        clock.now_ms = max(newest - WATERMARK_MARGIN_MS, 0)
        for timer in sorted(t for t in handle.timers if t <= clock.now_ms):
            handle.timers.discard(timer)
            out += processor.handleExpiredTimer((5,), clock, None)
    rows = [tuple(r) for frame in out for r in frame.itertuples(index=False)]
    return [r[2:] for r in rows if r[0] == "window"], [r[2:] for r in rows if r[0] == "pane"], handle


@pytest.mark.parametrize("k", [1, 3, 40])
@pytest.mark.parametrize("step_ms", [300, 1000, 9000, 100_000])
def test_equals_plain_sums_of_each_window(k, step_ms):
    draw = random.Random(k * step_ms)
    time, batches = 5000, []
    for _ in range(60):
        batches.append([(time + draw.randrange(step_ms), draw.randrange(99), draw.randrange(-50, 50)) for _ in range(draw.randrange(1, 5))])
        time = max(time, *(t for t, _, _ in batches[-1])) + draw.choice([0, 0, 5 * step_ms])
    prices = [(t, seq, price) for batch in batches for t, seq, price in batch]

    def expected(length: int) -> list[tuple]:
        ends = {t // 1000 + 1 + i for t, _, _ in prices for i in range(length)}
        rows = []
        for end in sorted(ends):
            inside = [p for p in prices if (end - length) * 1000 <= p[0] < end * 1000]
            rows.append((end * SLIDE_US, sum(p[2] for p in inside), len(inside), max(inside)[2]))
        return rows

    windows, panes, handle = _run(batches, k)
    assert windows == expected(k)
    assert sorted(panes) == expected(1)
    assert not handle.map and handle.value.held is None


def test_state_is_read_and_written_by_blocks_of_panes():
    """Each access to the state has a cost, so a busier item must not need one for every pane."""
    reads, writes = [], []

    class Counted(_Map):
        def getValue(self, key):
            reads.append(key)
            return self.get(key)

        def updateValue(self, key, value):
            writes.append(key)
            self[key] = value

    handle, clock = _Handle(), _Clock()
    handle.map = Counted()
    processor = PaneWindows(SLIDE_US, 40)
    processor.init(handle)
    for seq in range(2):  # both batches touch the same 500 panes
        rows = pd.DataFrame({"event_us": [i * SLIDE_US for i in range(1000, 1500)], "seq": seq, "partition": 0, "topic": 0, "price": 7})
        assert not list(processor.handleInputRows((5,), iter([rows]), clock))
    assert len(reads) + len(writes) < 20
    clock.now_ms = 10**9
    windows = [r for frame in processor.handleExpiredTimer((5,), clock, None) for r in frame.itertuples(index=False) if r[0] == "window"]
    assert len(windows) == 500 + 39 and max(r[4] for r in windows) == 2 * 40
    assert not handle.map


def test_records_read_twice_count_once_without_state_of_their_own():
    """Copies come within a batch and in later ones; equal positions of other topics are no copies."""
    handle, clock = _Handle(), _Clock()
    processor = PaneWindows(SLIDE_US, 3)
    processor.init(handle)
    columns = ["event_us", "seq", "partition", "topic", "price"]
    first = [(5_000_000, 1, 0, 8, 10), (5_000_000, 1, 0, 8, 10), (5_000_000, 1, 0, 9, 10)]
    for batch in (first, [first[0], (5_100_000, 2, 0, 8, 40)], [first[2]]):
        rows = pd.DataFrame(batch, columns=columns)
        assert not list(processor.handleInputRows((5,), iter([rows[:1], rows[1:]]), clock))
    assert len(handle.map) == 1
    clock.now_ms = 10**6
    found = [r for frame in processor.handleExpiredTimer((5,), clock, None) for r in frame.itertuples(index=False)]
    assert [tuple(r)[3:] for r in found if r[0] == "window"] == [(60, 3, 40)] * 3
