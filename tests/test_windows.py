"""Sliding windows, the pane plan, the alert arithmetic and the notification feed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pricewatch.operators import alerts as AL
from pricewatch.operators.windows import window_stats, with_window_mean

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
# (item, minute, price) in arrival order: the worked example of a 15-minute
# window sliding every 5 minutes.
PRICES = [
    (1, 1, 100), (1, 6, 100), (1, 11, 160),
    (2, 1, 200), (2, 6, 100),
    (3, 1, 90), (3, 2, 110),
    (4, 1, 110), (4, 2, 90),
    (5, 1, 0), (5, 2, 1),
    (6, 1, 0),
    (7, 1, 80), (7, 1, 120),
]
# (item, window end minute) -> (total, n, accumAvg, lastAvg, alert)
EXPECTED = {
    (1, 5): (100, 1, 100, 100, None), (1, 10): (200, 2, 100, 100, None),
    (1, 15): (360, 3, 120, 160, ("positive", 33)), (1, 20): (260, 2, 130, 160, ("positive", 23)),
    (1, 25): (160, 1, 160, 160, None),
    (2, 5): (200, 1, 200, 200, None), (2, 10): (300, 2, 150, 100, ("negative", 33)),
    (2, 15): (300, 2, 150, 100, ("negative", 33)), (2, 20): (100, 1, 100, 100, None),
    **{(3, e): (200, 2, 100, 110, ("positive", 10)) for e in (5, 10, 15)},
    **{(4, e): (200, 2, 100, 90, None) for e in (5, 10, 15)},
    **{(5, e): (1, 2, 0, 1, ("positive", 2147483647)) for e in (5, 10, 15)},
    **{(6, e): (0, 1, 0, 0, None) for e in (5, 10, 15)},
    **{(7, e): (200, 2, 100, 120, ("positive", 19)) for e in (5, 10, 15)},
}


def prices_df(spark, rows=PRICES):
    data = [(item, T0 + timedelta(minutes=m), seq, p) for seq, (item, m, p) in enumerate(rows)]
    return spark.createDataFrame(data, "item long, event_ts timestamp, seq long, price long")


def _minute(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int((ts - T0).total_seconds() // 60)


def test_worked_example_stats(spark):
    stats = with_window_mean(window_stats(prices_df(spark), "15 minutes", "5 minutes"))
    got = {(r["item"], _minute(r["window_end"])): (r["total"], r["n"], r["accumAvg"], r["lastAvg"]) for r in stats.collect()}
    assert got == {k: v[:4] for k, v in EXPECTED.items()}


def test_worked_example_feed(spark):
    feed = AL.notification_feed(window_stats(prices_df(spark), "15 minutes", "5 minutes"), 0.1).collect()
    summaries = [r for r in feed if r["notificationType"] == "auction-item-batch"]
    alerts = {(r["item"], _minute(r["timeStamp"])): (r["slope"], r["percentageIncrease"])
              for r in feed if r["notificationType"] == "auction-notification"}
    assert len(summaries) == 24
    assert alerts == {k: v[4] for k, v in EXPECTED.items() if v[4]}
    assert len({r["doc_id"] for r in feed}) == len(feed)


def test_monitor_rows_one_per_window(spark):
    rows = AL.monitor_rows(window_stats(prices_df(spark), "15 minutes", "5 minutes"), 0.1).collect()
    assert len(rows) == 24
    assert sum(r["notificationType"] == "auction-notification" for r in rows) == 13


def _brute_force(rows, window_min, slide_min):
    """Every price placed in every window it belongs to."""
    k = window_min // slide_min
    out = {}
    for seq, (item, m, p) in enumerate(rows):
        first_end = (m // slide_min + 1) * slide_min
        for j in range(k):
            end = first_end + j * slide_min
            total, n, best = out.get((item, end), (0, 0, None))
            best = max(best, (m, seq, p)) if best else (m, seq, p)
            out[(item, end)] = (total + p, n + 1, best)
    return {key: (t, n, b[2]) for key, (t, n, b) in out.items()}


@pytest.mark.parametrize("window, slide", [(15, 5), (60, 5), (35, 5), (10, 10), (7 * 24 * 60, 5)])
def test_pane_plan_equals_brute_force(spark, window, slide):
    rows = [((i * 31) % 5, (i * 37) % 400 + (i // 7) * 13, (i * 7919) % 1000) for i in range(300)]
    stats = window_stats(prices_df(spark, rows), f"{window} minutes", f"{slide} minutes")
    got = {(r["item"], _minute(r["window_end"])): (r["total"], r["n"], r["lastAvg"]) for r in stats.collect()}
    assert got == _brute_force(rows, window, slide)


def test_result_ignores_row_order_and_partitions(spark):
    df = prices_df(spark)
    a = window_stats(df, "15 minutes", "5 minutes").collect()
    b = window_stats(df.repartition(5).orderBy(F.rand(7)), "15 minutes", "5 minutes").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_window_must_be_a_multiple_of_slide(spark):
    with pytest.raises(ValueError):
        window_stats(prices_df(spark), "12 minutes", "5 minutes")


def test_change_boundaries(spark):
    df = spark.createDataFrame(
        [(1, 100, 110), (2, 100, 90), (3, 100, 120), (4, 0, 5), (5, 0, 0), (6, 100, 89), (7, 0, -5)],
        "item long, accumAvg long, lastAvg long",
    ).withColumn("window_end", F.current_timestamp()).withColumn("n", F.lit(1).cast("long"))
    df = df.withColumn("total", F.col("accumAvg"))
    changes = AL.price_changes(df.drop("accumAvg"))
    got = {r["item"]: r["change"] for r in changes.collect()}
    assert got[1] == 110 / 100 - 1 and got[1] > 0.1
    assert got[4] == float("inf") and got[5] is None and got[7] == float("-inf")
    rises = {r["item"]: r["percentageIncrease"] for r in AL.price_rise_alerts(changes).collect()}
    drops = {r["item"]: r["percentageIncrease"] for r in AL.price_drop_alerts(changes).collect()}
    assert rises == {1: 10, 3: 19, 4: 2147483647}
    assert drops == {6: 10, 7: 2147483647}
    assert not set(rises) & set(drops)
    # Reports without infinite drops give a price below a zero mean no change and no alert.
    assert AL.price_changes(df.drop("accumAvg"), infinite_drops=False).where("item = 7").first()["change"] is None
    assert AL.monitor_rows(df.drop("accumAvg")).where("item = 7").first()["slope"] is None
