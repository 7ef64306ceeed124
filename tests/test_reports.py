"""Reports without an exact statement, checked against exact answers computed here."""

from __future__ import annotations

import math
from collections import defaultdict

from pricewatch import jobs
from pricewatch.operators import reports as R
from pricewatch.sources import tables

from .conftest import data_dir


def test_approx_price_quantiles_within_rank_error(spark):
    exact = defaultdict(list)
    for r in jobs.mean_buyout_listings(spark, data_dir("sf0.01")).collect():
        exact[(r["item"], r["event_ts"].date())].append(r["price"])
    rows = jobs.approx_price_quantiles(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(exact)
    for r in rows:
        prices = sorted(exact[(r["item"], r["day"])])
        n = len(prices)
        assert r["n"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            positions = [i + 1 for i, p in enumerate(prices) if p == value]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= math.ceil(0.01 * n)


def test_approx_distinct_sellers_within_error(spark):
    listings = tables.distinct_listings(tables.read_listings(spark, data_dir("sf0.01"))).collect()
    sellers, count = defaultdict(set), defaultdict(int)
    for r in listings:
        key = (r["item"], r["event_ts"].date())
        sellers[key].add((r["owner"], r["ownerRealm"]))
        count[key] += 1
    rows = jobs.approx_distinct_sellers(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(sellers)
    misses = 0
    for r in rows:
        key = (r["item"], r["day"])
        exact = len(sellers[key])
        assert r["listings"] == count[key]
        err = abs(r["sellers"] - exact)
        assert err <= 0.15 * exact + 2
        misses += err > max(2, 0.05 * exact)
    assert misses <= 0.01 * len(rows)


def test_group_by_item_counts_match_listings(spark):
    groups = jobs.group_by_item(spark, data_dir("odd"))
    total = groups.agg({"n": "sum"}).collect()[0][0]
    assert total == tables.distinct_listings(tables.read_listings(spark, data_dir("odd"))).count()


def test_thresholds_where_changes_are_exact_or_infinite(spark):
    inf = float("inf")
    rows = [(1, 0.0)] * 99 + [(1, 0.29)] + [(2, c) for c in (0.07, 0.29, -0.58)] + [(3, inf), (3, 0.5)] + [(4, None)] + [(5, 110 / 100 - 1)]
    got = R.item_alert_thresholds(spark.createDataFrame(rows, "item long, change double"))
    # One alert in 100 windows is allowed; 110 against a mean of 100 is just above 10%.
    assert sorted(map(tuple, got.collect())) == [(1, 100, 1, 1), (2, 3, 58, 0), (3, 2, None, 1), (4, 1, 1, 0), (5, 1, 11, 0)]
