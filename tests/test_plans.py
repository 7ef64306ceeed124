"""Physical plans: pruning, one parse per document, no joins or Python in batch jobs."""

from __future__ import annotations

import re

from pricewatch import jobs
from pricewatch.operators import prices
from pricewatch.plans import monitor
from pricewatch.sources import tables

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def logical(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_batch_monitor_runs_without_python(spark):
    text = plan(jobs.notification_feed(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_window_stats_has_no_join(spark):
    text = plan(jobs.sliding_sum(spark, data_dir("sf0.001")))
    assert "Join" not in text


def test_each_message_is_parsed_once(spark):
    text = logical(jobs.sliding_sum(spark, data_dir("sf0.001")))
    assert text.count("parseJson") == 1


def test_each_message_is_checked_once(spark):
    text = logical(jobs.sliding_sum(spark, data_dir("sf0.001")))
    assert text.count("forall") == 1


def test_each_snapshot_is_parsed_once(spark):
    text = logical(jobs.flatten_listings(spark, data_dir("sf0.001")))
    assert text.count("parseJson") == 1


def test_listing_scan_reads_only_needed_columns(spark):
    text = plan(jobs.monitor_listings(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(
        sorted(f.split(":")[0] for f in s.split(",")) == ["buyout", "event_ts", "feed", "item", "pos", "seq"]
        for s in schemas
    )


def test_listings_shuffle_once_before_panes(spark):
    text = plan(jobs.mean_buyout_listings(spark, data_dir("sf0.001")))
    assert text.count("Exchange") == 1


def test_long_texts_stay_where_copies_are_dropped(spark):
    for job, text in ((jobs.scan_snapshots, "body"), (jobs.valid_messages, "value")):
        df = job(spark, data_dir("sf0.001"))
        df.collect()
        exchanges = [line for line in plan(df).splitlines() if re.search(r"Exchange hashpartitioning", line)]
        assert not any(text in line for line in exchanges)
        assert "BroadcastHashJoin" in plan(df) and "SortMergeJoin" not in plan(df)


def test_copies_are_dropped_by_key_whichever_way_they_are_joined(spark, scratch, monkeypatch):
    rows = [(k, t) for k, t in [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, None)] for _ in range(2)]
    spark.createDataFrame(rows, "k long, t string").repartition(4).write.parquet(scratch + "/rows")
    for most in (tables.BROADCAST_COPIES, 0):
        monkeypatch.setattr(tables, "BROADCAST_COPIES", most)
        kept = tables.first_copies(spark.read.parquet(scratch + "/rows"), ["k"]).collect()
        assert sorted(map(tuple, kept), key=repr) == [(1, "a"), (2, "b"), (3, None), (None, "c")]


def test_listings_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    listings = tables.read_listings(spark, data_dir("sf0.001"))
    expected = sorted(map(tuple, prices.mean_buyout_listings(listings).collect()))
    monkeypatch.setattr(prices, "SNAPSHOT_ROWS_PER_TASK", 100)
    priced = prices.mean_buyout_listings(listings)
    assert priced.rdd.getNumPartitions() == listings.count() // 100 + 1
    assert sorted(map(tuple, priced.collect())) == expected


def test_windows_of_listings_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    listings = tables.read_listings(spark, data_dir("sf0.001"))
    expected = sorted(map(tuple, monitor.listing_window_stats(listings, keys=("feed", "item")).collect()))
    monkeypatch.setattr(prices, "SNAPSHOT_ROWS_PER_TASK", 100)
    stats = monitor.listing_window_stats(listings, keys=("feed", "item"))
    assert stats.rdd.getNumPartitions() == listings.count() // 100 + 1
    assert sorted(map(tuple, stats.collect())) == expected


def test_panes_are_shuffled_before_they_are_doubled(spark):
    """Each pane is added to its windows and dropped from them later; only the pane itself moves."""
    lines = plan(jobs.sliding_sum(spark, data_dir("sf0.001"))).splitlines()
    doubled = next(i for i, line in enumerate(lines) if "Generate inline" in line)
    assert not any("Exchange" in line for line in lines[:doubled])
