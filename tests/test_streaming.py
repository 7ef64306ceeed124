"""The continuous jobs: append-mode output, late data, restarts and the flush."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pricewatch import jobs, schemas
from pricewatch.functions.keys import item_to_key
from pricewatch.operators.alerts import notification_feed
from pricewatch.operators.manifests import decode_manifests, first_manifest_file, fresh_snapshots
from pricewatch.operators.windows import window_stats
from pricewatch.plans.monitor import read_notifications
from pricewatch.schemas import LISTING_FIELDS
from pricewatch.streaming import jobs as stream_jobs
from pricewatch.streaming import long_window as LW
from pricewatch.streaming import monitor as SM
from pricewatch.streaming.freshness import assess_polls
from pricewatch.streaming.ingest import decoded_first_files
from pricewatch.streaming.replay import batch_writer, land, read_batches, run_available_now, sentinel_message

from .conftest import data_dir
from .test_windows import PRICES, T0


def _listing(item, price):
    return {"auc": 1, "item": item, "owner": "o", "ownerRealm": "r", "bid": 0, "buyout": price,
            "quantity": 1, "timeLeft": "LONG", "rand": 0, "seed": 0, "context": 0}


def _records(spark, rows=PRICES, first_offset=0):
    data = [
        (item, json.dumps([_listing(item, p)]), 0, first_offset + i, T0 + timedelta(minutes=m))
        for i, (item, m, p) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, "item long, text string, partition int, offset long, timestamp timestamp")
    return df.select(
        item_to_key(F.col("item")).alias("key"), F.encode("text", "UTF-8").alias("value"),
        F.lit("auction-topic").alias("topic"), "partition", "offset", "timestamp",
    )


def _run_monitor(spark, landing, sink, ckpt, window="15 minutes"):
    source = spark.readStream.schema(schemas.MESSAGES).parquet(landing)
    docs = SM.notification_stream(source, window=window, slide="5 minutes", threshold=0.1)
    run_available_now(docs.writeStream.foreachBatch(batch_writer(sink)).option("checkpointLocation", ckpt))
    return read_batches(spark, sink)


def test_monitor_stream_emits_closed_windows_then_flushes(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    land(_records(spark), landing)
    first = _run_monitor(spark, landing, sink, ckpt)
    assert first.where("notificationType = 'auction-item-batch'").count() == 14
    land(sentinel_message(spark), landing)
    done = _run_monitor(spark, landing, sink, ckpt)
    assert done.where("notificationType = 'auction-item-batch'").count() == 24
    assert done.where("notificationType = 'auction-notification'").count() == 13
    # Sending the same history again after the flush changes nothing: it is late.
    land(_records(spark, first_offset=100), landing)
    again = _run_monitor(spark, landing, sink, ckpt)
    assert again.count() == 37
    assert again.select("doc_id").distinct().count() == 37


def test_long_window_stream_equals_batch(spark, scratch):
    landing, panes, windows, ckpt = (os.path.join(scratch, p) for p in ("in", "panes", "win", "ck"))
    rows = sorted(((i * 31) % 4, (i * 37) % 300 + i, (i * 7919) % 1000) for i in range(120))
    rows.sort(key=lambda r: r[1])
    # History in event-time order, in three files: three micro-batches, none late.
    for part in range(3):
        chunk = _records(spark, rows[part * 40:(part + 1) * 40], first_offset=part * 40)
        land(chunk.coalesce(1), landing)

    def run():
        source = spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", "1").parquet(landing)
        out = LW.long_window_stream(SM.stream_prices(source), "60 minutes", "5 minutes")
        run_available_now(out.writeStream.foreachBatch(LW.split_batch(panes, windows)).option("checkpointLocation", ckpt))

    run()
    land(sentinel_message(spark), landing)
    run()
    got = {tuple(r) for r in LW.read_windows(spark, windows).select("item", "window_end", "total", "n", "lastAvg").collect()}
    prices = SM.mean_buyout(SM.decode_messages(_records(spark, rows)))
    expected = {tuple(r) for r in window_stats(prices, "60 minutes", "5 minutes", order=("event_ts", "seq", "partition")).collect()}
    assert got == expected
    closed = spark.read.parquet(panes).where("item >= 0")
    assert closed.agg(F.sum("n")).collect()[0][0] == len(rows)


def test_window_stats_stream_equals_batch(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    rows = [((i * 13) % 3, (i * 17) % 200, (i * 101) % 500) for i in range(80)]
    land(_records(spark, rows), landing)

    def run():
        source = spark.readStream.schema(schemas.MESSAGES).parquet(landing)
        stats = SM.window_stats_stream(SM.stream_prices(source), "15 minutes", "5 minutes")
        run_available_now(stats.writeStream.foreachBatch(batch_writer(sink)).option("checkpointLocation", ckpt))

    run()
    land(sentinel_message(spark), landing)
    run()
    got = {tuple(r) for r in read_batches(spark, sink).select("item", "window_end", "total", "n", "lastAvg").collect()}
    prices = SM.mean_buyout(SM.decode_messages(_records(spark, rows)))
    expected = {tuple(r) for r in window_stats(prices, "15 minutes", "5 minutes", order=("event_ts", "seq", "partition")).collect()}
    assert got == expected


def test_freshness_state_survives_restart(spark, scratch):
    from .test_ingest import POLLS, _manifest

    t0 = datetime(2024, 3, 4, tzinfo=timezone.utc)
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    rows = [("f", seq, t0, _manifest(seq, v)) for seq, v in POLLS.items()]

    def run():
        polls = spark.readStream.schema(schemas.POLLS).parquet(landing)
        fresh = assess_polls(decoded_first_files(polls)).where("fresh").select("feed", "seq", "lastModified")
        run_available_now(fresh.writeStream.foreachBatch(batch_writer(sink)).option("checkpointLocation", ckpt))

    land(spark.createDataFrame(rows[:4], schemas.POLLS), landing)
    run()
    # The rest arrives after a restart, with a landed copy of an earlier poll.
    land(spark.createDataFrame(rows[4:] + [rows[0]], schemas.POLLS), landing)
    run()
    got = sorted(r["seq"] for r in read_batches(spark, sink).collect())
    batch = fresh_snapshots(first_manifest_file(decode_manifests(spark.createDataFrame(rows, schemas.POLLS))))
    assert got == sorted(r["seq"] for r in batch.collect()) == [1, 4, 7, 9]


def test_a_snapshot_split_over_two_batches_keeps_all_items(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ck"))
    for rows, offset in (([(1, 60, 10), (2, 60, 20)], 0), ([(3, 60, 30), (4, 60, 40)], 2)):
        land(_records(spark, rows, first_offset=offset).coalesce(1), landing)
        _run_monitor(spark, landing, sink, ckpt)
    land(sentinel_message(spark), landing)
    docs = _run_monitor(spark, landing, sink, ckpt)
    assert {r["item"] for r in docs.select("item").distinct().collect()} == {1, 2, 3, 4}


def test_long_window_stream_with_delay_keeps_older_prices(spark, scratch):
    landing, panes, windows, ckpt = (os.path.join(scratch, p) for p in ("in", "panes", "win", "ck"))
    rows = [(1, 100, 10), (1, 40, 30)]

    def run():
        source = spark.readStream.schema(schemas.MESSAGES).parquet(landing)
        out = LW.long_window_stream(SM.stream_prices(source, "2 hours"), "60 minutes", "5 minutes")
        run_available_now(out.writeStream.foreachBatch(LW.split_batch(panes, windows)).option("checkpointLocation", ckpt))

    for i, row in enumerate(rows):
        land(_records(spark, [row], first_offset=i), landing)
        run()
    land(sentinel_message(spark), landing)
    run()
    got = {tuple(r) for r in LW.read_windows(spark, windows).select("item", "window_end", "total", "n", "lastAvg").collect()}
    prices = SM.mean_buyout(SM.decode_messages(_records(spark, rows)))
    expected = {tuple(r) for r in window_stats(prices, "60 minutes", "5 minutes", order=("event_ts", "seq", "partition")).collect()}
    assert got == expected


def test_live_loader_publishes_what_the_batch_loader_does(spark):
    tables = data_dir("sf0.001")
    batch = jobs.load_topic(spark, tables).collect()
    live = stream_jobs.load_topic_stream(spark, tables).collect()
    assert Counter(map(tuple, live)) == Counter(map(tuple, batch))
    # The messages hold exactly the ingested listings, in array order.
    published = Counter(
        (r["feed"], r["seq"], r["timestamp"], *(listing[f] for f in LISTING_FIELDS))
        for r in batch for listing in json.loads(bytes(r["value"]))
    )
    listings = jobs.ingest_snapshots(spark, tables).select("feed", "seq", "event_ts", *LISTING_FIELDS)
    assert published == Counter(map(tuple, listings.collect()))


def test_live_index_corrects_documents_in_place(spark, scratch):
    landing, index, ckpt = (os.path.join(scratch, p) for p in ("in", "index", "ck"))
    # The second message ends the rise that the first two windows showed; the last one is read twice.
    rows = [(1, 60, 100), (1, 62, 200), (1, 63, 150), (2, 64, 10)]

    def run():
        source = spark.readStream.schema(schemas.MESSAGES).parquet(landing)
        run_available_now(SM.live_index(source, index, "15 minutes").option("checkpointLocation", ckpt))
        return {tuple(r) for r in read_notifications(spark, index).collect()}

    for n in range(len(rows)):
        land(_records(spark, [rows[n]], first_offset=n), landing)
        prices = SM.mean_buyout(SM.decode_messages(_records(spark, rows[: n + 1])))
        stats = window_stats(prices, "15 minutes", "5 minutes", order=("event_ts", "seq", "partition"))
        docs = notification_feed(stats)
        expected = {tuple(r) for r in docs.select("doc_id", *[c for c in docs.columns if c != "doc_id"]).collect()}
        assert run() == expected
    land(_records(spark, rows[-1:], first_offset=len(rows) - 1), landing)
    assert run() == expected


def test_live_windows_come_from_one_row_per_pane(spark):
    schema = "item long, event_ts timestamp, seq long, partition int, price long"
    minutes = {1: [0, 1, 7, 31, 300], 2: [2, 90], None: [5, 9]}
    rows = [(i, datetime(2024, 3, 4, m // 60, m % 60), m, 0, 100 + m) for i, times in minutes.items() for m in times]
    prices = spark.createDataFrame(rows, schema)
    panes = SM.open_panes(prices)
    assert panes.count() == 7  # not one row for each of the 36 windows of a price
    first = panes.agg({"pane": "min"}).first()[0]
    changed = panes.where((panes["pane"] == first + 6) | panes["item"].isNull())
    got = SM.changed_windows(panes, changed).collect()
    start = datetime(2024, 3, 4)
    every = window_stats(prices, order=("event_ts", "seq", "partition")).collect()
    # The changed panes begin 30 minutes (item 1) and 5 minutes (no item) after the start.
    spans = {1: (35, 35 + 175), None: (10, 10 + 175)}
    expected = [
        r for r in every
        if r["item"] in spans and spans[r["item"]][0] <= (r["window_end"] - start).total_seconds() / 60 <= spans[r["item"]][1]
    ]
    assert expected and Counter(map(tuple, got)) == Counter(map(tuple, expected))
