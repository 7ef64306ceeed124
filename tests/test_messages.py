"""Item messages: keys, encoding laws, deduplication and lateness."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.keys import item_to_key, key_to_item
from pricewatch.operators import messages as MSG
from pricewatch.operators.prices import mean_buyout, mean_buyout_listings
from pricewatch.sources import tables

from .conftest import data_dir

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)


def test_key_round_trip(spark):
    items = [0, 1, 4821, -1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(i,) for i in items], "item long")
    back = df.select(key_to_item(item_to_key(F.col("item"))).alias("x"), F.octet_length(item_to_key(F.col("item"))).alias("n"))
    rows = back.collect()
    assert [r["x"] for r in rows] == items
    assert {r["n"] for r in rows} == {8}
    assert spark.createDataFrame([(bytearray(b"\x00\x01"),)], "key binary").select(
        key_to_item(F.col("key"))
    ).collect()[0][0] is None


def test_published_messages_decode_back_to_the_listings(spark):
    listings = tables.read_listings(spark, data_dir("odd"))
    published = MSG.publish_messages(listings).withColumn("topic", F.lit("auction-topic")).withColumn(
        "partition", F.lit(0)
    ).withColumn("offset", F.monotonically_increasing_id())
    decoded = MSG.decode_messages(published.select(*schemas.MESSAGE_COLUMNS), distinct=False)
    assert decoded.where(F.col("reject_reason").isNotNull()).count() == 0
    back = decoded.select("item", "timestamp", F.posexplode("auctions").alias("i", "a")).select(
        "item", "timestamp", *[F.col("a")[f].alias(f) for f in schemas.LISTING_FIELDS]
    )
    original = tables.distinct_listings(listings).select(
        "item", F.col("event_ts").alias("timestamp"), *[F.col(f).alias(f) for f in schemas.LISTING_FIELDS]
    )
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect()))


def test_prices_from_messages_equal_prices_from_listings(spark):
    listings = tables.read_listings(spark, data_dir("odd"))
    published = MSG.publish_messages(listings).select(
        "key", "value", F.lit("auction-topic").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "timestamp", "feed", "seq",
    )
    via_topic = mean_buyout(MSG.decode_messages(published.select(*schemas.MESSAGE_COLUMNS), distinct=False))
    direct = mean_buyout_listings(listings)
    a = via_topic.select("item", "event_ts", "price")
    b = direct.select("item", "event_ts", "price")
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_group_keeps_pos_order_and_equal_listings(spark):
    base = ("f", 1, T0, 0, 10, 5, "o", "r", 1, 100, 1, "LONG", 0, 0, 0)
    rows = [base[:3] + (2,) + base[4:], base, base[:3] + (1,) + base[4:], base]  # pos 2, 0, 1 and a copy of pos 0
    df = spark.createDataFrame([r[:4] + (r[4] + r[3],) + r[5:] for r in rows], schemas.LISTINGS)
    g = MSG.group_by_item(df).collect()
    assert len(g) == 1 and g[0]["n"] == 3
    assert [a["auc"] for a in g[0]["auctions"]] == [10, 11, 12]
    text = MSG.encode_messages(MSG.group_by_item(df)).collect()[0]["text"]
    assert text.startswith('[{"auc":10,"item":5,"owner":"o","ownerRealm":"r","bid":1,"buyout":100,')
    assert " " not in text


def _records(spark, rows):
    return spark.createDataFrame(
        [(bytes(k), None if v is None else bytes(v), "auction-topic", p, o, T0 + timedelta(seconds=s)) for k, v, p, o, s in rows],
        schemas.MESSAGES,
    )


def test_dedup_keeps_earliest_position(spark):
    k, v = b"\x00" * 7 + b"\x01", b"[]"
    rows = [(k, v, 1, 5, 0), (k, v, 0, 9, 0), (k, v, 1, 5, 0), (k, None, 2, 1, 0), (k, None, 2, 3, 0), (k, b"[1]", 0, 1, 0)]
    got = sorted((r["partition"], r["offset"]) for r in MSG.dedup_messages(_records(spark, rows)).collect())
    assert got == [(0, 1), (0, 9), (2, 1)]


def test_late_messages_against_brute_force(spark):
    k = b"\x00" * 7 + b"\x02"
    seconds = [0, 10, 5, 30, 29, 31, 1, 40, 40, 12]
    rows = [(k, b"[]", i % 2, i, s) for i, s in enumerate(seconds)] + [(k, b"[]", 0, 0, 0)]
    got = {(r["partition"], r["offset"]): r["lag_seconds"] for r in MSG.late_messages(_records(spark, rows)).collect()}
    expected = {}
    for part in (0, 1):
        newest = None
        for i, s in enumerate(seconds):
            if i % 2 != part:
                continue
            if newest is not None and newest - s > 0:
                expected[(part, i)] = newest - s
            newest = s if newest is None else max(newest, s)
    assert got == expected
