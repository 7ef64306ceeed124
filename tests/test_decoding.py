"""Strict decoding of messages, manifests and snapshots."""

from __future__ import annotations

import json
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions import json as J
from pricewatch.functions.keys import item_to_key
from pricewatch.operators import manifests as M
from pricewatch.operators import snapshots as S
from pricewatch.operators.messages import decode_messages
from pricewatch.operators.prices import mean_buyout

# A made-up listing with every field.
LISTING = {
    "auc": 77120045, "item": 4821, "owner": "Tamsel", "ownerRealm": "Brindle", "bid": 4150,
    "buyout": 4150, "quantity": 1, "timeLeft": "LONG", "rand": 0, "seed": 0, "context": 0,
}


def _listing(**changes):
    out = dict(LISTING)
    for k, v in changes.items():
        if v is _DROP:
            out.pop(k)
        else:
            out[k] = v
    return out


_DROP = object()
GOOD = json.dumps([LISTING])


def _messages(spark, values):
    rows = [(i, v, "auction-topic", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "item long, text string, topic string, partition int, offset long")
    return df.select(
        item_to_key(F.col("item")).alias("key"),
        F.col("text").cast("binary").alias("value"),
        "topic", "partition", "offset",
        F.timestamp_seconds(F.lit(1_700_000_000)).alias("timestamp"),
    )


MESSAGE_CASES = [
    (GOOD, None),
    (json.dumps([dict(LISTING, extra="x", petLevel=5)]), None),
    ("[]", "empty_message"),
    ("{}", "schema_mismatch"),
    ("[null]", "schema_mismatch"),
    ("[{}]", "schema_mismatch"),
    (json.dumps(LISTING), "schema_mismatch"),
    (json.dumps([LISTING, _listing(seed=_DROP)]), "schema_mismatch"),
    (json.dumps([_listing(owner=None)]), "schema_mismatch"),
    (json.dumps([_listing(owner=5)]), "schema_mismatch"),
    (json.dumps([_listing(buyout="10")]), "schema_mismatch"),
    (GOOD.replace('"buyout": 4150', '"buyout": 1.5'), "schema_mismatch"),
    (GOOD.replace('"buyout": 4150', '"buyout": 10.0'), "schema_mismatch"),
    (GOOD.replace('"buyout": 4150', '"buyout": 9223372036854775808'), "schema_mismatch"),
    (GOOD.replace('"buyout"', '"Buyout"'), "schema_mismatch"),
    ("[{", "malformed_json"),
    (GOOD + " x", "malformed_json"),
    (GOOD + GOOD, "malformed_json"),
    (GOOD + "]", "malformed_json"),
    (GOOD[1:-1] + "]", "malformed_json"),
    (" " + GOOD + "\n", None),
    (GOOD.replace('"', "'"), "malformed_json"),
    (None, "malformed_json"),
]


def test_message_reject_reasons(spark):
    values = [v for v, _ in MESSAGE_CASES]
    got = {r["offset"]: r["reject_reason"] for r in decode_messages(_messages(spark, values)).collect()}
    for i, (value, reason) in enumerate(MESSAGE_CASES):
        assert got[i] == reason, value


def test_valid_message_is_typed(spark):
    row = decode_messages(_messages(spark, [GOOD])).collect()[0]
    assert row["auctions"][0].asDict() == LISTING
    assert row["item"] == 0


@pytest.mark.parametrize(
    "buyouts, quantities, price",
    [((3, 4), (1, 1), 3), ((0, 100), (1, 1), 50), ((100, 2000), (1, 20), 1050)],
)
def test_mean_buyout(spark, buyouts, quantities, price):
    value = json.dumps([_listing(buyout=b, quantity=q) for b, q in zip(buyouts, quantities)])
    got = mean_buyout(decode_messages(_messages(spark, [value]))).collect()
    assert [r["price"] for r in got] == [price]


MANIFEST = '{"files":[{"url":"https://h/auction-data/abc/auctions.json","lastModified":1513177124000}]}'


@pytest.mark.parametrize(
    "body, reason, n_files",
    [
        (MANIFEST, None, 1),
        ('{"files":[]}', None, 0),
        (MANIFEST.replace("}]}", ', "size": 3}], "extra": true}'), None, 1),
        ("{}", "schema_mismatch", None),
        (MANIFEST.replace("1513177124000", '"1513177124000"'), "schema_mismatch", None),
        (MANIFEST.replace('"url"', '"URL"'), "schema_mismatch", None),
        ("[" + MANIFEST + "]", "schema_mismatch", None),
        ('{"files":[{', "malformed_json", None),
        (MANIFEST + "}", "malformed_json", None),
        ("null", "schema_mismatch", None),
        (None, "malformed_json", None),
    ],
)
def test_manifest_decoding(spark, body, reason, n_files):
    df = spark.createDataFrame([("f", 1, body)], "feed string, seq long, body string")
    row = M.decode_manifests(df).collect()[0]
    assert row["reject_reason"] == reason
    assert (None if row["files"] is None else len(row["files"])) == n_files


# A snapshot spanning several lines, with two realms and one listing.
SNAPSHOT = """{
  "realms": [{"name": "Corrow", "slug": "corrow"},
             {"name": "Brindle", "slug": "brindle"}],
  "auctions": [
    %s
  ]
}""" % json.dumps(LISTING)


@pytest.mark.parametrize(
    "body, reason",
    [
        (SNAPSHOT, None),
        (SNAPSHOT.replace('"seed": 0, ', ""), "schema_mismatch"),
        (SNAPSHOT.replace('"slug": "brindle"', '"slug": 7'), "schema_mismatch"),
        ('{"realms": [], "auctions": []}', None),
        ("{}", "schema_mismatch"),
        (SNAPSHOT[:40], "malformed_json"),
        (SNAPSHOT + SNAPSHOT, "malformed_json"),
    ],
)
def test_snapshot_decoding(spark, body, reason):
    df = spark.createDataFrame([("u", 1, body)], "url string, lastModified long, body string")
    row = S.decode_snapshots(df).collect()[0]
    assert row["reject_reason"] == reason
    if reason is None and row["auctions"]:
        assert [r.name for r in row["realms"]] == ["Corrow", "Brindle"]
        assert row["auctions"][0].asDict() == LISTING


def test_flatten_keeps_order_and_repeats(spark):
    body = json.dumps({"realms": [], "auctions": [LISTING, _listing(auc=2), LISTING]})
    df = spark.createDataFrame([("u", 1_000, body)], "url string, lastModified long, body string")
    rows = S.flatten_listings(S.decode_snapshots(df)).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == [0, 1, 2]
    assert [r["auc"] for r in rows] == [LISTING["auc"], 2, LISTING["auc"]]
    assert rows[0]["event_ts"].replace(tzinfo=timezone.utc).timestamp() == 1.0


def test_schema_constants_match():
    assert [f.name for f in schemas.AUCTION.fields] == list(LISTING)


def test_a_huge_snapshot_is_rejected_and_the_others_go_on(spark, monkeypatch):
    monkeypatch.setattr(J, "MAX_DOCUMENT_BYTES", 1000)
    small = '{"realms":[],"auctions":[' + json.dumps(LISTING) + "]}"
    # Spark cannot parse a document beyond its limit; a long broken one stands for it here.
    docs = spark.createDataFrame([(0, small), (1, small[:-1] + " " * 1000), (2, small[:-1])], "lastModified long, body string")
    got = {r["lastModified"]: r["reject_reason"] for r in S.decode_snapshots(docs).collect()}
    assert got == {0: None, 1: "document_too_large", 2: "malformed_json"}
