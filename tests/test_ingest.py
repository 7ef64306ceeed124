"""Freshness mark, URL check, snapshot lookup and the whole ingest."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import manifests as M
from pricewatch.operators.scans import running_before
from pricewatch.plans import ingest as I
from pricewatch.sources.tables import scan_manifests

ALLOWED = "/auction-data/"
GOOD_URL = "https://cdn.example.test/auction-data/abc/auctions.json"
BAD_URL = "https://cdn.example.test/other-data/abc/auctions.json"
T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)

# seq -> first-file versions of the poll (None: no files); seq 7 names a refused URL.
POLLS = {1: [1000], 2: [1000], 3: [], 4: [3000], 5: [2000], 6: [2500, 9000], 7: [4000], 8: [4000], 9: [5000]}


def _manifest(seq, versions):
    url = BAD_URL if seq == 7 else GOOD_URL
    return json.dumps({"files": [{"url": url, "lastModified": v} for v in versions]})


def _polls(spark, extra=()):
    rows = [("f", seq, T0, _manifest(seq, v)) for seq, v in POLLS.items()] + list(extra)
    return spark.createDataFrame(rows, schemas.POLLS)


def _feeds(spark):
    return spark.createDataFrame([("f", "eu", "https://m", ALLOWED, [], T0)], schemas.FEEDS)


def test_fresh_snapshots_sequence(spark):
    first = M.first_manifest_file(M.decode_manifests(scan_manifests(_polls(spark))))
    fresh = {r["seq"]: r["lastModified"] for r in M.fresh_snapshots(first).collect()}
    assert fresh == {1: 1000, 4: 3000, 7: 4000, 9: 5000}


def test_copies_and_late_rows_do_not_change_the_marks(spark):
    copy = ("f", 4, T0, _manifest(4, [3000]))
    polls = _polls(spark, extra=[copy]).orderBy(F.desc("seq"))
    first = M.first_manifest_file(M.decode_manifests(scan_manifests(polls)))
    assert sorted(r["seq"] for r in M.fresh_snapshots(first).collect()) == [1, 4, 7, 9]


def test_url_check_is_a_substring_test(spark):
    df = spark.createDataFrame(
        [("f", 1, "http://x/auction-data/abc/auctions.json", 1), ("f", 2, "http://x/other-data/abc/auctions.json", 2),
         ("f", 3, "http://other.test/?u=/auction-data/", 3), ("g", 4, GOOD_URL, 4)],
        "feed string, seq long, url string, lastModified long",
    )
    assert sorted(r["seq"] for r in M.allowed_urls(df, _feeds(spark)).collect()) == [1, 3]


def test_ingest_reasons_and_listings(spark):
    listing = {"auc": 1, "item": 4821, "owner": "Tamsel", "ownerRealm": "Brindle", "bid": 2, "buyout": 3,
               "quantity": 1, "timeLeft": "LONG", "rand": 0, "seed": 0, "context": 0}
    doc = json.dumps({"realms": [{"name": "Brindle", "slug": "brindle"}], "auctions": [listing, listing]})
    bad = json.dumps({"realms": [], "auctions": [{"auc": 1}]})
    bodies = spark.createDataFrame(
        [(GOOD_URL, 1000, doc), (GOOD_URL, 1000, doc), (GOOD_URL, 3000, bad), (BAD_URL, 4000, doc)],
        schemas.BODIES,
    )
    broken = ("f", 10, T0, '{"files":[')
    result = I.ingest(_polls(spark, extra=[broken]), bodies, _feeds(spark))
    rejects = {r["seq"]: r["reason"] for r in result.rejects.collect()}
    assert rejects == {4: "schema_mismatch", 7: "url_refused", 9: "snapshot_missing", 10: "malformed_json"}
    rows = result.listings.orderBy("pos").collect()
    assert [(r["seq"], r["pos"], r["buyout"]) for r in rows] == [(1, 0, 3), (1, 1, 3)]
    assert rows[0]["event_ts"].replace(tzinfo=timezone.utc).timestamp() == 1.0


def test_replay_stopped_between_its_writes_can_be_repeated(spark, scratch):
    listing = {"auc": 5, "item": 8, "owner": "Tamsel", "ownerRealm": "Brindle Reach", "bid": 2, "buyout": 3,
               "quantity": 1, "timeLeft": "LONG", "rand": 0, "seed": 0, "context": 0}
    doc = json.dumps({"realms": [], "auctions": [listing, listing]})
    early = spark.createDataFrame([(GOOD_URL, 1000, doc)], schemas.BODIES)
    bodies = early.union(spark.createDataFrame([(GOOD_URL, 3000, doc), (BAD_URL, 4000, doc)], schemas.BODIES))
    listings, rejects = os.path.join(scratch, "listings"), os.path.join(scratch, "rejects")
    I.run_ingest(_polls(spark), early, _feeds(spark), listings, rejects)
    before = spark.read.parquet(rejects).collect()
    kept = spark.createDataFrame(before, spark.read.parquet(rejects).schema)
    I.replay_rejected_snapshots(spark, bodies, listings, rejects)
    # As if the run had stopped after its first write: the rejects stand as they were.
    kept.write.mode("overwrite").partitionBy("day").parquet(rejects)
    I.replay_rejected_snapshots(spark, bodies, listings, rejects)
    assert sorted((r["seq"], r["pos"]) for r in spark.read.parquet(listings).collect()) == [(1, 0), (1, 1), (4, 0), (4, 1), (7, 0), (7, 1)]
    assert {r["seq"] for r in before} - {r["seq"] for r in spark.read.parquet(rejects).collect()} == {4, 7}


def test_running_before_matches_plain_window_across_chunks(spark):
    rows = [("a" if i % 3 else "b", i, (i * 7919) % 101) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_before(df, ["g"], "o", {"m": "v"}, count_as="c", chunk=16).collect()
    expected = {}
    for g in ("a", "b"):
        seen = []
        for _, o, v in sorted(r for r in rows if r[0] == g):
            expected[(g, o)] = (max(seen) if seen else None, len(seen))
            seen.append(v)
    assert {(r["g"], r["o"]): (r["m"], r["c"]) for r in got} == expected


def test_runs_over_parts_equal_one_run_over_all(spark, tmp_path):
    listing = {"auc": 1, "item": 4821, "owner": "Tamsel", "ownerRealm": "Brindle", "bid": 2, "buyout": 3,
               "quantity": 1, "timeLeft": "LONG", "rand": 0, "seed": 0, "context": 0}
    doc = json.dumps({"realms": [{"name": "Brindle", "slug": "brindle"}], "auctions": [listing, listing]})
    bodies = spark.createDataFrame([(GOOD_URL, v, doc) for v in (1000, 2000, 2500, 3000)], schemas.BODIES)
    # The second feed appears only in the last part, with lower numbers than the first has reached.
    late = [("g", 1, T0, _manifest(1, [2000])), ("g", 2, T0, _manifest(2, [1000])), ("f", 10, T0, '{"files":[')]
    polls = _polls(spark, extra=late)
    feeds = _feeds(spark).union(_feeds(spark).withColumn("feed", F.lit("g")))

    def tables(name, parts):
        paths = [str(tmp_path / name / table) for table in ("listings", "rejects", "marks")]
        for part in parts:
            I.ingest_new_polls(part, bodies, feeds, *paths)
        listings = spark.read.parquet(paths[0]).select("feed", "seq", "pos", "event_ts")
        rejects = spark.read.parquet(paths[1]).select("feed", "seq", "reason")
        return sorted(map(tuple, listings.collect())), sorted(map(tuple, rejects.collect()))

    first = polls.where("feed = 'f' and seq <= 4")
    whole = tables("whole", [polls])
    assert {(feed, seq) for feed, seq, *_ in whole[0]} == {("f", 1), ("f", 4), ("g", 1)}
    assert tables("parts", [first, polls.where("feed = 'f' and seq <= 7"), polls, polls]) == whole
