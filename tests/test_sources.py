"""Readers of raw landed files and of the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.sources.tables import scan_manifest_files, scan_snapshot_files


def test_manifest_files_are_read_whole(spark, scratch):
    # Made-up manifest responses, one of them spanning two lines.
    bodies = {("eu-a", 1): '{"files":[]}', ("eu-a", 2): '{"files":\n[]}\n'}
    for (feed, seq), body in bodies.items():
        folder = os.path.join(scratch, f"feed={feed}", f"seq={seq}")
        os.makedirs(folder)
        with open(os.path.join(folder, "response.json"), "w", encoding="utf-8") as handle:
            handle.write(body)
    rows = {(r["feed"], r["seq"]): r for r in scan_manifest_files(spark, scratch).collect()}
    assert {k: r["body"] for k, r in rows.items()} == bodies
    assert all(r["received_at"] is not None for r in rows.values())


def test_snapshot_files_keep_url_and_version(spark, scratch):
    doc = '{"realms": [],\n "auctions": []}'
    df = spark.createDataFrame(
        [("https://cdn.example.test/auction-data/x/auctions.json", 1709513997706, doc)], schemas.BODIES
    )
    # Land the way a partitioned write lays documents out, one file per document.
    folder = os.path.join(scratch, "bodies")
    df.select("body", "url", "lastModified").write.partitionBy("url", "lastModified").option("lineSep", "\u0000").text(folder)
    back = scan_snapshot_files(spark, folder).withColumn("body", F.regexp_replace("body", "\u0000$", "")).collect()
    assert [(r["url"], r["lastModified"], r["body"]) for r in back] == [tuple(df.collect()[0])]
