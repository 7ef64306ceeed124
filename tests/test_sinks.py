"""Output tables: idempotent rewrites and merges."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from pricewatch import config, jobs
from pricewatch.operators import alerts as AL
from pricewatch.operators import messages as MSG
from pricewatch.plans import monitor as MON
from pricewatch.sources import tables
from pricewatch.sources.topic import read_topic_files, write_topic_files

from .conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_notification_merge_is_idempotent(spark, scratch):
    messages = tables.read_messages(spark, data_dir("sf0.001"))
    split = datetime(2024, 3, 11, tzinfo=timezone.utc)
    early = MON.monitor_messages(messages.where(F.col("timestamp") < F.lit(split)))
    full = MON.monitor_messages(messages)
    path = os.path.join(scratch, "notifications")
    MON.write_notifications(spark, early, path)
    MON.write_notifications(spark, full, path)
    once = _rows(MON.read_notifications(spark, path))
    MON.write_notifications(spark, full, path)
    assert _rows(MON.read_notifications(spark, path)) == once
    expected = _rows(full.select(*MON.read_notifications(spark, path).columns))
    assert once == expected
    assert len({r[0] for r in once}) == len(once)


def test_archive_rewrite_gives_the_same_rows(spark):
    first = _rows(jobs.archive_listings(spark, data_dir("odd")))
    assert len(first) == tables.distinct_listings(tables.read_listings(spark, data_dir("odd"))).count()
    assert first == _rows(jobs.archive_listings(spark, data_dir("odd")))


def test_topic_folder_write_is_idempotent_per_batch(spark, scratch):
    records = MSG.publish_messages(tables.read_listings(spark, data_dir("sf0.001"))).select("key", "value", "timestamp")
    folder = os.path.join(scratch, "topic")
    write_topic_files(records, folder, batch_id=3)
    write_topic_files(records, folder, batch_id=3)
    back = read_topic_files(spark, folder)
    assert back.count() == records.count()
    assert back.select("topic", "partition", "offset").distinct().count() == back.count()
    per_item = back.groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert per_item.where("p > 1").count() == 0


def test_published_records_read_back_exactly(spark):
    from collections import Counter

    computed = MSG.publish_messages(tables.read_listings(spark, data_dir("odd")))
    back = jobs.publish_messages(spark, data_dir("odd"))
    assert back.columns == computed.columns
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, computed.collect()))


def _document(spark, kind, last, hour=1):
    at = datetime(2024, 3, 11, hour, tzinfo=timezone.utc)
    alert = kind == config.ALERT_TYPE
    row = (7, 50 if alert else None, config.SLOPE_UP if alert else None, 100, last, kind, at)
    schema = "item long, percentageIncrease int, slope string, accumAvg long, lastAvg long, notificationType string, timeStamp timestamp"
    return AL.with_doc_id(spark.createDataFrame([row], schema))


def test_an_alert_that_no_longer_holds_is_removed_with_its_windows_summary(spark, scratch):
    path = os.path.join(scratch, "notifications")

    def merged(docs):
        MON.write_notifications(spark, docs, path)
        return {(r["notificationType"], r["lastAvg"], r["timeStamp"].minute) for r in MON.read_notifications(spark, path).collect()}

    summary, alert = config.SUMMARY_TYPE, config.ALERT_TYPE
    first = _document(spark, summary, 150).unionByName(_document(spark, alert, 150))
    assert merged(first) == {(summary, 150, 0), (alert, 150, 0)}
    assert merged(_document(spark, alert, 160)) == {(summary, 150, 0), (alert, 160, 0)}
    assert merged(_document(spark, summary, 101)) == {(summary, 101, 0)}
    MON.write_notifications(spark, _document(spark, summary, 102, hour=2), path)
    assert MON.read_notifications(spark, path).count() == 2


def test_a_merge_keeps_no_hashes_and_no_second_copy_of_the_table(spark, scratch):
    def checkpointed():
        return sum(len(files) for _, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")))

    docs = MON.monitor_messages(tables.read_messages(spark, data_dir("sf0.001")))
    before, path = checkpointed(), os.path.join(scratch, "notifications")
    for _ in range(2):
        MON.write_notifications(spark, docs, path)
    assert checkpointed() == before
    assert "doc_id" not in spark.read.parquet(path).columns
    assert _rows(MON.read_notifications(spark, path).select("doc_id")) == _rows(docs.select("doc_id"))
