"""Topic folders: offsets stay unique across batches of any number of tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricewatch.operators.manifests import decode_manifests
from pricewatch.schemas import POLLS
from pricewatch.sources.topic import read_topic_files, write_topic_files


def test_offsets_do_not_repeat_after_a_batch_of_many_tasks(spark, scratch):
    records = spark.range(0, 1200, 1, 600).select(
        F.encode(F.col("id").cast("string"), "UTF-8").alias("key"), F.lit(b"[]").alias("value"), F.current_timestamp().alias("timestamp")
    )
    for batch in (0, 1, 0):  # batch 0 is written again and must keep its offsets
        write_topic_files(records, scratch, batch_id=batch)
    back = read_topic_files(spark, scratch)
    assert back.count() == 2400
    assert back.select("offset").distinct().count() == 2400


def test_a_repeated_member_name_is_no_malformed_document(spark):
    polls = spark.createDataFrame([("f", 1, None, '{"files":[],"x":1,"x":2}')], POLLS)
    assert decode_manifests(polls).first()["reject_reason"] is None
