"""Messages that never reached the topic are found in the archive and sent once."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pricewatch.operators.messages import publish_messages
from pricewatch.plans.republish import republish_lost_messages
from pricewatch.sources.tables import read_listings
from pricewatch.sources.topic import published_messages, write_topic_files

from .conftest import data_dir


def _keys(df):
    return sorted(map(tuple, df.select("feed", "seq", "timestamp", "item").collect()))


def test_lost_messages_are_published_once(spark, scratch):
    listings = read_listings(spark, data_dir("sf0.001"))
    lost = (F.col("item") % 2 == 0) & (F.col("seq") % 2 == 0)
    write_topic_files(publish_messages(listings.where(~lost)), scratch, batch_id=0, headers=("feed", "seq"))
    sent = republish_lost_messages(spark, listings, scratch)
    every = publish_messages(listings)
    assert _keys(sent) == _keys(every.where(lost)) != []
    values = {tuple(r[:3]): json.loads(bytes(r[3])) for r in sent.select("feed", "seq", "item", "value").collect()}
    plain = {}
    for r in sorted(set(listings.where(lost).collect()), key=lambda r: r.pos):
        plain.setdefault((r.feed, r.seq, r.item), []).append((r.auc, r.buyout, r.owner))
    assert {k: [(x["auc"], x["buyout"], x["owner"]) for x in v] for k, v in values.items()} == plain
    again = republish_lost_messages(spark, listings, scratch)
    assert again.count() == 0 and again.columns == sent.columns
    assert _keys(published_messages(spark, scratch)) == _keys(every)


def test_an_empty_topic_gets_every_message(spark, scratch):
    listings = read_listings(spark, data_dir("sf0.001")).where("seq < 5")
    assert _keys(republish_lost_messages(spark, listings, scratch + "/topic")) == _keys(publish_messages(listings))
