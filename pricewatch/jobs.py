"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the landed tables as ``<name>.parquet``: ``feeds``,
``polls``, ``bodies``, ``listings`` and ``messages``.  Jobs that write tables
write them under a fresh folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return the rows read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import alerts as AL
from pricewatch.operators import auctions as AUC
from pricewatch.operators import manifests as M
from pricewatch.operators import messages as MSG
from pricewatch.operators import reports as R
from pricewatch.operators import snapshots as S
from pricewatch.operators.prices import mean_buyout_listings as _mean_buyout_listings
from pricewatch.operators.windows import tumbling_stats, with_window_mean
from pricewatch.plans import ingest as I
from pricewatch.plans import monitor as MON
from pricewatch.plans.market_watch import watch_market
from pricewatch.schemas import LISTING_COLUMNS
from pricewatch.sources import tables
from pricewatch.sources.paths import run_dir
from pricewatch.sources.topic import published_messages, write_topic_files

# ---------------------------------------------------------------- ingest ----


def scan_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_manifests(tables.read_polls(spark, tables_dir))


def scan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.first_copies(tables.read_bodies(spark, tables_dir), ["url", "lastModified"])


def _decoded_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_manifests(scan_manifests(spark, tables_dir))


def decode_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded_manifests(spark, tables_dir).select("feed", "seq", "files", "reject_reason")


def first_manifest_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.first_manifest_file(_decoded_manifests(spark, tables_dir)).select("feed", "seq", "url", "lastModified")


def fresh_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fresh_snapshots(first_manifest_file(spark, tables_dir))


def allowed_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.allowed_urls(fresh_snapshots(spark, tables_dir), tables.read_feeds(spark, tables_dir))


def resolve_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.resolve_snapshots(allowed_urls(spark, tables_dir), tables.read_bodies(spark, tables_dir)).select(
        "feed", "seq", "url", "lastModified", "body"
    )


def decode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.decode_snapshots(scan_snapshots(spark, tables_dir)).select(
        "url", "lastModified", "realms", "auctions", "reject_reason"
    )


def flatten_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flatten_listings(S.decode_snapshots(scan_snapshots(spark, tables_dir)))


def _ingest(spark: SparkSession, tables_dir: str, stage: bool = False) -> I.IngestResult:
    return I.ingest(
        tables.read_polls(spark, tables_dir),
        tables.read_bodies(spark, tables_dir),
        tables.read_feeds(spark, tables_dir),
        stage=stage,
    )


def rejected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "rejected_documents")
    I.write_rejects(_ingest(spark, tables_dir).rejects, out)
    return spark.read.parquet(out).select("feed", "seq", "reason", "url", "lastModified")


def ingest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "ingest_snapshots")
    I.run_ingest(
        tables.read_polls(spark, tables_dir),
        tables.read_bodies(spark, tables_dir),
        tables.read_feeds(spark, tables_dir),
        I.listings_dir(out),
        I.rejects_dir(out),
    )
    return I.read_listings_table(spark, I.listings_dir(out))


def feed_update_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifests = scan_manifests(spark, tables_dir)
    fresh = M.fresh_snapshots(M.first_manifest_file(M.decode_manifests(manifests)))
    return M.feed_update_gaps(manifests, fresh)


def archive_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "archive_listings")
    rows = tables.distinct_listings(tables.read_listings(spark, tables_dir))
    I.write_listings(rows, out)
    return spark.read.parquet(out).select(*LISTING_COLUMNS, "event_date")


# ---------------------------------------------------------------- loader ----


def group_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.group_by_item(tables.read_listings(spark, tables_dir))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.encode_messages(group_by_item(spark, tables_dir)).select("feed", "seq", "item", "text")


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one keyed message per item and snapshot to a topic folder and read the records back."""
    out = run_dir(spark, "publish_messages")
    write_topic_files(_records(spark, tables_dir), out, batch_id=0, headers=("feed", "seq"))
    return published_messages(spark, out)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.publish_messages(tables.read_listings(spark, tables_dir))


def write_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish to a topic folder twice (the second write replaces the first) and read back."""
    out = run_dir(spark, "write_messages")
    records = _records(spark, tables_dir)
    for _ in range(2):
        write_topic_files(records, out, batch_id=0, headers=("feed", "seq"))
    return published_messages(spark, out)


def load_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, write the rejects, publish the item messages to a topic folder and read them back."""
    out = run_dir(spark, "load_topic")
    result = _ingest(spark, tables_dir, stage=True)
    I.write_rejects(result.rejects, I.rejects_dir(out))
    records = MSG.publish_messages(result.listings)
    write_topic_files(records, os.path.join(out, "topic"), batch_id=0, headers=("feed", "seq"))
    return published_messages(spark, os.path.join(out, "topic"))


# --------------------------------------------------------------- messages ---


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.first_copies(tables.read_messages(spark, tables_dir), ["topic", "partition", "offset"])


def message_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.message_key_value(tables.read_messages(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.decode_messages(read_messages(spark, tables_dir), distinct=False).select(
        "partition", "offset", "item", "timestamp", "auctions", "reject_reason"
    )


def valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.valid_messages(MSG.decode_messages(read_messages(spark, tables_dir), distinct=False))


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.dedup_messages(tables.read_messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MSG.late_messages(tables.read_messages(spark, tables_dir))


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.message_prices(tables.read_messages(spark, tables_dir))


def mean_buyout(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "mean_buyout")
    _prices(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out).select("item", "event_ts", "seq", "price")


def mean_buyout_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mean_buyout_listings(tables.read_listings(spark, tables_dir))


# ----------------------------------------------------------------- windows --


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.message_window_stats(tables.read_messages(spark, tables_dir))


def sliding_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stats(spark, tables_dir).select("item", "window_end", "total")


def sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stats(spark, tables_dir).select("item", "window_end", "n")


def sliding_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stats(spark, tables_dir).select("item", "window_end", "lastAvg")


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "window_stats")
    _stats(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out).select("item", "window_end", "total", "n", "lastAvg")


def window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_window_mean(_stats(spark, tables_dir)).select("item", "window_end", "accumAvg")


def window_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "window_summaries")
    AL.window_summaries(_stats(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out).select("item", "accumAvg", "lastAvg", "notificationType", "timeStamp")


def notification_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.notification_time(_stats(spark, tables_dir))


def hourly_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tumbling_stats(_prices(spark, tables_dir), "60 minutes", ("item",), MON.MESSAGE_ORDER).select(
        "item", "window_end", "total", "n", "lastAvg", "accumAvg"
    )


def window_stats_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = MON.listing_window_stats(tables.read_listings(spark, tables_dir), keys=("feed", "item"))
    return with_window_mean(stats).select("feed", "item", "window_end", "total", "n", "lastAvg", "accumAvg")


def long_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.long_window_stats(tables.read_messages(spark, tables_dir)).select(
        "item", "window_end", "total", "n", "lastAvg", "accumAvg"
    )


# ------------------------------------------------------------------ alerts --


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.price_changes(_stats(spark, tables_dir))


def change_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricewatch.functions.arithmetic import change_percent as pct

    changes = price_change(spark, tables_dir).where(F.col("change").isNotNull())
    return changes.select("item", "timeStamp", pct(F.col("change")).alias("percentageIncrease"))


def price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.price_drop_alerts(price_change(spark, tables_dir))


def price_rise_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.price_rise_alerts(price_change(spark, tables_dir))


def notification_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.monitor_messages(tables.read_messages(spark, tables_dir))


def monitor_messages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "monitor_messages_batch")
    MON.write_notifications(spark, notification_feed(spark, tables_dir), out)
    return MON.read_notifications(spark, out).drop("doc_id").select(
        "item", "percentageIncrease", "slope", "accumAvg", "lastAvg", "notificationType", "timeStamp"
    )


def write_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed twice into a fresh notification table and read it back."""
    out = run_dir(spark, "write_notifications")
    for _ in range(2):
        MON.write_notifications(spark, notification_feed(spark, tables_dir), out)
    return MON.read_notifications(spark, out)


def monitor_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.monitor_listings(tables.read_listings(spark, tables_dir))


def weekly_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MON.weekly_price_alerts(tables.read_messages(spark, tables_dir))


def market_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed polls and snapshots to items more than 30% away from their 7-day mean."""
    alerts = watch_market(
        tables.read_polls(spark, tables_dir),
        tables.read_bodies(spark, tables_dir),
        tables.read_feeds(spark, tables_dir),
        run_dir(spark, "market_watch"),
    )
    return alerts.drop("doc_id")


def alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per day under the test and business settings of window and threshold."""
    return MON.alert_backtest(tables.read_messages(spark, tables_dir))


# ----------------------------------------------------------------- reports --


def alert_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.alert_counts_daily(notification_feed(spark, tables_dir))


def top_volatile_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_volatile_items(notification_feed(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.alert_episodes(notification_feed(spark, tables_dir))


def alert_onsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.alert_onsets(notification_feed(spark, tables_dir))


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each alerted price was still away from its old mean in the 24 hours after."""
    return R.alert_outcomes(alert_onsets(spark, tables_dir), MON.message_prices(tables.read_messages(spark, tables_dir)))


def item_alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the percentage at which the 7-day monitor would alert in at most 1% of windows."""
    stats = MON.message_window_stats(tables.read_messages(spark, tables_dir), config.LONG_WINDOW)
    return R.item_alert_thresholds(AL.price_changes(stats))


def latest_item_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_item_prices(_prices(spark, tables_dir))


def item_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.item_daily_prices(mean_buyout_listings(spark, tables_dir))


def price_volatility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_volatility_daily(mean_buyout_listings(spark, tables_dir))


def auction_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AUC.auction_histories(tables.read_listings(spark, tables_dir))


def undercut_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that another seller offers cheaper, with the units that would sell first."""
    return AUC.undercut_listings(tables.read_listings(spark, tables_dir))


def new_bargains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AUC.new_bargains(tables.read_listings(spark, tables_dir))


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.snapshot_profile(tables.read_listings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_price_quantiles(mean_buyout_listings(spark, tables_dir))


def approx_distinct_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_sellers(tables.read_listings(spark, tables_dir))


def price_spread_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_spread_daily(mean_buyout_listings(spark, tables_dir))


def seller_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.seller_concentration(tables.read_listings(spark, tables_dir))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls = _ingest(spark, tables_dir).rejects
    msgs = MSG.decode_messages(read_messages(spark, tables_dir), distinct=False)
    return R.reject_counts(polls, msgs)


def upsert_notifications_into(spark: SparkSession, existing: DataFrame, runs: list[DataFrame], path: str) -> DataFrame:
    """Create the notification table from ``existing`` documents, merge each run in, read back."""
    MON.write_notifications(spark, existing, path)
    for docs in runs:
        MON.write_notifications(spark, docs, path)
    return MON.read_notifications(spark, path)

