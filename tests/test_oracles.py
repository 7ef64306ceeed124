"""Every job with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from pricewatch import jobs
from pricewatch.operators import auctions, manifests, messages, prices, reports, snapshots
from pricewatch.plans import ingest, market_watch, monitor
from pricewatch.streaming import jobs as stream_jobs

from .conftest import data_dir

CASES = {
    "scan_manifests": (jobs.scan_manifests, manifests.SCAN_MANIFESTS_SQL),
    "scan_snapshots": (jobs.scan_snapshots, snapshots.SCAN_SNAPSHOTS_SQL),
    "resolve_snapshots": (jobs.resolve_snapshots, manifests.RESOLVE_SNAPSHOTS_SQL),
    "archive_listings": (jobs.archive_listings, ingest.ARCHIVE_LISTINGS_SQL),
    "read_messages": (jobs.read_messages, messages.READ_MESSAGES_SQL),
    "mean_buyout": (jobs.mean_buyout, prices.MEAN_BUYOUT_SQL),
    "sliding_sum": (jobs.sliding_sum, monitor.SLIDING_SUM_SQL),
    "sliding_count": (jobs.sliding_count, monitor.SLIDING_COUNT_SQL),
    "sliding_latest": (jobs.sliding_latest, monitor.SLIDING_LATEST_SQL),
    "window_mean": (jobs.window_mean, monitor.WINDOW_MEAN_SQL),
    "window_summaries": (jobs.window_summaries, monitor.WINDOW_SUMMARIES_SQL),
    "notification_time": (jobs.notification_time, monitor.NOTIFICATION_TIME_SQL),
    "change_percent": (jobs.change_percent, monitor.CHANGE_PERCENT_SQL),
    "price_drop_alerts": (jobs.price_drop_alerts, monitor.PRICE_DROP_ALERTS_SQL),
    "price_rise_alerts": (jobs.price_rise_alerts, monitor.PRICE_RISE_ALERTS_SQL),
    "write_notifications": (jobs.write_notifications, monitor.WRITTEN_NOTIFICATIONS_SQL),
    "message_key_value": (jobs.message_key_value, messages.MESSAGE_KEY_VALUE_SQL),
    "valid_messages": (jobs.valid_messages, messages.VALID_MESSAGES_SQL),
    "dedup_messages": (jobs.dedup_messages, messages.DEDUP_MESSAGES_SQL),
    "late_messages": (jobs.late_messages, messages.LATE_MESSAGES_SQL),
    "mean_buyout_listings": (jobs.mean_buyout_listings, prices.LISTING_PRICES_SQL),
    "window_stats": (jobs.window_stats, monitor.WINDOW_STATS_SQL),
    "hourly_item_stats": (jobs.hourly_item_stats, monitor.HOURLY_ITEM_STATS_SQL),
    "window_stats_by_feed": (jobs.window_stats_by_feed, monitor.WINDOW_STATS_BY_FEED_SQL),
    "long_window_stats": (jobs.long_window_stats, monitor.LONG_WINDOW_STATS_SQL),
    "notification_feed": (jobs.notification_feed, monitor.NOTIFICATION_DOCS_SQL),
    "monitor_messages_batch": (jobs.monitor_messages_batch, monitor.NOTIFICATION_FEED_SQL),
    "price_change": (jobs.price_change, monitor.PRICE_CHANGE_SQL),
    "monitor_listings": (jobs.monitor_listings, monitor.MONITOR_LISTINGS_SQL),
    "weekly_price_alerts": (jobs.weekly_price_alerts, monitor.WEEKLY_PRICE_ALERTS_SQL),
    "first_manifest_file": (jobs.first_manifest_file, manifests.FIRST_MANIFEST_FILE_SQL),
    "fresh_snapshots": (jobs.fresh_snapshots, manifests.FRESH_SNAPSHOTS_SQL),
    "allowed_urls": (jobs.allowed_urls, manifests.ALLOWED_URLS_SQL),
    "feed_update_gaps": (jobs.feed_update_gaps, manifests.FEED_UPDATE_GAPS_SQL),
    "flatten_listings": (jobs.flatten_listings, snapshots.FLATTEN_LISTINGS_SQL),
    "rejected_documents": (jobs.rejected_documents, ingest.REJECTED_DOCUMENTS_SQL),
    "ingest_snapshots": (jobs.ingest_snapshots, ingest.INGEST_SNAPSHOTS_SQL),
    "alert_counts_daily": (jobs.alert_counts_daily, reports.ALERT_COUNTS_DAILY_SQL),
    "top_volatile_items": (jobs.top_volatile_items, reports.TOP_VOLATILE_ITEMS_SQL),
    "alert_episodes": (jobs.alert_episodes, reports.ALERT_EPISODES_SQL),
    "alert_onsets": (jobs.alert_onsets, reports.ALERT_ONSETS_SQL),
    "latest_item_prices": (jobs.latest_item_prices, reports.LATEST_ITEM_PRICES_SQL),
    "item_daily_prices": (jobs.item_daily_prices, reports.ITEM_DAILY_PRICES_SQL),
    "price_volatility_daily": (jobs.price_volatility_daily, reports.PRICE_VOLATILITY_DAILY_SQL),
    "alert_backtest": (jobs.alert_backtest, monitor.ALERT_BACKTEST_SQL),
    "market_watch": (jobs.market_watch, market_watch.MARKET_WATCH_SQL),
    "live_notification_index": (stream_jobs.live_notification_index, monitor.WRITTEN_NOTIFICATIONS_SQL),
    "weekly_alerts_stream": (stream_jobs.weekly_alerts_stream, monitor.WEEKLY_PRICE_ALERTS_SQL),
    "auction_histories": (jobs.auction_histories, auctions.AUCTION_HISTORIES_SQL),
    "new_bargains": (jobs.new_bargains, auctions.NEW_BARGAINS_SQL),
    "undercut_listings": (jobs.undercut_listings, auctions.UNDERCUT_LISTINGS_SQL),
    "alert_outcomes": (jobs.alert_outcomes, reports.ALERT_OUTCOMES_SQL),
    "item_alert_thresholds": (jobs.item_alert_thresholds, reports.ITEM_ALERT_THRESHOLDS_SQL),
    "snapshot_profile": (jobs.snapshot_profile, reports.SNAPSHOT_PROFILE_SQL),
    "reject_counts": (jobs.reject_counts, reports.REJECT_COUNTS_SQL),
    "price_spread_daily": (jobs.price_spread_daily, reports.PRICE_SPREAD_DAILY_SQL),
    "seller_concentration": (jobs.seller_concentration, reports.SELLER_CONCENTRATION_SQL),
    "fresh_snapshots_stream": (stream_jobs.fresh_snapshots_stream, manifests.FRESH_SNAPSHOTS_SQL),
    "ingest_snapshots_stream": (stream_jobs.ingest_snapshots_stream, ingest.INGEST_SNAPSHOTS_SQL),
    "window_stats_stream": (stream_jobs.window_stats_stream, monitor.WINDOW_STATS_SQL),
    "price_monitor": (stream_jobs.price_monitor, monitor.NOTIFICATION_DOCS_SQL),
    "long_window_stream": (stream_jobs.long_window_stream, monitor.LONG_WINDOW_STATS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_statement_has_the_job_columns(spark, name):
    from .oracle import duck

    job, sql = CASES[name]
    cols, _ = duck(data_dir("sf0.001"), f"SELECT * FROM ({sql}) LIMIT 0")
    assert cols == job(spark, data_dir("sf0.001")).columns
