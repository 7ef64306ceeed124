"""From landed polls to price alerts in one run, with the business settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from pricewatch import config
from pricewatch.operators import alerts as AL
from pricewatch.plans import ingest as I
from pricewatch.plans import monitor as MON


def watch_market(
    polls: DataFrame,
    bodies: DataFrame,
    feeds: DataFrame,
    folder: str,
    window: str = config.LONG_WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.LONG_THRESHOLD,
) -> DataFrame:
    """Ingest the polls, then alert on items far from their window mean.

    Writes the listings, rejects and notification tables under ``folder`` and returns the
    notification table.
    """
    spark = polls.sparkSession
    I.run_ingest(polls, bodies, feeds, I.listings_dir(folder), I.rejects_dir(folder))
    listings = I.read_listings_table(spark, I.listings_dir(folder))
    changes = AL.price_changes(MON.listing_window_stats(listings, window, slide))
    notifications = os.path.join(folder, "notifications")
    MON.write_notifications(spark, AL.with_doc_id(AL.threshold_alerts(changes, threshold)), notifications)
    return MON.read_notifications(spark, notifications)


# The ingested listings take the place of the archive in the statement of the alerts.
MARKET_WATCH_SQL = f"WITH listings AS ({I.INGEST_SNAPSHOTS_SQL}) {MON.MARKET_ALERTS_SQL}"
