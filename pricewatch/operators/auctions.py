"""Single auctions followed through the snapshots of the listings archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.sources.tables import distinct_listings

# An auction's rows in time; seq and pos settle rows of one time.
PLACE = ("event_ts", "seq", "pos")


def auction_histories(listings: DataFrame) -> DataFrame:
    """One row per auction ``(feed, auc)``: when it stood, how its bid moved, whether it is gone.

    Its details come from its latest row.  An auction has ended when its feed has a later
    snapshot without it.  Landed copies change none of the values, so they need no removal.
    """
    details = ("item", "owner", "ownerRealm", "quantity", "buyout", "timeLeft")
    auctions = listings.groupBy("feed", "auc").agg(
        F.min(F.struct(*PLACE, "bid")).alias("first"),
        F.max(F.struct(*PLACE, "bid", *details)).alias("last"),
        F.count_distinct("seq").alias("snapshots"),
    )
    newest = listings.groupBy("feed").agg(F.max("event_ts").alias("newest"))
    return auctions.join(newest, "feed").select(
        "feed", "auc", "last.item", "last.owner", "last.ownerRealm", "last.quantity", "last.buyout",
        F.col("first.bid").alias("first_bid"),
        F.col("last.bid").alias("last_bid"),
        "last.timeLeft",
        F.col("first.event_ts").alias("first_seen"),
        F.col("last.event_ts").alias("last_seen"),
        "snapshots",
        (F.col("newest") > F.col("last.event_ts")).alias("ended"),
    )


def new_bargains(listings: DataFrame, window: str = config.LONG_WINDOW, threshold: float = config.LONG_THRESHOLD) -> DataFrame:
    """Auctions first offered more than ``threshold`` below the usual unit price in their feed.

    The usual price is all buyouts over all quantities of the item in the ``window`` up to the
    offer.  Rows are added up per snapshot time first, so a popular item's window runs over
    snapshots, not listings.  Listings without a buyout or quantity have no unit price.
    """
    priced = listings.where("buyout > 0 and quantity > 0")
    offers = priced.groupBy("feed", "auc").agg(
        F.min(F.struct(*PLACE, "item", "owner", "ownerRealm", "quantity", "buyout")).alias("o")
    ).select("feed", "auc", "o.item", "o.owner", "o.ownerRealm", "o.quantity", "o.buyout", "o.event_ts")
    totals = distinct_listings(priced).groupBy("feed", "item", "event_ts").agg(
        F.sum("buyout").alias("buyouts"), F.sum("quantity").alias("quantities")
    )
    trailing = (
        Window.partitionBy("feed", "item").orderBy(F.unix_micros("event_ts")).rangeBetween(1 - config.duration_micros(window), 0)
    )
    usual = totals.select(
        "feed", "item", "event_ts",
        (F.sum("buyouts").over(trailing).cast("double") / F.sum("quantities").over(trailing).cast("double")).alias("usual_price"),
    )
    offered = offers.join(usual, ["feed", "item", "event_ts"]).withColumn(
        "unit_price", F.col("buyout").cast("double") / F.col("quantity").cast("double")
    )
    change = F.col("unit_price") / F.col("usual_price") - 1
    return offered.where(change < -threshold).select(
        "feed", "auc", "item", "owner", "ownerRealm", "quantity", "buyout", "event_ts", "unit_price", "usual_price",
        (F.abs(change) * 100).cast("int").alias("percent_below"),
    )


def undercut_listings(listings: DataFrame) -> DataFrame:
    """Listings that another seller offers cheaper per unit in the same snapshot.

    ``units_ahead`` are the units that would sell first and ``lowest_price`` is the best of those
    offers.  A seller's own listings and equal prices do not undercut.  Everything is summed in
    windows over one item of one snapshot, so no listing is paired with another.
    """
    priced = distinct_listings(listings.where("buyout > 0 and quantity > 0"))
    seller = F.struct("owner", "ownerRealm")
    unit_price = F.col("buyout").cast("double") / F.col("quantity").cast("double")
    offers = priced.withColumn("unit_price", unit_price).withColumn("__seller", seller)
    item = ("feed", "seq", "item")

    def cheaper_units(*group: str):
        up_to = F.sum("quantity").over(Window.partitionBy(*group).orderBy("unit_price"))
        return up_to - F.sum("quantity").over(Window.partitionBy(*group, "unit_price"))

    market = Window.partitionBy(*item)
    offers = offers.withColumn("units_ahead", cheaper_units(*item) - cheaper_units(*item, "__seller"))
    offers = offers.withColumn("__best", F.min(F.struct("unit_price", "__seller")).over(market))
    others = F.when(F.col("__seller") != F.col("__best.__seller"), F.col("unit_price"))
    offers = offers.withColumn("__second", F.min(others).over(market)).where("units_ahead > 0")
    lowest = F.when(F.col("__seller") == F.col("__best.__seller"), F.col("__second")).otherwise(F.col("__best.unit_price"))
    return offers.select(
        "feed", "seq", "event_ts", "pos", "auc", "item", "owner", "ownerRealm", "quantity", "buyout", "unit_price",
        lowest.alias("lowest_price"), "units_ahead",
    )


UNDERCUT_LISTINGS_SQL = """
WITH priced AS (
  SELECT DISTINCT *, CAST(buyout AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price
  FROM listings WHERE buyout > 0 AND quantity > 0
)
SELECT a.feed, a.seq, a.event_ts, a.pos, a.auc, a.item, a.owner, a.ownerRealm, a.quantity, a.buyout, a.unit_price,
       min(b.unit_price) AS lowest_price, CAST(sum(b.quantity) AS BIGINT) AS units_ahead
FROM priced a JOIN priced b ON a.feed = b.feed AND a.seq = b.seq AND a.item = b.item
  AND (a.owner <> b.owner OR a.ownerRealm <> b.ownerRealm) AND b.unit_price < a.unit_price
GROUP BY ALL
"""

AUCTION_HISTORIES_SQL = """
WITH ordered AS (SELECT *, row(event_ts, seq, pos) AS place FROM listings)
SELECT feed, auc, arg_max(item, place) AS item, arg_max(owner, place) AS owner, arg_max(ownerRealm, place) AS ownerRealm,
       arg_max(quantity, place) AS quantity, arg_max(buyout, place) AS buyout, arg_min(bid, place) AS first_bid,
       arg_max(bid, place) AS last_bid, arg_max(timeLeft, place) AS timeLeft, min(event_ts) AS first_seen,
       max(event_ts) AS last_seen, count(DISTINCT seq) AS snapshots,
       max(event_ts) < (SELECT max(event_ts) FROM listings later WHERE later.feed = ordered.feed) AS ended
FROM ordered GROUP BY feed, auc
"""

NEW_BARGAINS_SQL = f"""
WITH priced AS (SELECT DISTINCT * FROM listings WHERE buyout > 0 AND quantity > 0),
offers AS (SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY feed, auc ORDER BY event_ts, seq, pos) = 1),
times AS (SELECT DISTINCT feed, item, event_ts FROM offers),
usual AS (
  SELECT t.feed, t.item, t.event_ts, CAST(sum(p.buyout) AS DOUBLE) / CAST(sum(p.quantity) AS DOUBLE) AS usual_price
  FROM times t JOIN priced p ON p.feed = t.feed AND p.item = t.item
    AND p.event_ts <= t.event_ts AND p.event_ts > t.event_ts - INTERVAL 7 DAY
  GROUP BY t.feed, t.item, t.event_ts
),
rated AS (
  SELECT *, CAST(buyout AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price FROM offers JOIN usual USING (feed, item, event_ts)
)
SELECT feed, auc, item, owner, ownerRealm, quantity, buyout, event_ts, unit_price, usual_price,
       CAST(trunc(abs(unit_price / usual_price - 1) * 100) AS INTEGER) AS percent_below
FROM rated WHERE unit_price / usual_price - 1 < CAST(-{config.LONG_THRESHOLD} AS DOUBLE)
"""
