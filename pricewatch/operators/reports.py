"""Operational reports over prices, alerts, snapshots and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.arithmetic import is_drop, is_rise, price_change
from pricewatch.functions.keys import utc_date
from pricewatch.sources.tables import distinct_listings


def alert_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("notificationType") == F.lit(config.ALERT_TYPE))


def alert_counts_daily(feed: DataFrame) -> DataFrame:
    """Per item, UTC day of the window end and slope: number of alerts and largest percent."""
    alerts = alert_rows(feed).withColumn("day", utc_date(F.col("timeStamp")))
    return alerts.groupBy("item", "day", "slope").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("percentageIncrease").alias("max_percent")
    )


def top_volatile_items(feed: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` items with the most alert windows (ties by item), with drops and rises.

    Counting is a partial aggregate; ranking then runs over one row per item.
    """
    counts = alert_rows(feed).groupBy("item").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("slope") == config.SLOPE_DOWN, 1)).alias("drops"),
        F.count(F.when(F.col("slope") == config.SLOPE_UP, 1)).alias("rises"),
    )
    ranked = counts.orderBy(F.col("alerts").desc(), F.col("item").asc()).limit(top)
    order = Window.orderBy(F.col("alerts").desc(), F.col("item").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "item", "alerts", "drops", "rises")


def _runs(alerts: DataFrame, slide_us: int) -> DataFrame:
    """Label each alert with its run: consecutive slides of one item and slope."""
    slot = (F.unix_micros("timeStamp") / slide_us).cast("bigint")
    w = Window.partitionBy("item", "slope").orderBy("__slot")
    staged = alerts.withColumn("__slot", slot)
    # Within a run slots rise by exactly one, so slot - row_number is constant.
    return staged.withColumn("__run", F.col("__slot") - F.row_number().over(w))


def alert_episodes(feed: DataFrame, slide: str = config.SLIDE) -> DataFrame:
    """Merge an item's alerts at consecutive slides with the same slope into episodes."""
    runs = _runs(alert_rows(feed), config.duration_micros(slide))
    return runs.groupBy("item", "slope", "__run").agg(
        F.min("timeStamp").alias("first_ts"),
        F.max("timeStamp").alias("last_ts"),
        F.count(F.lit(1)).alias("slides"),
        F.max("percentageIncrease").alias("peak_percent"),
    ).drop("__run")


def alert_onsets(feed: DataFrame, slide: str = config.SLIDE) -> DataFrame:
    """Alerts without an alert of the same item and slope one slide earlier."""
    alerts = alert_rows(feed)
    slide_us = config.duration_micros(slide)
    before = F.lag(F.unix_micros("timeStamp")).over(Window.partitionBy("item", "slope").orderBy("timeStamp"))
    follows = F.coalesce(F.unix_micros("timeStamp") - before == slide_us, F.lit(False))
    onsets = alerts.withColumn("__follows", follows).where(~F.col("__follows"))
    return onsets.select("item", "slope", "percentageIncrease", "accumAvg", "lastAvg", "timeStamp")


def alert_outcomes(
    onsets: DataFrame, prices: DataFrame, follow: str = "24 hours", threshold: float = config.THRESHOLD
) -> DataFrame:
    """Each alert with the item's mean price in the time after it, and whether the move held.

    Prices and the two ends of each alert's time are put in one order per item.  Running sums at
    the ends then give the mean, so alerts are never paired with prices.
    """
    start = F.unix_micros("timeStamp")
    ends = F.array(F.struct(start.alias("at"), F.lit(-1).alias("sign")), F.struct((start + config.duration_micros(follow)).alias("at"), F.lit(1).alias("sign")))
    marks = onsets.select("item", F.inline(ends), F.struct(*onsets.columns).alias("alert"), F.lit(0).alias("price"), F.lit(0).alias("one"))
    seen = prices.select("item", F.unix_micros("event_ts").alias("at"), "price", F.lit(1).alias("one"))
    # An end stands before the prices of its own time: the first is counted, the last is not.
    order = Window.partitionBy("item").orderBy("at", "one").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = marks.unionByName(seen, allowMissingColumns=True).select(
        "alert", "sign", F.sum("price").over(order).alias("total"), F.sum("one").over(order).alias("n")
    )
    found = running.where("alert is not null").groupBy("alert").agg(
        F.sum(F.col("sign") * F.col("total")).alias("total"), F.sum(F.col("sign") * F.col("n")).alias("later_prices")
    )
    average = F.when(F.col("later_prices") > 0, (F.col("total").cast("double") / F.col("later_prices").cast("double")).cast("bigint"))
    rated = found.select("alert.*", "later_prices", average.alias("later_avg"))
    rated = rated.withColumn("later_change", price_change(F.col("accumAvg"), F.col("later_avg")))
    change = F.col("later_change")
    held = F.when(F.col("slope") == config.SLOPE_DOWN, is_drop(change, threshold)).otherwise(is_rise(change, threshold))
    return rated.select(
        "item", "slope", "timeStamp", "percentageIncrease", "accumAvg", "lastAvg", "later_prices", "later_avg", "later_change",
        F.when(F.col("later_prices") > 0, F.coalesce(held, F.lit(False))).alias("held"),
    )


def item_alert_thresholds(changes: DataFrame, rare_percent: int = 1) -> DataFrame:
    """Per item, the smallest whole percentage at which few of its windows alert.

    At ``threshold_percent``, at most ``rare_percent`` of the windows do.  Windows are counted by
    the first percentage at which they stay silent, so all percentages are tried at once.  An
    infinite change alerts at any; when too many are infinite, the threshold is NULL.
    """
    size = F.abs("change")
    near = F.when(size < 1e16, F.greatest(F.ceil(size * 100), F.lit(1)).cast("bigint"))
    # Rounding in the product can be off by one; the comparison itself is the rule.
    silent = F.when((near > 1) & (size <= (near - 1) / F.lit(100.0)), near - 1).when(size > near / F.lit(100.0), near + 1).otherwise(near)
    silent = F.when(F.col("change").isNull(), F.lit(1).cast("bigint")).otherwise(silent)
    counts = changes.groupBy("item", silent.alias("percent")).agg(F.count(F.lit(1)).alias("n"))
    item = Window.partitionBy("item")
    above = F.sum("n").over(item) - F.sum("n").over(item.orderBy(F.col("percent").asc_nulls_last()))
    tried = counts.select("item", "n", "percent", above.alias("alerts"), F.sum("n").over(item).alias("windows"))
    rare = F.col("percent").isNotNull() & (F.col("alerts") * 100 <= F.col("windows") * rare_percent)
    return tried.groupBy("item").agg(
        F.first("windows").alias("windows"),
        F.min(F.when(rare, F.struct("percent", "alerts"))).alias("best"),
        F.coalesce(F.sum(F.when(F.col("percent").isNull(), F.col("n"))), F.lit(0)).alias("infinite"),
    ).select("item", "windows", F.col("best.percent").alias("threshold_percent"), F.coalesce("best.alerts", "infinite").alias("alerts"))


def latest_item_prices(prices: DataFrame, order: tuple[str, ...] = ("event_ts", "seq", "partition")) -> DataFrame:
    """Each item's most recent price by event time, when it was observed, and its price count."""
    latest = F.max(F.struct(*order, "price")).alias("__l")
    return prices.groupBy("item").agg(latest, F.count(F.lit(1)).alias("messages")).select(
        "item", F.col("__l.price").alias("price"), F.col("__l.event_ts").alias("event_ts"), "messages"
    )


def item_daily_prices(listing_prices: DataFrame) -> DataFrame:
    """Per item and UTC day: message count, lowest, highest and mean price, listings behind them."""
    daily = listing_prices.withColumn("day", utc_date(F.col("event_ts")))
    return daily.groupBy("item", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.sum("n").alias("listings"),
    )


def price_volatility_daily(listing_prices: DataFrame) -> DataFrame:
    """Per item and UTC day: message count and sample standard deviation of the prices.

    The deviation is NULL on a day with a single price.
    """
    daily = listing_prices.withColumn("day", utc_date(F.col("event_ts")))
    return daily.groupBy("item", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.stddev_samp(F.col("price").cast("double")).alias("stddev_price")
    )


def snapshot_profile(listings: DataFrame) -> DataFrame:
    """Per snapshot: listings, distinct items and sellers, buyout total, listings without buyout."""
    rows = distinct_listings(listings)
    return rows.groupBy("feed", "seq").agg(
        F.max("event_ts").alias("event_ts"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("item").alias("items"),
        F.count_distinct("owner", "ownerRealm").alias("sellers"),
        F.sum("buyout").alias("buyout_total"),
        F.count(F.when(F.col("buyout") == 0, 1)).alias("no_buyout"),
    )


def approx_price_quantiles(listing_prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item and UTC day: exact count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about ``1 / accuracy``) and merges sketches across tasks, so a hot
    item never gathers its prices in one place.  Each result is one of the
    group's prices.
    """
    daily = listing_prices.withColumn("day", utc_date(F.col("event_ts")))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return daily.groupBy("item", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "item", "day", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def approx_distinct_sellers(listings: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per item and UTC day: distinct listings (exact) and an estimate of distinct sellers.

    Sellers are counted with a HyperLogLog sketch over the exact (owner, ownerRealm)
    pair.  It stays small for few sellers and never exceeds ``2**log2_size`` slots,
    which keeps the standard error below 1%.
    """
    rows = distinct_listings(listings).withColumn("day", utc_date(F.col("event_ts")))
    seller = F.concat_ws("\u0000", F.col("owner"), F.col("ownerRealm"))
    return rows.groupBy("item", "day").agg(
        F.count(F.lit(1)).alias("listings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(seller, log2_size)).alias("sellers"),
    )


def price_spread_daily(listing_prices: DataFrame) -> DataFrame:
    """Per item and UTC day: lowest and highest message price and the spread between them.

    ``spread_percent`` is the spread as a truncated percentage of the lowest
    price (NULL when the lowest price is 0).  A wide daily spread marks items
    whose mean is a poor baseline, for tuning the alert threshold per item.
    """
    daily = listing_prices.withColumn("day", utc_date(F.col("event_ts")))
    agg = daily.groupBy("item", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    spread = F.col("max_price") - F.col("min_price")
    percent = F.when(
        F.col("min_price") > 0,
        F.least(spread.cast("double") * F.lit(100.0) / F.col("min_price").cast("double"), F.lit(2147483647.0)).cast("int"),
    )
    return agg.select("item", "day", "messages", "min_price", "max_price", spread.alias("spread"), percent.alias("spread_percent"))


def seller_concentration(listings: DataFrame) -> DataFrame:
    """Per item and UTC day: listings, distinct sellers and the largest seller's share.

    A seller holding most of an item's listings can move its price alone.
    Counting runs in two partial aggregates (per seller, then per item and
    day), so the hot item's day is combined map-side at both levels.
    """
    rows = distinct_listings(listings).withColumn("day", utc_date(F.col("event_ts")))
    per_seller = rows.groupBy("item", "day", "owner", "ownerRealm").agg(F.count(F.lit(1)).alias("c"))
    agg = per_seller.groupBy("item", "day").agg(
        F.sum("c").alias("listings"), F.count(F.lit(1)).alias("sellers"), F.max("c").alias("top_seller_listings")
    )
    return agg.select(
        "item", "day", "listings", "sellers", "top_seller_listings",
        (F.col("top_seller_listings").cast("double") / F.col("listings").cast("double")).alias("top_share"),
    )


def reject_counts(poll_rejects: DataFrame, message_rejects: DataFrame) -> DataFrame:
    """Daily rejects per source (feed or topic) and reason."""
    polls = poll_rejects.select(
        F.col("feed").alias("source"), utc_date(F.col("received_at")).alias("day"), "reason"
    )
    msgs = message_rejects.where(F.col("reject_reason").isNotNull()).select(
        F.col("topic").alias("source"), utc_date(F.col("timestamp")).alias("day"), F.col("reject_reason").alias("reason")
    )
    return polls.unionByName(msgs).groupBy("source", "day", "reason").agg(F.count(F.lit(1)).alias("rejects"))


# DuckDB statements stating the reports' results (tables registered as views).
def _duck_alerts() -> str:
    from pricewatch.plans.monitor import NOTIFICATION_FEED_SQL

    return f"SELECT * FROM ({NOTIFICATION_FEED_SQL}) WHERE notificationType = '{config.ALERT_TYPE}'"


ALERT_COUNTS_DAILY_SQL = f"""
SELECT item, CAST(timeStamp AS DATE) AS day, slope, count(*) AS alerts, max(percentageIncrease) AS max_percent
FROM ({_duck_alerts()}) GROUP BY item, CAST(timeStamp AS DATE), slope
"""

TOP_VOLATILE_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, item) AS INTEGER) AS rank, item, alerts, drops, rises
FROM (
  SELECT item, count(*) AS alerts, count(*) FILTER (WHERE slope = '{config.SLOPE_DOWN}') AS drops,
         count(*) FILTER (WHERE slope = '{config.SLOPE_UP}') AS rises
  FROM ({_duck_alerts()}) GROUP BY item
)
ORDER BY alerts DESC, item LIMIT 20
"""

ALERT_EPISODES_SQL = f"""
SELECT item, slope, min(timeStamp) AS first_ts, max(timeStamp) AS last_ts, count(*) AS slides,
       max(percentageIncrease) AS peak_percent
FROM (
  SELECT *, sum(CASE WHEN prev_us = epoch_us(timeStamp) - 300000000 THEN 0 ELSE 1 END)
            OVER (PARTITION BY item, slope ORDER BY timeStamp) AS episode
  FROM (SELECT *, lag(epoch_us(timeStamp)) OVER (PARTITION BY item, slope ORDER BY timeStamp) AS prev_us
        FROM ({_duck_alerts()}))
)
GROUP BY item, slope, episode
"""

ALERT_ONSETS_SQL = f"""
WITH a AS ({_duck_alerts()})
SELECT item, slope, percentageIncrease, accumAvg, lastAvg, timeStamp FROM a
WHERE NOT EXISTS (
  SELECT 1 FROM a p WHERE p.item = a.item AND p.slope = a.slope
    AND epoch_us(p.timeStamp) = epoch_us(a.timeStamp) - 300000000
)
"""


def _duck_message_prices() -> str:
    from pricewatch.operators.prices import MESSAGE_PRICES_SQL

    return MESSAGE_PRICES_SQL


ALERT_OUTCOMES_SQL = f"""
WITH later AS (
  SELECT o.item, o.slope, o.timeStamp, o.percentageIncrease, o.accumAvg, o.lastAvg, count(p.price) AS later_prices,
         CAST(trunc(CAST(sum(p.price) AS DOUBLE) / count(p.price)) AS BIGINT) AS later_avg
  FROM ({ALERT_ONSETS_SQL}) o LEFT JOIN ({_duck_message_prices()}) p
    ON p.item = o.item AND p.event_ts >= o.timeStamp AND p.event_ts < o.timeStamp + INTERVAL 24 HOUR
  GROUP BY ALL
),
rated AS (
  SELECT *, CASE WHEN accumAvg <> 0 THEN CAST(later_avg AS DOUBLE) / CAST(accumAvg AS DOUBLE) - 1.0
                 WHEN later_avg > 0 THEN CAST('inf' AS DOUBLE) WHEN later_avg < 0 THEN CAST('-inf' AS DOUBLE) END AS later_change
  FROM later
)
SELECT *, CASE WHEN later_prices > 0 THEN coalesce(
  CASE WHEN slope = '{config.SLOPE_DOWN}' THEN later_change < -0.1::DOUBLE ELSE later_change > 0.1::DOUBLE END, false) END AS held
FROM rated
"""


def _duck_thresholds() -> str:
    from pricewatch.plans.monitor import LONG_WINDOW_STATS_SQL, _duck_changes

    return f"""
WITH changes AS (SELECT item, coalesce(abs(change), 0) AS size FROM ({_duck_changes(LONG_WINDOW_STATS_SQL)})),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY item) AS windows, row_number() OVER (PARTITION BY item ORDER BY size DESC) AS r FROM changes
),
-- One percent of the windows may lie above the threshold, so it must reach the next largest change.
edge AS (SELECT item, size, CAST(ceil(least(size, 1e15) * 100) AS BIGINT) AS near FROM ranked WHERE r = windows // 100 + 1),
chosen AS (
  SELECT item, CASE WHEN size < 'inf'::DOUBLE THEN
    list_min(list_filter([near - 1, near, near + 1, 1], lambda p: p >= 1 AND size <= p / 100.0::DOUBLE)) END AS p
  FROM edge
)
SELECT item, count(*) AS windows, p AS threshold_percent,
       count(*) FILTER (WHERE CASE WHEN p IS NULL THEN size = 'inf'::DOUBLE ELSE size > p / 100.0::DOUBLE END) AS alerts
FROM ranked JOIN chosen USING (item) GROUP BY item, p
"""


ITEM_ALERT_THRESHOLDS_SQL = _duck_thresholds()


def _duck_listing_prices() -> str:
    from pricewatch.operators.prices import LISTING_PRICES_SQL

    return LISTING_PRICES_SQL


LATEST_ITEM_PRICES_SQL = f"""
SELECT item, arg_max(price, row(epoch_us(event_ts), seq, partition)) AS price,
       arg_max(event_ts, row(epoch_us(event_ts), seq, partition)) AS event_ts, count(*) AS messages
FROM ({_duck_message_prices()}) GROUP BY item
"""

ITEM_DAILY_PRICES_SQL = f"""
SELECT item, CAST(event_ts AS DATE) AS day, count(*) AS messages, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS mean_price, CAST(sum(n) AS BIGINT) AS listings
FROM ({_duck_listing_prices()}) GROUP BY item, CAST(event_ts AS DATE)
"""

PRICE_VOLATILITY_DAILY_SQL = f"""
SELECT item, CAST(event_ts AS DATE) AS day, count(*) AS messages, stddev_samp(CAST(price AS DOUBLE)) AS stddev_price
FROM ({_duck_listing_prices()}) GROUP BY item, CAST(event_ts AS DATE)
"""

SNAPSHOT_PROFILE_SQL = """
SELECT feed, seq, max(event_ts) AS event_ts, count(*) AS listings, count(DISTINCT item) AS items,
       count(DISTINCT (owner, ownerRealm)) AS sellers, CAST(sum(buyout) AS BIGINT) AS buyout_total,
       count(*) FILTER (WHERE buyout = 0) AS no_buyout
FROM (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY feed, seq, pos ORDER BY pos) = 1)
GROUP BY feed, seq
"""


PRICE_SPREAD_DAILY_SQL = f"""
SELECT item, day, messages, min_price, max_price, max_price - min_price AS spread,
       CASE WHEN min_price > 0 THEN CAST(trunc(least(CAST(max_price - min_price AS DOUBLE) * 100.0
            / CAST(min_price AS DOUBLE), 2147483647.0)) AS INTEGER) END AS spread_percent
FROM (
  SELECT item, CAST(event_ts AS DATE) AS day, count(*) AS messages, min(price) AS min_price, max(price) AS max_price
  FROM ({_duck_listing_prices()}) GROUP BY item, CAST(event_ts AS DATE)
)
"""

SELLER_CONCENTRATION_SQL = """
SELECT item, day, CAST(sum(c) AS BIGINT) AS listings, count(*) AS sellers, max(c) AS top_seller_listings,
       CAST(max(c) AS DOUBLE) / CAST(sum(c) AS DOUBLE) AS top_share
FROM (
  SELECT item, CAST(event_ts AS DATE) AS day, owner, ownerRealm, count(*) AS c
  FROM (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY feed, seq, pos ORDER BY pos) = 1)
  GROUP BY item, CAST(event_ts AS DATE), owner, ownerRealm
)
GROUP BY item, day
"""


def _duck_reject_counts() -> str:
    from pricewatch.operators.messages import DECODED_MESSAGES_SQL
    from pricewatch.plans.ingest import ingest_sql

    polls = ingest_sql(
        "SELECT r.feed AS source, CAST(p.received_at AS DATE) AS day, r.reason FROM rejects r "
        "JOIN (SELECT DISTINCT feed, seq, received_at FROM polls) p ON r.feed = p.feed AND r.seq = p.seq"
    )
    return f"""
SELECT source, day, reason, count(*) AS rejects FROM (
  {polls}
  UNION ALL
  SELECT topic AS source, CAST(timestamp AS DATE) AS day, reject_reason AS reason
  FROM ({DECODED_MESSAGES_SQL}) WHERE reject_reason IS NOT NULL
) GROUP BY source, day, reason
"""


REJECT_COUNTS_SQL = _duck_reject_counts()
