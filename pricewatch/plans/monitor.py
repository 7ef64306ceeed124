"""The price monitor in batch: messages (or listings) to summaries and alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.arithmetic import is_drop, is_rise
from pricewatch.functions.keys import utc_date
from pricewatch.operators import alerts as AL
from pricewatch.operators.prices import LISTING_PRICES_SQL, MESSAGE_PRICES_SQL, listing_tasks, mean_buyout_listings
from pricewatch.operators.prices import message_prices as prices_of_messages
from pricewatch.operators.windows import window_stats, with_window_mean
from pricewatch.schemas import NOTIFICATION_COLUMNS
from pricewatch.sources import sinks

# Latest-price order for message prices: event time, then offset; the topic
# partition breaks the remaining tie so results never depend on row order.
MESSAGE_ORDER = ("event_ts", "seq", "partition")
# For listing prices the feed breaks ties between feeds with equal seq.
LISTING_ORDER = ("event_ts", "seq", "feed")


def message_prices(messages: DataFrame) -> DataFrame:
    """One price per valid distinct message: ``item, event_ts, seq, price, partition``."""
    return prices_of_messages(messages)


def message_window_stats(
    messages: DataFrame, window: str = config.WINDOW, slide: str = config.SLIDE
) -> DataFrame:
    return window_stats(message_prices(messages), window, slide, ("item",), MESSAGE_ORDER)


def monitor_messages(
    messages: DataFrame,
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.THRESHOLD,
) -> DataFrame:
    """Replay of the monitor over topic history: the notification feed with ``doc_id``."""
    return AL.notification_feed(message_window_stats(messages, window, slide), threshold)


def listing_window_stats(
    listings: DataFrame,
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    keys: tuple[str, ...] = ("item",),
) -> DataFrame:
    return window_stats(mean_buyout_listings(listings), window, slide, keys, LISTING_ORDER, listing_tasks(listings))


def monitor_listings(
    listings: DataFrame,
    window: str = config.WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.THRESHOLD,
) -> DataFrame:
    """Which items moved more than ``threshold`` against their window mean, from the archive.

    One document per item and window: the alert when it alerts, else the summary.
    """
    return AL.monitor_rows(listing_window_stats(listings, window, slide), threshold)


def long_window_stats(messages: DataFrame, window: str = config.LONG_WINDOW, slide: str = config.SLIDE) -> DataFrame:
    """The business window (7 days every 5 minutes), exact, with ``accumAvg``."""
    return with_window_mean(message_window_stats(messages, window, slide))


def weekly_price_alerts(
    messages: DataFrame,
    window: str = config.LONG_WINDOW,
    slide: str = config.SLIDE,
    threshold: float = config.LONG_THRESHOLD,
) -> DataFrame:
    """Alerts against the 7-day mean at every slide, at the business threshold.

    A negative latest price against a zero mean is no alert here.
    """
    changes = AL.price_changes(message_window_stats(messages, window, slide), infinite_drops=False)
    return AL.threshold_alerts(changes, threshold)


def alert_backtest(
    messages: DataFrame,
    windows: tuple[str, ...] = (config.WINDOW, config.LONG_WINDOW),
    percents: tuple[int, ...] = (10, 20, 30),
    slide: str = config.SLIDE,
) -> DataFrame:
    """Alerts per day that each window length and threshold would have sent.

    Windows are first counted per item and day for all thresholds at once, so days are added up
    over one row per item instead of one per window.
    """
    change, days = F.col("change"), []
    for window in windows:
        changes = AL.price_changes(message_window_stats(messages, window, slide)).withColumn("day", utc_date(F.col("timeStamp")))
        counts = [
            F.count(F.when(hit(change, p / 100), 1)).alias(f"{name}_{p}")
            for p in percents
            for name, hit in (("drops", is_drop), ("rises", is_rise))
        ]
        per_item = changes.groupBy("item", "day").agg(F.count(F.lit(1)).alias("windows"), *counts)
        by_percent = F.array(*[
            F.struct(F.lit(p).alias("threshold_percent"), F.col(f"drops_{p}").alias("drops"), F.col(f"rises_{p}").alias("rises"))
            for p in percents
        ])
        minutes = config.duration_micros(window) // 60_000_000
        per_threshold = per_item.select(F.lit(minutes).alias("window_minutes"), "day", "windows", F.inline(by_percent))
        days.append(
            per_threshold.groupBy("window_minutes", "threshold_percent", "day").agg(
                F.sum("windows").alias("windows"),
                F.sum("drops").alias("drops"),
                F.sum("rises").alias("rises"),
                F.count(F.when(F.col("drops") + F.col("rises") > 0, 1)).alias("items"),
            )
        )
    return reduce(DataFrame.unionByName, days)


def write_notifications(spark: SparkSession, docs: DataFrame, path: str) -> None:
    """Merge notification documents into the table at ``path`` by ``doc_id``.

    The table is created when absent and partitioned by the UTC day of the
    window end; rewriting the same documents leaves one row per ``doc_id``.  A
    window's new summary also removes its earlier alert, unless that is written
    again: the alert no longer holds.

    The id is a hash, which hardly compresses, of three other columns.  So the
    table holds and compares those, and :func:`read_notifications` adds the id.
    """
    stored = docs.select(*(c for c in NOTIFICATION_COLUMNS if c != "doc_id"))
    kind = F.col("new.notificationType")
    replaces = (kind == config.SUMMARY_TYPE) | (kind == F.col("old.notificationType"))
    sinks.upsert_by_key(spark, sinks.with_day(stored, "timeStamp"), path, ("item", "timeStamp"), "day", replaces)


def write_notifications_es(docs: DataFrame, resource: str = config.NOTIFICATION_INDEX, **options: str) -> None:
    """Write documents to an Elasticsearch index keyed by ``doc_id`` (needs the ES connector).

    Keyed writes (``es.mapping.id``) make a replayed batch overwrite its own
    documents instead of duplicating them; the index is created on first write.
    """
    writer = (
        docs.write.format("org.elasticsearch.spark.sql")
        .option("es.mapping.id", "doc_id")
        .option("es.index.auto.create", "true")
        .option("es.write.operation", "upsert")
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.mode("append").save(resource)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    cols = ("doc_id",) + tuple(c for c in NOTIFICATION_COLUMNS if c != "doc_id")
    return AL.with_doc_id(spark.read.parquet(path)).select(*cols)


# DuckDB statements stating what the monitor returns, over the tables
# registered as views.  They place each price in every window it belongs to
# (the direct definition), so they check the pane plan independently.

def _duck_window_stats(prices_sql: str, keys: str, order: str, slide_us: int, k: int) -> str:
    return f"""
WITH prices AS ({prices_sql}),
placed AS (
  SELECT *, (epoch_us(event_ts) // {slide_us} + unnest(range(1, {k + 1}))) * {slide_us} AS end_us
  FROM prices
)
SELECT {keys}, make_timestamp(end_us) AS window_end, CAST(sum(price) AS BIGINT) AS total,
       count(*) AS n, arg_max(price, row({order})) AS lastAvg,
       CAST(trunc(CAST(sum(price) AS DOUBLE) / CAST(count(*) AS DOUBLE)) AS BIGINT) AS accumAvg
FROM placed GROUP BY {keys}, end_us
"""


def _duck_changes(stats_sql: str, infinite_drops: bool = True) -> str:
    below_zero = "WHEN lastAvg < 0 THEN CAST('-inf' AS DOUBLE)" if infinite_drops else ""
    return f"""
SELECT *, CASE WHEN accumAvg <> 0 THEN CAST(lastAvg AS DOUBLE) / CAST(accumAvg AS DOUBLE) - 1.0
               WHEN lastAvg > 0 THEN CAST('inf' AS DOUBLE) {below_zero} END AS change
FROM ({stats_sql})
"""


def _duck_feed(stats_sql: str, threshold: float, infinite_drops: bool = True) -> str:
    return f"""
WITH ch AS ({_duck_changes(stats_sql, infinite_drops)})
SELECT item, CAST(NULL AS INTEGER) AS percentageIncrease, CAST(NULL AS VARCHAR) AS slope, accumAvg, lastAvg,
       '{config.SUMMARY_TYPE}' AS notificationType, window_end AS timeStamp
FROM ch
UNION ALL
SELECT item, CAST(trunc(least(abs(change) * 100.0, 2147483647.0)) AS INTEGER) AS percentageIncrease,
       CASE WHEN change < 0 THEN '{config.SLOPE_DOWN}' ELSE '{config.SLOPE_UP}' END AS slope,
       accumAvg, lastAvg, '{config.ALERT_TYPE}' AS notificationType, window_end AS timeStamp
FROM ch WHERE abs(change) > CAST({threshold} AS DOUBLE)
"""


_MSG_ORDER_SQL = "epoch_us(event_ts), seq, partition"
_LST_ORDER_SQL = "epoch_us(event_ts), seq, feed"

_STATS_SQL = _duck_window_stats(MESSAGE_PRICES_SQL, "item", _MSG_ORDER_SQL, 300_000_000, 36)
WINDOW_STATS_SQL = f"SELECT item, window_end, total, n, lastAvg FROM ({_STATS_SQL})"
SLIDING_SUM_SQL = f"SELECT item, window_end, total FROM ({_STATS_SQL})"
SLIDING_COUNT_SQL = f"SELECT item, window_end, n FROM ({_STATS_SQL})"
SLIDING_LATEST_SQL = f"SELECT item, window_end, lastAvg FROM ({_STATS_SQL})"
WINDOW_MEAN_SQL = f"SELECT item, window_end, accumAvg FROM ({_STATS_SQL})"
WINDOW_SUMMARIES_SQL = f"""
SELECT item, accumAvg, lastAvg, '{config.SUMMARY_TYPE}' AS notificationType, window_end AS timeStamp FROM ({_STATS_SQL})
"""
NOTIFICATION_TIME_SQL = f"""
SELECT item, window_end - INTERVAL 180 MINUTE AS window_start, window_end AS timeStamp FROM ({_STATS_SQL})
"""
LONG_WINDOW_STATS_SQL = _duck_window_stats(MESSAGE_PRICES_SQL, "item", _MSG_ORDER_SQL, 300_000_000, 2016)
HOURLY_ITEM_STATS_SQL = _duck_window_stats(MESSAGE_PRICES_SQL, "item", _MSG_ORDER_SQL, 3_600_000_000, 1)
WINDOW_STATS_BY_FEED_SQL = _duck_window_stats(LISTING_PRICES_SQL, "feed, item", _LST_ORDER_SQL, 300_000_000, 36)
NOTIFICATION_FEED_SQL = _duck_feed(_STATS_SQL, config.THRESHOLD)
_DOC_ID_SQL = (
    "sha256(concat_ws('|', CAST(item AS VARCHAR), CAST(epoch_us(timeStamp) AS VARCHAR), notificationType))"
)
NOTIFICATION_DOCS_SQL = f"""
SELECT item, percentageIncrease, slope, accumAvg, lastAvg, notificationType, timeStamp, {_DOC_ID_SQL} AS doc_id
FROM ({NOTIFICATION_FEED_SQL})
"""
WRITTEN_NOTIFICATIONS_SQL = f"""
SELECT {_DOC_ID_SQL} AS doc_id, item, percentageIncrease, slope, accumAvg, lastAvg, notificationType, timeStamp
FROM ({NOTIFICATION_FEED_SQL})
"""
PRICE_CHANGE_SQL = f"""
SELECT item, window_end AS timeStamp, accumAvg, lastAvg, change FROM ({_duck_changes(_STATS_SQL)})
"""
CHANGE_PERCENT_SQL = f"""
SELECT item, window_end AS timeStamp, CAST(trunc(least(abs(change) * 100.0, 2147483647.0)) AS INTEGER) AS percentageIncrease
FROM ({_duck_changes(_STATS_SQL)}) WHERE change IS NOT NULL
"""
PRICE_DROP_ALERTS_SQL = f"""
SELECT item, percentageIncrease, slope, accumAvg, lastAvg, notificationType, timeStamp
FROM ({NOTIFICATION_FEED_SQL}) WHERE slope = '{config.SLOPE_DOWN}'
"""
PRICE_RISE_ALERTS_SQL = f"""
SELECT item, percentageIncrease, slope, accumAvg, lastAvg, notificationType, timeStamp
FROM ({NOTIFICATION_FEED_SQL}) WHERE slope = '{config.SLOPE_UP}'
"""
MONITOR_LISTINGS_SQL = f"""
WITH ch AS ({_duck_changes(_duck_window_stats(LISTING_PRICES_SQL, "item", _LST_ORDER_SQL, 300_000_000, 36), infinite_drops=False)})
SELECT item, window_end AS timeStamp, accumAvg, lastAvg,
       CASE WHEN abs(change) > CAST({config.THRESHOLD} AS DOUBLE)
            THEN CASE WHEN change < 0 THEN '{config.SLOPE_DOWN}' ELSE '{config.SLOPE_UP}' END END AS slope,
       CASE WHEN abs(change) > CAST({config.THRESHOLD} AS DOUBLE)
            THEN CAST(trunc(least(abs(change) * 100.0, 2147483647.0)) AS INTEGER) END AS percentageIncrease,
       CASE WHEN abs(change) > CAST({config.THRESHOLD} AS DOUBLE)
            THEN '{config.ALERT_TYPE}' ELSE '{config.SUMMARY_TYPE}' END AS notificationType
FROM ch
"""
WEEKLY_PRICE_ALERTS_SQL = f"""
SELECT item, percentageIncrease, slope, accumAvg, lastAvg, notificationType, timeStamp
FROM ({_duck_feed(LONG_WINDOW_STATS_SQL, config.LONG_THRESHOLD, infinite_drops=False)})
WHERE notificationType = '{config.ALERT_TYPE}'
"""


def _duck_backtest(stats_sql: str, minutes: int) -> str:
    return f"""
SELECT CAST({minutes} AS INTEGER) AS window_minutes, CAST(p AS INTEGER) AS threshold_percent, CAST(window_end AS DATE) AS day,
       count(*) AS windows, count(*) FILTER (WHERE abs(change) > p / 100.0::DOUBLE AND change < 0) AS drops,
       count(*) FILTER (WHERE abs(change) > p / 100.0::DOUBLE AND change > 0) AS rises,
       count(DISTINCT item) FILTER (WHERE abs(change) > p / 100.0::DOUBLE) AS items
FROM ({_duck_changes(stats_sql)}), (SELECT unnest([10, 20, 30]) AS p) GROUP BY p, CAST(window_end AS DATE)
"""


ALERT_BACKTEST_SQL = f"{_duck_backtest(_STATS_SQL, 180)} UNION ALL {_duck_backtest(LONG_WINDOW_STATS_SQL, 10080)}"
MARKET_ALERTS_SQL = f"""
SELECT item, percentageIncrease, slope, accumAvg, lastAvg, notificationType, timeStamp
FROM ({_duck_feed(_duck_window_stats(LISTING_PRICES_SQL, "item", _LST_ORDER_SQL, 300_000_000, 2016), config.LONG_THRESHOLD)})
WHERE notificationType = '{config.ALERT_TYPE}'
"""
