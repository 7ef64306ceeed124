"""Prices: each item message reduced to its integer mean buyout.

The price is the mean of the listings' buyouts, truncated toward zero.  It is
per listing, not per unit: ``quantity`` and ``bid`` are ignored, and zero
buyouts (no buyout set) count as 0.  Sums beyond BIGINT raise an error under
ANSI mode rather than wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.operators.messages import DECODED_MESSAGES_SQL
from pricewatch.sources.tables import distinct_listings


def mean_buyout(decoded: DataFrame) -> DataFrame:
    """One price per valid decoded message: ``item, event_ts, seq, price`` (and ``partition``, ``topic``).

    The mean is taken on the message's own array, so no shuffle is needed.
    """
    total = F.aggregate(F.col("auctions"), F.lit(0).cast("bigint"), lambda acc, x: acc + x["buyout"])
    valid = decoded.where(F.col("reject_reason").isNull())
    return valid.select(
        "item",
        F.col("timestamp").alias("event_ts"),
        F.col("offset").alias("seq"),
        F.call_function("div", total, F.size("auctions").cast("bigint")).alias("price"),
        "partition",
        "topic",
    )


def message_prices(messages: DataFrame) -> DataFrame:
    """Prices of every valid message of a topic, each record position once.

    Each record is decoded and priced where it lies (no shuffle), and the
    copies of a record read twice are dropped afterwards, on the small price
    rows: the large JSON values never cross the network.
    """
    from pricewatch.operators.messages import decode_messages

    priced = mean_buyout(decode_messages(messages, distinct=False))
    return priced.dropDuplicates(["topic", "partition", "seq"])


SNAPSHOT_ROWS_PER_TASK = 200_000


def listing_tasks(listings: DataFrame) -> int:
    """Number of tasks for work on all listings, so that the memory of a task doesn't grow with them."""
    return listings.count() // SNAPSHOT_ROWS_PER_TASK + 1


def mean_buyout_listings(listings: DataFrame) -> DataFrame:
    """The same price straight from listings: one row per (feed, seq, event_ts, item).

    Output: ``feed, seq, event_ts, item, n, price``.  Equals ``mean_buyout`` over
    the messages that would be published from these listings.
    """
    # One shuffle by snapshot serves both the removal of landed copies and
    # the per-message aggregate (both group within a snapshot); a group is
    # bounded by one snapshot document.  Both keep a table in memory of all the
    # rows of a task, so the number of tasks follows the number of listings.
    rows = distinct_listings(listings.repartition(listing_tasks(listings), "feed", "seq"))
    agg = rows.groupBy("feed", "seq", "event_ts", "item").agg(
        F.count(F.lit(1)).alias("n"), F.sum("buyout").alias("__total")
    )
    return agg.select("feed", "seq", "event_ts", "item", "n", F.expr("__total div n").alias("price"))


# DuckDB statements stating the same prices (tables registered as views).
MESSAGE_PRICES_SQL = f"""
SELECT item, timestamp AS event_ts, "offset" AS seq, partition,
       CAST(CASE WHEN total >= 0 THEN total // n ELSE -((-total) // n) END AS BIGINT) AS price
FROM (
  SELECT item, timestamp, "offset", partition, json_array_length(j) AS n,
         CAST(list_sum(list_transform(json_extract(j, '$[*]'),
              lambda e: CAST(json_extract_string(e, '$.buyout') AS BIGINT))) AS BIGINT) AS total
  FROM ({DECODED_MESSAGES_SQL}) WHERE reject_reason IS NULL
)
"""

MEAN_BUYOUT_SQL = f"SELECT item, event_ts, seq, price FROM ({MESSAGE_PRICES_SQL})"

LISTING_PRICES_SQL = """
SELECT feed, seq, event_ts, item, count(*) AS n,
       CAST(CASE WHEN sum(buyout) >= 0 THEN sum(buyout) // count(*) ELSE -((-sum(buyout)) // count(*)) END AS BIGINT) AS price
FROM (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY feed, seq, pos ORDER BY pos) = 1)
GROUP BY feed, seq, event_ts, item
"""
