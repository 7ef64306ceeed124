"""Item messages: one JSON array of listings per item and snapshot.

The loader groups a snapshot's listings by item and encodes each group as a
compact JSON array keyed by the item; the monitor reads the records back,
takes the item from the key (never from the payload) and validates each
message as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import json as J
from pricewatch.functions.keys import item_to_key, key_to_item
from pricewatch.operators.scans import running_before
from pricewatch.schemas import LISTING_FIELDS
from pricewatch.sources.tables import distinct_listings, distinct_messages


def message_key_value(messages: DataFrame) -> DataFrame:
    """Each distinct record as ``item, text, event_ts, seq, partition``."""
    return distinct_messages(messages).select(
        key_to_item(F.col("key")).alias("item"),
        F.col("value").cast("string").alias("text"),
        F.col("timestamp").alias("event_ts"),
        F.col("offset").alias("seq"),
        "partition",
    )


def decode_messages(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Validate each record's value as a non-empty array of complete listings.

    Output: ``partition, offset, item, timestamp, auctions, reject_reason``
    (plus ``topic``); ``auctions`` is NULL unless the message is valid.
    """
    records = distinct_messages(messages) if distinct else messages
    parsed = J.with_parsed(records, F.col("value").cast("string")).select(
        "partition", "offset", key_to_item(F.col("key")).alias("item"), "timestamp", "topic", "__v"
    )
    auctions, reason = J.decode_listing_array("__v")
    decoded = J.evaluate_once(parsed, ["partition", "offset", "item", "timestamp", "topic"], reason, {"auctions": auctions})
    return decoded.select("partition", "offset", "item", "timestamp", "auctions", "reject_reason", "topic")


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Messages that decode completely: ``partition, offset, item, timestamp, n_listings``."""
    return decoded.where(F.col("reject_reason").isNull()).select(
        "partition", "offset", "item", "timestamp", F.size("auctions").alias("n_listings")
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Drop repeated deliveries: one record per (key, timestamp, value), the earliest by (partition, offset).

    A record read twice and a record re-sent by the producer under a new
    offset are both repeats.  Grouping treats NULL values as equal.  The
    aggregate is partial on the map side, so a group of many copies collapses
    in each task before the shuffle.
    """
    first = F.min(F.struct("partition", "offset", "topic")).alias("first")
    return messages.groupBy("key", "timestamp", "value").agg(first).select(
        "key", "value", F.col("first.topic").alias("topic"), F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"), "timestamp",
    )


def late_messages(messages: DataFrame, delay_seconds: float = 0.0) -> DataFrame:
    """Records that arrive behind newer records of their partition, by more than ``delay_seconds``.

    ``lag`` is the newest timestamp among records with a smaller offset in
    the same topic partition minus the record's own timestamp.  The scan is
    chunked by offset, so a hot partition does not run in one task.
    """
    records = distinct_messages(messages).select(
        "topic", "partition", "offset", "key", "timestamp", F.unix_micros("timestamp").alias("__us")
    )
    scanned = running_before(records, ["topic", "partition"], "offset", {"__newest": "__us"})
    lag = F.col("__newest") - F.col("__us")
    return scanned.where(lag > F.lit(int(delay_seconds * 1_000_000))).select(
        "partition",
        "offset",
        key_to_item(F.col("key")).alias("item"),
        "timestamp",
        (lag / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def group_by_item(listings: DataFrame) -> DataFrame:
    """Collect each snapshot's listings per item, in array order.

    One row per (feed, seq, event_ts, item): ``n`` and ``auctions``, the
    listings as structs of the 11 fields sorted by ``pos``.  A group is one
    item of one snapshot, so its size is bounded by the snapshot.
    """
    # One shuffle by snapshot serves the removal of landed copies and the
    # grouping by item; a group never exceeds one snapshot document.
    rows = distinct_listings(listings.repartition("feed", "seq"))
    listing = F.struct(*[F.col(f) for f in LISTING_FIELDS])
    grouped = rows.groupBy("feed", "seq", "event_ts", "item").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), listing.alias("l")))).alias("__sorted")
    )
    return grouped.select(
        "feed", "seq", "event_ts", "item",
        F.size("__sorted").alias("n"),
        F.transform("__sorted", lambda x: x["l"]).alias("auctions"),
    )


def encode_messages(groups: DataFrame) -> DataFrame:
    """Encode each group as compact JSON text: ``feed, seq, item, text`` (and ``event_ts``)."""
    return groups.select("feed", "seq", "item", J.encode_listings(F.col("auctions")).alias("text"), "event_ts")


def publish_messages(listings: DataFrame) -> DataFrame:
    """Topic records for a listings table: ``key, value, timestamp, item, feed, seq``."""
    encoded = encode_messages(group_by_item(listings))
    return encoded.select(
        item_to_key(F.col("item")).alias("key"),
        F.encode(F.col("text"), "UTF-8").alias("value"),
        F.col("event_ts").alias("timestamp"),
        "item",
        "feed",
        "seq",
    )


# DuckDB statement stating the same results, over tables registered as views
# under their names.  It decodes with DuckDB's own JSON functions, so it
# checks the strict decoding independently.

def _duck_integer(member: str) -> str:
    return (
        f"(json_type(e, '$.{member}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(e, '$.{member}') AS BIGINT) IS NOT NULL)"
    )


def _duck_string(member: str) -> str:
    return f"(json_type(e, '$.{member}') = 'VARCHAR')"


DUCK_LISTING_CHECK = " AND ".join(
    ["json_type(e) = 'OBJECT'"]
    + [_duck_integer(f) for f in LISTING_FIELDS if f not in ("owner", "ownerRealm", "timeLeft")]
    + [_duck_string(f) for f in ("owner", "ownerRealm", "timeLeft")]
)

DUCK_KEY_TO_ITEM = (
    "CASE WHEN octet_length(key) = 8 THEN CAST(CAST(CAST(('0x' || hex(key)) AS UBIGINT) AS HUGEINT) "
    "- CASE WHEN CAST(('0x' || hex(key)) AS UBIGINT) >= 9223372036854775808 "
    "THEN 18446744073709551616 ELSE 0 END AS BIGINT) END"
)

DECODED_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", item, timestamp, j,
       CASE WHEN j IS NULL THEN 'malformed_json'
            WHEN NOT (json_type(j) = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'),
                              lambda e: coalesce({DUCK_LISTING_CHECK}, false))), true))
                 THEN 'schema_mismatch'
            WHEN json_array_length(j) = 0 THEN 'empty_message'
       END AS reject_reason
FROM (
  SELECT topic, partition, "offset", timestamp, {DUCK_KEY_TO_ITEM} AS item,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM messages
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "offset") = 1
)
"""

VALID_MESSAGES_SQL = f"""
SELECT partition, "offset", item, timestamp, CAST(json_array_length(j) AS INTEGER) AS n_listings
FROM ({DECODED_MESSAGES_SQL}) WHERE reject_reason IS NULL
"""

MESSAGE_KEY_VALUE_SQL = f"""
SELECT {DUCK_KEY_TO_ITEM} AS item, decode(value) AS text, timestamp AS event_ts, "offset" AS seq, partition
FROM messages
QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "offset") = 1
"""

READ_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", timestamp FROM messages
QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "offset") = 1
"""

DEDUP_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", timestamp
FROM messages
QUALIFY row_number() OVER (PARTITION BY key, timestamp, value ORDER BY partition, "offset") = 1
"""

LATE_MESSAGES_SQL = f"""
SELECT partition, "offset", item, timestamp, lag_us // 1000000 AS lag_seconds
FROM (
  SELECT partition, "offset", {DUCK_KEY_TO_ITEM} AS item, timestamp,
         max(epoch_us(timestamp)) OVER (PARTITION BY topic, partition ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(timestamp) AS lag_us
  FROM messages
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "offset") = 1
)
WHERE lag_us > 0
"""
