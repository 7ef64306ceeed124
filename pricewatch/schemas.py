"""Record schemas.  Every reader passes one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven listing fields in wire order; integer fields are BIGINT and the
# rest are strings.
LISTING_FIELDS = (
    "auc", "item", "owner", "ownerRealm", "bid", "buyout",
    "quantity", "timeLeft", "rand", "seed", "context",
)
STRING_FIELDS = ("owner", "ownerRealm", "timeLeft")
INTEGER_FIELDS = tuple(f for f in LISTING_FIELDS if f not in STRING_FIELDS)

AUCTION = T.StructType([
    T.StructField(f, T.StringType() if f in STRING_FIELDS else T.LongType())
    for f in LISTING_FIELDS
])
AUCTIONS = T.ArrayType(AUCTION)

FILE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("lastModified", T.LongType()),
])
FILES = T.ArrayType(FILE)

REALM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
])
REALMS = T.ArrayType(REALM)

FEEDS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("manifest_url", T.StringType()),
    T.StructField("allowed", T.StringType()),
    T.StructField("realms", REALMS),
    T.StructField("added_at", T.TimestampType()),
])

POLLS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BODIES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("lastModified", T.LongType()),
    T.StructField("body", T.StringType()),
])

LISTING_KEY = ("feed", "seq", "event_ts", "pos")
LISTINGS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
    ]
    + list(AUCTION.fields)
)
LISTING_COLUMNS = tuple(f.name for f in LISTINGS.fields)

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGES.fields)

PRICES = T.StructType([
    T.StructField("item", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.LongType()),
])

# Output documents, in field order.
SUMMARY_COLUMNS = ("item", "accumAvg", "lastAvg", "notificationType", "timeStamp")
ALERT_COLUMNS = (
    "item", "percentageIncrease", "slope", "accumAvg", "lastAvg",
    "notificationType", "timeStamp",
)
NOTIFICATION_COLUMNS = ALERT_COLUMNS + ("doc_id",)
