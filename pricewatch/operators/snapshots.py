"""Snapshot documents: decode strictly, look up by URL and version, flatten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import json as J
from pricewatch.functions.keys import millis_to_ts
from pricewatch.schemas import LISTING_FIELDS


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Strictly decode each document, all or nothing: ``realms``, ``auctions``, ``reject_reason``."""
    parsed = J.with_parsed(snapshots, F.col("body"))
    realms, auctions, reason = J.decode_snapshot("__v")
    keep = [c for c in snapshots.columns if c != "body"]
    return J.evaluate_once(parsed, keep, reason, {"realms": realms, "auctions": auctions})


def resolve_snapshots(accepted: DataFrame, snapshots: DataFrame, how: str = "inner") -> DataFrame:
    """Attach to each accepted file the landed document with the same URL *and* version.

    ``snapshots`` may hold landed copies; the join runs first and copies are
    dropped afterwards by the poll key, so the large document table is never
    aggregated on its own.  ``how="left"`` keeps polls without a document,
    with ``body`` NULL.
    """
    docs = snapshots.select("url", "lastModified", "body")
    joined = accepted.join(docs, on=["url", "lastModified"], how=how)
    # A poll names one file, so its copies agree on url and version too;
    # dropping them by all four keys reuses the join's partitioning and the
    # documents are shuffled only once.
    return joined.dropDuplicates(["url", "lastModified", "feed", "seq"])


def flatten_listings(decoded: DataFrame, keys: tuple[str, ...] = ("url", "lastModified")) -> DataFrame:
    """One row per listing of each valid document: keys, ``event_ts``, ``pos`` and the 11 fields.

    ``event_ts`` is the snapshot version (epoch milliseconds) as a timestamp;
    ``pos`` is the 0-based index in the document's listing array.
    """
    valid = decoded.where(F.col("reject_reason").isNull())
    exploded = valid.select(
        *keys,
        millis_to_ts(F.col("lastModified")).alias("event_ts"),
        F.posexplode("auctions").alias("pos", "a"),
    )
    return exploded.select(
        *keys, "event_ts", F.col("pos").cast("int").alias("pos"), *[F.col("a")[f].alias(f) for f in LISTING_FIELDS]
    )


# DuckDB statements stating the same results (tables registered as views).
def _duck_snapshot_ok(j: str) -> str:
    from pricewatch.operators.messages import DUCK_LISTING_CHECK

    realm_check = "json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR' AND json_type(e, '$.slug') = 'VARCHAR'"
    return (
        f"(json_type({j}) = 'OBJECT' "
        f"AND coalesce(json_type({j}, '$.realms') = 'ARRAY', false) "
        f"AND coalesce(json_type({j}, '$.auctions') = 'ARRAY', false) "
        f"AND coalesce(list_bool_and(list_transform(json_extract({j}, '$.realms[*]'), lambda e: coalesce({realm_check}, false))), true) "
        f"AND coalesce(list_bool_and(list_transform(json_extract({j}, '$.auctions[*]'), lambda e: coalesce({DUCK_LISTING_CHECK}, false))), true))"
    )


DUCK_SNAPSHOT_OK = _duck_snapshot_ok("j")

DUCK_LISTING_VALUES = ", ".join(
    f"json_extract_string(e, '$.{f}') AS {f}" if f in ("owner", "ownerRealm", "timeLeft")
    else f"CAST(json_extract_string(e, '$.{f}') AS BIGINT) AS {f}"
    for f in LISTING_FIELDS
)

SCAN_SNAPSHOTS_SQL = """
SELECT url, lastModified, body FROM bodies
QUALIFY row_number() OVER (PARTITION BY url, lastModified ORDER BY url) = 1
"""

DECODED_SNAPSHOTS_SQL = f"""
SELECT url, lastModified, j,
       CASE WHEN j IS NULL THEN 'malformed_json' WHEN NOT {DUCK_SNAPSHOT_OK} THEN 'schema_mismatch' END AS reject_reason
FROM (
  SELECT url, lastModified, CASE WHEN json_valid(body) THEN body END AS j
  FROM bodies
  QUALIFY row_number() OVER (PARTITION BY url, lastModified ORDER BY url) = 1
)
"""

FLATTEN_LISTINGS_SQL = f"""
SELECT url, lastModified, make_timestamp(lastModified * 1000) AS event_ts, CAST(pos AS INTEGER) AS pos,
       {DUCK_LISTING_VALUES}
FROM (
  SELECT url, lastModified, unnest(l) AS e, unnest(range(len(l))) AS pos
  FROM (SELECT url, lastModified, json_extract(j, '$.auctions[*]') AS l
        FROM ({DECODED_SNAPSHOTS_SQL}) WHERE reject_reason IS NULL)
)
"""
