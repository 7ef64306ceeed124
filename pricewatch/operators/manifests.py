"""Manifest polls: decode, take the first file, keep fresh versions, check URLs.

A poll's manifest lists snapshot files.  Only the first file counts, and only
when its version (``lastModified``) is newer than every first-file version
seen before on the same feed.  The mark moves even when a later step refuses
the file, so a refused or missing snapshot is never fetched again by a later
poll; such polls are reported as rejects that a user can replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import json as J
from pricewatch.operators.scans import running_before


def decode_manifests(manifests: DataFrame) -> DataFrame:
    """Strictly decode each poll body: ``files`` in document order, or a ``reject_reason``.

    Input: one row per poll (``feed, seq, body`` and any other columns, which
    are kept).  An empty file list is valid.
    """
    parsed = J.with_parsed(manifests, F.col("body"))
    files, reason = J.decode_manifest("__v")
    keep = [c for c in manifests.columns if c != "body"]
    return J.evaluate_once(parsed, keep, reason, {"files": files})


def first_manifest_file(decoded: DataFrame) -> DataFrame:
    """The first file of each valid manifest with files: ``url`` and ``lastModified``."""
    first = F.get(F.col("files"), 0)
    keep = [c for c in decoded.columns if c not in ("files", "reject_reason")]
    return (
        decoded.where(F.col("reject_reason").isNull() & (F.size("files") > 0))
        .select(*keep, first["url"].alias("url"), first["lastModified"].alias("lastModified"))
    )


def with_freshness_mark(first_files: DataFrame) -> DataFrame:
    """Add ``mark``: the largest first-file version of earlier polls of the feed (0 if none)."""
    marked = running_before(first_files, ["feed"], "seq", {"__mark": "lastModified"})
    return marked.withColumn("mark", F.coalesce(F.col("__mark"), F.lit(0).cast("bigint"))).drop("__mark")


def fresh_snapshots(first_files: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Keep a poll's first file when its version exceeds the feed's mark (and 0).

    ``marks`` (``feed, mark``) holds the largest versions of polls before these.
    """
    marked = with_freshness_mark(first_files)
    if marks is not None:
        stored = marks.select("feed", F.col("mark").alias("__stored"))
        marked = marked.join(stored, "feed", "left").withColumn("mark", F.greatest("mark", "__stored")).drop("__stored")
    return (
        marked.select(*first_files.columns, "mark")
        .where(F.col("lastModified") > F.greatest(F.col("mark"), F.lit(0).cast("bigint")))
        .drop("mark")
    )


def check_urls(fresh: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add ``allowed_ok``: the URL contains the feed's allowed text (case-sensitive).

    The check is a plain substring test, as configured per feed; it is not a
    security check.  A feed missing from ``feeds`` allows nothing.  ``feeds``
    has one row per configured feed, so the join is planned as a broadcast by
    Spark's size estimate.
    """
    allowed = feeds.select("feed", "allowed")
    return fresh.join(allowed, on="feed", how="left").select(
        *fresh.columns,
        F.coalesce(F.instr(F.col("url"), F.col("allowed")) > 0, F.lit(False)).alias("allowed_ok"),
    )


def allowed_urls(fresh: DataFrame, feeds: DataFrame) -> DataFrame:
    """Fresh files whose URL contains the feed's allowed text."""
    return check_urls(fresh, feeds).where("allowed_ok").drop("allowed_ok")


def feed_update_gaps(manifests: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per accepted poll: seconds since the feed's previous accepted version and polls between.

    ``manifests`` holds every distinct poll (``feed, seq``); ``fresh`` the
    accepted ones.  Accepted versions rise strictly within a feed, so the
    previous accepted poll's values are running maxima over accepted rows.
    """
    ranked = running_before(manifests.select("feed", "seq"), ["feed"], "seq", {}, count_as="rank")
    accepted = fresh.select("feed", "seq", "lastModified").join(ranked, ["feed", "seq"], "inner")
    prev = running_before(
        accepted, ["feed"], "seq", {"prev_lm": "lastModified", "prev_rank": "rank"}
    )
    return prev.select(
        "feed",
        "seq",
        "lastModified",
        ((F.col("lastModified") - F.col("prev_lm")) / 1000).cast("bigint").alias("gap_seconds"),
        (F.col("rank") - F.col("prev_rank") - 1).alias("polls_between"),
    )


# DuckDB statements stating the same results (tables registered as views).
# They decode with DuckDB's JSON functions and use plain window functions.
DUCK_FILE_CHECK = (
    "json_type(e) = 'OBJECT' AND json_type(e, '$.url') = 'VARCHAR' "
    "AND json_type(e, '$.lastModified') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(json_extract_string(e, '$.lastModified') AS BIGINT) IS NOT NULL"
)

DECODED_MANIFESTS_SQL = f"""
SELECT feed, seq, received_at, j,
       CASE WHEN j IS NULL THEN 'malformed_json'
            WHEN NOT (json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.files') = 'ARRAY', false)
                      AND coalesce(list_bool_and(list_transform(json_extract(j, '$.files[*]'),
                              lambda e: coalesce({DUCK_FILE_CHECK}, false))), true))
                 THEN 'schema_mismatch'
       END AS reject_reason
FROM (
  SELECT feed, seq, received_at, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM polls
  QUALIFY row_number() OVER (PARTITION BY feed, seq ORDER BY seq) = 1
)
"""

FIRST_FILES_SQL = f"""
SELECT feed, seq, received_at, json_extract_string(j, '$.files[0].url') AS url,
       CAST(json_extract_string(j, '$.files[0].lastModified') AS BIGINT) AS lastModified
FROM ({DECODED_MANIFESTS_SQL})
WHERE reject_reason IS NULL AND json_array_length(j, '$.files') > 0
"""

FRESH_FIRST_FILES_SQL = f"""
SELECT feed, seq, received_at, url, lastModified
FROM (
  SELECT *, max(lastModified) OVER (PARTITION BY feed ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM ({FIRST_FILES_SQL})
)
WHERE lastModified > greatest(coalesce(mark, 0), 0)
"""

FIRST_MANIFEST_FILE_SQL = f"SELECT feed, seq, url, lastModified FROM ({FIRST_FILES_SQL})"
FRESH_SNAPSHOTS_SQL = f"SELECT feed, seq, url, lastModified FROM ({FRESH_FIRST_FILES_SQL})"

SCAN_MANIFESTS_SQL = """
SELECT feed, seq, received_at, body FROM polls
QUALIFY row_number() OVER (PARTITION BY feed, seq ORDER BY seq) = 1
"""

ALLOWED_URLS_SQL = f"""
SELECT f.feed, f.seq, f.url, f.lastModified
FROM ({FRESH_FIRST_FILES_SQL}) f JOIN feeds ON f.feed = feeds.feed
WHERE contains(f.url, feeds.allowed)
"""

RESOLVE_SNAPSHOTS_SQL = f"""
SELECT a.feed, a.seq, a.url, a.lastModified, d.body
FROM ({ALLOWED_URLS_SQL}) a
JOIN (SELECT url, lastModified, any_value(body) AS body FROM bodies GROUP BY url, lastModified) d
  ON a.url = d.url AND a.lastModified = d.lastModified
"""

FEED_UPDATE_GAPS_SQL = f"""
WITH ranked AS (
  SELECT feed, seq, row_number() OVER (PARTITION BY feed ORDER BY seq) AS rk
  FROM (SELECT DISTINCT feed, seq FROM polls)
),
accepted AS (
  SELECT f.feed, f.seq, f.lastModified, r.rk FROM ({FRESH_FIRST_FILES_SQL}) f JOIN ranked r USING (feed, seq)
)
SELECT feed, seq, lastModified,
       (lastModified - lag(lastModified) OVER w) // 1000 AS gap_seconds,
       rk - lag(rk) OVER w - 1 AS polls_between
FROM accepted
WINDOW w AS (PARTITION BY feed ORDER BY seq)
"""
