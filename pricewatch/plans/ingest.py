"""The ingest: landed manifest polls and snapshot bodies to a listings table.

Steps, per poll (identical landed rows count once):

1. decode the manifest strictly (reject ``malformed_json`` / ``schema_mismatch``);
2. take its first file; skip a poll without files;
3. keep the file when its version is newer than every earlier first-file
   version of the feed (the mark moves even if a later step fails);
4. require the feed's allowed text in the URL (reject ``url_refused``);
5. find the landed document with the same URL and version (reject
   ``snapshot_missing``) and decode it strictly, all or nothing;
6. flatten the document to one row per listing.

The document lookup runs before decoding, so only accepted documents are
parsed.  Rejected polls go to a rejects table a user can act on.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.functions.keys import utc_date
from pricewatch.operators import manifests as M
from pricewatch.operators import snapshots as S
from pricewatch.operators.messages import publish_messages
from pricewatch.schemas import LISTING_COLUMNS
from pricewatch.sources import sinks
from pricewatch.sources.tables import scan_manifests, scan_snapshots

SNAPSHOT_MISSING = "snapshot_missing"
URL_REFUSED = "url_refused"
REJECT_COLUMNS = ("feed", "seq", "reason", "url", "lastModified", "received_at")


@dataclass
class IngestResult:
    listings: DataFrame
    rejects: DataFrame
    snapshots: DataFrame


def reject_rows(df: DataFrame, reason, with_file: bool = True) -> DataFrame:
    return df.select(
        "feed",
        "seq",
        reason.alias("reason"),
        (F.col("url") if with_file else F.lit(None).cast("string")).alias("url"),
        (F.col("lastModified") if with_file else F.lit(None).cast("bigint")).alias("lastModified"),
        "received_at",
    )


def assess_snapshots(accepted: DataFrame, bodies: DataFrame) -> DataFrame:
    """Look up and decode the document of each accepted file.

    Output: the accepted columns plus ``auctions`` and ``reject_reason``
    (``snapshot_missing`` when no document has the same URL and version).
    """
    resolved = S.resolve_snapshots(accepted, bodies, how="left").withColumn("__found", F.col("body").isNotNull())
    decoded = S.decode_snapshots(resolved)
    reason = F.when(~F.col("__found"), F.lit(SNAPSHOT_MISSING)).otherwise(F.col("reject_reason"))
    return decoded.withColumn("reject_reason", reason).drop("__found", "realms")


def ingest(
    polls: DataFrame, bodies: DataFrame, feeds: DataFrame, stage: bool = False, marks: DataFrame | None = None
) -> IngestResult:
    """Build the listings and rejects of a set of polls; ``marks`` holds each feed's mark before them.

    All is lazy unless ``stage`` is set: the decoded snapshots, which feed both tables, are
    then kept in the session's checkpoint folder.
    """
    decoded = M.decode_manifests(scan_manifests(polls))
    manifest_rejects = reject_rows(decoded.where(F.col("reject_reason").isNotNull()), F.col("reject_reason"), False)
    fresh = M.fresh_snapshots(M.first_manifest_file(decoded), marks)
    checked = M.check_urls(fresh, feeds)
    refused = reject_rows(checked.where(~F.col("allowed_ok")), F.lit(URL_REFUSED))
    assessed = assess_snapshots(checked.where("allowed_ok").drop("allowed_ok"), bodies)
    if stage:
        assessed = assessed.checkpoint(eager=True)
    snapshot_rejects = reject_rows(assessed.where(F.col("reject_reason").isNotNull()), F.col("reject_reason"))
    listings = S.flatten_listings(assessed, keys=("feed", "seq")).select(*LISTING_COLUMNS)
    rejects = manifest_rejects.unionByName(refused).unionByName(snapshot_rejects)
    return IngestResult(listings=listings, rejects=rejects, snapshots=assessed)


def write_listings(listings: DataFrame, path: str) -> None:
    """Write listings partitioned by UTC event date; rewriting a date replaces it."""
    sinks.overwrite_partitions(listings.withColumn("event_date", utc_date(F.col("event_ts"))), path, "event_date")


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write rejects partitioned by the UTC date the poll was received."""
    sinks.overwrite_partitions(rejects.withColumn("day", utc_date(F.col("received_at"))), path, "day")


def run_ingest(polls: DataFrame, bodies: DataFrame, feeds: DataFrame, listings_path: str, rejects_path: str) -> None:
    """Run the ingest and write both tables.

    Rejects of these polls from an earlier run are replaced, also where a poll is no longer
    rejected; rejects of other polls stay.
    """
    result = ingest(polls, bodies, feeds, stage=True)
    write_listings(result.listings, listings_path)
    replace_rejects(polls, result.rejects, rejects_path)


def replace_rejects(polls: DataFrame, rejects: DataFrame, rejects_path: str) -> None:
    """Put the rejects of these polls in place of their earlier ones; those of other polls stay."""
    rejects = rejects.withColumn("day", utc_date(F.col("received_at")))
    earlier = sinks.try_read(polls.sparkSession, rejects_path)
    if earlier is not None:
        others = earlier.join(polls.select("feed", "seq").distinct(), ["feed", "seq"], "left_anti")
        rejects = rejects.unionByName(others.select(*rejects.columns)).checkpoint(eager=True)
    # One row per failed poll: small enough to rewrite whole.
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(rejects_path)


def append_listings(listings: DataFrame, path: str) -> None:
    """Add listings to the table; those that it holds already are not added again."""
    new = listings.withColumn("event_date", utc_date(F.col("event_ts")))
    table = sinks.try_read(listings.sparkSession, path)
    if table is not None:
        new = new.join(table.select("event_date", "feed", "seq", "pos"), ["event_date", "feed", "seq", "pos"], "left_anti")
    new.write.mode("append").partitionBy("event_date").parquet(path)


def read_marks(spark: SparkSession, path: str) -> DataFrame | None:
    """Per feed, the last poll taken in (``seq``) and its freshness mark; None before the first run."""
    runs = sinks.try_read(spark, path)
    return None if runs is None else runs.groupBy("feed").agg(F.max("seq").alias("seq"), F.max("mark").alias("mark"))


def polls_after(polls: DataFrame, marks: DataFrame) -> DataFrame:
    """Polls that follow the last one taken in of their feed, and all polls of new feeds."""
    # Marks have one row per feed, so their names fit in a filter that the scan can use.
    known = marks.agg(F.min("seq").alias("seq"), F.collect_set("feed").alias("feeds")).first()
    recent = polls.where((F.col("seq") > known.seq) | ~F.col("feed").isin(known.feeds))
    done = marks.select("feed", F.col("seq").alias("__done"))
    return recent.join(done, "feed", "left").where("__done is null or seq > __done").select(*polls.columns)


def ingest_new_polls(
    polls: DataFrame, bodies: DataFrame, feeds: DataFrame, listings_path: str, rejects_path: str, marks_path: str
) -> None:
    """Take in the polls that landed since the last run and add them to both tables.

    Runs over parts of the polls, in ``seq`` order per feed, leave the same tables as one run over
    all.  A poll that lands after a later one of its feed was taken in is passed over.  The marks
    are written last, so a run that stopped halfway is safe to repeat.
    """
    marks = read_marks(polls.sparkSession, marks_path)
    if marks is not None:
        # Kept, since the table of marks grows while this run still reads it.
        marks = marks.checkpoint(eager=True)
        polls = polls_after(polls, marks)
    result = ingest(polls, bodies, feeds, stage=True, marks=marks)
    append_listings(result.listings, listings_path)
    replace_rejects(polls, result.rejects, rejects_path)
    versions = M.first_manifest_file(M.decode_manifests(scan_manifests(polls))).groupBy("feed").agg(F.max("lastModified").alias("mark"))
    last = polls.groupBy("feed").agg(F.max("seq").alias("seq"))
    last.join(versions, "feed", "left").select("feed", "seq", "mark").write.mode("append").parquet(marks_path)


def read_listings_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LISTING_COLUMNS)


def recover_snapshots(rejects: DataFrame, bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Retry polls rejected for a refused URL or a missing document, now that more bodies have landed.

    Neither the freshness mark nor the URL check is applied again: these polls were fresh, and
    replaying a refused one overrides the refusal.  Returns ``(listings, recovered_polls)``.
    """
    missing = rejects.where(F.col("reason").isin(URL_REFUSED, SNAPSHOT_MISSING)).select(
        "feed", "seq", "url", "lastModified", "received_at"
    ).dropDuplicates(["feed", "seq"])
    assessed = assess_snapshots(missing, scan_snapshots(bodies))
    good = assessed.where(F.col("reject_reason").isNull())
    listings = S.flatten_listings(good, keys=("feed", "seq")).select(*LISTING_COLUMNS)
    return listings, good.select("feed", "seq")


def replay_rejected_snapshots(spark: SparkSession, bodies: DataFrame, listings_path: str, rejects_path: str) -> DataFrame:
    """Append recovered listings to the listings table and drop their polls from the rejects table.

    Returns the recovered listings.  A second run finds nothing to recover,
    because recovered polls are no longer rejects.  A run that stopped between
    the two writes is safe to repeat: listings already in the table are not
    appended again.
    """
    rejects = spark.read.parquet(rejects_path)
    listings, recovered = recover_snapshots(rejects, bodies)
    listings = listings.checkpoint(eager=True)
    append_listings(listings, listings_path)
    # The rejects table is small (one row per failed poll); it is rewritten
    # whole, so a day whose rejects were all recovered is emptied too.
    remaining = rejects.join(recovered, ["feed", "seq"], "left_anti").checkpoint(eager=True)
    (
        remaining.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(rejects_path)
    )
    return listings


def load_topic(polls: DataFrame, bodies: DataFrame, feeds: DataFrame) -> DataFrame:
    """The loader end to end: one keyed item message per item and accepted snapshot."""
    return publish_messages(ingest(polls, bodies, feeds).listings)


def listings_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "listings")


def rejects_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "rejects")


# DuckDB statements stating the ingest's results (tables registered as views).
def ingest_sql(select: str, bodies: str = "bodies") -> str:
    """The ingest as one DuckDB statement ending in ``select`` over ``listings`` or ``rejects``.

    ``bodies`` names the relation of landed documents to look snapshots up in.
    """
    from pricewatch.operators.manifests import DECODED_MANIFESTS_SQL, FRESH_FIRST_FILES_SQL
    from pricewatch.operators.snapshots import DUCK_LISTING_VALUES, DUCK_SNAPSHOT_OK

    return f"""
WITH decoded AS ({DECODED_MANIFESTS_SQL}),
fresh AS ({FRESH_FIRST_FILES_SQL}),
checked AS (
  SELECT fresh.*, coalesce(contains(fresh.url, feeds.allowed), false) AS ok
  FROM fresh LEFT JOIN feeds ON fresh.feed = feeds.feed
),
docs AS (SELECT url, lastModified, any_value(body) AS body FROM {bodies} GROUP BY url, lastModified),
assessed AS (
  SELECT c.feed, c.seq, c.received_at, c.url, c.lastModified, j,
         CASE WHEN d.body IS NULL THEN 'snapshot_missing'
              WHEN j IS NULL THEN 'malformed_json'
              WHEN NOT {DUCK_SNAPSHOT_OK} THEN 'schema_mismatch' END AS reason
  FROM checked c LEFT JOIN docs d ON c.url = d.url AND c.lastModified = d.lastModified,
       LATERAL (SELECT CASE WHEN d.body IS NOT NULL AND json_valid(d.body) THEN d.body END AS j)
  WHERE c.ok
),
rejects AS (
  SELECT feed, seq, reject_reason AS reason, CAST(NULL AS VARCHAR) AS url, CAST(NULL AS BIGINT) AS lastModified
  FROM decoded WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT feed, seq, 'url_refused', url, lastModified FROM checked WHERE NOT ok
  UNION ALL
  SELECT feed, seq, reason, url, lastModified FROM assessed WHERE reason IS NOT NULL
),
listings AS (
  SELECT feed, seq, make_timestamp(lastModified * 1000) AS event_ts, CAST(pos AS INTEGER) AS pos,
         {DUCK_LISTING_VALUES}
  FROM (
    SELECT feed, seq, lastModified, unnest(l) AS e, unnest(range(len(l))) AS pos
    FROM (SELECT feed, seq, lastModified, json_extract(j, '$.auctions[*]') AS l FROM assessed WHERE reason IS NULL)
  )
)
{select}
"""


REJECTED_DOCUMENTS_SQL = ingest_sql("SELECT * FROM rejects")
ARCHIVE_LISTINGS_SQL = """
SELECT *, CAST(event_ts AS DATE) AS event_date FROM listings
QUALIFY row_number() OVER (PARTITION BY feed, seq, pos ORDER BY pos) = 1
"""
INGEST_SNAPSHOTS_SQL = ingest_sql("SELECT * FROM listings")
