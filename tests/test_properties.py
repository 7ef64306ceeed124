"""Property tests: encoding round trips and the pane plan, on generated input."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import messages as MSG
from pricewatch.operators.windows import window_stats

from .test_windows import _brute_force, _minute, prices_df

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)
LONGS = st.integers(min_value=-(2**63), max_value=2**63 - 1)
# Arbitrary text, including quotes, backslashes, control characters and
# characters outside the Basic Multilingual Plane.
TEXT = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=12)
LISTING = st.tuples(LONGS, LONGS, TEXT, TEXT, LONGS, LONGS, LONGS, TEXT, LONGS, LONGS, LONGS)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(LISTING, min_size=1, max_size=6))
def test_encoded_messages_decode_to_the_same_listings(spark, listings):
    rows = [("f", 1, T0, pos) + listing for pos, listing in enumerate(listings)]
    df = spark.createDataFrame(rows, schemas.LISTINGS).withColumn("item", F.lit(7).cast("bigint"))
    published = MSG.publish_messages(df).select(
        "key", "value", F.lit("auction-topic").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"), "timestamp",
    )
    decoded = MSG.decode_messages(published, distinct=False).collect()
    assert len(decoded) == 1 and decoded[0]["reject_reason"] is None
    expected = [tuple(r[4:5]) + (7,) + tuple(r[6:]) for r in rows]
    assert [tuple(a) for a in decoded[0]["auctions"]] == expected


@SLOW
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 500), st.integers(0, 10**6)), min_size=1, max_size=60),
    st.sampled_from([(15, 5), (60, 5), (30, 10), (20, 20)]),
)
def test_pane_plan_equals_brute_force(spark, rows, shape):
    window, slide = shape
    stats = window_stats(prices_df(spark, rows), f"{window} minutes", f"{slide} minutes")
    got = {(r["item"], _minute(r["window_end"])): (r["total"], r["n"], r["lastAvg"]) for r in stats.collect()}
    assert got == _brute_force(rows, window, slide)

