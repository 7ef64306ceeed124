"""Item keys, event-time conversions and document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def key_to_item(key: Column) -> Column:
    """Read an 8-byte big-endian two's-complement key as BIGINT; NULL otherwise."""
    # conv with a negative target base reads the 64-bit pattern as signed.
    return F.when(
        F.octet_length(key) == 8,
        F.conv(F.hex(key), 16, -10).cast("bigint"),
    )


def item_to_key(item: Column) -> Column:
    """Write a BIGINT as its 8-byte big-endian two's-complement form."""
    # hex() of a negative BIGINT already yields the 16-digit two's complement.
    return F.unhex(F.lpad(F.hex(item), 16, "0"))


def millis_to_ts(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp (an instant, independent of time zone)."""
    return F.timestamp_millis(millis)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def notification_doc_id(item: Column, time_stamp: Column, notification_type: Column) -> Column:
    """A stable document id from item, window end and document type.

    The same triple gives the same id in every run, so writes keyed by it are
    idempotent; different triples give different ids.
    """
    return F.sha2(
        F.concat_ws("|", item.cast("string"), F.unix_micros(time_stamp).cast("string"), notification_type),
        256,
    )
