"""Strict JSON decoding as Spark column expressions.

``from_json`` is lenient: it fills missing fields with NULL, wraps a bare
object in an array, turns numbers into strings and accepts single quotes.
The decoders here instead parse each document once into a VARIANT, check
every required member's JSON type, and only then cast the variant to the typed
struct.  A document is valid as a whole or rejected with a reason:

* ``malformed_json`` - NULL or text that is not JSON;
* ``schema_mismatch`` - JSON of the wrong shape: a missing member, a member of
  the wrong JSON type (a quoted number, a fraction such as ``1.0``, a value
  beyond BIGINT, a null), or a non-object element;
* ``empty_message`` - an item message that is an empty array;
* ``document_too_large`` - text beyond what Spark can hold as a VARIANT (about
  128 MB).

All checks run JVM-side inside whole-stage code generation; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewatch.schemas import INTEGER_FIELDS, STRING_FIELDS

MALFORMED = "malformed_json"
MISMATCH = "schema_mismatch"
EMPTY = "empty_message"
TOO_LARGE = "document_too_large"
MAX_DOCUMENT_BYTES = 100 << 20

_AUCTION_DDL = (
    "array<struct<auc bigint, item bigint, owner string, ownerRealm string, bid bigint, "
    "buyout bigint, quantity bigint, timeLeft string, rand bigint, seed bigint, context bigint>>"
)
_FILES_DDL = "array<struct<url string, lastModified bigint>>"
_REALMS_DDL = "array<struct<name string, slug string>>"


def _member_is(var: str, member: str, json_type: str) -> str:
    # schema_of_variant reports BIGINT only for integers that fit in 64 bits;
    # fractions are DECIMAL or DOUBLE, quoted values STRING, null VOID, and a
    # missing member gives NULL.
    return f"schema_of_variant(try_variant_get({var}, '$.{member}')) = '{json_type}'"


def _all_members(var: str, integers: tuple[str, ...], strings: tuple[str, ...]) -> str:
    """True when an object has these members; the members are looked up one by one only if it has others too."""
    types = {m: "BIGINT" for m in integers} | {m: "STRING" for m in strings}
    exactly = ", ".join(f"{m}: {types[m]}" for m in sorted(types))
    checks = " AND ".join(_member_is(var, m, t) for m, t in types.items())
    return f"(schema_of_variant({var}) = 'OBJECT<{exactly}>' OR ({checks}))"


def _every(array_sql: str, var: str, condition: str) -> str:
    """True when ``array_sql`` is an array and every element meets ``condition``."""
    return f"coalesce(forall({array_sql}, {var} -> coalesce({condition}, false)), false)"


LISTING_OK = _all_members("x", INTEGER_FIELDS, STRING_FIELDS)
FILE_OK = _all_members("x", ("lastModified",), ("url",))
REALM_OK = _all_members("x", (), ("name", "slug"))


# Spark's JSON parser stops after the first complete value and ignores what
# follows, so "[1] x" or "{...}}" would parse.  The text is therefore parsed
# inside a guard array, [text, "\u0000end"]: the document is whole only when
# the guard is the second and last element.
_GUARD = "\u0000end"
_GUARD_JSON = '"\\u0000end"'
_TOO_LARGE_JSON = "\\u0000too large"


def with_parsed(df, text: Column, name: str = "__v"):
    """Add column ``name``: the text parsed into a VARIANT, NULL unless it is one whole JSON value.

    The text is parsed once; a NULL, unparsable or trailing-garbage text gives NULL.
    Of a repeated member name the last value counts.  Spark cannot hold a document
    of more than about 128 MB as a VARIANT; in place of such a text stands a mark that
    the decoders report as ``document_too_large``, so the other documents go on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = df.withColumn("__w", F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _GUARD_JSON + "]"))))
    whole = F.coalesce(
        (F.expr("try_variant_get(__w, '$[1]', 'string')") == F.lit(_GUARD))
        & F.expr("try_variant_get(__w, '$[2]', 'variant') IS NULL"),
        F.lit(False),
    )
    value = F.when(whole, F.expr("try_variant_get(__w, '$[0]', 'variant')"))
    too_large = F.col("__w").isNull() & (F.octet_length(text) > MAX_DOCUMENT_BYTES)
    value = value.when(too_large, F.parse_json(F.lit(f'"{_TOO_LARGE_JSON}"')))
    return wrapped.withColumn(name, value).drop("__w")


def _reason(var_col: str, ok: str, accepted: str = "NULL") -> Column:
    """Why a document is rejected; ``accepted`` is the result where it is ``ok``."""
    return F.expr(
        f"CASE WHEN {var_col} IS NULL THEN '{MALFORMED}' WHEN {ok} THEN {accepted} "
        f"WHEN schema_of_variant({var_col}) = 'STRING' AND variant_get({var_col}, '$', 'string') = concat(char(0), 'too large') "
        f"THEN '{TOO_LARGE}' ELSE '{MISMATCH}' END"
    )


def _array(var_col: str, path: str) -> str:
    return f"try_variant_get({var_col}, '{path}', 'array<variant>')"


def decode_listing_array(variant_col: str) -> tuple[Column, Column]:
    """Decode a top-level JSON array of listings (an item message).

    Returns ``(auctions, reject_reason)`` for :func:`evaluate_once`.
    """
    ok = _every(_array(variant_col, "$"), "x", LISTING_OK)
    empty = f"CASE WHEN try_variant_get({variant_col}, '$[0]', 'variant') IS NULL THEN '{EMPTY}' END"
    return F.expr(f"try_variant_get({variant_col}, '$', '{_AUCTION_DDL}')"), _reason(variant_col, ok, empty)


def decode_manifest(variant_col: str) -> tuple[Column, Column]:
    """Decode a manifest ``{"files": [{"url", "lastModified"}, ...]}``.

    Returns ``(files, reject_reason)`` for :func:`evaluate_once`; an empty file list is valid.
    """
    ok = _every(_array(variant_col, "$.files"), "x", FILE_OK)
    return F.expr(f"try_variant_get({variant_col}, '$.files', '{_FILES_DDL}')"), _reason(variant_col, ok)


def decode_snapshot(variant_col: str) -> tuple[Column, Column, Column]:
    """Decode a snapshot ``{"realms": [...], "auctions": [...]}``, all or nothing.

    Returns ``(realms, auctions, reject_reason)`` for :func:`evaluate_once`.
    """
    realms_ok = _every(_array(variant_col, "$.realms"), "x", REALM_OK)
    auctions_ok = _every(_array(variant_col, "$.auctions"), "x", LISTING_OK)
    realms = F.expr(f"try_variant_get({variant_col}, '$.realms', '{_REALMS_DDL}')")
    auctions = F.expr(f"try_variant_get({variant_col}, '$.auctions', '{_AUCTION_DDL}')")
    return realms, auctions, _reason(variant_col, f"{realms_ok} AND {auctions_ok}")


def evaluate_once(df, keep: list[str], reason: Column, outputs: dict[str, Column]):
    """Add decoded ``outputs``, NULL where a document is rejected, and its ``reject_reason``.

    Catalyst pushes a filter such as ``reject_reason IS NULL`` below the
    projection that computes it, inlining the parse and the checks into the
    filter, so each document would be parsed and validated twice.  Emitting
    columns through a one-row generator stops that: predicates on generated
    columns stay above the generator.  The reason has a generator of its own,
    so that the outputs, which depend on it, don't repeat the checks.
    """
    checked = df.select("*", F.inline(F.array(F.struct(reason.alias("__reason")))))
    valid = {name: F.when(F.col("__reason").isNull(), c) for name, c in outputs.items()}
    row = F.struct(*[c.alias(name) for name, c in valid.items()], F.col("__reason").alias("reject_reason"))
    return checked.select(*keep, F.inline(F.array(row)))


def encode_listings(auctions: Column) -> Column:
    """Compact JSON text of an array of listing structs, fields in wire order."""
    return F.to_json(auctions)
