"""Seeded, partitioning-independent randomness and id normalisation.

Every random choice (split, fold, draw, augmentation) is a hash of the seed, a tag naming the
choice, and the row's key. Unlike ``rand()``, the result does not depend on how rows are spread
over partitions or on a task being retried after an executor is lost, so a recomputed partition
gives exactly the same rows.

``seeded_hash`` is the first 52 bits (13 hex digits) of md5("seed:tag:key..."), so it is exact in a
double and reproducible in any SQL engine with md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52
HASH_SCALE = float(2 ** HASH_BITS)

# Image ids are twelve lower-case hexadecimal characters.
ID_PATTERN = "^[0-9a-f]{12}$"


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def seeded_hash(seed: int, tag: str, *keys) -> Column:
    """Non-negative 52-bit hash of (seed, tag, keys) as a bigint."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def seeded_uniform(seed: int, tag: str, *keys) -> Column:
    """Uniform double in [0, 1) from ``seeded_hash``."""
    return seeded_hash(seed, tag, *keys).cast("double") / F.lit(HASH_SCALE)


def hash_bucket(h: Column, bits: int) -> Column:
    """Leading ``bits`` bits of a 52-bit hash: a bucket number that is monotone in the hash."""
    return F.shiftright(h, HASH_BITS - bits)


def normalise_id(c: Column) -> Column:
    """Trim white space, lower-case and drop one trailing '.png' (any case)."""
    lowered = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.regexp_replace(lowered, r"\.png$", "")


def is_valid_id(c: Column) -> Column:
    return F.coalesce(c.rlike(ID_PATTERN), F.lit(False))


def seeded_hash_sql(seed: int, tag: str, *key_sql: str) -> str:
    """The same hash written for DuckDB (used by reference SQL in tests)."""
    parts = " || ':' || ".join([f"'{seed}'", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql])
    return f"('0x' || substr(md5({parts}), 1, 13))::BIGINT"
