"""Deterministic pseudo-random numbers derived from row keys.

Selecting rows by a hash of their key, instead of ``rand()``, makes a split or
sample independent of partitioning, row order, retries and streaming batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0
_TWO_POW_53 = float(1 << 53)


def uniform(key: Column | str, salt: str) -> Column:
    """A value in [0, 1) from the first 32 bits of ``md5(salt || ':' || key)``.

    The salt names the purpose (``split``, ``fold``, ...) so that different
    selections over the same key are uncorrelated. The recipe is portable:
    any SQL engine with ``md5`` reproduces it exactly.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def uniform_row(columns: list[Column | str], salt: str) -> Column:
    """A value in [0, 1) from a 64-bit hash of several columns (e.g. a whole row).

    NULL markers are hashed alongside the values so that rows differing only
    in where their NULLs sit get different values.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    flags = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    h = F.xxhash64(F.lit(salt), flags, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def row_fingerprint(columns: list[Column | str]) -> Column:
    """A 64-bit fingerprint of a row, NULL positions included."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    flags = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(flags, *cols)
