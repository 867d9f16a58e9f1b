"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_hash(*cols: str | Column) -> Column:
    """64-bit hash of a natural key that never returns NULL and tells NULL apart.

    ``xxhash64`` skips NULL inputs, so ``(NULL, 'a')`` and ``('a', NULL)`` would
    hash alike. Each part is therefore hashed as the pair
    (is-null flag, text value), which keeps the position of a NULL.
    The same key always gives the same value, so keys are stable across runs.
    """
    parts: list[Column] = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col.isNull())
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.xxhash64(*parts)
