"""Seeded, partitioning-independent hashing of keys.

A row's fate in a sample or split depends only on its key and the seed, never on how
the table is partitioned, so reruns and recomputations after a lost executor agree.
The same value can be reproduced in SQL engines that offer ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 15 hex digits (60 bits) of the MD5 digest fit in a signed 64-bit integer.
_HEX_DIGITS = 15
_SCALE = float(16**_HEX_DIGITS)


def seeded_hash(key: Column | str, seed: int) -> Column:
    """The 60-bit integer from the first 15 hex digits of md5('<seed>:<key>')."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(key) if isinstance(key, str) else key)
    return F.conv(F.substring(F.md5(text), 1, _HEX_DIGITS), 16, 10).cast("long")


def seeded_fraction(key: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) derived from the key and the seed."""
    return seeded_hash(key, seed).cast("double") / F.lit(_SCALE)


def seeded_fraction_sql(key_sql: str, seed: int) -> str:
    """The same fraction as DuckDB SQL text, for checking results in another engine."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, {_HEX_DIGITS}))"
            f"::BIGINT)::DOUBLE / {_SCALE!r}")
