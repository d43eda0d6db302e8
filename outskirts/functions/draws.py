"""Deterministic uniform draws in [0, 1), derived only from a seed and a row's unique key.

``rand(seed)`` changes with partitioning and task retries; a hash of the row's unique key does not. Hash the
stream position rather than the item value, otherwise all occurrences of an item would get the same draw.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(seed: int, *keys: str | Column) -> Column:
    """Return the top 53 bits of the ``xxhash64`` of the seed and keys, scaled to [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), *keys), 11)
        / 2.0**53
    )


def portable_hash_uniform(seed: int, key: str) -> Column:
    """Return the first 13 hex digits of ``md5('<seed>:<key>')``, scaled to [0, 1).

    Slower than :func:`hash_uniform`, but reproducible in any engine.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / 2.0**52
