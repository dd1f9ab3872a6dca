"""Seeded, repeatable hash buckets of a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_fraction_bucket(key: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit number.

    The value depends only on the key and the seed, never on partitioning or
    row order, so a split built on it is the same on every run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def in_first_share(key: Column, weight: float, seed: int) -> Column:
    """True for about ``weight`` of the keys: bucket < weight * 2^32."""
    return key_fraction_bucket(key, seed) < F.lit(weight * 2**32)
