"""Deterministic hashes that DuckDB and Spark compute alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first 15 hex digits of md5 of the UTF-8 bytes of ``text``.

    Fifteen hex digits are 60 bits, so the value is a non-negative BIGINT.
    """
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash(seed: int | Column, value: Column) -> Column:
    """``md5_prefix_int`` of ``'<seed>:<value>'``: a reproducible per-row priority."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return md5_prefix_int(F.concat(seed_col.cast("string"), F.lit(":"),
                                   value.cast("string")))


def bloom_positions(key: Column, num_bits: int, num_hashes: int) -> list[Column]:
    """Bit positions of ``key`` in a Bloom filter: hash i is md5 of ``'i:key'`` mod m."""
    return [F.pmod(seeded_hash(i, key), F.lit(num_bits).cast("bigint"))
            for i in range(num_hashes)]
