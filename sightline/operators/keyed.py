"""Attach one-row-per-key attributes to many-rows-per-key tables, skew-safe.

Joining a request log to the account table on ``email`` (or reviews to a
per-place table on ``place_id``) is a join where one side holds at most one
row per key and the other can hold a large share of all rows under one hot
key.  A plain shuffle join sends all of the hot key's rows to one task.

``attach`` splits each key of the big side into blocks (by a bounded-width
bucketing of an order column, or by a hash salt), replicates the small side's
row once per block that exists (a table with at most one row per block), and
joins on (key, block).  No task receives more than one block of one key, and
nothing is broadcast whose size is not bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def hash_block(salts: int = DEFAULT_SALTS, *cols) -> Column:
    """A salt in [0, salts) from a hash of row columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(salts))


def attach(big: DataFrame, small: DataFrame, keys, block: Column, how: str = "left") -> DataFrame:
    """``big`` joined with ``small`` (at most one row per ``keys``) on ``keys``.

    ``block`` is an expression over ``big`` that splits each key's rows into
    bounded chunks (e.g. ``floor(seq / 65536)`` or :func:`hash_block`).
    ``how`` is ``left`` or ``inner``."""
    keys = list(keys)
    blk = "_attach_block"
    b = big.withColumn(blk, block)
    blocks = b.select(*keys, blk).distinct()
    spread = blocks.join(small, keys, "inner")
    return b.join(spread, [*keys, blk], how).drop(blk)
