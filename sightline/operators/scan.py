"""Skew-safe running aggregates ("prefix scans") per key.

Sequential walks in this project - the running review count of a place's
captures, the state of an account as its requests are applied - are prefix
scans: for each row, an associative aggregate over the earlier rows of the
same key.  A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of
a key into one task; one hot place or one hot email can hold a large share of
all rows, so that does not scale.

``prefix_scan`` splits each key's rows into blocks of a bounded width of the
order column and computes:

1. the aggregate inside each block with a window over ``(key, block)``,
2. one total per block (partial aggregation, no skew),
3. the carry from all earlier blocks with a window over the small block table,
4. the combination of carry and in-block value, joined on ``(key, block)``.

No task ever holds more than one block of one key, and the big side is
partitioned by ``(key, block)`` once, for both the window and the join.
Orders must be unique within a key (ties are broken by ``tie_breakers``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.materialize import write_through

DEFAULT_BLOCK_WIDTH = 1 << 16


@dataclass(frozen=True)
class Agg:
    """``kind`` is sum, max, min or last (last non-null value in order);
    ``inclusive`` includes the current row, otherwise only earlier rows."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def _window_agg(kind: str, c: Column, w) -> Column:
    if kind == "sum":
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    if kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    raise ValueError(kind)


def _block_total(kind: str, c: Column, order: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "last":
        return F.max_by(c, F.when(c.isNotNull(), order))
    raise ValueError(kind)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind == "last":
        return F.coalesce(local, carry)
    raise ValueError(kind)


def prefix_scan(
    df: DataFrame,
    keys: list,
    order: str,
    aggs: list,
    block: Column | None = None,
    tie_breakers: list = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
    materialize_input: bool = True,
) -> DataFrame:
    """Add one column per :class:`Agg`: the aggregate over rows of the same
    ``keys`` up to (``inclusive``) or before this row in ``order``.

    ``block`` defaults to ``floor(order / block_width)``; pass another
    monotone bucketing of the order (e.g. of a timestamp) when the order is
    not a dense integer.  The input feeds two branches (in-block window and
    block totals); ``materialize_input`` writes it once so neither branch
    recomputes its lineage."""
    blk = "_scan_block"
    block_expr = block if block is not None else F.floor(F.col(order) / F.lit(block_width))
    d = df.withColumn(blk, block_expr)
    vals = {a.name: f"_scan_v_{a.name}" for a in aggs}
    for a in aggs:
        d = d.withColumn(vals[a.name], a.value)

    if materialize_input:
        d = write_through(d, "scan")
    base = d
    order_cols = [F.col(order)] + [F.col(t) for t in tie_breakers]
    in_block = Window.partitionBy(*keys, blk).orderBy(*order_cols)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    for a in aggs:
        d = d.withColumn(f"_scan_l_{a.name}", _window_agg(a.kind, F.col(vals[a.name]), upto if a.inclusive else before))

    totals = base.groupBy(*keys, blk).agg(
        *[_block_total(a.kind, F.col(vals[a.name]), F.struct(*order_cols)).alias(f"_scan_t_{a.name}") for a in aggs]
    )
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        blk,
        *[_window_agg(a.kind, F.col(f"_scan_t_{a.name}"), earlier).alias(f"_scan_c_{a.name}") for a in aggs],
    )
    out = d.join(carry, [*keys, blk], "left")
    for a in aggs:
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"_scan_c_{a.name}"), F.col(f"_scan_l_{a.name}")))
    drop = [blk] + [c for a in aggs for c in (vals[a.name], f"_scan_l_{a.name}", f"_scan_c_{a.name}")]
    return out.drop(*drop)
