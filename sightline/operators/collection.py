"""First-sighting de-duplication and the collection walk over captures.

A collector re-reads a growing page many times.  Each review is kept the
first time its identity (place, date, content) is seen; the walk stops once
a row target is held (checked before each capture, so the capture that crosses
it is kept whole) or after a number of consecutive captures that add nothing.

Both rules are expressed without a per-place loop: the first sighting of a
row does not depend on later captures, so de-duplication is one aggregation;
the counts per capture then feed skew-safe prefix scans
(:mod:`sightline.operators.scan`) that decide which captures the walk keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.keyed import attach
from sightline.operators.materialize import write_through
from sightline.operators.scan import DEFAULT_BLOCK_WIDTH, Agg, prefix_scan

ROW_TARGET = 500  # kakaomap collection stops once this many reviews are held
STALL_PATIENCE = 8  # ... or after this many consecutive captures adding none


def first_sightings(items: DataFrame, keys=("place_id",), identity=("date", "content")) -> DataFrame:
    """One row per distinct identity within ``keys``: rating, snapshot_seq
    and item_pos of the earliest sighting by (snapshot_seq, item_pos), and
    ``n_sightings``.  A grouped aggregation (map-side partial aggregation,
    shuffled on the fine-grained identity), not a window per place.

    Sightings with the same rating are put together first, by the minimum of a
    number: unlike for structs, Spark needn't sort the texts of all sightings."""
    page = F.lit(1 << 31).cast("decimal(10,0)")  # more than any item_pos
    no_seq = F.lit(str(-(1 << 63) - 1)).cast("decimal(20,0)")  # below every snapshot_seq
    number = F.coalesce(F.col("snapshot_seq").cast("decimal(20,0)"), no_seq) * page + F.col("item_pos")
    alike = items.groupBy(*keys, *identity, "rating").agg(F.min(number).alias("number"), F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct("number", "rating")).alias("first")
    grouped = alike.groupBy(*keys, *identity).agg(first, F.sum("n").alias("n_sightings"))
    item_pos = F.pmod("first.number", page)
    return grouped.select(
        *keys,
        *identity,
        F.col("first.rating").alias("rating"),
        ((F.col("first.number") - item_pos) / page).try_cast("bigint").alias("snapshot_seq"),
        item_pos.cast("int").alias("item_pos"),
        "n_sightings",
    )


def new_per_capture(first: DataFrame, keys=("place_id",)) -> DataFrame:
    return first.groupBy(*keys, "snapshot_seq").agg(F.count(F.lit(1)).cast("int").alias("n_new"))


def capture_walk(
    capture_table: DataFrame,
    new_counts: DataFrame,
    keys=("place_id",),
    target: int | None = ROW_TARGET,
    patience: int | None = STALL_PATIENCE,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Annotate each capture (one row per ``keys`` + snapshot_seq) with

    * ``n_new``, ``idx`` (1-based position), ``running_total``, ``held_before``;
    * ``target_skip`` - the target was already held before this capture;
    * ``stall`` - this capture is the ``patience``-th consecutive one adding
      nothing (any growth resets the run);
    * ``kept`` - the walk reads this capture (no target skip, no stall at or
      before it);
    * ``first_stall_seq`` - snapshot_seq of the place's first stall.

    One prefix scan gives positions, running totals and the last capture that
    added rows.  A run of ``patience`` empty captures ending at capture i
    means i sits exactly ``patience`` positions after the last growth (or
    after the start), so stalls are found by a one-to-one join on
    (key, position) rather than by a scan over run lengths.  Pass ``None`` to
    switch a rule off.  ``block_width`` bounds the snapshot_seq span of one
    block of a place (see :mod:`sightline.operators.scan`)."""
    keys = list(keys)
    c = capture_table.join(new_counts, [*keys, "snapshot_seq"], "left").withColumn(
        "n_new", F.coalesce(F.col("n_new"), F.lit(0)).cast("int")
    )
    c = prefix_scan(
        c,
        keys,
        "snapshot_seq",
        [
            Agg("idx", "sum", F.lit(1).cast("bigint")),
            Agg("running_total", "sum", F.col("n_new").cast("bigint")),
            Agg("last_growth_seq", "max", F.when(F.col("n_new") > 0, F.col("snapshot_seq"))),
        ],
        block_width=block_width,
    )
    c = write_through(c.withColumn("held_before", F.col("running_total") - F.col("n_new")), "walk-positions")
    skip = F.col("held_before") >= F.lit(target) if target is not None else F.lit(False)
    if patience is None:
        stalls = None
    else:
        growth = c.where(F.col("n_new") > 0).select(
            *keys, (F.col("idx") + F.lit(patience)).alias("idx"), F.col("snapshot_seq").alias("growth_seq")
        )
        ends = c.join(growth, [*keys, "idx"], "left").where(
            F.col("last_growth_seq").eqNullSafe(F.col("growth_seq"))
            & (F.col("growth_seq").isNotNull() | (F.col("idx") == F.lit(patience)))
        )
        stalls = ends.groupBy(*keys).agg(F.min("snapshot_seq").alias("first_stall_seq"))
    if stalls is None:
        walk = c.withColumn("first_stall_seq", F.lit(None).cast("bigint"))
    else:
        # the per-place stall position reaches every capture through blocks
        walk = attach(c, stalls, keys, F.floor(F.col("snapshot_seq") / F.lit(block_width)))
    before_stall = F.col("first_stall_seq").isNull() | (F.col("snapshot_seq") < F.col("first_stall_seq"))
    walk = (
        walk.withColumn("stall", F.coalesce(F.col("snapshot_seq") == F.col("first_stall_seq"), F.lit(False)))
        .withColumn("target_skip", skip)
        .withColumn("kept", ~F.col("target_skip") & before_stall)
        .drop("last_growth_seq")
    )
    # one row per capture: small, and read by several later branches
    return write_through(walk, "walk")


def stop_reasons(walk: DataFrame, keys=("place_id",)) -> DataFrame:
    """Why each place's walk ended: 'stall' when the stall was reached before
    any target skip, 'target' when a capture was skipped because the target
    was held, else 'exhausted'; with the stop position, kept row count and
    the number of captures walked.  One grouped aggregation per place."""
    keys = list(keys)
    agg = walk.groupBy(*keys).agg(
        F.min(F.when(F.col("stall"), F.col("snapshot_seq"))).alias("stall_seq"),
        F.min(F.when(F.col("stall"), F.col("idx"))).alias("stall_idx"),
        F.min(F.when(F.col("target_skip"), F.col("snapshot_seq"))).alias("skip_seq"),
        F.max(F.when(F.col("kept"), F.col("snapshot_seq"))).alias("last_kept_seq"),
        F.max(F.when(F.col("kept"), F.col("idx"))).alias("last_kept_idx"),
        F.max("snapshot_seq").alias("last_seq"),
        F.max("idx").alias("n_all"),
        F.sum(F.when(F.col("kept"), F.col("n_new")).otherwise(0)).cast("bigint").alias("n_rows"),
    )
    stalled = F.col("stall_seq").isNotNull() & (F.col("skip_seq").isNull() | (F.col("stall_seq") < F.col("skip_seq")))
    targeted = F.col("skip_seq").isNotNull()
    return agg.select(
        *keys,
        F.when(stalled, "stall").when(targeted, "target").otherwise("exhausted").alias("reason"),
        F.when(stalled, F.col("stall_seq")).when(targeted, F.col("last_kept_seq")).otherwise(F.col("last_seq")).alias("stop_seq"),
        "n_rows",
        F.when(stalled, F.col("stall_idx"))
        .when(targeted, F.col("last_kept_idx"))
        .otherwise(F.col("n_all"))
        .cast("bigint")
        .alias("n_captures"),
    )
