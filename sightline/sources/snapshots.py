"""Captured pages: the raw scan and the clean capture table.

``ingest_page_snapshots`` removes re-delivered copies, and the clean table is
written partitioned by source, so later jobs can read only the source they need.
Which copy stays is decided on ids and row positions: pages are large, and
sorting or shuffling them takes memory and disk for all their HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.materialize import write_through
from sightline.sources.tables import PAGE_SNAPSHOTS, REVIEW_SOURCES, read_table


def scan_page_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its declared types, plus ``n_chars`` of html."""
    snaps = read_table(spark, tables_dir, "page_snapshots")
    return snaps.withColumn("n_chars", F.length("html").cast("int"))


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = read_table(spark, tables_dir, "page_snapshots")
    reason = F.when(F.col("html").isNull(), F.lit("null_html")).when(
        F.col("source").isNull() | ~F.col("source").isin(*REVIEW_SOURCES), F.lit("unknown_source")
    )
    return snaps.withColumn("reason", reason)


def ingest_page_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct snapshot_id of a review source with a page."""
    position = F.struct("_metadata.file_path", "_metadata.row_index").alias("position")
    clean = _checked(spark, tables_dir).where(F.col("reason").isNull()).select(*PAGE_SNAPSHOTS.names, position)
    copied = clean.groupBy("snapshot_id").agg(F.min("position").alias("kept"), F.count("*").alias("n")).where("n > 1")
    # stored first: Spark then knows how few they are and leaves the pages in place
    copied = write_through(copied.drop("n"), "copied-captures")
    return clean.join(copied, "snapshot_id", "left").where("kept IS NULL OR kept = position").select(*PAGE_SNAPSHOTS.names)


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept out of the clean table, one per snapshot_id, with reason."""
    bad = _checked(spark, tables_dir).where(F.col("reason").isNotNull())
    return bad.drop("html").dropDuplicates(["snapshot_id"])


def write_ingested_snapshots(spark: SparkSession, tables_dir: str, target_dir: str) -> None:
    """Write the clean table partitioned by source, and the rejects beside it,
    into ``target_dir`` (a new folder per run).  Re-running over the same
    input writes the same content."""
    target = target_dir.rstrip("/")
    ingest_page_snapshots(spark, tables_dir).write.mode("errorifexists").partitionBy("source").parquet(f"{target}/clean")
    snapshot_rejects(spark, tables_dir).write.mode("errorifexists").parquet(f"{target}/rejects")


# Independent DuckDB statement of the clean capture table (a view named
# page_snapshots), used to check the Spark job.
INGESTED_SNAPSHOTS_SQL = """
SELECT DISTINCT snapshot_id, source, place_id, snapshot_seq, captured_at, loaded_at, html
FROM page_snapshots
WHERE html IS NOT NULL AND source IN ('diningcode', 'kakaomap', 'navermap')
"""
