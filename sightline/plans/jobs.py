"""End-to-end jobs that persist their results.

The job functions elsewhere return DataFrames; these run them and write what
a collection or account run leaves behind:

* ``collect_and_export`` - collected reviews as one CSV file per source and
  captured place (exact collector format, the header alone where nothing was
  collected), the combined review table as Parquet, and the quarantined
  diningcode items;
* ``ingest`` - the clean capture table (partitioned by source) and the clean
  request table, each with its rejects;
* ``replay_and_save`` - the outcomes of the request log and the account table
  after it, as a new version; optionally the service's ``users.json``;
* ``merge_exports`` - each kakaomap place's latest export merged with a fresh
  collection, written as a new export version beside the old files.

Every output goes to a new folder under ``out_dir`` (``version=<n>``), so a
job never overwrites what it reads and an interrupted run never replaces a
complete version.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sightline.plans import accounts as P
from sightline.plans import reports
from sightline.plans import reviews as R
from sightline.sources import accounts as S
from sightline.sources import exports as X
from sightline.sources import snapshots


def _version(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/version={time.time_ns()}"


def collect_and_export(
    spark: SparkSession, tables_dir: str, out_dir: str, sources=(), all_sources: bool = False
) -> str:
    """Collect the chosen sources and write CSV files, the review table and
    the diningcode rejects; returns the version folder."""
    version = _version(out_dir)
    reviews = R.collect_reviews(spark, tables_dir, sources, all_sources)
    reviews.write.parquet(f"{version}/reviews")
    chosen = set(R.sites.REVIEW_SOURCES_ORDER) if all_sources else set(sources)
    X.write_review_files(reports.place_files(spark, tables_dir, reviews, chosen), f"{version}/csv")
    if "diningcode" in chosen:
        R.reject_malformed_diningcode_items(spark, tables_dir).write.parquet(f"{version}/rejects/diningcode")
    return version


def ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Clean captures and clean requests, each with rejects."""
    version = _version(out_dir)
    snapshots.write_ingested_snapshots(spark, tables_dir, f"{version}/captures")
    S.ingest_account_requests(spark, tables_dir).write.parquet(f"{version}/requests/clean")
    S.request_rejects(spark, tables_dir).write.parquet(f"{version}/requests/rejects")
    S.store_rejects(spark, tables_dir).write.parquet(f"{version}/store/rejects")
    return version


def replay_and_save(spark: SparkSession, tables_dir: str, out_dir: str, store_file: bool = False) -> str:
    """Outcomes of the whole request log (passwords never included) and the
    account table after it, with ``store_file`` also as one ``users.json``."""
    version = _version(out_dir)
    outcomes, table = P.replay_log(spark, tables_dir)
    outcomes.write.parquet(f"{version}/outcomes")
    table.write.parquet(f"{version}/accounts")
    if store_file:
        saved = [spark.read.parquet(f"{version}/{name}") for name in ("outcomes", "accounts")]
        P.save_store_file(spark, tables_dir, *saved, f"{version}/store")
    return version


def merge_exports(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Latest kakaomap exports merged with a fresh collection, as new CSV
    files (never over the files being read): the export's rows in their order,
    then the new ones in theirs."""
    version = _version(out_dir)
    reports.merged_export_rows(spark, tables_dir).write.parquet(f"{version}/merged")
    rows = spark.read.parquet(f"{version}/merged").select(
        F.lit("kakaomap").alias("source"), "*", (F.col("origin") != "export").alias("added"),
        *[F.lit(None).cast("string").alias(c) for c in ("visit_time", "reservation", "wait_time")],
    )
    bodies = X.render_csv_bodies(rows, order=("added", "row_no", "snapshot_seq", "item_pos"))
    X.write_review_files(bodies, f"{version}/csv")
    return version
