"""Declared schemas of the input tables and readers that apply them.

Inputs are always read with a fixed schema (never inferred), so a drifting
file fails loudly instead of silently changing types.  Selecting columns and
filtering right after the read lets Spark prune columns and push predicates
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("snapshot_seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PAGE_REVISITS = T.StructType([
    T.StructField("revisit_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PAGE_RECHECKS = T.StructType([
    T.StructField("recheck_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PLACES = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

ACCOUNT_STORE = T.StructType([
    T.StructField("shard_id", T.LongType()),
    T.StructField("store_path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
])

ACCOUNT_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("new_password", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REVIEW_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

SCHEMAS = {
    "page_snapshots": PAGE_SNAPSHOTS,
    "page_revisits": PAGE_REVISITS,
    "page_rechecks": PAGE_RECHECKS,
    "places": PLACES,
    "account_store": ACCOUNT_STORE,
    "account_requests": ACCOUNT_REQUESTS,
    "review_exports": REVIEW_EXPORTS,
}

REVIEW_SOURCES = ("diningcode", "kakaomap", "navermap")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
