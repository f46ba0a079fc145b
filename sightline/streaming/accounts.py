"""Streaming account jobs.

* ``stream_account_requests`` applies requests in arrival order: copies of
  a seen seq are dropped by the stream's de-duplication state; each
  micro-batch looks up the current accounts of its emails only (stored
  accounts overridden by earlier batches' changes), replays its requests
  (ordered by ``loaded_at`` then ``seq``), and writes the outcomes and the
  changed accounts under its batch id.
* ``stream_ingest_account_requests`` de-duplicates by seq with Structured
  Streaming's own state (kept for every seq, however late a copy arrives),
  validates, and appends to a clean table and a rejects table.
* ``stream_login_burst_windows`` counts valid logins per email in fixed
  ten-minute windows of send time; late rows still count, so window state
  is kept without a watermark and alerts are updated as windows change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators import accounts as A
from sightline.operators.materialize import write_through
from sightline.session import new_work_dir
from sightline.sources import accounts as S
from sightline.sources.tables import ACCOUNT_REQUESTS
from sightline.streaming.common import read_batches, read_if_present, read_stream, run_until_caught_up, write_batch

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("username", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("username", T.StringType()),
])

def arrival_block():
    """Hour blocks of arrival time: the bounded chunks of the arrival-order scans."""
    return F.floor(F.unix_micros("loaded_at") / F.lit(3_600_000_000))


CHANGES = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("exists", T.BooleanType()),
])


BASES = T.StructType(list(CHANGES.fields) + [T.StructField("upto", T.LongType())])


def _state(spark: SparkSession, root: str, before: int | None) -> DataFrame:
    """Account state rows (with ``batch_id``) seen by a batch ``before``: the
    latest base written before it (the stored accounts, ``upto=-1``, or a
    compaction of the changes up to some batch) and the changes of the later
    batches before it."""
    bases = spark.read.schema(BASES).parquet(f"{root}/stored")
    if before is not None:
        bases = bases.where(F.col("upto") < before)
    upto = bases.agg(F.max("upto")).first()[0]
    base = bases.where(F.col("upto") == upto).select(*CHANGES.names, F.lit(upto).cast("long").alias("batch_id"))
    later = read_batches(spark, f"{root}/changes", CHANGES, before=before).where(F.col("batch_id") > upto)
    return base.unionByName(later)


def _latest(state: DataFrame) -> DataFrame:
    latest = state.groupBy("email").agg(F.max_by(F.struct(*CHANGES.names), "batch_id").alias("s")).select("s.*")
    return latest.where("exists").select(*ACCOUNTS.names)


def _current_accounts(spark: SparkSession, root: str, emails: DataFrame, before: int) -> DataFrame:
    """The accounts of ``emails`` as left by every batch before ``before``.
    Only the batch's emails are looked up, so a batch touching a few accounts
    never reads the whole table into a shuffle."""
    return _latest(_state(spark, root, before).join(emails, "email", "left_semi"))


def account_request_batch(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, changed accounts with ``exists``) of one micro-batch of
    distinct raw requests, applied in arrival order to ``accounts``."""
    checked = S.validate_requests(requests)
    valid = checked.where("valid").select(*S.REQUEST_COLUMNS)
    outcomes, table = A.replay(valid, accounts, order="loaded_at", tie_breakers=["seq"], block=arrival_block())
    touched = valid.select("email").distinct()
    after = table.select("email", "password", "username", F.lit(True).alias("exists"))
    changes = touched.join(after, "email", "left").select(
        "email", "password", "username", F.coalesce(F.col("exists"), F.lit(False)).alias("exists")
    )
    return outcomes.unionByName(A.invalid_outcomes(checked)), changes


def stream_account_requests(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the request stream over everything available; return one outcome
    per distinct seq.

    Copies of a seen seq are dropped by the stream's own de-duplication state
    (kept for every seq).  Each micro-batch writes its outcomes and the
    accounts it changed under its batch id; the current account of an email
    is the stored one overridden by its latest change (see
    :func:`current_account_table`)."""
    root = work_dir or new_work_dir(spark, "stream-accounts")
    outcomes_root, changes_root = f"{root}/outcomes", f"{root}/changes"
    if read_if_present(spark, f"{root}/stored") is None:
        stored = S.load_account_store(spark, tables_dir).select(*ACCOUNTS.names, F.lit(True).alias("exists"))
        stored.write.parquet(f"{root}/stored/upto=-1")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = write_through(batch, "request-batch")
        emails = S.validate_requests(batch).where("valid").select("email").distinct()
        accounts = _current_accounts(spark, root, emails, batch_id)
        outcomes, changes = account_request_batch(batch, accounts)
        write_batch(outcomes, outcomes_root, batch_id)
        write_batch(changes, changes_root, batch_id)

    stream = read_stream(spark, tables_dir, "account_requests").dropDuplicates(["seq"])
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_batches(spark, outcomes_root, OUTCOMES).select(*OUTCOMES.names)


def current_account_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The account table as the request stream in ``work_dir`` left it."""
    return _latest(_state(spark, work_dir, None))


def compact_account_state(spark: SparkSession, work_dir: str) -> int:
    """Fold the changes written so far into a new base (``upto=<last batch>``)
    so later batches read one base and only newer changes.  Nothing is
    removed; returns the last batch folded in (-1 when there was none)."""
    changes = read_batches(spark, f"{work_dir}/changes", CHANGES)
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is None:
        return -1
    merged = _latest(_state(spark, work_dir, last + 1)).withColumn("exists", F.lit(True))
    merged.write.mode("errorifexists").parquet(f"{work_dir}/stored/upto={last}")
    return last


CLEAN = ACCOUNT_REQUESTS
REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def stream_ingest_account_requests(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over everything available; return the clean
    table."""
    root = work_dir or new_work_dir(spark, "stream-ingest")
    clean_root, rejects_root = f"{root}/clean", f"{root}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = S.validate_requests(write_through(batch, "request-batch"))  # read twice below
        write_batch(checked.where("valid").select(*S.REQUEST_COLUMNS), clean_root, batch_id)
        write_batch(
            checked.where(~F.col("valid")).select("seq", "op", F.col("raw_email").alias("email"), "reason", "sent_at", "loaded_at"),
            rejects_root,
            batch_id,
        )

    stream = read_stream(spark, tables_dir, "account_requests").dropDuplicates(["seq"])
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_batches(spark, clean_root, CLEAN).select(*S.REQUEST_COLUMNS)


BURST_WINDOW = "10 minutes"
BURST_MIN_LOGINS = 20

WINDOW_COUNTS = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("n", T.LongType()),
])


def stream_login_burst_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the login-burst stream over everything available; return emails
    with at least 20 logins in a ten-minute window of send time."""
    root = work_dir or new_work_dir(spark, "stream-bursts")
    counts_root = f"{root}/window_counts"
    requests = read_stream(spark, tables_dir, "account_requests").dropDuplicates(["seq"])
    logins = S.validate_requests(requests).where(F.col("valid") & (F.col("op") == "login"))
    counts = logins.groupBy("email", F.window("sent_at", BURST_WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("n"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # updated windows of this batch; the latest batch holding a window has its count
        write_batch(batch.select("email", F.col("w.start").alias("window_start"), "n"), counts_root, batch_id)

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(process), f"{root}/checkpoint")
    latest = read_batches(spark, counts_root, WINDOW_COUNTS).groupBy("email", "window_start").agg(
        F.max_by("n", "batch_id").alias("n")
    )
    return latest.where(F.col("n") >= BURST_MIN_LOGINS)
