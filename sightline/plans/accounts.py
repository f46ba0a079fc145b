"""Account jobs: batch checks and changes, full replay of the request log, and
reports on the outcome.

Inputs are the saved store files (``account_store``) and the request log
(``account_requests``).  Requests are de-duplicated by ``seq`` and validated
first; invalid requests answer 422 with their reason and change nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators import accounts as A
from sightline.operators.materialize import write_through
from sightline.operators.scan import Agg, prefix_scan
from sightline.session import new_work_dir, work_root
from sightline.sources import accounts as S
from sightline.sources.store_file import read_store_file, write_store_file
from sightline.sources.tables import read_table

ACCOUNT_VERSIONS = "account-table"  # folder of the saved account tables


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.valid_requests(spark, tables_dir)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.load_account_store(spark, tables_dir).select("email", "password", "username")


def lookup_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored account of each valid request's email, before any change."""
    return A.lookup(_valid(spark, tables_dir), _stored(spark, tables_dir))


def check_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid login judged alone against the stored accounts."""
    return A.check_logins(_valid(spark, tables_dir), _stored(spark, tables_dir))


def save_accounts(table: DataFrame) -> DataFrame:
    """Write an account table as a new version in the shared folder, from
    which a later run can start (``saved_accounts``); earlier versions stay."""
    spark = table.sparkSession
    path = f"{work_root(spark)}/{ACCOUNT_VERSIONS}/version={time.time_ns()}"
    table.select("email", "password", "username").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def saved_accounts(spark: SparkSession) -> DataFrame:
    """The account table as last saved."""
    versions = spark.read.parquet(f"{work_root(spark)}/{ACCOUNT_VERSIONS}")
    return spark.read.parquet(max(file.rpartition("/")[0] for file in versions.inputFiles()))


def register_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of applying all valid registers as one batch; the new account
    table is saved."""
    outcomes, table = A.register(_valid(spark, tables_dir), _stored(spark, tables_dir))
    save_accounts(table)
    return outcomes


def update_passwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of applying all valid password updates as one batch; the new
    account table is saved."""
    outcomes, table = A.update_passwords(_valid(spark, tables_dir), _stored(spark, tables_dir))
    save_accounts(table)
    return outcomes


def delete_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of applying all valid deletes as one batch; the new account
    table is saved."""
    outcomes, table = A.delete(_valid(spark, tables_dir), _stored(spark, tables_dir))
    save_accounts(table)
    return outcomes


def upsert_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored accounts with every valid register's row merged in, last write
    winning unconditionally; saved as the new account table."""
    rows = _valid(spark, tables_dir).where(F.col("op") == "register").select("seq", "email", "password", "username")
    return save_accounts(A.upsert(_stored(spark, tables_dir), rows))


def replay_log(spark: SparkSession, tables_dir: str, by_arrival: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replay the whole log on the stored accounts: (outcomes of every
    distinct request, account table afterwards).  By default requests apply
    in ``seq`` order; ``by_arrival`` applies them as they reached the table
    (``loaded_at``, then ``seq``)."""
    checked = write_through(S.checked_requests(spark, tables_dir), "requests")
    valid = checked.where("valid").select(*S.REQUEST_COLUMNS)
    stored = write_through(_stored(spark, tables_dir), "accounts")
    if by_arrival:
        block = F.floor(F.unix_micros("loaded_at") / F.lit(3_600_000_000))  # hour blocks of arrival time
        outcomes, table = A.replay(valid, stored, order="loaded_at", tie_breakers=["seq"], block=block)
    else:
        outcomes, table = A.replay(valid, stored)
    return outcomes.unionByName(A.invalid_outcomes(checked)), table


def replay_account_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per distinct request of the log, applied in seq order."""
    return replay_log(spark, tables_dir)[0]


def account_table_after_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account table after the whole log."""
    return replay_log(spark, tables_dir)[1]


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each account has had through the request log, with the
    requests that opened and closed it.  States still open are the account table
    after the log, which is saved."""
    states = write_through(A.history(_valid(spark, tables_dir), write_through(_stored(spark, tables_dir), "accounts")), "history")
    save_accounts(states.where(F.col("to_seq").isNull()))
    return states


def save_store_file(spark: SparkSession, tables_dir: str, outcomes: DataFrame, table: DataFrame, target_dir: str) -> str:
    """Save the account ``table`` that a replay left, with its ``outcomes``, as
    one ``users.json`` in ``target_dir``; returns its path.

    Entries stand as the service would have them: stored accounts that were never
    deleted in their old order, then registered ones by their latest registration."""
    entries = S.parse_store_files(read_table(spark, tables_dir, "account_store")).where(F.col("pos").isNotNull())
    places = entries.groupBy("shard_id", F.col("key").alias("email")).agg(F.min("pos").alias("pos"))
    stored = S.load_account_store(spark, tables_dir).select("email", "shard_id").join(places, ["email", "shard_id"])
    registered = outcomes.where((F.col("op") == "register") & (F.col("code") == A.REGISTER_SUCCESS[0])).groupBy("email").agg(F.max("seq").alias("registered"))
    accounts = table.join(registered, "email", "left").join(stored, "email", "left")
    return write_store_file(accounts, [F.col("registered").asc_nulls_first(), "shard_id", "pos"], target_dir)


def publish_account_store(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Save the accounts after the request log as the one file that the account
    service starts from, and list its entries as read back.

    The file goes to ``target_dir``, by default a new folder in the shared one."""
    path = save_store_file(spark, tables_dir, *replay_log(spark, tables_dir), target_dir or new_work_dir(spark, "published-accounts"))
    return read_store_file(spark, path).select("email", "position", "entry")


SESSION_GAP_S = 30 * 60  # so long a quiet ends a session


def account_request_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each email's valid requests in sessions that 30 minutes of quiet
    separate, with counts per operation.

    Requests of one email in the same half hour of the clock always share a
    session, so they are counted together first.  What is then put in order per
    email is one row a half hour at most, however many requests it sends."""
    sent = F.col("sent_at")
    kinds = [F.count(F.when(F.col("op") == op, F.lit(1))).alias(f"n_{op}") for op in S.OPERATIONS]
    half_hours = (
        _valid(spark, tables_dir)
        .groupBy("email", F.floor(F.unix_micros(sent) / F.lit(SESSION_GAP_S * 1_000_000)).alias("half_hour"))
        .agg(F.min(sent).alias("first"), F.max(sent).alias("last"), *kinds)
    )
    in_order = Window.partitionBy("email").orderBy("half_hour")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = half_hours.withColumn("starts", F.coalesce(quiet >= SESSION_GAP_S * 1_000_000, F.lit(True)).cast("int"))
    sessions = starts.withColumn("session", F.sum("starts").over(in_order))
    counts = [f"n_{op}" for op in S.OPERATIONS]
    return (
        sessions.groupBy("email", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), *[F.sum(c).alias(c) for c in counts])
        .select("email", "session_start", "session_end", *counts, sum(F.col(c) for c in counts).alias("n_requests"))
    )


# The same sessions in DuckDB, request by request.
ACCOUNT_REQUEST_SESSIONS_SQL = f"""
WITH valid AS (
  SELECT v.email, v.op, v.seq, r.sent_at FROM ({S.VALIDATED_REQUESTS_SQL}) v
  JOIN (SELECT DISTINCT seq, sent_at FROM account_requests) r USING (seq) WHERE v.valid
),
gaps AS (
  SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY email ORDER BY sent_at, seq) < INTERVAL 30 MINUTE AS goes_on FROM valid
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY email ORDER BY sent_at, seq) AS session FROM gaps
)
SELECT email, min(sent_at) AS session_start, max(sent_at) AS session_end,
  count(*) FILTER (WHERE op = 'login') AS n_login, count(*) FILTER (WHERE op = 'register') AS n_register,
  count(*) FILTER (WHERE op = 'update') AS n_update, count(*) FILTER (WHERE op = 'delete') AS n_delete, count(*) AS n_requests
FROM numbered GROUP BY email, session
"""


def account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts inserted, deleted or changed by the log."""
    before = _stored(spark, tables_dir).select("email", F.col("password").alias("p0"), F.col("username").alias("u0"))
    after = replay_log(spark, tables_dir)[1].select("email", F.col("password").alias("p1"), F.col("username").alias("u1"))
    both = before.join(after, "email", "full_outer")
    change = (
        F.when(F.col("p0").isNull(), F.lit("inserted"))
        .when(F.col("p1").isNull(), F.lit("deleted"))
        .when((F.col("p0") != F.col("p1")) | (F.col("u0") != F.col("u1")), F.lit("updated"))
    )
    return both.select("email", change.alias("change")).where(F.col("change").isNotNull())


def request_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the log fared: outcomes counted by operation, code and message."""
    outcomes = replay_log(spark, tables_dir)[0]
    return outcomes.groupBy("op", "code", "message").agg(F.count(F.lit(1)).alias("n"))


def login_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per email, the longest run of consecutive failed logins during replay
    (a success ends a run; other operations do not)."""
    outcomes = replay_log(spark, tables_dir)[0]
    logins = outcomes.where((F.col("op") == "login") & F.col("email").isNotNull() & (F.col("code") != A.INVALID_REQUEST_CODE))
    # a run is the failures sharing the number of successes seen so far
    runs = prefix_scan(
        logins.select("seq", "email", "code"),
        ["email"],
        "seq",
        [Agg("n_success", "sum", F.when(F.col("code") == 200, 1).otherwise(0).cast("bigint"))],
    )
    failed = runs.where(F.col("code") != 200)
    per_run = failed.groupBy("email", "n_success").agg(F.count(F.lit(1)).alias("run"))
    longest = per_run.groupBy("email").agg(F.max("run").cast("int").alias("longest_run"), F.sum("run").alias("failed"))
    totals = logins.groupBy("email").agg(F.count(F.lit(1)).alias("logins"))
    return longest.join(totals, "email").select("email", "longest_run", F.col("failed").cast("bigint"), "logins")


def username_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames (other than '') held by two or more accounts after replay."""
    table = replay_log(spark, tables_dir)[1]
    return (
        table.where(F.col("username") != "")
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("n_accounts"), F.min("email").alias("first_email"))
        .where(F.col("n_accounts") >= 2)
    )


def utc_day(ts) -> "F.Column":
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_request_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of sending and operation ('invalid' for rejected
    requests): requests and successes in the replayed log."""
    outcomes = replay_log(spark, tables_dir)[0].select("seq", "status")
    checked = S.checked_requests(spark, tables_dir).select(
        "seq", F.when(F.col("valid"), F.col("op")).otherwise(F.lit("invalid")).alias("op"), utc_day(F.col("sent_at")).alias("day")
    )
    joined = checked.join(outcomes, "seq", "left")
    return joined.groupBy("day", "op").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == "success", F.lit(1))).alias("n_success")
    )


def late_request_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose outcome differs between send order (seq) and arrival
    order (loaded_at, seq)."""
    by_seq = replay_log(spark, tables_dir)[0].select("seq", "email", F.col("code").alias("code_by_seq"), F.col("message").alias("m1"))
    by_arrival = replay_log(spark, tables_dir, by_arrival=True)[0].select(
        "seq", F.col("code").alias("code_by_arrival"), F.col("message").alias("m2")
    )
    both = by_seq.join(by_arrival, "seq")
    differs = (F.col("code_by_seq") != F.col("code_by_arrival")) | ~F.col("m1").eqNullSafe(F.col("m2"))
    return both.where(differs).select("seq", "email", "code_by_seq", "code_by_arrival")


load_account_store = S.load_account_store
account_store_integrity = S.account_store_integrity
write_account_store = S.write_account_store
validate_account_requests = S.validate_account_requests
ingest_account_requests = S.ingest_account_requests
