"""Account store files and the account request log.

The account service keeps all accounts in one JSON object keyed by email,
``{email: {"email", "password", "username"}}``, rewritten on every change.
Here the saved files are a table (``account_store``: one body per file) and
the working form is a DataFrame with one row per email.

* ``parse_store_files`` reads every body in parallel (a file cannot be split,
  so one body is one task's unit of work) keeping the position of each key,
  so a key given twice keeps its last occurrence.
* ``load_account_store`` applies the usability rules and resolves an email
  found in several files by the latest save.
* ``store_bodies`` renders the account table as keyed JSON bodies, spread
  over a bounded number of accounts per file.
* ``validate_requests`` checks each request log row: operation, email and the
  fields its operation needs.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.materialize import write_through
from sightline.sources.tables import read_table

# --- store files --------------------------------------------------------------

STORE_ENTRIES = T.StructType([
    T.StructField("shard_id", T.LongType()),
    T.StructField("store_path", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("file_status", T.StringType()),  # null, null_body, invalid_json
    T.StructField("pos", T.IntegerType()),  # position of the key in the body
    T.StructField("key", T.StringType()),
    T.StructField("kind", T.StringType()),  # empty, object, other
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("complete", T.BooleanType()),  # email, password, username all strings
])


class _Pairs(list):
    """A JSON object as its ordered (key, value) pairs, duplicates kept."""


def _is_text(value) -> bool:
    """False for other types and for half surrogate pairs, which JSON can
    escape but no text can hold."""
    return isinstance(value, str) and _readable(value) == value


def _readable(text: str) -> str:
    return text.encode("utf-8", "replace").decode()


def _store_entry_batches(batches):
    names = STORE_ENTRIES.names
    for batch in batches:
        cols = {n: [] for n in names}
        take = []
        bodies = batch.column("body").to_pylist()

        def emit(row, status=None, pos=None, key=None, kind=None, email=None, password=None, username=None, complete=None):
            take.append(row)
            for n, v in (
                ("file_status", status), ("pos", pos), ("key", key), ("kind", kind), ("email", email),
                ("password", password), ("username", username), ("complete", complete),
            ):
                cols[n].append(v)

        for row, body in enumerate(bodies):
            if body is None:
                emit(row, "null_body")
                continue
            try:
                doc = json.loads(body, object_pairs_hook=_Pairs)
            except ValueError:
                emit(row, "invalid_json")
                continue
            if not isinstance(doc, _Pairs):
                emit(row, "invalid_json")
                continue
            if not doc:
                emit(row)
            for pos, (key, value) in enumerate(doc):
                if isinstance(value, _Pairs):
                    rec = dict(value)
                    fields = [rec.get(f) for f in ("email", "password", "username")]
                    strs = [v if _is_text(v) else None for v in fields]
                    complete = _is_text(key) and None not in strs
                    emit(row, None, pos, _readable(key), "empty" if not value else "object", *strs, complete)
                else:
                    emit(row, None, pos, _readable(key), "other", None, None, None, False)
        idx = pa.array(take, pa.int64())
        arrays = [batch.column(n).take(idx) for n in ("shard_id", "store_path", "saved_at")]
        arrays += [
            pa.array(cols["file_status"], pa.string()),
            pa.array(cols["pos"], pa.int32()),
            pa.array(cols["key"], pa.string()),
            pa.array(cols["kind"], pa.string()),
            pa.array(cols["email"], pa.string()),
            pa.array(cols["password"], pa.string()),
            pa.array(cols["username"], pa.string()),
            pa.array(cols["complete"], pa.bool_()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def parse_store_files(store: DataFrame) -> DataFrame:
    """One row per (file, key occurrence); files that are null, unparsable or
    empty give one row with ``pos`` null and their ``file_status``."""
    return store.select("shard_id", "store_path", "saved_at", "body").mapInArrow(_store_entry_batches, STORE_ENTRIES)


def judge_store_records(entries: DataFrame) -> DataFrame:
    """Per (file, key): the last occurrence, how often the key occurred, and
    the reject reason (null when usable)."""
    occ = entries.where(F.col("file_status").isNull() & F.col("pos").isNotNull())
    last = F.max_by(F.struct("kind", "email", "password", "username", "complete"), F.col("pos"))
    per_key = occ.groupBy("shard_id", "store_path", "saved_at", "key").agg(
        last.alias("rec"), F.count(F.lit(1)).alias("n_occurrences")
    )
    reason = (
        F.when(F.col("rec.kind") == "empty", F.lit("empty_record"))
        .when(~F.col("rec.complete"), F.lit("missing_field"))
        .when(F.col("rec.email") != F.col("key"), F.lit("key_mismatch"))
    )
    return per_key.select(
        "shard_id", "store_path", "saved_at", "key", "n_occurrences",
        F.col("rec.password").alias("password"), F.col("rec.username").alias("username"),
        reason.alias("reason"),
    )


def resolve_accounts(judged: DataFrame) -> DataFrame:
    """One row per usable email: the record from the latest saved file (ties:
    larger shard_id), and in how many files it was usable."""
    usable = judged.where(F.col("reason").isNull())
    best = F.max_by(F.struct("password", "username", "shard_id"), F.struct("saved_at", "shard_id"))
    return usable.groupBy(F.col("key").alias("email")).agg(best.alias("rec"), F.count(F.lit(1)).alias("n_files")).select(
        "email", F.col("rec.password").alias("password"), F.col("rec.username").alias("username"),
        F.col("rec.shard_id").alias("shard_id"), "n_files",
    )


def load_account_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed account table: email, password, username, shard_id."""
    store = read_table(spark, tables_dir, "account_store")
    return resolve_accounts(judge_store_records(parse_store_files(store))).drop("n_files")


def store_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: rejected files and records with their reason."""
    entries = parse_store_files(read_table(spark, tables_dir, "account_store"))
    files = entries.where(F.col("file_status").isNotNull()).select(
        "shard_id", "store_path", F.lit(None).cast("string").alias("key"), F.col("file_status").alias("reason")
    )
    records = judge_store_records(entries).where(F.col("reason").isNotNull()).select("shard_id", "store_path", "key", "reason")
    return files.unionByName(records)


def account_store_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per reason of unloadable files and records, duplicate keys and
    emails usable in more than one file."""
    entries = write_through(parse_store_files(read_table(spark, tables_dir, "account_store")), "store-entries")
    files = entries.where(F.col("file_status").isNotNull()).groupBy(F.col("file_status").alias("reason")).agg(
        F.count(F.lit(1)).alias("n")
    )
    judged = judge_store_records(entries)
    records = judged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    dups = judged.agg(F.sum(F.col("n_occurrences") - 1).alias("n")).select(F.lit("duplicate_key").alias("reason"), "n")
    multi = (
        resolve_accounts(judged)
        .where(F.col("n_files") >= 2)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("multi_file").alias("reason"), "n")
    )
    out = files.unionByName(records).unionByName(dups).unionByName(multi)
    return out.where(F.col("n") > 0).select("reason", F.col("n").cast("bigint").alias("n"))


SINGLE_STORE_NAME = "users.json"
MAX_ACCOUNTS_PER_FILE = 200_000


def store_bodies(accounts: DataFrame, n_files: int | None = None) -> DataFrame:
    """Render ``accounts`` (email, password, username) as keyed JSON bodies.

    Accounts are spread over ``n_files`` files by a hash of the email (by
    default enough files for at most about ``MAX_ACCOUNTS_PER_FILE`` each, so
    no single task gathers an unbounded body), named alike however many there
    are.  Asked for one file, the store is the single ``users.json``."""
    single = n_files == 1
    if n_files is None:
        n_files = max(1, math.ceil(accounts.count() / MAX_ACCOUNTS_PER_FILE))
    shard = F.pmod(F.xxhash64("email"), F.lit(n_files)) if n_files > 1 else F.lit(0)
    path = (
        F.lit(SINGLE_STORE_NAME)
        if single
        else F.format_string("users-%05d.json", shard)
    )
    rec = F.struct(F.col("email"), F.col("password"), F.col("username"))
    grouped = accounts.select(path.alias("store_path"), F.col("email"), rec.alias("rec")).groupBy("store_path").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.to_json(F.map_from_entries(F.collect_list(F.struct("email", "rec")))).alias("body"),
    )
    return grouped.select("store_path", "n_accounts", "body")


def write_account_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded account table rendered back as keyed JSON store bodies."""
    return store_bodies(load_account_store(spark, tables_dir).select("email", "password", "username"))


# --- request log ----------------------------------------------------------------

OPERATIONS = ("login", "register", "update", "delete")

# Email rule: no whitespace, one '@', a local part of dot-separated atoms of
# letters, digits and !#$%&'*+/=?^_`{|}~- (so no leading, trailing or double
# dot), and a domain of two or more dot-separated labels of letters, digits
# and '-', none empty or starting or ending with '-'.  Repeated groups are
# possessive, so that long addresses take no stack.
_LOCAL_ATOM = "[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
_DOMAIN_LABEL = "[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_REGEX = f"\\A{_LOCAL_ATOM}(?:\\.{_LOCAL_ATOM})*+@{_DOMAIN_LABEL}(?:\\.{_DOMAIN_LABEL})++\\z"


def normalised_email(c):
    """Lower-case the domain, keep the local part."""
    return F.concat(F.substring_index(c, "@", 1), F.lit("@"), F.lower(F.substring_index(c, "@", -1)))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq: re-delivered copies are identical rows."""
    return requests.dropDuplicates(["seq"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` (first failing check) and replace ``email``
    by its normalised form (null unless valid); ``raw_email`` keeps the sent
    value."""
    op = F.col("op")
    needed = (
        F.when(op == "login", F.col("password").isNotNull())
        .when(op == "register", F.col("password").isNotNull() & F.col("username").isNotNull())
        .when(op == "update", F.col("new_password").isNotNull())
        .otherwise(F.lit(True))
    )
    reason = (
        F.when(op.isNull() | ~op.isin(*OPERATIONS), F.lit("unknown_op"))
        .when(F.col("email").isNull(), F.lit("missing_email"))
        .when(~F.col("email").rlike(EMAIL_REGEX), F.lit("invalid_email"))
        .when(~needed, F.lit("missing_field"))
    )
    out = requests.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return out.withColumnRenamed("email", "raw_email").withColumn(
        "email", F.when(F.col("valid"), normalised_email(F.col("raw_email")))
    )


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log read with its declared schema, copies removed and
    each request validated."""
    return validate_requests(distinct_requests(read_table(spark, tables_dir, "account_requests")))


def validate_account_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_requests(spark, tables_dir).select("seq", "op", "email", "valid", "reason")


REQUEST_COLUMNS = ["seq", "op", "email", "password", "new_password", "username", "sent_at", "loaded_at"]


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_requests(spark, tables_dir).where("valid").select(*REQUEST_COLUMNS)


def ingest_account_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid requests with normalised emails."""
    return valid_requests(spark, tables_dir)


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invalid requests with their reason, as sent."""
    return (
        checked_requests(spark, tables_dir)
        .where(~F.col("valid"))
        .select("seq", "op", F.col("raw_email").alias("email"), "reason", "sent_at", "loaded_at")
    )


# The same validation stated in DuckDB SQL over the raw log (a view named
# account_requests), used to check the Spark job independently.
VALIDATED_REQUESTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM account_requests),
c AS (
  SELECT seq, op, email AS raw_email,
    CASE
      WHEN op IS NULL OR op NOT IN ('login', 'register', 'update', 'delete') THEN 'unknown_op'
      WHEN email IS NULL THEN 'missing_email'
      WHEN NOT regexp_full_match(email,
        '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+)*@[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)+')
        THEN 'invalid_email'
      WHEN (op = 'login' AND password IS NULL)
        OR (op = 'register' AND (password IS NULL OR username IS NULL))
        OR (op = 'update' AND new_password IS NULL) THEN 'missing_field'
    END AS reason
  FROM d
)
SELECT seq, op,
  CASE WHEN reason IS NULL THEN split_part(raw_email, '@', 1) || '@' || lower(split_part(raw_email, '@', 2)) END AS email,
  reason IS NULL AS valid, reason
FROM c
"""
