"""Keyed account changes driven by request tables.

The account service answers one request at a time against a JSON store; here
a whole table of requests is answered at once.  Batch operations check each
request against the stored accounts only; ``replay`` applies an ordered log
where each request sees every earlier change.

Replay needs no per-row loop.  For one email, after any register the account
exists and after any delete it does not, whether or not the request
succeeded; so whether the account existed before a request is the last
earlier register/delete (default: present in the store).  Registers succeed
when it did not exist, updates and deletes when it did, logins when it did and
the password matches the last one set by an earlier successful register or
update (default: the stored one).  Both steps are skew-safe prefix scans over
(email, seq blocks); the stored account is attached per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators.keyed import attach
from sightline.operators.materialize import write_through
from sightline.operators.scan import DEFAULT_BLOCK_WIDTH, Agg, prefix_scan

# Response codes and messages of the account service, exactly as it sends them.
LOGIN_SUCCESS = (200, "Login Success.")
LOGIN_UNKNOWN = (400, "User not Found.")
LOGIN_WRONG_PASSWORD = (400, "Invalid ID/PW")
REGISTER_SUCCESS = (201, "User registration success.")
REGISTER_TAKEN = (400, "User already Exists.")
DELETE_SUCCESS = (200, "User Deletion Success.")
DELETE_UNKNOWN = (404, "User not Found.")
UPDATE_SUCCESS = (200, "User password update success.")
UPDATE_UNKNOWN = (404, "User not Found.")
INVALID_REQUEST_CODE = 422


def seq_block(order: str = "seq") -> Column:
    return F.floor(F.col(order) / F.lit(DEFAULT_BLOCK_WIDTH))


def _stored(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "email", F.lit(True).alias("stored"), F.col("password").alias("stored_password"),
        F.col("username").alias("stored_username"),
    )


def with_stored(requests: DataFrame, accounts: DataFrame, block: Column | None = None) -> DataFrame:
    """Attach the stored account (``stored``, ``stored_password``,
    ``stored_username``) to every request of its email, skew-safe."""
    out = attach(requests, _stored(accounts), ["email"], block if block is not None else seq_block())
    return out.withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))


def _code_message(pairs) -> tuple[Column, Column]:
    """``pairs`` is a list of (condition, (code, message)); first match wins."""
    code = None
    msg = None
    for cond, (c, m) in pairs:
        code = F.when(cond, F.lit(c)) if code is None else code.when(cond, F.lit(c))
        msg = F.when(cond, F.lit(m)) if msg is None else msg.when(cond, F.lit(m))
    return code.cast("int"), msg


def lookup(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """seq, email, found, username: the stored account of each request's
    email, before any request takes effect (exact, case-sensitive match)."""
    r = with_stored(requests, accounts)
    return r.select("seq", "email", F.col("stored").alias("found"), F.col("stored_username").alias("username"))


def check_logins(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    logins = with_stored(requests.where(F.col("op") == "login"), accounts)
    code, msg = _code_message([
        (~F.col("stored"), LOGIN_UNKNOWN),
        (F.col("stored_password") != F.col("password"), LOGIN_WRONG_PASSWORD),
        (F.lit(True), LOGIN_SUCCESS),
    ])
    return logins.select("seq", "email", code.alias("code"), msg.alias("message"))


def _first_per_email(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with ``first`` (smallest seq of its email) and the stored
    account attached; the per-email minimum travels with the stored row."""
    first = requests.groupBy("email").agg(F.min("seq").alias("first_seq"))
    per_email = first.join(_stored(accounts), "email", "left")
    r = attach(requests, per_email, ["email"], seq_block())
    return r.withColumn("first", F.col("seq") == F.col("first_seq")).withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(False))
    )


def register(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of registers: the earliest request of an absent email
    inserts.  Returns (outcomes, new account table)."""
    r = _first_per_email(requests.where(F.col("op") == "register"), accounts)
    ok = F.col("first") & ~F.col("stored")
    code, msg = _code_message([(ok, REGISTER_SUCCESS), (F.lit(True), REGISTER_TAKEN)])
    outcomes = r.select("seq", "email", code.alias("code"), msg.alias("message"), ok.alias("_ok"), "password", "username")
    inserted = outcomes.where("_ok").select("email", "password", "username")
    table = accounts.select("email", "password", "username").unionByName(inserted)
    return outcomes.drop("_ok", "password", "username"), table


def update_passwords(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of updates: existing emails take the new password of
    their largest-seq update; nothing is inserted.  Returns (outcomes with
    the resulting password, new account table)."""
    updates = requests.where(F.col("op") == "update")
    latest = updates.groupBy("email").agg(F.max_by("new_password", "seq").alias("final_password"))
    per_email = latest.join(_stored(accounts), "email", "left")
    r = attach(updates, per_email, ["email"], seq_block()).withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
    code, msg = _code_message([(F.col("stored"), UPDATE_SUCCESS), (F.lit(True), UPDATE_UNKNOWN)])
    outcomes = r.select(
        "seq", "email", code.alias("code"), msg.alias("message"),
        F.when(F.col("stored"), F.col("final_password")).alias("password"),
    )
    table = accounts.join(latest, "email", "left").select(
        "email", F.coalesce(F.col("final_password"), F.col("password")).alias("password"), "username"
    )
    return outcomes, table


def delete(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of deletes: the first delete of a stored email removes
    it and returns it as it was; repeats are not found."""
    r = _first_per_email(requests.where(F.col("op") == "delete"), accounts)
    ok = F.col("first") & F.col("stored")
    code, msg = _code_message([(ok, DELETE_SUCCESS), (F.lit(True), DELETE_UNKNOWN)])
    outcomes = r.select("seq", "email", code.alias("code"), msg.alias("message"), F.when(ok, F.col("stored_username")).alias("username"))
    gone = requests.where(F.col("op") == "delete").select("email").distinct()
    table = accounts.join(gone, "email", "left_anti").select("email", "password", "username")
    return outcomes, table


def upsert(accounts: DataFrame, rows: DataFrame) -> DataFrame:
    """Whole-row replace or insert by email; the row with the largest seq
    wins unconditionally."""
    latest = rows.groupBy("email").agg(F.max_by(F.struct("password", "username"), "seq").alias("new"))
    merged = accounts.select("email", "password", "username").join(latest, "email", "full_outer")
    return merged.select(
        "email",
        F.when(F.col("new").isNotNull(), F.col("new.password")).otherwise(F.col("password")).alias("password"),
        F.when(F.col("new").isNotNull(), F.col("new.username")).otherwise(F.col("username")).alias("username"),
    )


# --- replay ------------------------------------------------------------------


def _replay_steps(requests: DataFrame, accounts: DataFrame, order: str, tie_breakers, block: Column) -> DataFrame:
    """Per valid request: existed, ok, password_set, username_set and the
    account's username after the request."""
    r = with_stored(requests, accounts, block)
    op = F.col("op")
    regdel = F.when(op == "register", F.lit(True)).when(op == "delete", F.lit(False))
    r = prefix_scan(r, ["email"], order, [Agg("last_regdel", "last", regdel, inclusive=False)], block=block, tie_breakers=tie_breakers)
    existed = F.coalesce(F.col("last_regdel"), F.col("stored"))
    r = r.withColumn("existed", existed)
    ok_pre = F.when(op == "register", ~F.col("existed")).otherwise(F.col("existed"))
    pw_set = F.when((op == "register") & ok_pre, F.col("password")).when((op == "update") & ok_pre, F.col("new_password"))
    un_set = F.when((op == "register") & ok_pre, F.col("username"))
    r = prefix_scan(
        r,
        ["email"],
        order,
        [Agg("password_before", "last", pw_set, inclusive=False), Agg("username_upto", "last", un_set, inclusive=True)],
        block=block,
        tie_breakers=tie_breakers,
    )
    current_pw = F.coalesce(F.col("password_before"), F.col("stored_password"))
    ok = F.when(op == "login", F.col("existed") & (current_pw == F.col("password"))).otherwise(ok_pre)
    return r.select(
        "seq", "op", "email", *[c for c in tie_breakers if c != "seq"], *([order] if order != "seq" else []),
        "existed", ok.alias("ok"), pw_set.alias("password_set"), un_set.alias("username_set"), current_pw.alias("old_password"),
        F.coalesce(F.col("username_upto"), F.col("stored_username")).alias("current_username"),
        "stored", "stored_password", "stored_username",
    )


def replay(
    requests: DataFrame,
    accounts: DataFrame,
    order: str = "seq",
    tie_breakers=(),
    block: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply valid ``requests`` (seq, op, email, password, new_password,
    username) in ``order`` to ``accounts`` (email, password, username).

    Returns (outcomes: seq, op, email, status, code, message, username; the
    account table afterwards)."""
    block = block if block is not None else seq_block(order)
    steps = write_through(_replay_steps(requests, accounts, order, list(tie_breakers), block), "replay")
    op = F.col("op")
    code, msg = _code_message([
        ((op == "login") & ~F.col("existed"), LOGIN_UNKNOWN),
        ((op == "login") & ~F.col("ok"), LOGIN_WRONG_PASSWORD),
        (op == "login", LOGIN_SUCCESS),
        ((op == "register") & F.col("ok"), REGISTER_SUCCESS),
        (op == "register", REGISTER_TAKEN),
        ((op == "update") & F.col("ok"), UPDATE_SUCCESS),
        (op == "update", UPDATE_UNKNOWN),
        ((op == "delete") & F.col("ok"), DELETE_SUCCESS),
        (op == "delete", DELETE_UNKNOWN),
    ])
    outcomes = steps.select(
        "seq", "op", "email",
        F.when(F.col("ok"), F.lit("success")).otherwise(F.lit("failure")).alias("status"),
        code.alias("code"), msg.alias("message"),
        F.when(F.col("ok"), F.col("current_username")).alias("username"),
    )
    order_key = F.struct(F.col(order), *[F.col(t) for t in tie_breakers])
    regdel = F.when(op == "register", F.lit(True)).when(op == "delete", F.lit(False))
    final = steps.groupBy("email").agg(
        F.max_by(regdel, F.when(regdel.isNotNull(), order_key)).alias("exists_after"),
        F.max_by("password_set", F.when(F.col("password_set").isNotNull(), order_key)).alias("last_password"),
        F.max_by("username_set", F.when(F.col("username_set").isNotNull(), order_key)).alias("last_username"),
    )
    merged = accounts.select("email", "password", "username").join(final, "email", "full_outer")
    exists = F.coalesce(F.col("exists_after"), F.col("password").isNotNull())
    table = merged.where(exists).select(
        "email",
        F.coalesce(F.col("last_password"), F.col("password")).alias("password"),
        F.coalesce(F.col("last_username"), F.col("username")).alias("username"),
    )
    return outcomes, table


def history(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every state each account has had, with valid ``requests`` applied to
    ``accounts`` in seq order: email, version_no (from 1), password, username,
    from_seq (null for the stored state) and to_seq (null while it lasts).

    A register opens a state, a delete closes one and a changed password does
    both.  A state ends at its email's next such request, found by a scan
    backwards in blocks, since one email may send a large share of them."""
    op = F.col("op")
    changes = (op == "register") | (op == "delete") | ((op == "update") & ~F.col("password_set").eqNullSafe(F.col("old_password")))
    steps = write_through(
        _replay_steps(requests, accounts, "seq", [], seq_block())
        .where(F.col("ok") & changes)
        .select("email", "seq", "stored", (op != "delete").alias("opens"), F.col("password_set").alias("password"), F.col("current_username").alias("username")),
        "account-changes",
    )
    numbered = prefix_scan(steps, ["email"], "seq", [Agg("n_opened", "sum", F.col("opens").cast("int"))], block=seq_block(), materialize_input=False)
    closed = prefix_scan(
        numbered.withColumn("back", -F.col("seq")), ["email"], "back",
        [Agg("to_seq", "last", F.col("seq"), inclusive=False)], block=seq_block("back"),
    )
    later = closed.where("opens").select(
        "email", (F.col("n_opened") + F.col("stored").cast("int")).cast("int").alias("version_no"),
        "password", "username", F.col("seq").alias("from_seq"), "to_seq",
    )
    first_change = steps.groupBy("email").agg(F.min("seq").alias("to_seq"))
    stored = accounts.join(first_change, "email", "left").select(
        "email", F.lit(1).alias("version_no"), "password", "username", F.lit(None).cast("long").alias("from_seq"), "to_seq"
    )
    return stored.unionByName(later)


def invalid_outcomes(checked: DataFrame) -> DataFrame:
    """Outcome rows of requests that failed validation: status failure, code
    422, the reject reason as message; they change nothing."""
    return checked.where(~F.col("valid")).select(
        "seq", "op", F.col("email"), F.lit("failure").alias("status"),
        F.lit(INVALID_REQUEST_CODE).cast("int").alias("code"), F.col("reason").alias("message"),
        F.lit(None).cast("string").alias("username"),
    )
