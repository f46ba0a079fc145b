"""Account store parsing, request validation, batch changes and replay,
against the service's own cases and a sequential model.  Emails, passwords
and usernames here are made up for the tests."""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sightline.operators import accounts as A
from sightline.plans import accounts as P
from sightline.sources import accounts as S
from sightline.sources.tables import ACCOUNT_REQUESTS

T0 = datetime(2026, 1, 1)
SEED = ("test@example.com", "password123", "TestUser")


def _store(spark, users):
    return spark.createDataFrame(users, "email string, password string, username string")


def _requests(spark, rows):
    """rows: (seq, op, email, password, new_password, username)"""
    full = [(*r, T0 + timedelta(seconds=r[0]), T0 + timedelta(seconds=r[0])) for r in rows]
    return spark.createDataFrame(full, ACCOUNT_REQUESTS)


def _codes(df):
    return {r.seq: (r.code, r.message) for r in df.collect()}


def test_service_cases(spark):
    seeded, empty = _store(spark, [SEED]), _store(spark, [])
    login = _requests(spark, [(1, "login", SEED[0], "password123", None, None)])
    assert _codes(A.check_logins(login, seeded)) == {1: (200, "Login Success.")}
    assert _codes(A.check_logins(login, empty)) == {1: (400, "User not Found.")}
    wrong = _requests(spark, [(1, "login", SEED[0], "wrongpassword", None, None)])
    assert _codes(A.check_logins(wrong, seeded)) == {1: (400, "Invalid ID/PW")}
    register = _requests(spark, [(1, "register", *SEED[:2], None, SEED[2])])
    out, table = A.register(register, empty)
    assert _codes(out) == {1: (201, "User registration success.")}
    assert [tuple(r) for r in table.collect()] == [SEED]
    assert _codes(A.register(register, seeded)[0]) == {1: (400, "User already Exists.")}
    delete = _requests(spark, [(1, "delete", SEED[0], None, None, None)])
    out, table = A.delete(delete, seeded)
    assert [(r.code, r.message, r.username) for r in out.collect()] == [(200, "User Deletion Success.", "TestUser")]
    assert table.count() == 0
    assert _codes(A.delete(delete, empty)[0]) == {1: (404, "User not Found.")}
    update = _requests(spark, [(1, "update", SEED[0], None, "newpassword123", None)])
    out, table = A.update_passwords(update, seeded)
    assert [(r.code, r.password) for r in out.collect()] == [(200, "newpassword123")]
    assert [tuple(r) for r in table.collect()] == [(SEED[0], "newpassword123", SEED[2])]
    assert _codes(A.update_passwords(update, empty)[0]) == {1: (404, "User not Found.")}


def test_replay_sequence_on_one_email(spark):
    e = "a@example.com"
    log = _requests(spark, [
        (1, "register", e, "pa", None, "A"),
        (2, "register", e, "pb", None, "B"),
        (3, "update", e, None, "pc", None),
        (4, "delete", e, None, None, None),
        (5, "login", e, "pc", None, None),
        (6, "register", e, "pd", None, "C"),
    ])
    out, table = A.replay(log, _store(spark, []))
    assert [c for _, (c, _) in sorted(_codes(out).items())] == [201, 400, 200, 200, 400, 201]
    assert [tuple(r) for r in table.collect()] == [(e, "pd", "C")]


def _model(store, requests):
    state = {e: (p, u) for e, p, u in store}
    out = {}
    for seq, op, email, pw, new_pw, name in sorted(requests):
        cur = state.get(email)
        if op == "login":
            out[seq] = (400, None) if cur is None else ((400, None) if cur[0] != pw else (200, cur[1]))
        elif op == "register":
            if cur is None:
                state[email] = (pw, name)
                out[seq] = (201, name)
            else:
                out[seq] = (400, None)
        elif op == "update":
            if cur is None:
                out[seq] = (404, None)
            else:
                state[email] = (new_pw, cur[1])
                out[seq] = (200, cur[1])
        else:
            if cur is None:
                out[seq] = (404, None)
            else:
                del state[email]
                out[seq] = (200, cur[1])
    return out, state


def test_random_replay_matches_sequential_model(spark, monkeypatch):
    rng = random.Random(5)
    emails = [f"u{i}@example.com" for i in range(6)]
    store = [(e, rng.choice(["p1", "p2"]), rng.choice(["n1", "n2", ""])) for e in emails[:3]]
    requests = []
    for seq in rng.sample(range(10_000), 400):
        op = rng.choice(["login", "register", "update", "delete"])
        requests.append((seq, op, rng.choice(emails), rng.choice(["p1", "p2", "p3", ""]), rng.choice(["p1", "p3"]),
                         rng.choice(["n1", "n3", ""])))
    # narrow blocks so the scans carry state across many blocks per email
    monkeypatch.setattr(A, "DEFAULT_BLOCK_WIDTH", 97)
    out, table = A.replay(_requests(spark, requests), _store(spark, store))
    want_out, want_state = _model(store, requests)
    assert {r.seq: (r.code, r.username) for r in out.collect()} == want_out
    assert {r.email: (r.password, r.username) for r in table.collect()} == want_state


def test_history_gives_the_table_after_any_request(spark, monkeypatch):
    rng = random.Random(9)
    emails = [f"u{i}@example.com" for i in range(5)]
    store = [(e, "p1", "n1") for e in emails[:3]]
    requests = [
        (seq, rng.choice(["login", "register", "update", "delete"]), rng.choice(emails), rng.choice(["p1", "p2"]),
         rng.choice(["p1", "p3"]), rng.choice(["n1", "n2"]))
        for seq in sorted(rng.sample(range(5_000), 200))
    ]
    monkeypatch.setattr(A, "DEFAULT_BLOCK_WIDTH", 97)
    states = A.history(_requests(spark, requests), _store(spark, store)).collect()
    for n in range(0, len(requests) + 1, 10):
        at = requests[n - 1][0] if n else -1
        now = [r for r in states if (r.from_seq is None or r.from_seq <= at) and (r.to_seq is None or r.to_seq > at)]
        want = _model(store, requests[:n])[1]
        assert len(now) == len(want) and {r.email: (r.password, r.username) for r in now} == want
    for email in emails:
        mine = sorted((r for r in states if r.email == email), key=lambda r: r.version_no)
        assert [r.version_no for r in mine] == list(range(1, len(mine) + 1))
        for a, b in zip(mine, mine[1:]):
            assert a.to_seq <= b.from_seq
            assert a.to_seq < b.from_seq or (a.password, a.username) != (b.password, b.username)


def test_batch_changes_are_saved(spark, tables):
    rec = {"email": "a@x.com", "password": "p", "username": "n"}
    log = [(1, "register", "b@x.com", "q", None, "m"), (2, "update", "a@x.com", None, "new", None), (3, "delete", "a@x.com", None, None, None)]
    d = tables(
        account_store=_store_rows([json.dumps({"a@x.com": rec})]),
        account_requests=[(*r, T0 + timedelta(seconds=r[0]), T0 + timedelta(seconds=r[0])) for r in log],
    )
    old, new = ("a@x.com", "p", "n"), ("b@x.com", "q", "m")
    for job, want in (
        (P.register_accounts, {old, new}), (P.update_passwords, {("a@x.com", "new", "n")}), (P.delete_accounts, set()),
        (P.upsert_accounts, {old, new}), (P.account_history, {new}),
    ):
        job(spark, d)
        assert {tuple(r) for r in P.saved_accounts(spark).collect()} == want


def _store_rows(bodies):
    return [(i, f"users-{i}.json", b, T0 + timedelta(days=i)) for i, b in enumerate(bodies)]


def test_store_parsing_rules(spark, tables):
    def rec(e, p="pw", u="name"):
        return {"email": e, "password": p, "username": u}

    body1 = (
        '{"a@x.com": ' + json.dumps(rec("a@x.com", "old")) + ', "a@x.com": ' + json.dumps(rec("a@x.com", "new"))
        + ', "b@x.com": {}, "c@x.com": {"email": "c@x.com", "password": "p"}, "d@X.com": '
        + json.dumps(rec("d@x.com")) + ', "e@x.com": ' + json.dumps(rec("e@x.com", "e1")) + "}"
    )
    body2 = "{" + '"e@x.com": ' + json.dumps(rec("e@x.com", "e2")) + ', "f@x.com": ' + json.dumps(rec("f@x.com", "한")) + "}"
    d = tables(account_store=_store_rows([body1, body2, None, '{"broken": ', "{}"]))
    accounts = {r.email: (r.password, r.username) for r in P.load_account_store(spark, d).collect()}
    assert accounts == {"a@x.com": ("new", "name"), "e@x.com": ("e2", "name"), "f@x.com": ("한", "name")}
    integrity = {r.reason: r.n for r in P.account_store_integrity(spark, d).collect()}
    assert integrity == {"null_body": 1, "invalid_json": 1, "empty_record": 1, "missing_field": 1, "key_mismatch": 1,
                         "duplicate_key": 1, "multi_file": 1}


def test_store_write_round_trip(spark):
    accounts = _store(spark, [("a@x.com", "p\"1", "이름"), ("b@x.com", "", ""), ("c@x.com", "p", "n")])
    for n_files in (1, 3):
        bodies = S.store_bodies(accounts, n_files).collect()
        parsed = {}
        for row in bodies:
            doc = json.loads(row.body)
            assert len(doc) == row.n_accounts
            for key, value in doc.items():
                assert key not in parsed
                parsed[key] = (value["password"], value["username"])
        assert parsed == {r.email: (r.password, r.username) for r in accounts.collect()}
    assert S.store_bodies(accounts, 1).first().store_path == "users.json"


def test_request_validation(spark):
    rows = [
        (1, "login", "Mixed.Case@Example.COM", "p", None, None),
        (2, "LOGIN", "a@b.com", "p", None, None),
        (3, None, "a@b.com", None, None, None),
        (4, "delete", None, None, None, None),
        (5, "delete", "a b@c.com", None, None, None),
        (6, "delete", "a@@c.com", None, None, None),
        (7, "delete", "@c.com", None, None, None),
        (8, "delete", "a.@c.com", None, None, None),
        (9, "delete", "a@c", None, None, None),
        (10, "delete", "a@-c.com", None, None, None),
        (11, "register", "a@c.com", "p", None, None),
        (12, "register", "a@c.com", "", None, ""),
        (13, "update", "a@c.com", "p", None, None),
        (14, "delete", "a..b@c.com", None, None, None),
        (14, "delete", "a..b@c.com", None, None, None),
    ]
    got = {r.seq: (r.email, r.valid, r.reason) for r in S.validate_requests(S.distinct_requests(_requests(spark, rows))).collect()}
    assert got == {
        1: ("Mixed.Case@example.com", True, None),
        2: (None, False, "unknown_op"),
        3: (None, False, "unknown_op"),
        4: (None, False, "missing_email"),
        5: (None, False, "invalid_email"),
        6: (None, False, "invalid_email"),
        7: (None, False, "invalid_email"),
        8: (None, False, "invalid_email"),
        9: (None, False, "invalid_email"),
        10: (None, False, "invalid_email"),
        11: (None, False, "missing_field"),
        12: ("a@c.com", True, None),
        13: (None, False, "missing_field"),
        14: (None, False, "invalid_email"),
    }


def test_hot_email_batch_checks(spark):
    hot = "hot@example.com"
    rows = [(i, "login", hot, "p" if i % 3 else "x", None, None) for i in range(1, 400)]
    rows += [(1000 + i, "register", f"r{i % 7}@example.com", "p", None, "n") for i in range(50)]
    req = _requests(spark, rows)
    store = _store(spark, [(hot, "p", "H")])
    logins = _codes(A.check_logins(req, store))
    assert sum(1 for c, _ in logins.values() if c == 200) == sum(1 for i in range(1, 400) if i % 3)
    regs = A.register(req, store)[0].collect()
    assert sum(1 for r in regs if r.code == 201) == 7
    assert A.lookup(req, store).where(F.col("found")).count() == 399


def _brute_force_store(bodies):
    """Integrity counts and usable accounts by a direct walk over the bodies."""
    counts, usable = {}, {}

    def bump(reason, n=1):
        counts[reason] = counts.get(reason, 0) + n

    for shard, saved, body in bodies:
        if body is None:
            bump("null_body")
            continue
        try:
            pairs = json.loads(body, object_pairs_hook=lambda p: p)
        except ValueError:
            bump("invalid_json")
            continue
        if not isinstance(pairs, list):
            bump("invalid_json")
            continue
        last = {}
        for key, value in pairs:
            if key in last:
                bump("duplicate_key")
            last[key] = value
        for key, value in last.items():
            rec = dict(value) if isinstance(value, list) else None
            if rec == {}:
                bump("empty_record")
            elif rec is None or not all(isinstance(rec.get(f), str) for f in ("email", "password", "username")):
                bump("missing_field")
            elif rec["email"] != key:
                bump("key_mismatch")
            else:
                usable.setdefault(key, []).append(((saved, shard), rec["password"], rec["username"]))
    multi = sum(1 for v in usable.values() if len(v) > 1)
    if multi:
        counts["multi_file"] = multi
    accounts = {k: max(v)[1:] for k, v in usable.items()}
    return counts, accounts


def test_store_rules_on_the_saved_files(spark, data_dir):
    import os

    import duckdb

    folder = os.path.join(data_dir, "sf0.1")
    bodies = duckdb.sql(
        f"SELECT shard_id, saved_at, body FROM read_parquet('{folder}/account_store.parquet')"
    ).fetchall()
    counts, accounts = _brute_force_store(bodies)
    assert {r.reason: r.n for r in P.account_store_integrity(spark, folder).collect()} == counts
    assert {r.email: (r.password, r.username) for r in P.load_account_store(spark, folder).collect()} == accounts


def test_very_long_addresses(spark):
    """Addresses made up for the test; long dotted ones are read to their end."""
    emails = ["a@" + "b." * 50_000 + "com", "a." * 50_000 + "b@c.com", "a@" + "b." * 50_000, "a" * 100_000, "a@" + "b-" * 50_000 + ".com"]
    requests = [(k, "delete", email, None, None, None, None, None) for k, email in enumerate(emails)]
    checked = S.validate_requests(spark.createDataFrame(requests, ACCOUNT_REQUESTS)).orderBy("seq").collect()
    assert [r.valid for r in checked] == [True, True, False, False, False]
