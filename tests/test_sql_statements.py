"""Jobs that DuckDB SQL can state, compared with that SQL on the sf0.01 tables."""

import datetime as dt
import os

import duckdb
import pytest

from sightline.plans import accounts as account_plans
from sightline.plans import reports, visits
from sightline.sources import accounts, snapshots

CASES = [
    ("validate_account_requests", accounts.validate_account_requests, accounts.VALIDATED_REQUESTS_SQL),
    ("capture_arrival_delays", reports.capture_arrival_delays, reports.CAPTURE_ARRIVAL_DELAYS_SQL),
    ("place_catalog_coverage", reports.place_catalog_coverage, reports.PLACE_CATALOG_COVERAGE_SQL),
    ("ingest_page_snapshots", snapshots.ingest_page_snapshots, snapshots.INGESTED_SNAPSHOTS_SQL),
    ("attribute_page_revisits", visits.attribute_page_revisits, visits.PAGE_REVISIT_PLACES_SQL),
    ("account_request_sessions", account_plans.account_request_sessions, account_plans.ACCOUNT_REQUEST_SESSIONS_SQL),
]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_its_sql_statement(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("account_requests", "page_snapshots", "page_revisits", "places"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    got_df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=repr)
    assert got == want
