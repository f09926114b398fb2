"""Writing jobs against SQL statements of the state they leave."""

from __future__ import annotations

import pytest

from paytally.plans import catalog_sql, jobs
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = ["incremental_run", "incremental_leaderboard", "incremental_restart", "ledger_append", "cursor_advance",
        "backfill_run", "ledger_rebuild", "wallet_incremental_run", "address_repair", "fresh_start", "transfer_landing", "response_landing", "run_rejects",
        "arrival_run", "response_run", "store_compact", "ledger_reconcile", "payer_store"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, tables, name):
    d, con = tables
    df = getattr(jobs, name)(spark, d)
    assert_same(df, con, getattr(catalog_sql, name.upper()))


def test_landed_cycle_equals_raw_cycle(spark, sf001):
    con = duck(sf001)
    assert_same(jobs.incremental_run_on_landed(spark, sf001), con, catalog_sql.INCREMENTAL_RUN)
