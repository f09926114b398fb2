"""Every catalog query against its SQL statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from paytally.plans import catalog, catalog_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ORDERED = {"payments_by_provider", "leaderboard_ranked", "active_providers", "stale_providers",
           "recent_payments"}

QUERIES = [
    "registry_scan", "namespace_resolve", "provider_directory", "sender_allowlist", "account_lookup",
    "registry_paths", "tba_conflicts", "shared_wallets", "chain_head", "block_window", "sync_lag",
    "transfer_scan", "incoming_transfers", "verified_payments", "unverified_incoming", "payment_normalize",
    "ledger_validate", "ledger_dedup", "hash_collisions", "pending_transfers", "late_arrivals",
    "payments_by_provider", "ingest_funnel", "wallet_stats", "wallet_totals", "wallet_cursors",
    "address_normalize", "recent_payments", "schema_conform", "leaderboard_seed", "leaderboard_refresh",
    "leaderboard_upsert", "leaderboard_ranked", "active_providers", "stale_providers", "refresh_report",
    "leaderboard_audit", "wallet_drift", "deployment_status", "run_health", "run_overlaps",
    "response_classify", "failed_ranges", "fetch_plan", "response_landing", "rejected_polls",
    "quarantined_transfers", "unreadable_responses", "spending_tree", "leaderboard_history", "net_received",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, tables, name):
    d, con = tables
    df = getattr(catalog, name)(spark, d)
    assert_same(df, con, getattr(catalog_sql, name.upper()), ordered=name in ORDERED)
