"""Plan shapes: pushed filters, pruned buckets, no Python evaluation, no pairwise joins."""

from __future__ import annotations

import os

import pytest

from paytally.plans import catalog
from paytally.plans.context import RunContext
from paytally.plans.store import new_state_dir
from paytally.sources import landing
from paytally.sources.tables import Tables


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


REPORTS = ["registry_scan", "provider_directory", "sender_allowlist", "account_lookup", "tba_conflicts",
           "chain_head", "transfer_scan", "incoming_transfers", "verified_payments", "unverified_incoming",
           "ledger_validate", "ledger_dedup", "hash_collisions", "pending_transfers", "late_arrivals",
           "approx_unique_senders", "payments_by_provider", "ingest_funnel", "wallet_stats", "wallet_totals",
           "wallet_cursors", "leaderboard_refresh", "leaderboard_upsert", "leaderboard_audit", "wallet_drift",
           "run_health", "run_overlaps", "response_classify", "failed_ranges", "fetch_plan", "response_landing"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pairwise_join(spark, sf0001, name):
    text = plan_text(getattr(catalog, name)(spark, sf0001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text, f"{name} plans {op}"


def test_scan_filters_reach_parquet(spark, sf001):
    ctx = RunContext(spark, sf001)
    w = ctx.window
    text = plan_text(ctx.scanned(w.from_block, w.to_block))
    assert "PushedFilters: [IsNotNull(chain_id), IsNotNull(contract), EqualTo(chain_id,8453)]" in text
    providers = plan_text(ctx.providers)
    assert "EqualTo(parent_hash," in plan_text(catalog.provider_directory(spark, sf001)) or "InMemory" in providers


def test_landed_window_prunes_buckets(spark, sf001):
    raw = Tables(spark, sf001).transfers
    out = os.path.join(new_state_dir(spark, "plans"), "transfers")
    landing.write_landed(landing.transfer_landing(raw), out)
    landed = spark.read.parquet(out)
    ctx = RunContext(spark, sf001)
    w = ctx.window
    text = plan_text(ctx.scanned(w.from_block, w.to_block, landed))
    assert "PartitionFilters: [isnotnull(block_bucket" in text and "(block_bucket" in text
    assert "GreaterThanOrEqual(block_number," in text and "LessThanOrEqual(block_number," in text
    buckets = {r.block_bucket for r in landed.select("block_bucket").distinct().collect()}
    wanted = set(range(w.from_block // landing.BLOCK_BUCKET_WIDTH, w.to_block // landing.BLOCK_BUCKET_WIDTH + 1))
    assert wanted < buckets, "the window should need only some of the buckets"
