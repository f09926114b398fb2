"""The golden case: a hand-built registry and transfer set with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paytally.operators import reports
from paytally.plans import catalog, cycle
from paytally.plans.store import new_state_dir
from tests.golden import A, H, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_providers_and_senders(spark, golden):
    providers = {r.provider_entry_name: r for r in catalog.provider_directory(spark, golden).collect()}
    assert set(providers) == {"alpha.market.zeta", "beta.market.zeta", "gamma.market.zeta", "idle.market.zeta"}
    assert providers["alpha.market.zeta"].wallet_address == A("aa")
    senders = {r.tba: r.full_name for r in catalog.sender_allowlist(spark, golden).collect()}
    assert senders == {A("c1"): "market-wallet.n1.os", A("c2"): "market-wallet.n2.os"}


def test_window_and_matching_counts(spark, golden):
    w = catalog.block_window(spark, golden).first()
    assert (w.from_block, w.to_block, w.is_empty) == (100, 200, False)
    assert catalog.incoming_transfers(spark, golden).count() == 8
    assert catalog.verified_payments(spark, golden).count() == 6


def test_ledger_keeps_one_row_per_hash(spark, golden):
    rows = {r.tx_hash: r for r in catalog.ledger_dedup(spark, golden).collect()}
    assert set(rows) == {H("a1"), H("a2"), H("a3"), H("a7")}
    assert rows[H("a2")].value_usdc == Decimal("0.250000")
    assert rows[H("a7")].provider_entry_name == "beta.market.zeta"
    assert sum(r.value_usdc for r in rows.values()) == Decimal("9007199256.490993")
    collisions = catalog.hash_collisions(spark, golden).collect()
    assert [(c.tx_hash, c.transfer_count, c.kept_seq, c.lost_usdc) for c in collisions] == \
        [(H("a2"), 2, 2, Decimal("9.000000"))]


def test_leaderboard_after_a_cycle(spark, golden):
    run = cycle.run_cycle(spark, golden, new_state_dir(spark, "golden"))
    board = {r.provider_entry_name: r for r in run.leaderboard().collect()}
    big = Decimal("9007199254.740993")
    assert (board["beta.market.zeta"].total_usdc_received, board["beta.market.zeta"].transaction_count) == (big, 1)
    assert board["gamma.market.zeta"].total_usdc_received == big
    alpha = board["alpha.market.zeta"]
    assert (alpha.total_usdc_received, alpha.transaction_count, alpha.unique_sender_count) == \
        (Decimal("1.750000"), 3, 2)
    assert (alpha.first_transaction_at, alpha.last_transaction_at) == (dt.datetime(2024, 1, 1),
                                                                      dt.datetime(2024, 1, 1, 20))
    idle = board["idle.market.zeta"]
    assert (idle.total_usdc_received, idle.transaction_count, idle.first_transaction_at) == (Decimal(0), 0, None)
    stale = reports.stale_providers(run.leaderboard(), dt.datetime(2024, 1, 6, 4)).collect()
    assert [r.provider_id for r in stale] == ["p-alpha"]
    assert run.store.cursor(run.store.committed_batch())[0] == 200
    polls = spark.read.parquet(run.store.path("rejected_polls", run.batch)).collect()
    assert sorted((p.poll_id, p.reason) for p in polls) == [(2, "bad_result"), (3, "http_status")]


def test_a_later_head_adds_the_next_block(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), head_hex="0xd3")
    run = cycle.run_cycle(spark, folder, new_state_dir(spark, "golden"))
    alpha = [r for r in run.leaderboard().collect() if r.provider_id == "p-alpha"][0]
    assert (alpha.total_usdc_received, alpha.transaction_count) == (Decimal("3.750000"), 4)


def test_every_entry_owned_account_in_the_wallet_cycle(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), cursor=0)
    run = cycle.run_wallet_cycle(spark, folder, new_state_dir(spark, "golden"))
    alpha = [r for r in run.leaderboard().collect() if r.provider_id == "p-alpha"][0]
    # block 99 and the unfinal block 201 count too, and n1.os's account is accepted
    assert alpha.transaction_count == 6
    assert alpha.unique_sender_count == 3
