"""Run safety: failing before any write, restarts after each write, splits and replays."""

from __future__ import annotations


import pytest

from paytally.operators.registry import NamespaceNotFound
from paytally.plans import cycle
from paytally.plans.store import LedgerStore, new_state_dir
from paytally.settings import RunSettings
from paytally.sources.heads import NoValidHead
from paytally.sources.tables import Tables
from tests.compare import spark_rows
from tests.golden import ENTRIES, H, LANDED, write_tables


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_no_valid_head_fails_before_writing(spark, tmp_path):
    polls = [(1, 8453, 200, '{"jsonrpc":"2.0","error":{"message":"rate"}}', LANDED),
             (2, 84532, 200, '{"jsonrpc":"2.0","result":"0xff"}', LANDED)]
    folder = write_tables(spark, str(tmp_path / "t"), polls=polls)
    state = new_state_dir(spark, "runs")
    with pytest.raises(NoValidHead):
        cycle.run_cycle(spark, folder, state)
    store = LedgerStore(spark, state, Tables(spark, folder))
    assert store.committed_batch() == 0
    log = store.run_log().collect()
    assert [r.ok for r in log] == [False] and "no valid chain head" in log[0].error


def test_missing_namespace_names_the_level(spark, tmp_path):
    entries = [e for e in ENTRIES if e[3] != "market.zeta"]
    folder = write_tables(spark, str(tmp_path / "t"), entries=entries)
    with pytest.raises(NamespaceNotFound) as err:
        cycle.run_cycle(spark, folder, new_state_dir(spark, "runs"))
    assert err.value.missing_prefix == "market.zeta"
    entries = [e for e in ENTRIES if e[0] != H("01")]
    folder = write_tables(spark, str(tmp_path / "u"), entries=entries)
    with pytest.raises(NamespaceNotFound) as err:
        cycle.run_cycle(spark, folder, new_state_dir(spark, "runs"))
    assert err.value.missing_prefix == "zeta"


@pytest.mark.parametrize("step", cycle.WRITE_STEPS)
def test_restart_after_any_write_equals_one_run(spark, sf0001, step):
    whole = cycle.run_cycle(spark, sf0001, new_state_dir(spark, "runs"))
    state = new_state_dir(spark, "runs")
    try:
        cycle.run_cycle(spark, sf0001, state, stop_after=step)
    except cycle.RunInterrupted:
        pass
    again = cycle.run_cycle(spark, sf0001, state)
    assert _rows(again.ledger()) == _rows(whole.ledger())
    assert _rows(again.leaderboard()) == _rows(whole.leaderboard())
    assert again.store.cursor(again.store.committed_batch()) == whole.store.cursor(whole.store.committed_batch())


def test_consecutive_runs_equal_one_run(spark, sf001):
    """Splitting the block range into two runs, with the same registry, gives the same ledger."""
    whole = cycle.run_cycle(spark, sf001, new_state_dir(spark, "runs"))
    head = Tables(spark, sf001)
    from paytally.plans.context import RunContext
    ctx = RunContext(spark, head)
    mid = (ctx.window.from_block + ctx.window.to_block) // 2
    state = new_state_dir(spark, "runs")
    cycle.run_backfill(spark, sf001, state, ctx.window.from_block, mid)
    split = cycle.run_cycle(spark, sf001, state)
    cycle.run_backfill(spark, sf001, state, mid + 1, ctx.window.to_block)
    final = LedgerStore(spark, state, Tables(spark, sf001))
    assert _rows(final.ledger(final.committed_batch())) == _rows(whole.ledger())
    assert _rows(final.leaderboard(final.committed_batch())) == _rows(whole.leaderboard())
    assert split.committed


def test_empty_window_writes_nothing(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "t"), cursor=200)
    state = new_state_dir(spark, "runs")
    run = cycle.run_cycle(spark, folder, state)
    assert run.window.is_empty and not run.committed
    assert run.store.committed_batch() == 0
    assert run.ledger().count() == 0


def test_hot_wallet_and_sender_keep_every_payment(spark, tmp_path):
    """One provider wallet and one sender carry most rows; joins stay exact without broadcasts."""
    folder = write_tables(spark, str(tmp_path / "t"))
    settings = RunSettings(broadcast_rows=0)
    hot = cycle.run_cycle(spark, folder, new_state_dir(spark, "runs"), settings)
    cold = cycle.run_cycle(spark, folder, new_state_dir(spark, "runs"))
    assert _rows(hot.ledger()) == _rows(cold.ledger())
    assert _rows(hot.leaderboard()) == _rows(cold.leaderboard())


def test_many_small_runs_equal_one_run(spark, sf001):
    """Backfills over consecutive block slices, each a batch, end with one run's ledger and leaderboard."""
    from paytally.plans.context import RunContext
    whole = cycle.run_cycle(spark, sf001, new_state_dir(spark, "runs"))
    w = RunContext(spark, Tables(spark, sf001)).window
    state = new_state_dir(spark, "runs")
    step = (w.to_block - w.from_block) // 4 + 1
    lo = w.from_block
    while lo <= w.to_block:
        cycle.run_backfill(spark, sf001, state, lo, min(lo + step - 1, w.to_block))
        lo += step
    final = LedgerStore(spark, state, Tables(spark, sf001))
    assert final.committed_batch() == 4
    assert _rows(final.ledger(4)) == _rows(whole.ledger())
    assert _rows(final.leaderboard(4)) == _rows(whole.leaderboard())
