"""Compaction of the run store: readers and later runs see the same before, during and after it."""

from __future__ import annotations

from paytally.operators.stats import wallet_payers
from paytally.plans import cycle
from paytally.plans.store import new_state_dir
from tests.compare import spark_rows
from tests.golden import write_tables


def seen(store):
    at = store.committed_batch()
    return [sorted(spark_rows(df), key=repr) for df in (store.ledger(at), store.leaderboard(at), store.payers(at))] + [store.cursor(at)]


def test_readers_and_later_runs_see_no_difference(spark, tmp_path):
    folder, state = write_tables(spark, str(tmp_path / "t")), new_state_dir(spark, "runs")
    whole = seen(cycle.run_cycle(spark, folder, new_state_dir(spark, "runs")).store)
    for until in (110, 150, 199):
        store = cycle.run_cycle(spark, folder, state, until_block=until).store
    before, old = seen(store), [sorted(spark_rows(store.ledger(b)), key=repr) for b in (1, 2)]
    assert not store.compact(stop_after="rows") and not store.segments(3) and seen(store) == before
    assert store.compact() and [(s.first_batch, s.last_batch) for s in store.segments(3)] == [(1, 3)] and seen(store) == before
    assert not store.compact() and seen(store) == before
    # the state of an earlier batch can still be read
    assert [sorted(spark_rows(store.ledger(b)), key=repr) for b in (1, 2)] == old
    run = cycle.run_cycle(spark, folder, state)
    assert run.window.from_block == 200 and seen(store) == whole
    assert cycle.run_backfill(spark, folder, state, 1, 200).added().count() == 1  # a payment below the first cursor
    before = seen(store)
    assert store.compact() and seen(store) == before
    assert before[2] == sorted(spark_rows(wallet_payers(store.ledger(5))), key=repr)
    assert sum(s.n_rows for s in store.segments(5)) == len(before[0]) and len(store.segments(5)) <= 2
