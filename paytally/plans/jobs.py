"""Writing jobs over one directory of input tables, each returning the state it leaves.

Every call writes under a fresh directory inside the session's checkpoint directory
(``spark.checkpoint.dir``, a shared location on a cluster) and reads its result back
from there, so the returned DataFrame is what a later reader of the job's output sees.
The input tables are never modified.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paytally.operators import ledger
from paytally.plans import cycle, feeds, maintenance
from paytally.plans.context import RunContext
from paytally.plans.store import LedgerStore, new_state_dir
from paytally.settings import RunSettings
from paytally.sources import landing, responses, schemas
from paytally.sources.tables import Tables

# Block range re-read by the backfill job: from the first block of 2024 to the cursor
# the older deployment left.
BACKFILL_FROM_BLOCK = 9_000_000
BACKFILL_TO_BLOCK = 11_592_000


def incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after one cycle over the block window: stored rows plus the run's new rows."""
    return cycle.run_cycle(spark, tables_dir, new_state_dir(spark)).ledger()


def incremental_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard one cycle leaves: seeded, then refreshed from the whole ledger."""
    return cycle.run_cycle(spark, tables_dir, new_state_dir(spark)).leaderboard()


def incremental_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after a cycle stopped right after its leaderboard write, then run again.

    The stopped attempt never wrote its cursor, so its partitions are ignored and the
    rerun overwrites them; the result equals an uninterrupted cycle.
    """
    state = new_state_dir(spark)
    try:
        cycle.run_cycle(spark, tables_dir, state, stop_after="leaderboard")
    except cycle.RunInterrupted:
        pass
    return cycle.run_cycle(spark, tables_dir, state).ledger()


def ledger_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger read back after writing one run's new rows twice to the run's own partition."""
    t = Tables(spark, tables_dir)
    store = LedgerStore(spark, new_state_dir(spark), t)
    ctx = RunContext(spark, t, materialize=True)
    w = ctx.window
    if not w.is_empty:
        added = ledger.ledger_dedup(ctx.accepted(w.from_block, w.to_block), store.ledger(0), ctx.settings.as_of)
        for _ in range(2):
            store.write("ledger", 1, added, schemas.LEDGER)
    return store.ledger(0).unionByName(store.new_rows(1))


def cursor_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor a cycle leaves, read back from the store."""
    result = cycle.run_cycle(spark, tables_dir, new_state_dir(spark))
    return result.store.cursor_frame(result.store.committed_batch())


def backfill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a backfill of blocks 9,000,000 to 11,592,000 adds to the ledger."""
    result = cycle.run_backfill(spark, tables_dir, new_state_dir(spark), BACKFILL_FROM_BLOCK, BACKFILL_TO_BLOCK)
    return result.added()


def ledger_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger rebuilt from every landed transfer, without prior state."""
    return cycle.rebuild_ledger(spark, tables_dir)


def wallet_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ledger rows of the per-wallet cycle."""
    return cycle.run_wallet_cycle(spark, tables_dir, new_state_dir(spark)).added()


def address_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired leaderboard, written with the repaired ledger to a new location."""
    t = Tables(spark, tables_dir)
    out = maintenance.repair_addresses(spark, t.stored_ledger, t.stored_leaderboard, new_state_dir(spark, "repair"))
    return out.leaderboard


def fresh_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reset leaderboard, written with an empty ledger and a zero cursor to a new location."""
    t = Tables(spark, tables_dir)
    return maintenance.fresh_start(spark, t.stored_leaderboard, new_state_dir(spark, "reset")).leaderboard


def transfer_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers stored once each, typed and partitioned by block bucket, read back."""
    raw = Tables(spark, tables_dir).transfers
    out = new_state_dir(spark, "landed")
    landing.write_landed(landing.transfer_landing(raw), os.path.join(out, "transfers"))
    landing.quarantined_transfers(raw).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return landing.read_landed(spark, os.path.join(out, "transfers")).select(*landing.LANDED_COLUMNS)


def incremental_run_on_landed(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """A cycle that reads the window from the landed, bucketed transfer table (partition-pruned)."""
    t = Tables(spark, tables_dir)
    out = new_state_dir(spark, "landed")
    landing.write_landed(landing.transfer_landing(t.transfers), os.path.join(out, "transfers"))
    landed = landing.read_landed(spark, os.path.join(out, "transfers"))
    return cycle.run_cycle(spark, t, new_state_dir(spark), settings, transfers=landed).ledger()


def response_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explorer answers landed as raw transfer rows, with outcomes, owed ranges and quarantine written."""
    raw = Tables(spark, tables_dir).responses
    return responses.land_responses(raw, new_state_dir(spark, "responses"))


def arrival_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after newly landed transfers were credited, however late they landed."""
    return feeds.run_arrivals(spark, tables_dir, new_state_dir(spark)).ledger()


def response_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after payments were credited straight from the explorer's answers."""
    return feeds.run_answers(spark, tables_dir, new_state_dir(spark)).ledger()


def payer_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of who has paid each wallet, as one cycle leaves it."""
    store = cycle.run_cycle(spark, tables_dir, new_state_dir(spark)).store
    store.start_payers(store.committed_batch())
    payers = store.payers(store.committed_batch())
    return spark.createDataFrame([], schemas.PAYERS) if payers is None else payers


def ledger_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stored payment agrees with the landed transfers; the corrected ledger is written beside it."""
    t = Tables(spark, tables_dir)
    return maintenance.reconcile_ledger(t.stored_ledger, t.stored_leaderboard, t.transfers, new_state_dir(spark, "reconcile")).report


#: Consecutive runs over which the compaction job spreads the block window.
RUNS_TO_COMPACT = 5


def store_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger read back after several consecutive cycles over the block window were merged."""
    state = new_state_dir(spark)
    w = RunContext(spark, tables_dir).window
    for run in range(1, RUNS_TO_COMPACT + 1):
        done = cycle.run_cycle(spark, tables_dir, state, until_block=w.from_block - 1 + (w.to_block - w.from_block + 1) * run // RUNS_TO_COMPACT)
    done.store.compact()
    return done.ledger()


def run_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates one cycle rejected, with the first failing rule, read back from the run store."""
    result = cycle.run_cycle(spark, tables_dir, new_state_dir(spark))
    rejects = result.store.rejects(result.store.committed_batch())
    if rejects is None:
        return spark.createDataFrame([], schemas.REJECTS)
    return rejects.select(*schemas.REJECTS.fieldNames())
