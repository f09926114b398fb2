"""The ledger cycle: one all-or-nothing run over a block window, and its variants.

A run resolves the chain head and the namespace first and fails before writing when
either is missing. It then reads the registry once (providers, allowed senders), finds
the verified payments of the window, and writes, in order: rejected head polls and
rejected candidates with their reasons, new ledger rows, the refreshed leaderboard, and
last the cursor, which commits the run (see ``paytally.plans.store``). A run log row
records every attempt.

* ``run_cycle``: the window after the cursor up to the head minus the finality buffer.
* ``run_backfill``: an explicit block range against today's registry; the cursor never moves back.
* ``run_wallet_cycle``: per-wallet resume points, no finality bound, any entry-owned account as sender.
* ``rebuild_ledger``: the whole ledger from every landed transfer, without prior state.
"""

from __future__ import annotations

import datetime as _dt
import traceback
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import leaderboard as lb
from paytally.functions import ascii_lower, utc_literal
from paytally.operators.joins import bounded_broadcast, is_small
from paytally.operators import ledger, stats
from paytally.operators.progress import BlockWindow, block_window, cursor_advance
from paytally.operators.transfers import one_per_seq, tracked, typed_transfers
from paytally.plans.context import RunContext
from paytally.plans.store import LedgerStore
from paytally.settings import RunSettings
from paytally.sources import schemas
from paytally.sources.landing import BLOCK_BUCKET_WIDTH
from paytally.sources.tables import Tables

WRITE_STEPS = ("rejects", "ledger", "leaderboard", "cursor")


class RunInterrupted(RuntimeError):
    """Raised by ``stop_after`` to rehearse a run stopped right after one of its writes."""


@dataclass
class RunResult:
    batch: int
    window: BlockWindow | None
    committed: bool
    store: LedgerStore

    def ledger(self) -> DataFrame:
        return self.store.ledger(self.store.committed_batch())

    def leaderboard(self) -> DataFrame:
        return self.store.leaderboard(self.store.committed_batch())

    def added(self) -> DataFrame:
        return self.store.new_rows(self.batch)


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _write_batch(store: LedgerStore, batch: int, ctx: RunContext, normalized: DataFrame, committed: int,
                 new_cursor: DataFrame, stop_after: str | None, seed: bool = True, answers: bool = False) -> None:
    """Write one batch in commit order; the cursor write commits it.

    With ``answers``, candidates come from explorer answers and are rejected by answer and position.
    """
    s = ctx.settings

    def step(name: str) -> None:
        if stop_after == name:
            raise RunInterrupted(f"stopped after writing {name}")

    # The candidates feed both the rejects and the ledger write; checkpointing them once
    # keeps the transfer scan and registry joins from running twice.
    if normalized.sparkSession.sparkContext.getCheckpointDir():
        normalized = normalized.checkpoint(eager=True)
    rejected = ledger.rejected_rows(normalized)
    if answers:
        rejected = rejected.select("seq.*", "provider_entry_namehash", "tx_hash", "reason")
        store.write("answer_rejects", batch, rejected, schemas.ANSWER_REJECTS)
    else:
        store.write("rejects", batch, rejected, schemas.REJECTS)
    step("rejects")
    prior = store.ledger(committed)
    added = ledger.ledger_dedup(ledger.accepted_rows(normalized), prior, s.as_of, winners_bound=s.broadcast_rows)
    store.write("ledger", batch, added, schemas.LEDGER)
    step("ledger")
    store.start_payers(committed)
    store.add_payers(batch)
    refreshed, paid = _refreshed_leaderboard(store, batch, committed, ctx, seed)
    store.write("paid_wallets", batch, paid, schemas.PAID_WALLETS)
    store.write("leaderboard", batch, refreshed, schemas.LEADERBOARD)
    step("leaderboard")
    store.write("cursor", batch, new_cursor, schemas.CURSOR)
    step("cursor")


def _refreshed_leaderboard(store: LedgerStore, batch: int, committed: int, ctx: RunContext,
                           seed: bool) -> tuple[DataFrame, DataFrame]:
    """The leaderboard after a batch, and the set of wallets the ledger has paid.

    Every row whose wallet the ledger has paid carries that wallet's statistics over the
    whole ledger and the run's time. When the previous batch of this store recorded its
    paid wallets, its leaderboard already holds exact statistics for all of them, so only
    wallets this batch paid, and wallets of providers listed by this batch, are
    re-aggregated; the other paid rows are only re-stamped. Statistics come from the stored
    table of wallets and payers, not from the ledger.
    """
    s = ctx.settings
    new = store.new_rows(batch)
    payers = store.payers(batch)
    base = store.leaderboard(committed, s.as_of)
    seeded = lb.leaderboard_seed(base, ctx.providers, s.as_of) if seed else base
    previous = store.paid_wallets(committed) if committed > 0 else None
    if previous is None:
        wallet_stats = stats.payer_stats(payers)
        refreshed = lb.leaderboard_refresh(seeded, wallet_stats, s.as_of).drop("matched")
        return refreshed, wallet_stats.select(F.col("to_address").alias("wallet_address"))
    touched = new.select(ascii_lower("to_address").alias("wallet_address"))
    listed = (seeded.join(base.select("provider_entry_namehash"), "provider_entry_namehash", "left_anti")
              .select(ascii_lower("wallet_address").alias("wallet_address")))
    redo = touched.unionByName(listed).distinct()
    redo_small = is_small(redo, s.broadcast_rows)
    part = stats.payer_stats(payers.join(bounded_broadcast(redo, redo_small), payers.to_address == F.col("wallet_address"), "left_semi"))
    paid = previous.unionByName(touched).distinct()
    refreshed = lb.leaderboard_refresh(seeded, part, s.as_of)
    was_paid = bounded_broadcast(previous.select(F.col("wallet_address").alias("_paid")), s.broadcast_rows)
    restamp = F.col("_paid").isNotNull() & ~F.col("matched")
    refreshed = (refreshed.join(was_paid, ascii_lower(refreshed.wallet_address) == was_paid._paid, "left")
                 .withColumn("updated_at", F.when(restamp, utc_literal(s.as_of)).otherwise(F.col("updated_at")))
                 .select(*schemas.LEADERBOARD_COLUMNS))
    return refreshed, paid


def _attempt(spark: SparkSession, store: LedgerStore, batch: int, body) -> bool:
    started = _now()
    try:
        body()
    except RunInterrupted:
        raise
    except Exception as exc:
        store.log_run(batch, started, False, "".join(traceback.format_exception(exc)))
        raise
    store.log_run(batch, started, True, None)
    return True


def run_cycle(spark: SparkSession, tables: Tables | str, state_dir: str, settings: RunSettings | None = None,
              stop_after: str | None = None, transfers: DataFrame | None = None,
              until_block: int | None = None) -> RunResult:
    """One ledger cycle over the window after the committed cursor.

    ``transfers`` may be a landed (typed, bucketed) table; by default the raw
    ``transfers`` input is read. With an empty window nothing is written. ``until_block``
    ends the window early and leaves the rest to later runs.
    """
    t = tables if isinstance(tables, Tables) else Tables(spark, tables)
    store = LedgerStore(spark, state_dir, t)
    committed = store.committed_batch()
    batch = committed + 1
    ctx = RunContext(spark, t, settings, materialize=True)
    s = ctx.settings
    result = RunResult(batch, None, False, store)

    def body():
        head = ctx.head
        ctx.namespace_hash  # fails before any write when the namespace is missing
        cursor, cursor_at = store.cursor(committed)
        window = block_window(cursor, head, s.buffer)
        if until_block is not None:
            window = BlockWindow(window.from_block, min(window.to_block, until_block))
        result.window = window
        if window.is_empty:
            return
        normalized = ctx.normalized(window.from_block, window.to_block, transfers)
        new_cursor = cursor_advance(spark, cursor, cursor_at, window, s.as_of)
        store.write("rejected_polls", batch, ctx.chain_polls.where(F.col("reason").isNotNull()).drop("height"),
                    schemas.REJECTED_POLLS)
        _write_batch(store, batch, ctx, normalized, committed, new_cursor, stop_after)
        result.committed = True

    _attempt(spark, store, batch, body)
    return result


def run_backfill(spark: SparkSession, tables: Tables | str, state_dir: str, from_block: int, to_block: int,
                 settings: RunSettings | None = None, transfers: DataFrame | None = None) -> RunResult:
    """Re-read blocks ``from_block``..``to_block`` against today's registry; add what the ledger lacks.

    Stored rows always win. The leaderboard is refreshed from the whole ledger and the
    cursor keeps its value, so it never decreases. ``transfers`` is as for ``run_cycle``.
    """
    t = tables if isinstance(tables, Tables) else Tables(spark, tables)
    store = LedgerStore(spark, state_dir, t)
    committed = store.committed_batch()
    batch = committed + 1
    ctx = RunContext(spark, t, settings, materialize=True)
    window = BlockWindow(from_block, to_block)
    result = RunResult(batch, window, False, store)

    def body():
        ctx.head
        ctx.namespace_hash
        cursor, cursor_at = store.cursor(committed)
        normalized = ctx.normalized(from_block, to_block, transfers)
        same_cursor = spark.createDataFrame([(cursor, cursor_at or ctx.settings.as_of)], schemas.CURSOR)
        _write_batch(store, batch, ctx, normalized, committed, same_cursor, None)
        result.committed = True

    _attempt(spark, store, batch, body)
    return result


def rebuild_ledger(spark: SparkSession, tables: Tables | str, settings: RunSettings | None = None) -> DataFrame:
    """The whole ledger from every landed transfer up to the head minus the buffer, as one batch.

    No prior state is used: the cursor is taken as 0 and the stored ledger as empty.
    """
    t = tables if isinstance(tables, Tables) else Tables(spark, tables)
    ctx = RunContext(spark, t, settings)
    accepted = ctx.accepted(1, ctx.head - ctx.settings.buffer)
    return ledger.ledger_dedup(accepted, ctx.empty_ledger(), ctx.settings.as_of)


def wallet_candidates(ctx: RunContext, prior_ledger: DataFrame, transfers: DataFrame | None = None) -> DataFrame:
    """Normalized candidates of the per-wallet variant.

    Each provider wallet resumes one block past its highest stored payment (0 without
    one), with no finality bound; any entry-owned account is an accepted sender. Of a landed
    table, only buckets from the lowest resume point on are read. Copies are removed last,
    from the few transfers that are left.
    """
    s = ctx.settings
    cursors = stats.wallet_cursors(prior_ledger, ctx.providers, ctx.providers_small)
    t = tracked(typed_transfers(ctx.tables.transfers if transfers is None else transfers), s.contract, s.chain_id)
    if "block_bucket" in t.columns:
        lowest = cursors.agg(F.min("from_block")).first()[0]
        t = t.where(F.col("block_bucket") >= (lowest or 0) // BLOCK_BUCKET_WIDTH)
    # one resume point per provider wallet, so the providers' size decision applies
    c = bounded_broadcast(cursors.select(F.col("wallet_address").alias("_w"), F.col("from_block").alias("_from")),
                          ctx.providers_small)
    resumed = one_per_seq(t.join(c, (t.to_address == c._w) & (t.block_number >= c._from)).drop("_w", "_from"))
    incoming = ctx.incoming(resumed)
    return ledger.payment_normalize(ctx.verified(incoming, ctx.accounts, ctx.accounts_small))


def run_wallet_cycle(spark: SparkSession, tables: Tables | str, state_dir: str,
                     settings: RunSettings | None = None, transfers: DataFrame | None = None) -> RunResult:
    """Per-wallet cycle: new ledger rows per wallet resume point; upsert only paid providers.

    The block cursor is left as it is; a cursor row is still written to commit the batch.
    """
    t = tables if isinstance(tables, Tables) else Tables(spark, tables)
    store = LedgerStore(spark, state_dir, t)
    committed = store.committed_batch()
    batch = committed + 1
    ctx = RunContext(spark, t, settings, materialize=True)
    s = ctx.settings
    result = RunResult(batch, None, False, store)

    def body():
        ctx.namespace_hash
        prior = store.ledger(committed)
        normalized = wallet_candidates(ctx, prior, transfers).checkpoint(eager=True)
        store.write("rejects", batch, ledger.rejected_rows(normalized), schemas.REJECTS)
        added = ledger.ledger_dedup(ledger.accepted_rows(normalized), prior, s.as_of, winners_bound=s.broadcast_rows)
        store.write("ledger", batch, added, schemas.LEDGER)
        store.start_payers(committed)
        store.add_payers(batch)
        new = store.new_rows(batch)
        touched = ctx.providers.join(new.select(F.col("to_address").alias("wallet_address")).distinct(),
                                     "wallet_address", "left_semi")
        totals = stats.wallet_totals(prior.unionByName(new), touched, ctx.providers_small)
        upserted = lb.leaderboard_upsert(store.leaderboard(committed, s.as_of), touched, totals, s.as_of)
        store.write("leaderboard", batch, upserted, schemas.LEADERBOARD)
        # Only paid providers are up to date now. An empty set replaces one that a stopped run
        # may have left, and makes the next cycle aggregate the whole ledger.
        store.write("paid_wallets", batch, spark.createDataFrame([], schemas.PAID_WALLETS), schemas.PAID_WALLETS)
        store.write("cursor", batch, store.cursor_frame(committed, s.as_of), schemas.CURSOR)
        result.committed = True

    _attempt(spark, store, batch, body)
    return result
