"""Named reports and lookups over one directory of input tables.

Each function takes a Spark session and the directory holding the input tables
(``entries``, ``notes``, ``transfers``, ``responses``, ``head_responses``, ``runs``,
``block_cursor``, ``stored_ledger``, ``stored_leaderboard``) and returns a lazy
DataFrame with the default run settings. Jobs that write state live in
``paytally.plans.cycle`` and ``paytally.plans.maintenance``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import leaderboard as lb
from paytally.operators import ledger, reconcile, registry, reports, rollups, stats, transfers
from paytally.operators.joins import bounded_broadcast
from paytally.operators.progress import window_frame
from paytally.plans.context import RunContext
from paytally.settings import RunSettings
from paytally.sources import heads, landing, responses
from paytally.sources.tables import Tables


def _ctx(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> RunContext:
    return RunContext(spark, Tables(spark, tables_dir), settings)


# registry ------------------------------------------------------------------------
def registry_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry.registry_scan(t.entries, t.notes)


def namespace_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return registry.namespace_row(spark, c.tables.entries, c.settings.namespace)


def provider_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).providers


def sender_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).senders


def account_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).accounts


def registry_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_paths(Tables(spark, tables_dir).entries)


def tba_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return registry.tba_conflicts(c.tables.entries, c.settings.sender_prefix)


def shared_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.shared_wallets(_ctx(spark, tables_dir).providers)


# chain head and window ---------------------------------------------------------------
def chain_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heads.chain_head(Tables(spark, tables_dir).head_responses)


def rejected_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-head polls that are not valid, with the reason they were rejected."""
    return heads.rejected_polls(Tables(spark, tables_dir).head_responses)


def block_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return window_frame(spark, c.window, c.cursor, c.head, c.settings.buffer)


def sync_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    row = heads.chain_head(c.chain_filter(c.tables.head_responses)).first()
    head = None if row is None else row.head_block
    return reports.sync_lag(spark, c.settings.chain_id, head, c.cursor, c.settings.buffer)


# transfers -----------------------------------------------------------------------
def transfer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return c.scanned(c.window.from_block, c.window.to_block).select(*transfers.RAW_TRANSFER_COLUMNS)


def incoming_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return c.incoming(c.scanned(c.window.from_block, c.window.to_block)).select(*transfers.INCOMING_COLUMNS)


def verified_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    inc = c.incoming(c.scanned(c.window.from_block, c.window.to_block))
    return c.verified(inc).select(*transfers.VERIFIED_COLUMNS)


def unverified_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    inc = c.incoming(c.scanned(c.window.from_block, c.window.to_block))
    return transfers.unverified_incoming(inc, c.senders, c.accounts, c.senders_small, c.accounts_small)


def payment_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return c.normalized(c.window.from_block, c.window.to_block)


def ledger_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return ledger.ledger_validate(c.normalized(c.window.from_block, c.window.to_block))


def ledger_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return ledger.ledger_dedup(c.accepted(c.window.from_block, c.window.to_block), c.tables.stored_ledger,
                               c.settings.as_of)


def hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return ledger.hash_collisions(c.accepted(c.window.from_block, c.window.to_block))


def pending_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    s = c.settings
    return transfers.pending_transfers(c.tables.transfers, c.providers, c.head, s.buffer, s.contract, s.chain_id,
                                       c.providers_small)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfers.late_arrivals(Tables(spark, tables_dir).transfers)


def quarantined_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transfers whose block number is not all digits, set aside by landing."""
    return landing.quarantined_transfers(Tables(spark, tables_dir).transfers)


def approx_unique_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfers.approx_unique_senders(Tables(spark, tables_dir).transfers)


def payments_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received totals per provider from raw registry and transfers, as a first run would find them.

    The cursor is taken as 0 and the stored ledger as empty, so every final block counts.
    """
    c = _ctx(spark, tables_dir)
    to_block = c.head - c.settings.buffer
    new = ledger.ledger_dedup(c.accepted(1, to_block), c.empty_ledger(), c.settings.as_of)
    # Every new row pays a provider wallet, so there are no more stats rows than providers.
    s = bounded_broadcast(stats.wallet_stats(new), c.providers_small)
    p = c.providers
    zero = F.lit(0).cast("bigint")
    return (p.join(s, p.wallet_address == s.to_address, "left")
            .select("provider_entry_namehash", "provider_entry_name", "provider_id",
                    F.coalesce("total_usdc", F.lit(0).cast("decimal(20,6)")).alias("total_usdc_received"),
                    F.coalesce("tx_count", zero).alias("transaction_count"),
                    F.coalesce("unique_senders", zero).alias("unique_sender_count"))
            .orderBy(F.desc("total_usdc_received"), "provider_entry_namehash"))


def net_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each provider keeps of its payments, less money its wallet sent back to payers."""
    c = _ctx(spark, tables_dir)
    s, to_block = c.settings, c.head - c.settings.buffer
    paid = ledger.ledger_dedup(c.accepted(1, to_block), c.empty_ledger(), s.as_of)
    return reconcile.net_received(paid, c.tables.transfers, c.providers, to_block, s.contract, s.chain_id, c.providers_small)


def ingest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    w = c.window
    scanned = c.scanned(w.from_block, w.to_block)
    inc = c.incoming(scanned)
    # Allowed senders always carry a name, so a left join marks the verified rows, and
    # unverified rows fail validation on the missing name: accepted rows are exactly the
    # rows with no reason.
    senders = bounded_broadcast(c.senders.select(F.col("tba").alias("_tba"), F.col("full_name").alias("from_entry_name")),
                                c.senders_small)
    flagged = inc.join(senders, inc.from_address == senders._tba, "left").drop("_tba")
    candidates = ledger.with_reason(ledger.payment_normalize(flagged))
    accepted = candidates.where(F.col("reason").isNull()).drop("reason")
    added = ledger.ledger_dedup(accepted, c.tables.stored_ledger, c.settings.as_of, keep_keys=True)
    return reports.ingest_funnel(c.providers, scanned, candidates, added)


# ledger statistics -------------------------------------------------------------------
def wallet_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.wallet_stats(Tables(spark, tables_dir).stored_ledger)


def wallet_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return stats.wallet_totals(c.tables.stored_ledger, c.providers, c.providers_small)


def wallet_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return stats.wallet_cursors(c.tables.stored_ledger, c.providers, c.providers_small)


def address_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.address_normalize(Tables(spark, tables_dir).stored_ledger)


def recent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_payments(Tables(spark, tables_dir).stored_ledger)


def _ledger_after_run(c: RunContext) -> DataFrame:
    """The stored ledger with the payments that a cycle over the block window adds."""
    new = ledger.ledger_dedup(c.accepted(c.window.from_block, c.window.to_block), c.tables.stored_ledger, c.settings.as_of)
    return c.tables.stored_ledger.select(*new.columns).unionByName(new)


def spending_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each registry entry and everything below it has paid to providers."""
    c = _ctx(spark, tables_dir)
    return rollups.spending_tree(_ledger_after_run(c), c.accounts, c.tables.entries, c.accounts_small)


def leaderboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard as it stood at the end of each day."""
    c = _ctx(spark, tables_dir)
    return rollups.leaderboard_history(_ledger_after_run(c), c.providers, c.providers_small)


# leaderboard -------------------------------------------------------------------------
def schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.schema_conform(Tables(spark, tables_dir).stored_leaderboard)


def _seeded(c: RunContext) -> DataFrame:
    return lb.leaderboard_seed(lb.schema_conform(c.tables.stored_leaderboard, c.settings.as_of), c.providers,
                               c.settings.as_of)


def _refreshed(c: RunContext) -> DataFrame:
    return lb.leaderboard_refresh(_seeded(c), stats.wallet_stats(c.tables.stored_ledger), c.settings.as_of)


def leaderboard_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _seeded(_ctx(spark, tables_dir))


def leaderboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refreshed(_ctx(spark, tables_dir))


def leaderboard_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    totals = stats.wallet_totals(c.tables.stored_ledger, c.providers, c.providers_small)
    base = lb.schema_conform(c.tables.stored_leaderboard, c.settings.as_of)
    return lb.leaderboard_upsert(base, c.providers, totals, c.settings.as_of)


def leaderboard_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.leaderboard_ranked(_refreshed(_ctx(spark, tables_dir)))


def active_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_providers(_refreshed(_ctx(spark, tables_dir)))


def stale_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return reports.stale_providers(_refreshed(c), c.settings.as_of)


def refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refresh_report(_refreshed(_ctx(spark, tables_dir)))


def leaderboard_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lb.leaderboard_audit(lb.schema_conform(t.stored_leaderboard), stats.wallet_stats(t.stored_ledger))


def wallet_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return lb.wallet_drift(c.tables.stored_leaderboard, c.providers)


def deployment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    cursor, updated = c.cursor_row
    return reports.deployment_status(spark, c.tables.stored_leaderboard, cursor, updated)


# run log -----------------------------------------------------------------------------
def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_health(Tables(spark, tables_dir).runs)


def run_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_overlaps(Tables(spark, tables_dir).runs)


# explorer responses --------------------------------------------------------------------
def response_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.response_classify(Tables(spark, tables_dir).responses)


def failed_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    return responses.failed_ranges(c.tables.responses, c.settings.contract, c.settings.chain_id)


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _ctx(spark, tables_dir)
    owed = responses.failed_ranges(c.tables.responses, c.settings.contract, c.settings.chain_id)
    w = c.window
    return responses.fetch_plan(c.providers, w.from_block, w.to_block, w.is_empty, owed)


def response_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.response_landing(Tables(spark, tables_dir).responses)


def unreadable_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explorer answers with HTTP 200 whose body is not a JSON object, kept for inspection."""
    return responses.unreadable_responses(Tables(spark, tables_dir).responses)
