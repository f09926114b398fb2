"""Matching landed token transfers against the registry.

Transfers arrive as explorer text. ``typed_transfers`` adds the parsed block number
and lower-cased addresses once, so that every later filter and join works on typed
columns. Rows with equal ``seq`` are copies of one landed transfer and count once.

* ``transfer_scan``: tracked token and chain, inside a block range, touching a provider wallet.
* ``incoming_transfers``: paid to a provider's wallet, one row per (transfer, provider).
* ``verified_payments``: from an allowed sender, with the sender's entry name.
* ``unverified_incoming``: incoming payments that are not credited, with the reason.
* ``pending_transfers``: provider transfers in blocks that are not final yet.
* ``late_arrivals``: transfers that landed later than a poll plus the finality lag.
* ``approx_unique_senders``: estimated distinct senders per receiving wallet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paytally.functions import ascii_lower, epoch_seconds_to_utc, parse_digits, whole_seconds_between
from paytally.operators.joins import bounded_broadcast, is_small, lookup_join
from paytally.settings import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_CHAIN_ID,
    DEFAULT_CONTRACT,
    DEFAULT_LATE_AFTER_SECONDS,
)

RAW_TRANSFER_COLUMNS = ["seq", "hash", "block_number", "timeStamp", "from", "to", "value", "gasUsed",
                        "contract", "chain_id", "landed_at"]


def one_per_seq(rows: DataFrame) -> DataFrame:
    """One row per landed transfer.

    Rows with equal ``seq`` are exact copies of one landing, so a full-row ``distinct``
    keeps one of each; it runs as a hash aggregate that combines map-side, with no sort.
    """
    return rows.distinct()


def typed_transfers(raw: DataFrame) -> DataFrame:
    """Raw transfers plus ``block_number`` (null unless all digits) and lower-cased addresses.

    Idempotent: a frame that already carries the typed columns (a landed table) is
    returned unchanged.
    """
    if {"block_number", "from_address", "to_address"}.issubset(raw.columns):
        return raw
    return raw.withColumns({
        "block_number": parse_digits("blockNumber"),
        "from_address": ascii_lower("from"),
        "to_address": ascii_lower("to"),
    })


def tracked(transfers: DataFrame, contract: str = DEFAULT_CONTRACT, chain_id: int = DEFAULT_CHAIN_ID) -> DataFrame:
    """Transfers of the tracked token contract (any letter case) on the tracked chain."""
    t = typed_transfers(transfers)
    return t.where((F.col("chain_id") == chain_id) & (ascii_lower("contract") == contract.lower())
                   & F.col("block_number").isNotNull())


def _touching_wallets(t: DataFrame, wallets: DataFrame, broadcast_rows: int) -> DataFrame:
    """Rows whose sender or recipient is one of ``wallets`` (column ``wallet_address``), once per seq."""
    w = wallets.select(F.col("wallet_address").alias("_w")).distinct()
    small = is_small(w, broadcast_rows)
    paid = lookup_join(t, w.select(F.col("_w").alias("_w_to")), "to_address", "_w_to", small, "left")
    matched = (lookup_join(paid, w.select(F.col("_w").alias("_w_from")), "from_address", "_w_from", small, "left")
               .where(F.col("_w_to").isNotNull() | F.col("_w_from").isNotNull())
               .drop("_w_to", "_w_from"))
    return one_per_seq(matched)


def transfer_scan(transfers: DataFrame, wallets: DataFrame, from_block: int, to_block: int,
                  contract: str = DEFAULT_CONTRACT, chain_id: int = DEFAULT_CHAIN_ID,
                  broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS, typed: bool = False) -> DataFrame:
    """Tracked transfers in blocks ``from_block``..``to_block`` (inclusive) touching a provider wallet.

    One row per ``seq``: copies and transfers touching two wallets appear once. With
    ``typed`` the lower-cased address columns are kept for later joins.
    """
    t = tracked(transfers, contract, chain_id).where(F.col("block_number").between(from_block, to_block))
    if "block_bucket" in t.columns:
        from paytally.sources.landing import bucket_range_filter
        t = t.where(bucket_range_filter(from_block, to_block))
    out = _touching_wallets(t, wallets, broadcast_rows)
    cols = RAW_TRANSFER_COLUMNS + (["from_address", "to_address"] if typed else [])
    return out.select(*cols)


def incoming_transfers(scanned: DataFrame, providers: DataFrame,
                       broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Scanned transfers paid to a provider's wallet (case ignored), one row per (transfer, provider)."""
    s = typed_transfers(scanned)
    p = providers.select("provider_entry_namehash", "provider_entry_name", "provider_id",
                         F.col("wallet_address").alias("_wallet"))
    return (lookup_join(s, p, "to_address", "_wallet", broadcast_rows)
            .select("seq", "provider_entry_namehash", "hash", "block_number", "from", "to", "value",
                    "provider_entry_name", "provider_id",
                    # carried for normalisation; not part of the report columns
                    "timeStamp", "gasUsed", "from_address", "to_address"))


INCOMING_COLUMNS = ["seq", "provider_entry_namehash", "hash", "block_number", "from", "to", "value",
                    "provider_entry_name", "provider_id"]


def verified_payments(incoming: DataFrame, senders: DataFrame,
                      broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Incoming transfers whose lower-cased sender is an allowed account, with the sender's entry name.

    Zero and malformed amounts and self-payments are kept; validation comes later.
    """
    s = senders.select(F.col("tba").alias("_tba"), F.col("full_name").alias("from_entry_name"))
    return lookup_join(incoming, s, "from_address", "_tba", broadcast_rows).drop("_tba")


VERIFIED_COLUMNS = INCOMING_COLUMNS + ["from_entry_name"]


def unverified_incoming(incoming: DataFrame, senders: DataFrame, accounts: DataFrame,
                        senders_bound: int | bool = DEFAULT_BROADCAST_ROWS,
                        accounts_bound: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Incoming payments not credited because the sender is not allowed.

    ``reason`` is ``other_account`` when the sender owns some entry, else ``unknown_sender``.
    """
    s = bounded_broadcast(senders.select(F.col("tba").alias("_tba")), senders_bound)
    a = bounded_broadcast(accounts.select(F.col("tba").alias("_acct")), accounts_bound)
    rest = incoming.join(s, incoming.from_address == s._tba, "left_anti")
    return (rest.join(a, rest.from_address == a._acct, "left")
            .select("seq", "provider_entry_namehash", "hash", "from", "provider_entry_name", "value",
                    F.when(F.col("_acct").isNotNull(), "other_account").otherwise("unknown_sender")
                    .alias("reason")))


def pending_transfers(transfers: DataFrame, wallets: DataFrame, head_block: int, buffer: int,
                      contract: str = DEFAULT_CONTRACT, chain_id: int = DEFAULT_CHAIN_ID,
                      broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Provider transfers in blocks beyond ``head_block - buffer``, with how far past the safe block."""
    safe = head_block - buffer
    t = tracked(transfers, contract, chain_id).where(F.col("block_number") > safe)
    return (_touching_wallets(t, wallets, broadcast_rows)
            .select("seq", "hash", "block_number",
                    (F.col("block_number") - F.lit(safe)).cast(LongType()).alias("blocks_past_safe")))


def late_arrivals(transfers: DataFrame, late_after_seconds: int = DEFAULT_LATE_AFTER_SECONDS,
                  contract: str = DEFAULT_CONTRACT, chain_id: int = DEFAULT_CHAIN_ID) -> DataFrame:
    """Tracked transfers that landed more than ``late_after_seconds`` after their block time."""
    t = (tracked(transfers, contract, chain_id)
         .withColumn("block_time", epoch_seconds_to_utc("timeStamp"))
         .where(F.col("block_time").isNotNull())
         .withColumn("lateness_seconds", whole_seconds_between("block_time", "landed_at"))
         .where(F.col("lateness_seconds") > late_after_seconds))
    return one_per_seq(t.select("seq", "hash", "block_number", "block_time", "landed_at", "lateness_seconds"))


def approx_unique_senders(transfers: DataFrame, contract: str = DEFAULT_CONTRACT,
                          chain_id: int = DEFAULT_CHAIN_ID, precision: int = 14) -> DataFrame:
    """Per receiving wallet: exact transfer count and a HyperLogLog estimate of distinct senders.

    A sketch has 2^``precision`` cells: at 14, large counts have a relative standard
    deviation of 0.8%, and small ones are counted almost exactly. Sketches merge map-side,
    so a hot wallet never gathers its senders in one task.
    """
    t = transfers
    if "to_address" not in t.columns:
        t = t.withColumns({"from_address": ascii_lower("from"), "to_address": ascii_lower("to")})
    t = t.where((F.col("chain_id") == chain_id) & (ascii_lower("contract") == contract.lower())
                & F.col("to").isNotNull())
    return (one_per_seq(t.select("seq", "to_address", "from_address"))
            .groupBy(F.col("to_address"))
            .agg(F.count(F.lit(1)).alias("transfer_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("from_address", precision)).cast("double").alias("sender_estimate")))
