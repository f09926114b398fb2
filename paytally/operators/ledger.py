"""Ledger rows: from verified transfers to one stored payment per transaction hash.

* ``payment_normalize``: typed ledger rows with exact amounts, UTC times, lower-case addresses.
* ``ledger_validate``: the ledger's not-null, length and precision limits, with a reason.
* ``ledger_dedup``: one new row per hash, never replacing a stored hash.
* ``hash_collisions``: hashes carrying several distinct transfers, of which one is kept.
* ``address_normalize``: lower-cased stored addresses and the rows that change.

The ledger key is the transaction hash alone, so a second transfer in one transaction
is lost: the winner is the lowest (block_number, seq, provider_entry_namehash). The
choice is an aggregate (minimum of a struct), which combines map-side, so a hash with
many candidates never gathers them in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paytally.operators.joins import is_small
from paytally.functions import (
    amount_from_micro_units,
    ascii_lower,
    epoch_seconds_to_utc,
    parse_digits,
    utc_literal,
)
from paytally.sources.schemas import LEDGER_COLUMNS
from paytally.settings import DEFAULT_AS_OF

NORMALIZED_COLUMNS = ["seq", "provider_entry_namehash", "tx_hash", "block_number", "timestamp", "from_address",
                      "from_entry_name", "to_address", "to_provider_id", "provider_entry_name", "value_usdc",
                      "gas_used"]


def payment_normalize(verified: DataFrame) -> DataFrame:
    """Typed ledger rows of verified transfers.

    ``timestamp`` is the UTC time of all-digit epoch seconds; ``value_usdc`` the exact
    amount of 1 to 20 digits of micro-units; ``gas_used`` an all-digit integer; every
    other form gives null, which validation then rejects or accepts.
    """
    return verified.select(
        "seq", "provider_entry_namehash",
        F.col("hash").alias("tx_hash"),
        "block_number",
        epoch_seconds_to_utc("timeStamp").alias("timestamp"),
        ascii_lower("from").alias("from_address"),
        "from_entry_name",
        ascii_lower("to").alias("to_address"),
        F.col("provider_id").alias("to_provider_id"),
        "provider_entry_name",
        amount_from_micro_units("value").alias("value_usdc"),
        parse_digits("gasUsed").alias("gas_used"),
    )


def _reason() -> F.Column:
    c = F.col
    return (F.when(c("tx_hash").isNull() | (F.length("tx_hash") > 66), "bad_hash")
            .when(c("from_address").isNull() | c("to_address").isNull()
                  | (F.length("from_address") > 42) | (F.length("to_address") > 42), "bad_address")
            .when(c("value_usdc").isNull(), "bad_value")
            .when(c("block_number").isNull() | c("timestamp").isNull(), "bad_time")
            .when(c("from_entry_name").isNull() | c("provider_entry_name").isNull(), "missing_name"))


def _with_status(normalized: DataFrame, check_address_format: bool) -> DataFrame:
    reason = _reason()
    if check_address_format:
        fmt = "^0x[0-9a-f]{40}$"
        reason = reason.when(~F.col("from_address").rlike(fmt) | ~F.col("to_address").rlike(fmt), "bad_address")
    return normalized.withColumn("reason", reason)


def with_reason(normalized: DataFrame, check_address_format: bool = False) -> DataFrame:
    """Normalized rows with ``reason``: the first failing validation rule, null when all pass."""
    return _with_status(normalized, check_address_format)


def ledger_validate(normalized: DataFrame, check_address_format: bool = False) -> DataFrame:
    """Status of each candidate: ``accepted`` or ``rejected`` with the first failing rule.

    Rules in order: ``bad_hash``, ``bad_address``, ``bad_value``, ``bad_time``,
    ``missing_name``; the optional check that addresses are ``0x`` plus 40 hex digits
    comes last and is off by default.
    """
    return (_with_status(normalized, check_address_format)
            .select("seq", "provider_entry_namehash", "tx_hash",
                    F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
                    "reason"))


def accepted_rows(normalized: DataFrame, check_address_format: bool = False) -> DataFrame:
    """Normalized rows that pass validation."""
    return _with_status(normalized, check_address_format).where(F.col("reason").isNull()).drop("reason")


def rejected_rows(normalized: DataFrame, check_address_format: bool = False) -> DataFrame:
    """Normalized rows that fail validation, keyed by (seq, provider) with the reason."""
    return (_with_status(normalized, check_address_format).where(F.col("reason").isNotNull())
            .select("seq", "provider_entry_namehash", "tx_hash", "reason"))


def _winner_per_hash(accepted: DataFrame) -> DataFrame:
    """One row per tx_hash: the lowest (block_number, seq, provider_entry_namehash)."""
    rest = [c for c in NORMALIZED_COLUMNS if c not in ("tx_hash", "block_number", "seq", "provider_entry_namehash")]
    best = F.min(F.struct("block_number", "seq", "provider_entry_namehash", *rest)).alias("w")
    return accepted.groupBy("tx_hash").agg(best).select("tx_hash", "w.*")


def ledger_dedup(accepted: DataFrame, stored_ledger: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                 keep_keys: bool = False, winners_bound: int | bool = False) -> DataFrame:
    """New ledger rows: one per hash not already stored, stamped ``created_at = updated_at = as_of``.

    Candidates are reduced to one row per hash before the anti-join with the stored
    hashes, so both sides meet already partitioned by hash. When the winners are proven
    small (``winners_bound``, see ``bounded_broadcast``), the stored ledger is instead
    scanned once against the broadcast winners' hashes, map-side, and only the few
    colliding hashes meet the winners: an incremental run then never shuffles the whole
    ledger. ``keep_keys`` keeps the winner's ``seq`` and provider namehash for run reports.
    """
    winners = _winner_per_hash(accepted)
    stored = stored_ledger.select(F.col("tx_hash").alias("_stored"))
    if is_small(winners, winners_bound):
        hashes = F.broadcast(winners.select(F.col("tx_hash").alias("_w")))
        collided = stored.join(hashes, stored._stored == hashes._w, "left_semi")
        # at most one stored row per winner hash, so the collisions are as small as the winners
        new = winners.join(F.broadcast(collided), winners.tx_hash == collided._stored, "left_anti")
    else:
        new = winners.join(stored, winners.tx_hash == stored._stored, "left_anti")
    ts = utc_literal(as_of)
    new = new.withColumns({"created_at": ts, "updated_at": ts})
    cols = LEDGER_COLUMNS + (["seq", "provider_entry_namehash"] if keep_keys else [])
    return new.select(*cols)


def hash_collisions(accepted: DataFrame) -> DataFrame:
    """Hashes with two or more distinct transfers among accepted candidates.

    A transfer's identity is (block_number, from_address, to_address, value_usdc).
    ``kept_seq`` is the seq that ledger_dedup keeps; ``lost_usdc`` sums the values of the
    other identities, each once.
    """
    ident = ["block_number", "from_address", "to_address", "value_usdc"]
    per_identity = (accepted.groupBy("tx_hash", *ident)
                    .agg(F.min(F.struct("block_number", "seq", "provider_entry_namehash")).alias("k")))
    per_hash = (per_identity.groupBy("tx_hash")
                .agg(F.count(F.lit(1)).alias("transfer_count"),
                     F.sum("value_usdc").alias("total"),
                     F.min(F.struct(F.col("k"), F.col("value_usdc"))).alias("kept"))
                .where(F.col("transfer_count") >= 2))
    return per_hash.select(
        "tx_hash", "transfer_count",
        F.col("kept.k.seq").alias("kept_seq"),
        (F.col("total") - F.col("kept.value_usdc")).cast(DecimalType(20, 6)).alias("lost_usdc"),
    )


def address_normalize(ledger: DataFrame) -> DataFrame:
    """Stored ledger addresses lower-cased, with ``changed`` when either one differed."""
    lf, lt = ascii_lower("from_address"), ascii_lower("to_address")
    return ledger.select("tx_hash", lf.alias("from_address"), lt.alias("to_address"),
                         ((F.col("from_address") != lf) | (F.col("to_address") != lt)).alias("changed"))
