"""The per-provider leaderboard.

* ``schema_conform``: an older leaderboard brought to the current eleven columns.
* ``leaderboard_seed``: providers not yet listed added with zero totals.
* ``leaderboard_refresh``: the five statistics replaced for rows whose wallet was paid.
* ``leaderboard_upsert``: the per-provider variant that only touches paid providers.
* ``leaderboard_reset``: every provider kept, every statistic zeroed.
* ``leaderboard_audit``: rows whose statistics disagree with the ledger.
* ``wallet_drift``: rows whose registry wallet changed or whose provider left.

Statistics are per wallet: providers sharing a wallet each show its full total, so the
leaderboard's sum can exceed the ledger's. A provider's leaderboard wallet is fixed
when it is first listed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from paytally.functions import ascii_lower, utc_literal
from paytally.sources.schemas import LEADERBOARD, LEADERBOARD_COLUMNS, RETIRED_LEADERBOARD_COLUMNS
from paytally.settings import DEFAULT_AS_OF


def _zero_amount() -> F.Column:
    return F.lit(0).cast(DecimalType(20, 6))


def _zero_count() -> F.Column:
    return F.lit(0).cast(LongType())


STAT_TARGETS = {
    "total_usdc_received": "total_usdc",
    "transaction_count": "tx_count",
    "unique_sender_count": "unique_senders",
    "first_transaction_at": "first_tx",
    "last_transaction_at": "last_tx",
}


def _ts(as_of: _dt.datetime) -> F.Column:
    return utc_literal(as_of)


def schema_conform(leaderboard: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The current eleven columns: retired columns dropped, missing totals, counts and audit times filled."""
    lb = leaderboard.drop(*[c for c in RETIRED_LEADERBOARD_COLUMNS if c in leaderboard.columns])
    fill = {
        "total_usdc_received": _zero_amount(),
        "transaction_count": _zero_count(),
        "unique_sender_count": _zero_count(),
        "created_at": _ts(as_of),
        "updated_at": _ts(as_of),
    }
    for name, default in fill.items():
        lb = lb.withColumn(name, F.coalesce(F.col(name), default) if name in lb.columns else default)
    for f in LEADERBOARD.fields:
        if f.name not in lb.columns:
            lb = lb.withColumn(f.name, F.lit(None).cast(f.dataType))
    return lb.select(*[F.col(f.name).cast(f.dataType) for f in LEADERBOARD.fields])


def _new_provider_rows(providers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return providers.select(
        "provider_entry_namehash", "provider_entry_name", "provider_id",
        ascii_lower("wallet_address").alias("wallet_address"),
        _zero_amount().alias("total_usdc_received"), _zero_count().alias("transaction_count"),
        _zero_count().alias("unique_sender_count"),
        F.lit(None).cast("timestamp_ntz").alias("first_transaction_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_transaction_at"),
        _ts(as_of).alias("created_at"), _ts(as_of).alias("updated_at"),
    )


def leaderboard_seed(base: DataFrame, providers: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                     refresh_identity: bool = False) -> DataFrame:
    """``base`` (already conformed) plus unseen providers with zero totals, stamped ``as_of``.

    Existing rows pass unchanged, including old wallet case, changed wallets and removed
    providers. With ``refresh_identity`` their name, provider id and lower-cased wallet
    are instead taken from the directory.
    """
    if refresh_identity:
        p = providers.select(F.col("provider_entry_namehash").alias("_k"),
                             F.col("provider_entry_name").alias("_name"), F.col("provider_id").alias("_pid"),
                             ascii_lower("wallet_address").alias("_wallet"))
        base = (base.join(p, base.provider_entry_namehash == p._k, "left")
                .withColumns({"provider_entry_name": F.coalesce("_name", "provider_entry_name"),
                              "provider_id": F.coalesce("_pid", "provider_id"),
                              "wallet_address": F.coalesce("_wallet", "wallet_address")})
                .select(*LEADERBOARD_COLUMNS))
    unseen = providers.join(base.select("provider_entry_namehash"), "provider_entry_namehash", "left_anti")
    return base.select(*LEADERBOARD_COLUMNS).unionByName(_new_provider_rows(unseen, as_of))


def leaderboard_refresh(leaderboard: DataFrame, stats: DataFrame,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose lower-cased wallet has statistics get them and ``updated_at = as_of``.

    ``matched`` tells which rows changed; other rows keep every value. Identity columns
    never change.
    """
    s = stats.select(F.col("to_address").alias("_to"), *STAT_TARGETS.values())
    joined = leaderboard.join(s, ascii_lower(leaderboard.wallet_address) == s._to, "left")
    hit = F.col("_to").isNotNull()
    updated = {target: F.when(hit, F.col(src)).otherwise(F.col(target)) for target, src in STAT_TARGETS.items()}
    updated["updated_at"] = F.when(hit, _ts(as_of)).otherwise(F.col("updated_at"))
    return joined.withColumns(updated).select(*LEADERBOARD_COLUMNS, hit.alias("matched"))


def leaderboard_upsert(base: DataFrame, providers: DataFrame, totals: DataFrame,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-provider upsert of paid providers; other rows pass unchanged.

    A provider is paid when its wallet has ``tx_count > 0`` in ``totals``. Listed paid
    providers get the five statistics and ``updated_at = as_of``, keeping identity and
    ``created_at``; unlisted paid providers are inserted with their directory identity.
    """
    paid = (providers.join(totals.where(F.col("tx_count") > 0), "wallet_address")
            .select("provider_entry_namehash", "provider_entry_name", "provider_id", "wallet_address",
                    *STAT_TARGETS.values()))
    p = paid.select(F.col("provider_entry_namehash").alias("_k"),
                    *[F.col(c).alias("_" + c) for c in STAT_TARGETS.values()])
    joined = base.join(p, base.provider_entry_namehash == p._k, "left")
    hit = F.col("_k").isNotNull()
    updated = {t: F.when(hit, F.col("_" + s)).otherwise(F.col(t)) for t, s in STAT_TARGETS.items()}
    updated["updated_at"] = F.when(hit, _ts(as_of)).otherwise(F.col("updated_at"))
    kept = joined.withColumns(updated).select(*LEADERBOARD_COLUMNS)
    inserted = (paid.join(base.select("provider_entry_namehash"), "provider_entry_namehash", "left_anti")
                .select("provider_entry_namehash", "provider_entry_name", "provider_id",
                        ascii_lower("wallet_address").alias("wallet_address"),
                        *[F.col(s).alias(t) for t, s in STAT_TARGETS.items()],
                        _ts(as_of).alias("created_at"), _ts(as_of).alias("updated_at")))
    return kept.unionByName(inserted)


def leaderboard_reset(base: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every provider kept with identity and ``created_at``; totals and counts 0, times null."""
    return base.withColumns({
        "total_usdc_received": _zero_amount(),
        "transaction_count": _zero_count(),
        "unique_sender_count": _zero_count(),
        "first_transaction_at": F.lit(None).cast("timestamp_ntz"),
        "last_transaction_at": F.lit(None).cast("timestamp_ntz"),
        "updated_at": _ts(as_of),
    }).select(*LEADERBOARD_COLUMNS)


def leaderboard_audit(leaderboard: DataFrame, stats: DataFrame) -> DataFrame:
    """Leaderboard rows whose statistics differ from the ledger's for their lower-cased wallet."""
    s = stats.select(F.col("to_address").alias("_to"), *STAT_TARGETS.values())
    j = leaderboard.join(s, ascii_lower(leaderboard.wallet_address) == s._to, "left")
    ledger_total = F.coalesce("total_usdc", _zero_amount())
    ledger_count = F.coalesce("tx_count", _zero_count())
    ledger_senders = F.coalesce("unique_senders", _zero_count())
    times_match = (F.col("first_transaction_at").eqNullSafe(F.col("first_tx"))
                   & F.col("last_transaction_at").eqNullSafe(F.col("last_tx")))
    differs = ((F.col("total_usdc_received") != ledger_total) | (F.col("transaction_count") != ledger_count)
               | (F.col("unique_sender_count") != ledger_senders) | ~times_match)
    return j.where(differs).select(
        "provider_entry_namehash",
        F.col("total_usdc_received").alias("stored_total"), ledger_total.alias("ledger_total"),
        F.col("transaction_count").alias("stored_count"), ledger_count.alias("ledger_count"),
        F.col("unique_sender_count").alias("stored_senders"), ledger_senders.alias("ledger_senders"),
        times_match.alias("times_match"),
    )


def wallet_drift(leaderboard: DataFrame, providers: DataFrame) -> DataFrame:
    """Listed providers whose registry wallet changed (``changed``) or who left it (``removed``)."""
    p = providers.select(F.col("provider_entry_namehash").alias("_k"), F.col("wallet_address").alias("_current"))
    j = leaderboard.join(p, leaderboard.provider_entry_namehash == p._k, "left")
    stored = ascii_lower("wallet_address")
    status = (F.when(F.col("_k").isNull(), "removed")
              .when(F.col("_current") != stored, "changed"))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("provider_entry_namehash", "provider_entry_name", stored.alias("stored_wallet"),
                    F.col("_current").alias("current_wallet"), "status"))
