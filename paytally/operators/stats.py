"""Per-wallet statistics over a ledger.

Statistics group by the lower-cased recipient, so address case never splits a wallet.
The distinct-sender count is exact; Spark plans it as an aggregate on (wallet,
sender) followed by one on the wallet, both combining map-side, so a wallet receiving
a large share of all payments is spread over the (wallet, sender) shuffle first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from paytally.functions import ascii_lower
from paytally.operators.joins import bounded_broadcast
from paytally.settings import DEFAULT_BROADCAST_ROWS

STATS_COLUMNS = ["tx_count", "total_usdc", "unique_senders", "first_tx", "last_tx"]


def _stats(ledger: DataFrame, key: str) -> DataFrame:
    return (ledger.groupBy(F.col("_to").alias(key))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum("value_usdc").cast(DecimalType(20, 6)).alias("total_usdc"),
                 F.count_distinct("_from").alias("unique_senders"),
                 F.min("timestamp").alias("first_tx"),
                 F.max("timestamp").alias("last_tx")))


def _lowered(ledger: DataFrame) -> DataFrame:
    return ledger.select(ascii_lower("to_address").alias("_to"), ascii_lower("from_address").alias("_from"),
                         "value_usdc", "timestamp")


def wallet_stats(ledger: DataFrame) -> DataFrame:
    """Per lower-cased recipient: payment count, exact total, distinct senders, first and last time."""
    return _stats(_lowered(ledger), "to_address")


def wallet_payers(ledger: DataFrame) -> DataFrame:
    """Per lower-cased recipient and sender: payment count, exact total, first and last time."""
    return _lowered(ledger).groupBy(F.col("_to").alias("to_address"), F.col("_from").alias("from_address")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("value_usdc").cast(DecimalType(38, 6)).alias("total_usdc"),
        F.min("timestamp").alias("first_tx"), F.max("timestamp").alias("last_tx"))


def merged_payers(parts: DataFrame) -> DataFrame:
    """One row per recipient and sender from several such tables laid end to end."""
    return parts.groupBy("to_address", "from_address").agg(
        F.sum("payments").alias("payments"), F.sum("total_usdc").cast(DecimalType(38, 6)).alias("total_usdc"),
        F.min("first_tx").alias("first_tx"), F.max("last_tx").alias("last_tx"))


def payer_stats(payers: DataFrame) -> DataFrame:
    """What ``wallet_stats`` returns, from the wallets' payers: each of them is one distinct sender."""
    return payers.groupBy("to_address").agg(
        F.sum("payments").alias("tx_count"), F.sum("total_usdc").cast(DecimalType(20, 6)).alias("total_usdc"),
        F.count(F.lit(1)).alias("unique_senders"), F.min("first_tx").alias("first_tx"), F.max("last_tx").alias("last_tx"))


def _provider_wallets(providers: DataFrame) -> DataFrame:
    return providers.select("wallet_address").distinct()


def wallet_totals(ledger: DataFrame, providers: DataFrame,
                  broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The five statistics for each provider wallet; zeros and null times when never paid.

    The ledger is first restricted to provider wallets, so payments to other wallets
    are never aggregated.
    """
    wallets = bounded_broadcast(_provider_wallets(providers), broadcast_rows)
    low = _lowered(ledger)
    paid = _stats(low.join(wallets, low._to == wallets.wallet_address, "left_semi"), "_wallet")
    zero = F.lit(0).cast(LongType())
    return (wallets.join(paid, wallets.wallet_address == paid._wallet, "left")
            .select("wallet_address",
                    F.coalesce("tx_count", zero).alias("tx_count"),
                    F.coalesce("total_usdc", F.lit(0).cast(DecimalType(20, 6))).alias("total_usdc"),
                    F.coalesce("unique_senders", zero).alias("unique_senders"),
                    "first_tx", "last_tx"))


def wallet_cursors(ledger: DataFrame, providers: DataFrame,
                   broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Next block to read per provider wallet: one past its highest stored payment block, else 0."""
    wallets = bounded_broadcast(_provider_wallets(providers), broadcast_rows)
    low = ledger.select(ascii_lower("to_address").alias("_to"), "block_number")
    top = (low.join(wallets, low._to == wallets.wallet_address, "left_semi")
           .groupBy("_to").agg(F.max("block_number").alias("_max")))
    return (wallets.join(top, wallets.wallet_address == top._to, "left")
            .select("wallet_address",
                    F.coalesce(F.col("_max") + 1, F.lit(0)).cast(LongType()).alias("from_block")))
