"""Checking money flows against the landed transfers.

* ``net_received``: what providers keep after money that went back to their payers.
* ``ledger_reconcile``: how each stored payment agrees with the transfers under its hash.
* ``corrected_ledger``: the stored ledger with the amounts that the transfers show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paytally.functions import amount_from_micro_units, ascii_lower
from paytally.operators.joins import bounded_broadcast, lookup_join
from paytally.operators.transfers import tracked
from paytally.settings import DEFAULT_BROADCAST_ROWS, DEFAULT_CHAIN_ID, DEFAULT_CONTRACT

TOTAL = DecimalType(38, 6)


def net_received(payments: DataFrame, transfers: DataFrame, providers: DataFrame, to_block: int, contract: str = DEFAULT_CONTRACT,
                 chain_id: int = DEFAULT_CHAIN_ID, broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per provider: payments received, money its wallet sent back to payers, and the difference.

    Money counts as sent back if the recipient has paid the wallet at any time. A transfer is
    known by its content, so one that landed again counts once. Payments and returns are
    summed per wallet and payer before they meet.
    """
    paid = payments.groupBy(F.col("to_address").alias("wallet"), F.col("from_address").alias("payer")).agg(F.sum("value_usdc").alias("received"))
    sent = tracked(transfers, contract, chain_id).where(F.col("block_number").between(1, to_block)) \
        .select("hash", "block_number", "from_address", "to_address", amount_from_micro_units("value").alias("usdc")).where("usdc > 0")
    wallets = providers.select("wallet_address").distinct()
    returned = (lookup_join(sent, wallets, "from_address", "wallet_address", broadcast_rows).drop("wallet_address").distinct()
                .groupBy(F.col("from_address").alias("wallet"), F.col("to_address").alias("payer")).agg(F.sum("usdc").alias("returned")))
    totals = paid.join(returned, ["wallet", "payer"], "left").groupBy("wallet").agg(
        F.sum("received").alias("received"), F.sum("returned").alias("returned"), F.count("returned").alias("payers"))
    # no more rows than providers
    totals = bounded_broadcast(totals, broadcast_rows)
    sums = [F.coalesce(c, F.lit(0)).cast(TOTAL) for c in ("received", "returned")]
    return providers.join(totals, providers.wallet_address == totals.wallet, "left").select(
        "provider_entry_namehash", sums[0].alias("received_usdc"), sums[1].alias("returned_usdc"), (sums[0] - sums[1]).cast(TOTAL).alias("net_usdc"),
        F.coalesce("payers", F.lit(0)).cast("long").alias("payers_returned"))


def ledger_reconcile(ledger: DataFrame, transfers: DataFrame, contract: str = DEFAULT_CONTRACT, chain_id: int = DEFAULT_CHAIN_ID) -> DataFrame:
    """How each stored payment agrees with the landed transfers of the same hash.

    ``match``: one agrees in block, addresses and amount. ``amount``: some agree but for the
    amount; ``landed_usdc`` is then the amount of the first landed of them that has a readable
    one. ``other``: none agrees in block and addresses. ``absent``: no transfer has the hash.
    """
    landed = tracked(transfers, contract, chain_id).groupBy("hash", "block_number", "from_address", "to_address", "value").agg(F.min("seq").alias("seq"))
    stored = ledger.select("tx_hash", F.col("block_number").alias("_block"), ascii_lower("from_address").alias("_from"),
                           ascii_lower("to_address").alias("_to"), F.col("value_usdc").alias("stored_usdc"))
    fits = F.coalesce((F.col("block_number") == F.col("_block")) & (F.col("from_address") == F.col("_from")) & (F.col("to_address") == F.col("_to")), F.lit(False))
    usdc = amount_from_micro_units("value")
    found = stored.join(landed, stored.tx_hash == landed.hash, "left").groupBy("tx_hash", "stored_usdc").agg(
        F.count("hash").alias("n"), F.max(fits).alias("fits"), F.max(fits & F.coalesce(usdc == F.col("stored_usdc"), F.lit(False))).alias("exact"),
        F.min(F.when(fits & usdc.isNotNull(), F.struct("seq", usdc.alias("usdc")))).alias("first"))
    status = F.when(F.col("n") == 0, "absent").when(F.col("exact"), "match").when(F.col("fits"), "amount").otherwise("other")
    return found.select("tx_hash", status.alias("status"), "stored_usdc",
                        F.when(F.col("exact"), F.col("stored_usdc")).when(F.col("fits"), F.col("first.usdc")).alias("landed_usdc"))


def corrected_ledger(ledger: DataFrame, reconciled: DataFrame) -> DataFrame:
    """``ledger`` with the landed amount where only the amount was wrong and the right one is known."""
    fixes = reconciled.where((F.col("status") == "amount") & F.col("landed_usdc").isNotNull()).select("tx_hash", "landed_usdc")
    return ledger.join(fixes, "tx_hash", "left").withColumn("value_usdc", F.coalesce("landed_usdc", "value_usdc")).select(*ledger.columns)
