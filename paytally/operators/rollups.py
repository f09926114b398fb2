"""Ledger totals rolled up: over the name tree, and over time.

* ``ancestors``: each entry with itself and everything above it, in about log2(depth) passes.
* ``spending_tree``: what each entry and everything below it has paid.
* ``leaderboard_history``: every provider's totals and rank at the end of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paytally.functions import ascii_lower
from paytally.operators.joins import bounded_broadcast
from paytally.settings import DEFAULT_BROADCAST_ROWS

TOTAL = DecimalType(38, 6)


def _keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and for all where the session has a checkpoint folder, else as it is."""
    return df.checkpoint(eager=True) if df.sparkSession.sparkContext.getCheckpointDir() else df


def ancestors(entries: DataFrame, starts: DataFrame) -> DataFrame:
    """Pairs (``namehash``, ``above``): each of ``starts`` with itself and every entry above it, once each.

    Every pass doubles the number of levels covered: the entries reached so far are joined
    with links that jump as many levels, and the links with themselves. A chain ends at a
    parent that matches no entry. One that loops ends as well, since a pass that reaches no
    new entry is the last.
    """
    known = entries.select(F.col("namehash").alias("up"))
    jumps = _keep(entries.join(known, entries.parent_hash == known.up).select(F.col("namehash").alias("low"), "up"))
    reached = _keep(starts.select("namehash", F.col("namehash").alias("above")).distinct())
    size = reached.count()
    while True:
        higher = reached.join(jumps, reached.above == jumps.low).select("namehash", F.col("up").alias("above"))
        reached = _keep(reached.unionByName(higher).distinct())
        size, before = reached.count(), size
        if size == before:
            return reached
        again = jumps.select(F.col("low").alias("middle"), F.col("up").alias("top"))
        jumps = _keep(jumps.join(again, jumps.up == again.middle).select("low", F.col("top").alias("up")))


def spending_tree(ledger: DataFrame, accounts: DataFrame, entries: DataFrame,
                  broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per entry, what it and everything below it has paid: amounts, payments, payers and wallets paid.

    Payments are first summed per paying entry, payer and wallet. What the joins carry up the
    tree grows with those triples and the tree's depth, not with the number of payments.
    """
    owners = bounded_broadcast(accounts.select("tba", F.col("namehash").alias("owner")), broadcast_rows)
    paid = _keep(ledger.select(ascii_lower("from_address").alias("payer"), ascii_lower("to_address").alias("wallet"), "value_usdc")
                 .groupBy("payer", "wallet").agg(F.sum("value_usdc").alias("usdc"), F.count(F.lit(1)).alias("n"))
                 .join(owners, F.col("payer") == owners.tba).drop("tba"))
    up = ancestors(entries, paid.select(F.col("owner").alias("namehash")))
    totals = (paid.join(up, paid.owner == up.namehash).groupBy("above")
              .agg(F.coalesce(F.sum(F.when(F.col("owner") == F.col("above"), F.col("usdc"))), F.lit(0)).cast(TOTAL).alias("own_usdc"),
                   F.sum("usdc").cast(TOTAL).alias("spent_usdc"), F.sum("n").alias("payments"),
                   F.count_distinct("payer").alias("payers"), F.count_distinct("wallet").alias("wallets_paid")))
    return entries.join(totals, entries.namehash == totals.above).select(
        "namehash", "full_name", "own_usdc", "spent_usdc", "payments", "payers", "wallets_paid")


def leaderboard_history(ledger: DataFrame, providers: DataFrame, broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every provider's payments, new senders, totals to date and rank for each day on which anyone was paid.

    A provider's rows start on its first payment day. Senders are counted on the day when they
    are first seen, so the running sum of new ones is the exact number of distinct senders to
    date. Running totals are windows over one row per wallet and payment day; days without a
    payment repeat the totals of the day before. Each day is ranked over one row per provider.
    """
    wallets = bounded_broadcast(providers.select("wallet_address").distinct(), broadcast_rows)
    low = ledger.select(ascii_lower("to_address").alias("wallet"), ascii_lower("from_address").alias("sender"),
                        F.to_date("timestamp").alias("day"), "value_usdc")
    per_sender = _keep(low.join(wallets, low.wallet == wallets.wallet_address, "left_semi").groupBy("wallet", "sender", "day")
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("value_usdc").alias("usdc")))
    arrivals = per_sender.groupBy("wallet", "sender").agg(F.min("day").alias("day")).groupBy("wallet", "day").agg(F.count(F.lit(1)).alias("new"))
    daily = (per_sender.groupBy("wallet", "day").agg(F.sum("n").alias("n"), F.sum("usdc").cast(TOTAL).alias("usdc"))
             .join(arrivals, ["wallet", "day"], "left").fillna(0, ["new"]))
    order = Window.partitionBy("wallet").orderBy("day")
    running = daily.select("wallet", "day", "n", "usdc", "new", F.lead("day").over(order).alias("next"),
                           *[F.sum(c).over(order).alias(f"{c}_to_date") for c in ("n", "usdc", "new")])
    # one row with an array of calendar days
    days = F.broadcast(per_sender.agg(F.array_sort(F.collect_set("day")).alias("days")))
    held = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("next").isNull() | (d < F.col("next"))))
    filled = running.crossJoin(days).withColumn("at", F.explode(held))
    own = lambda c, kind: F.when(F.col("at") == F.col("day"), F.col(c)).otherwise(0).cast(kind)
    history = filled.select("wallet", F.col("at").alias("day"), own("n", "long").alias("day_count"), own("usdc", TOTAL).alias("day_usdc"),
                            own("new", "long").alias("new_senders"), F.col("n_to_date").alias("count_to_date"),
                            F.col("usdc_to_date").cast(TOTAL).alias("usdc_to_date"), F.col("new_to_date").alias("senders_to_date"))
    named = bounded_broadcast(providers.select("provider_entry_namehash", "wallet_address"), broadcast_rows)
    best = Window.partitionBy("day").orderBy(F.desc("usdc_to_date"))
    return (history.join(named, history.wallet == named.wallet_address).drop("wallet", "wallet_address")
            .select("provider_entry_namehash", *history.columns[1:], F.rank().over(best).cast("long").alias("rank")))
