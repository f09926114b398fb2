"""Reports over the leaderboard, the ledger, the run log and the cursor.

Sorted reports end with the table's key, so ties have one order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paytally.functions import fixed_two_decimals, utc_literal, whole_seconds_between
from paytally.settings import DEFAULT_AS_OF, DEFAULT_STALE_AFTER



def leaderboard_ranked(leaderboard: DataFrame) -> DataFrame:
    """Every provider by total received, highest first, unpaid ones included."""
    return (leaderboard.orderBy(F.desc("total_usdc_received"), "provider_entry_namehash")
            .select("provider_entry_namehash", "provider_entry_name", "provider_id", "total_usdc_received",
                    "transaction_count", "unique_sender_count"))


def active_providers(leaderboard: DataFrame) -> DataFrame:
    """Providers with at least one payment, by total received, highest first."""
    return (leaderboard.where(F.col("transaction_count") > 0)
            .orderBy(F.desc("total_usdc_received"), "provider_entry_namehash")
            .select("provider_entry_namehash", "provider_entry_name", "wallet_address", "transaction_count",
                    "total_usdc_received", "unique_sender_count"))


def stale_providers(leaderboard: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                    age: _dt.timedelta = DEFAULT_STALE_AFTER) -> DataFrame:
    """Providers last paid strictly more than ``age`` before ``as_of``, oldest first."""
    now = utc_literal(as_of)
    cutoff = utc_literal(as_of - age)
    return (leaderboard.where(F.col("last_transaction_at") < cutoff)
            .orderBy("last_transaction_at", "provider_entry_namehash")
            .select("provider_entry_namehash", "provider_id", "wallet_address", "last_transaction_at",
                    whole_seconds_between("last_transaction_at", now).alias("time_since_last_tx_seconds")))


def refresh_report(refreshed: DataFrame) -> DataFrame:
    """Rows a refresh matched, with the payment count and the total printed to two decimals."""
    return (refreshed.where(F.col("matched"))
            .select("provider_entry_namehash", "provider_entry_name", "transaction_count",
                    fixed_two_decimals("total_usdc_received").alias("amount")))


def recent_payments(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest ledger rows, newest first; a top-n that Spark plans as TakeOrderedAndProject."""
    return ledger.orderBy(F.desc("timestamp"), "tx_hash").limit(n)


def run_health(runs: DataFrame) -> DataFrame:
    """Run counters: totals, last start, last success, and the error of the latest finished run.

    A success clears the error: ``last_error`` is null when the finished run with the
    greatest id succeeded.
    """
    finished = F.when(F.col("ok").isNotNull(), F.struct("run_id", "ok", "error"))
    return (runs.agg(F.count(F.lit(1)).alias("total_runs"),
                     F.count_if(F.col("ok")).alias("successful_runs"),
                     F.count_if(~F.col("ok")).alias("failed_runs"),
                     F.max("started_at").alias("last_run_at"),
                     F.max(F.when(F.col("ok"), F.col("started_at"))).alias("last_successful_run_at"),
                     F.max(finished).alias("_last"))
            .select("total_runs", "successful_runs", "failed_runs", "last_run_at", "last_successful_run_at",
                    F.when(~F.col("_last.ok"), F.col("_last.error")).alias("last_error")))


def run_overlaps(runs: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Runs that started while earlier runs (by start time, then id) were still going.

    A sweep over start and finish events: each finished run adds one at its start and
    removes one at its finish, so the running sum just before a run's start counts the
    earlier runs still going, and the running maximum of earlier finish times gives the
    longest overlap. Running values are computed per time bucket, with a carry from
    earlier buckets taken over per-bucket totals (one row per bucket), so no window
    spans the whole log and no pair of runs is formed.
    """
    secs = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("t"))
    lasted = F.col("finished_at") > F.col("started_at")  # a run that ends as it starts overlaps no later one
    starts = runs.select(F.col("started_at").alias("t"), F.lit(1).alias("kind"), "run_id",
                         F.when(lasted, 1).otherwise(0).alias("delta"),
                         F.col("finished_at").alias("fin"), F.col("started_at").alias("start"))
    ends = runs.where(lasted).select(
        F.col("finished_at").alias("t"), F.lit(0).alias("kind"), "run_id", F.lit(-1).alias("delta"),
        F.lit(None).cast("timestamp_ntz").alias("fin"), F.lit(None).cast("timestamp_ntz").alias("start"))
    events = starts.unionByName(ends).withColumn("bucket", F.floor(secs / bucket_seconds).cast(LongType()))
    totals = events.groupBy("bucket").agg(F.sum("delta").alias("b_sum"), F.max("fin").alias("b_fin"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("bucket", F.coalesce(F.sum("b_sum").over(before), F.lit(0)).alias("c_sum"),
                          F.max("b_fin").over(before).alias("c_fin"))
    inside = Window.partitionBy("bucket").orderBy("t", "kind", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    swept = (events.withColumns({"i_sum": F.coalesce(F.sum("delta").over(inside), F.lit(0)),
                                 "i_fin": F.max("fin").over(inside)})
             .where(F.col("kind") == 1)
             .join(F.broadcast(carry), "bucket", "left"))
    overlapping = (F.col("c_sum") + F.col("i_sum")).cast(LongType())
    latest_fin = F.greatest("c_fin", "i_fin")
    return (swept.select("run_id", overlapping.alias("overlapping_runs"),
                         whole_seconds_between(F.col("start"), latest_fin).alias("max_overlap_seconds"))
            .where(F.col("overlapping_runs") >= 1))


def deployment_status(spark: SparkSession, leaderboard: DataFrame, cursor: int,
                      cursor_updated_at: _dt.datetime | None) -> DataFrame:
    """One row: number of leaderboard providers, the cursor block and its update time."""
    c = spark.createDataFrame([(cursor, cursor_updated_at)], "last_processed_block bigint, cursor_updated_at timestamp_ntz")
    return leaderboard.agg(F.count(F.lit(1)).alias("provider_count")).crossJoin(c)


def sync_lag(spark: SparkSession, chain_id: int, head: int | None, cursor: int, buffer: int) -> DataFrame:
    """One row: how far the cursor trails the latest final block of a chain."""
    safe = None if head is None else head - buffer
    behind = None if safe is None else max(safe - cursor, 0)
    return spark.createDataFrame([(chain_id, head, cursor, safe, behind)],
                                 "chain_id bigint, head_block bigint, cursor bigint, safe_block bigint, "
                                 "blocks_behind bigint")


def ingest_funnel(providers: DataFrame, scanned: DataFrame, candidates: DataFrame, added: DataFrame) -> DataFrame:
    """Per provider for one run: transfers fetched, incoming, verified, accepted and added.

    ``candidates`` holds every incoming (transfer, provider) row, normalised, with
    ``from_entry_name`` null for senders that are not allowed and ``reason`` the first
    failing validation rule; one aggregation counts incoming, verified and accepted rows.
    ``fetched`` counts scanned rows whose sender or recipient is the provider's wallet;
    ``added`` counts new ledger rows whose winning candidate belongs to the provider.
    Providers with nothing get zeros.
    """
    touched = (scanned.select("seq", F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("a"))
               .where(F.col("a").isNotNull()))
    p = providers.select("provider_entry_namehash", "wallet_address")
    fetched = (touched.join(p, touched.a == p.wallet_address)
               .groupBy("provider_entry_namehash").agg(F.count(F.lit(1)).alias("fetched")))
    funnel = candidates.groupBy("provider_entry_namehash").agg(
        F.count(F.lit(1)).alias("incoming"),
        F.count("from_entry_name").alias("verified"),
        F.count_if(F.col("reason").isNull()).alias("accepted"))
    kept = added.groupBy("provider_entry_namehash").agg(F.count(F.lit(1)).alias("added"))
    out = providers.select("provider_entry_namehash")
    for part in (fetched, funnel, kept):
        out = out.join(part, "provider_entry_namehash", "left")
    names = ["fetched", "incoming", "verified", "accepted", "added"]
    return out.select("provider_entry_namehash",
                      *[F.coalesce(F.col(n), F.lit(0)).cast(LongType()).alias(n) for n in names])
