"""The distinct-sender estimate stays within 5% of the exact count for every wallet."""

from __future__ import annotations

from pyspark.sql import functions as F

from paytally.plans import catalog
from paytally.sources.tables import Tables
from paytally.operators.transfers import typed_transfers
from paytally.settings import DEFAULT_CHAIN_ID, DEFAULT_CONTRACT


def test_estimate_within_bound(spark, sf001):
    est = catalog.approx_unique_senders(spark, sf001)
    t = typed_transfers(Tables(spark, sf001).transfers)
    exact = (t.where((F.col("chain_id") == DEFAULT_CHAIN_ID) & (F.lower("contract") == DEFAULT_CONTRACT)
                     & F.col("to").isNotNull())
             .dropDuplicates(["seq"]).groupBy("to_address")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("from_address").alias("senders")))
    rows = est.join(exact, "to_address", "full_outer").collect()
    assert rows
    for r in rows:
        assert r.transfer_count == r.n
        assert abs(r.sender_estimate - r.senders) <= 0.05 * r.senders, r


def test_many_senders_to_one_wallet(spark):
    """A single hot wallet with 50,000 distinct made-up senders."""
    df = (spark.range(50_000)
          .select(F.col("id").alias("seq"), F.format_string("0x%040x", "id").alias("from_address"),
                  F.lit("0x" + "ab" * 20).alias("to_address")))
    from paytally.operators.transfers import approx_unique_senders
    raw = df.select("seq", F.col("from_address").alias("from"), F.col("to_address").alias("to"),
                    F.lit(DEFAULT_CONTRACT).alias("contract"), F.lit(DEFAULT_CHAIN_ID).cast("bigint").alias("chain_id"))
    r = approx_unique_senders(raw).first()
    assert r.transfer_count == 50_000
    assert abs(r.sender_estimate - 50_000) <= 2_500
