"""Returned money, stored amounts that disagree with transfers, and busy senders. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paytally.operators import joins, reconcile
from paytally.operators.transfers import verified_payments
from paytally.plans import maintenance
from paytally.plans.store import new_state_dir
from paytally.settings import DEFAULT_CONTRACT
from paytally.sources import schemas
from tests.compare import spark_rows

AT = dt.datetime(2024, 1, 1)


def stored(name, usdc, block=5):
    return (name, block, AT, "0xS", "n", "0xW", "p", None, Decimal(usdc), None, AT, AT)


def landed(seq, name, value, block=5, sender="0xs", to="0xw"):
    return (name, str(block), "1", sender, to, value, None, DEFAULT_CONTRACT, 8453, seq, AT)


def test_all_outcomes_of_reconciliation_and_the_corrected_ledger(spark):
    ledger = spark.createDataFrame([stored("same", 1), stored("rounded", 2), stored("unreadable", 3), stored("elsewhere", 4), stored("gone", 5)], schemas.LEDGER)
    transfers = spark.createDataFrame([
        landed(9, "same", "1000000"), landed(1, "same", "7"), landed(3, "rounded", "2000003"), landed(2, "rounded", "2000002"), landed(1, "rounded", "x"),
        landed(8, "rounded", "2000002"), landed(1, "unreadable", "-3"), landed(1, "elsewhere", "4000000", block=6), landed(2, "elsewhere", "4000000", to="0xv")],
        schemas.TRANSFERS)
    before = spark_rows(ledger)
    done = maintenance.reconcile_ledger(ledger, spark.createDataFrame([("h", "n", "p", "0xW", Decimal(0), 0, 0, None, None, AT, AT)], schemas.LEADERBOARD),
                                        transfers, new_state_dir(spark, "reconcile"))
    amount = Decimal("2.000002")
    assert {r.tx_hash: (r.status, r.landed_usdc) for r in done.report.collect()} == {
        "same": ("match", 1), "rounded": ("amount", amount), "unreadable": ("amount", None), "elsewhere": ("other", None), "gone": ("absent", None)}
    assert {r.tx_hash: r.value_usdc for r in done.ledger.collect()} == {"same": 1, "rounded": amount, "unreadable": 3, "elsewhere": 4, "gone": 5}
    assert done.leaderboard.first().total_usdc_received == 13 + amount and spark_rows(ledger) == before


def test_money_sent_back_counts_once_and_only_to_payers(spark):
    providers = spark.createDataFrame([("p", "0xw"), ("q", "0xw"), ("idle", "0xz")], "provider_entry_namehash string, wallet_address string")
    payments = spark.createDataFrame([stored("a", 5), stored("b", 1)], schemas.LEDGER).withColumns({"from_address": F.lit("0xs"), "to_address": F.lit("0xw")})
    back = [landed(1, "r", "9000000", sender="0xW", to="0xS"), landed(2, "r", "9000000", sender="0xw", to="0xs"), landed(3, "r", "1", sender="0xw", to="0xs"),
            landed(4, "t", "5", sender="0xw", to="0xother"), landed(5, "u", "5", block=11, sender="0xw", to="0xs"), landed(6, "v", "0", sender="0xw", to="0xs")]
    found = {tuple(r) for r in reconcile.net_received(payments, spark.createDataFrame(back, schemas.TRANSFERS), providers, 10).collect()}
    own = (Decimal(6), Decimal("9.000001"), Decimal("-3.000001"), 1)
    assert found == {("p", *own), ("q", *own), ("idle", 0, 0, 0, 0)}


def test_a_busy_sender_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("s"), F.col("id") % 900)).alias("from_address"))
    senders = spark.range(900).select(F.concat(F.lit("s"), "id").alias("tba"), F.lit("n").alias("full_name")).union(spark.createDataFrame([("busy", "b")]))
    assert joins.hot_keys(rows, "from_address") == ["busy"]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = verified_payments(rows, senders.groupBy("tba").agg(F.max("full_name").alias("full_name")), False)
        held = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(held) == 20_000 and max(held) < 20_000 / 3
    assert joined.columns == ["seq", "from_address", "from_entry_name"]
