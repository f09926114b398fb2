"""Totals over deep, broken and looping name trees, and over days without payments. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paytally.operators import rollups
from paytally.operators.registry import account_lookup
from paytally.sources import schemas


def paid(i, payer, wallet, day=1, usdc="1"):
    at = dt.datetime(2024, 1, day)
    return (f"h{i}", i, at, payer, "n", wallet, "p", None, Decimal(usdc), None, at, at)


def test_a_chain_of_a_thousand_entries_takes_about_ten_passes(spark, monkeypatch):
    entries = spark.range(1000).select(F.col("id").cast("string").alias("namehash"), (F.col("id") - 1).cast("string").alias("parent_hash"))
    kept, keep = [], rollups._keep
    monkeypatch.setattr(rollups, "_keep", lambda df: kept.append(1) or keep(df))
    up = rollups.ancestors(entries, entries.where("namehash in ('999', '1')"))
    assert {(r.namehash, r["count"]) for r in up.groupBy("namehash").count().collect()} == {("999", 1000), ("1", 2)}
    assert len(kept) <= 2 * 12


def test_payments_count_once_in_loops_and_stop_at_missing_parents(spark):
    tree = [("a", "c", "a", "A", "0xA1"), ("b", "a", "b", "B", None), ("c", "b", "c", "C", "0xC1"), ("self", "self", "s", "S", "0xD1"),
            ("orphan", "gone", "o", "O", "0xe1"), ("leaf", "a", "l", "L", "0xF1"), ("idle", "a", "i", "I", None)]
    entries = spark.createDataFrame(tree, schemas.ENTRIES)
    ledger = spark.createDataFrame([paid(1, "0xa1", "w1"), paid(2, "0xC1", "W1"), paid(3, "0xf1", "w2"), paid(4, "0xF1", "w2"), paid(5, "0xd1", "w1"),
                                    paid(6, "0xe1", "w1"), paid(7, "unknown", "w9")], schemas.LEDGER)
    found = {r.namehash: tuple(r)[2:] for r in rollups.spending_tree(ledger, account_lookup(entries), entries).collect()}
    assert found == {"a": (1, 4, 4, 3, 2), "b": (0, 4, 4, 3, 2), "c": (1, 4, 4, 3, 2), "leaf": (2, 2, 2, 1, 1), "self": (1, 1, 1, 1, 1), "orphan": (1, 1, 1, 1, 1)}


def test_totals_are_carried_over_days_without_payments_and_ties_share_a_rank(spark):
    providers = spark.createDataFrame([("p1", "w1"), ("p2", "w2"), ("p3", "w2"), ("p4", "w4")], "provider_entry_namehash string, wallet_address string")
    rows = [paid(1, "s1", "W1", 1, "5"), paid(2, "S1", "w1", 4, "1"), paid(3, "s2", "w1", 4, "1"), paid(4, "s1", "w2", 2, "5"), paid(5, "s1", "other", 3)]
    found = {(r.provider_entry_namehash, r.day.day): tuple(r)[2:] for r in rollups.leaderboard_history(spark.createDataFrame(rows, schemas.LEDGER), providers).collect()}
    second = {(p, d): (int(d == 2), 5 * (d == 2), int(d == 2), 1, 5, 1, 1 if d == 2 else 2) for p in ("p2", "p3") for d in (2, 4)}
    assert found == {("p1", 1): (1, 5, 1, 1, 5, 1, 1), ("p1", 2): (0, 0, 0, 1, 5, 1, 1), ("p1", 4): (2, 2, 1, 3, 7, 2, 1), **second}
