"""Optional behaviours: identity refresh when seeding, and the address format check."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paytally.operators.leaderboard import leaderboard_seed
from paytally.operators.ledger import ledger_validate
from paytally.sources import schemas

TS = dt.datetime(2024, 1, 1)


def test_seed_keeps_or_refreshes_identity(spark):
    base = spark.createDataFrame(
        [("0xh1", "old.market.zeta", "old-id", "0xAAAA", Decimal("5"), 2, 1, TS, TS, TS, TS)], schemas.LEADERBOARD)
    providers = spark.createDataFrame(
        [("0xh1", "new.market.zeta", "0xbbbb", "new-id"), ("0xh2", "two.market.zeta", "0xCC", "two")],
        "provider_entry_namehash string, provider_entry_name string, wallet_address string, provider_id string")
    kept = {r.provider_entry_namehash: r for r in leaderboard_seed(base, providers).collect()}
    assert (kept["0xh1"].provider_entry_name, kept["0xh1"].wallet_address) == ("old.market.zeta", "0xAAAA")
    assert (kept["0xh2"].wallet_address, kept["0xh2"].transaction_count) == ("0xcc", 0)
    fresh = {r.provider_entry_namehash: r for r in leaderboard_seed(base, providers, refresh_identity=True).collect()}
    assert (fresh["0xh1"].provider_entry_name, fresh["0xh1"].provider_id, fresh["0xh1"].wallet_address) == \
        ("new.market.zeta", "new-id", "0xbbbb")
    assert fresh["0xh1"].total_usdc_received == Decimal("5")


def test_address_format_check_is_opt_in(spark):
    good = "0x" + "ab" * 20
    rows = [(1, "0xp", "0x" + "11" * 32, 5, TS, good, "s", good, "p", "n", Decimal("1"), 1),
            (2, "0xp", "0x" + "22" * 32, 5, TS, "0xnot-hex", "s", good, "p", "n", Decimal("1"), 1)]
    df = spark.createDataFrame(rows, "seq bigint, provider_entry_namehash string, tx_hash string, block_number bigint,"
                                     " timestamp timestamp_ntz, from_address string, from_entry_name string,"
                                     " to_address string, to_provider_id string, provider_entry_name string,"
                                     " value_usdc decimal(20,6), gas_used bigint")
    assert {r.seq: r.status for r in ledger_validate(df).collect()} == {1: "accepted", 2: "accepted"}
    checked = {r.seq: (r.status, r.reason) for r in ledger_validate(df, check_address_format=True).collect()}
    assert checked == {1: ("accepted", None), 2: ("rejected", "bad_address")}
