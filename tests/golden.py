"""A small registry, transfer set and state, written as input tables for tests.

All values are made up for the tests. Two hex digits stand for a full value: a hash is
"0x" and the pair 32 times, an address "0x" and the pair 20 times; letter case matters.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from paytally.settings import DEFAULT_CONTRACT, ROOT_HASH
from paytally.sources import schemas


def H(p: str) -> str:
    return "0x" + p * 32


def A(p: str) -> str:
    return "0x" + p * 20


ENTRIES = [
    # namehash, parent, label, full_name, tba
    (H("01"), ROOT_HASH, "zeta", "zeta", None),
    (H("02"), H("01"), "market", "market.zeta", None),
    (H("03"), ROOT_HASH, "os", "os", None),
    (H("04"), H("03"), "market", "market.os", None),
    (H("11"), H("02"), "alpha", "alpha.market.zeta", None),
    (H("12"), H("02"), "beta", "beta.market.zeta", None),
    (H("13"), H("02"), "gamma", "gamma.market.zeta", None),
    (H("14"), H("02"), "idle", "idle.market.zeta", None),
    (H("15"), H("02"), "noid", "noid.market.zeta", None),
    (H("16"), H("11"), "deep", "deep.alpha.market.zeta", None),
    (H("17"), H("04"), "decoy", "decoy.market.os", None),
    (H("21"), H("03"), "n1", "n1.os", A("c3")),
    (H("22"), H("03"), "n2", "n2.os", None),
    (H("23"), H("21"), "market-wallet", "market-wallet.n1.os", A("C1")),
    (H("24"), H("22"), "market-wallet", "market-wallet.n2.os", A("c2")),
]

NOTES = [
    (H("11"), "~wallet", A("AA")), (H("11"), "~provider-id", "p-alpha"),
    (H("12"), "~wallet", A("bb")), (H("12"), "~provider-id", "p-beta"),
    (H("13"), "~wallet", A("BB")), (H("13"), "~provider-id", "p-gamma"),
    (H("14"), "~wallet", A("dd")), (H("14"), "~provider-id", "p-idle"),
    (H("15"), "~wallet", A("ee")),
    (H("16"), "~wallet", A("ef")), (H("16"), "~provider-id", "p-deep"),
    (H("17"), "~wallet", A("fa")), (H("17"), "~provider-id", "p-decoy"),
    (H("12"), "~description", "a provider"),
]

OTHER_CONTRACT = "0x" + "12" * 20

# seq, hash, block, from, to, value, contract
TRANSFERS = [
    (1, "a1", 100, "c1", "aa", "1500000", None),
    (2, "a2", 110, "C2", "AA", "250000", None),
    (3, "a2", 110, "c2", "aa", "9000000", None),
    (4, "a3", 120, "c1", "aa", "0", None),
    (5, "a4", 130, "c3", "aa", "7000000", None),
    (6, "a5", 140, "f0", "aa", "5000000", None),
    (7, "a6", 150, "aa", "c1", "1000000", None),
    (8, "a7", 200, "c1", "bb", "9007199254740993", None),
    (9, "a8", 201, "c1", "aa", "2000000", None),
    (10, "a9", 99, "c1", "aa", "3000000", None),
    (11, "b1", 160, "c1", "ee", "4000000", None),
    (12, "b2", 170, "c1", "aa", "6000000", OTHER_CONTRACT),
    (13, "b3", 180, "c1", "ef", "1000000", None),
    (14, "b4", 190, "c1", "fa", "1000000", None),
    (14, "b4", 190, "c1", "fa", "1000000", None),  # an exact repeated landing
]

T0 = 1704067200
LANDED = dt.datetime(2024, 1, 10)


def transfer_rows():
    rows = []
    for seq, h, block, frm, to, value, contract in TRANSFERS:
        rows.append((H(h), str(block), str(T0 + 3600 * (block - 100)), A(frm), A(to), value, "21000",
                     contract or DEFAULT_CONTRACT, 8453, seq, LANDED))
    return rows


def write_tables(spark: SparkSession, folder: str, head_hex: str = "0xd2", cursor: int = 99,
                 entries=None, polls=None) -> str:
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))

    put("entries", entries if entries is not None else ENTRIES, schemas.ENTRIES)
    put("notes", NOTES, schemas.NOTES)
    put("transfers", transfer_rows(), schemas.TRANSFERS)
    put("responses", [], schemas.RESPONSES)
    default_polls = [(1, 8453, 200, f'{{"jsonrpc":"2.0","id":1,"result":"{head_hex}"}}', LANDED),
                     (2, 8453, 200, '{"jsonrpc":"2.0","id":1,"result":"busy"}', LANDED),
                     (3, 8453, 503, "<html>bad gateway</html>", LANDED)]
    put("head_responses", polls if polls is not None else default_polls, schemas.HEAD_RESPONSES)
    put("runs", [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 1), True, None)], schemas.RUNS)
    put("block_cursor", [(1, cursor, dt.datetime(2024, 1, 1))], schemas.BLOCK_CURSOR)
    put("stored_ledger", [], schemas.LEDGER)
    put("stored_leaderboard", [], schemas.LEADERBOARD)
    return folder
