"""Registry walks on made-up entries: loops, broken chains, mismatched names, missing columns."""

from __future__ import annotations

import pytest

from paytally.operators.registry import registry_paths, tba_conflicts
from paytally.settings import ROOT_HASH
from paytally.sources import schemas
from paytally.sources.tables import MissingColumnsError, read_table


def _h(p):
    return "0x" + p * 32


ENTRIES = [
    (_h("01"), ROOT_HASH, "top", "top", None),
    (_h("02"), _h("01"), "kid", "kid.top", None),
    (_h("03"), _h("02"), "grand", "grand.kid.wrong", None),
    (_h("04"), _h("99"), "orphan", "orphan.lost", None),
    (_h("05"), _h("06"), "loopa", "loopa.loopb", None),
    (_h("06"), _h("05"), "loopb", "loopb.loopa", None),
    (_h("07"), _h("07"), "self", "self", None),
    (_h("08"), ROOT_HASH, "ünï", "ünï", "0xAB"),
    (_h("09"), ROOT_HASH, "market-wallet", "market-wallet.x", "0xab"),
]


def test_paths(spark):
    df = spark.createDataFrame(ENTRIES, schemas.ENTRIES)
    got = {r.namehash: (r.depth, r.resolved_name, r.reaches_root, r.name_matches)
           for r in registry_paths(df).collect()}
    assert got == {
        _h("01"): (1, "top", True, True),
        _h("02"): (2, "kid.top", True, True),
        _h("03"): (3, "grand.kid.top", True, False),
        _h("04"): (1, "orphan", False, False),
        _h("05"): (2, "loopa.loopb", False, False),
        _h("06"): (2, "loopb.loopa", False, False),
        _h("07"): (1, "self", False, False),
        _h("08"): (1, "ünï", True, True),
        _h("09"): (1, "market-wallet", True, False),
    }


def test_tba_conflicts_fold_case(spark):
    df = spark.createDataFrame(ENTRIES, schemas.ENTRIES)
    rows = tba_conflicts(df).collect()
    assert [(r.tba, r.entry_count, r.names, r.chosen_name, r.allowed_name) for r in rows] == \
        [("0xab", 2, ["market-wallet.x", "ünï"], "ünï", "market-wallet.x")]


def test_missing_required_column_fails(spark, tmp_path):
    df = spark.createDataFrame([(_h("01"), ROOT_HASH, "top")], "namehash string, parent_hash string, label string")
    df.write.parquet(str(tmp_path / "entries.parquet"))
    with pytest.raises(MissingColumnsError, match="full_name"):
        read_table(spark, str(tmp_path), "entries")
