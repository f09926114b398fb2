"""Properties: address letter case and row order of the inputs never change the ledger."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paytally.plans import cycle
from paytally.plans.store import new_state_dir
from paytally.sources.tables import Tables
from tests.compare import TABLES, spark_rows


def _flip_case(col: str, seed: int) -> F.Column:
    """Upper-case the hex part of about half the addresses, chosen by a seeded hash."""
    upper = F.concat(F.substring(F.col(col), 1, 2), F.upper(F.substring(F.col(col), 3, 1 << 20)))
    return F.when(F.abs(F.hash(F.col("seq"), F.lit(seed))) % 2 == 0, upper).otherwise(F.col(col))


def test_case_and_order_do_not_matter(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    out = str(tmp_path / "shuffled")
    for name in TABLES:
        df = getattr(tables, name)
        if name == "transfers":
            df = (df.withColumns({"from": _flip_case("from", 7), "to": _flip_case("to", 11),
                                  "contract": F.upper(F.col("contract"))})
                  .repartition(5).orderBy(F.rand(3)))
        df.write.parquet(os.path.join(out, f"{name}.parquet"))

    def ledger_and_board(folder):
        run = cycle.run_cycle(spark, folder, new_state_dir(spark, "props"))
        return sorted(spark_rows(run.ledger()), key=repr), sorted(spark_rows(run.leaderboard()), key=repr)

    assert ledger_and_board(out) == ledger_and_board(sf001)
    rebuilt = sorted(spark_rows(cycle.rebuild_ledger(spark, out)), key=repr)
    assert rebuilt == sorted(spark_rows(cycle.rebuild_ledger(spark, sf001)), key=repr)
