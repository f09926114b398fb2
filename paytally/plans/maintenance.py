"""Maintenance jobs on stored state: address repair, reconciliation and reset for a fresh start.

All write to new locations and leave their inputs untouched.

* ``repair_addresses``: lower-case stored ledger addresses, recompute leaderboard
  statistics from the repaired ledger, and report active providers. Running it again
  on its own output changes nothing.
* ``reconcile_ledger``: compare stored payments with the landed transfers, correct rounded
  amounts and recompute the leaderboard.
* ``fresh_start``: empty ledger, every provider kept with zeroed statistics, cursor 0.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import ascii_lower
from paytally.operators import leaderboard as lb
from paytally.operators import reconcile, reports, stats
from paytally.settings import RunSettings
from paytally.sources import schemas


@dataclass
class RepairResult:
    ledger: DataFrame
    leaderboard: DataFrame
    active: DataFrame


def _write(df: DataFrame, schema, path: str) -> DataFrame:
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def repaired_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.withColumns({"from_address": ascii_lower("from_address"),
                               "to_address": ascii_lower("to_address")}).select(*schemas.LEDGER_COLUMNS)


def repaired_leaderboard(ledger: DataFrame, leaderboard: DataFrame, settings: RunSettings | None = None) -> DataFrame:
    """The conformed leaderboard with lower-cased wallets, refreshed from the repaired ledger."""
    s = settings or RunSettings()
    base = lb.schema_conform(leaderboard, s.as_of).withColumn("wallet_address", ascii_lower("wallet_address"))
    return lb.leaderboard_refresh(base, stats.wallet_stats(repaired_ledger(ledger)), s.as_of).drop("matched")


def repair_addresses(spark: SparkSession, ledger: DataFrame, leaderboard: DataFrame, out_dir: str,
                     settings: RunSettings | None = None) -> RepairResult:
    """Write the repaired ledger and leaderboard under ``out_dir`` and report active providers."""
    fixed_ledger = _write(repaired_ledger(ledger), schemas.LEDGER, os.path.join(out_dir, "ledger"))
    fixed_lb = _write(repaired_leaderboard(fixed_ledger, leaderboard, settings), schemas.LEADERBOARD,
                      os.path.join(out_dir, "leaderboard"))
    return RepairResult(fixed_ledger, fixed_lb, reports.active_providers(fixed_lb))


@dataclass
class ReconcileResult:
    report: DataFrame
    ledger: DataFrame
    leaderboard: DataFrame


def reconcile_ledger(ledger: DataFrame, leaderboard: DataFrame, transfers: DataFrame, out_dir: str,
                     settings: RunSettings | None = None) -> ReconcileResult:
    """Write the reconciliation report, the corrected ledger and a leaderboard recomputed from it under ``out_dir``."""
    s = settings or RunSettings()
    report = _write(reconcile.ledger_reconcile(ledger, transfers, s.contract, s.chain_id), schemas.RECONCILED, os.path.join(out_dir, "report"))
    fixed = _write(reconcile.corrected_ledger(ledger, report), schemas.LEDGER, os.path.join(out_dir, "ledger"))
    board = lb.leaderboard_refresh(lb.schema_conform(leaderboard, s.as_of), stats.wallet_stats(fixed), s.as_of)
    return ReconcileResult(report, fixed, _write(board, schemas.LEADERBOARD, os.path.join(out_dir, "leaderboard")))


@dataclass
class ResetResult:
    ledger: DataFrame
    leaderboard: DataFrame
    cursor: DataFrame
    status: DataFrame


def fresh_start(spark: SparkSession, leaderboard: DataFrame, out_dir: str,
                settings: RunSettings | None = None) -> ResetResult:
    """Empty ledger, zeroed leaderboard (providers kept), cursor 0, written under ``out_dir``."""
    s = settings or RunSettings()
    empty = spark.createDataFrame([], schemas.LEDGER)
    ledger_out = _write(empty, schemas.LEDGER, os.path.join(out_dir, "ledger"))
    reset = lb.leaderboard_reset(lb.schema_conform(leaderboard, s.as_of), s.as_of)
    lb_out = _write(reset, schemas.LEADERBOARD, os.path.join(out_dir, "leaderboard"))
    cursor = _write(spark.createDataFrame([(0, s.as_of)], schemas.CURSOR), schemas.CURSOR,
                    os.path.join(out_dir, "cursor"))
    status = reports.deployment_status(spark, lb_out, 0, s.as_of)
    return ResetResult(ledger_out, lb_out, cursor, status)
