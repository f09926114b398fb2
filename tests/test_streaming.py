"""The streaming ledger job against the batch cycle, including a restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paytally.plans import catalog_sql
from paytally.plans.store import new_state_dir
from paytally.streaming.payment_stream import PaymentStream, leaderboard_stream, payment_stream, run_stream_to_end
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_dir

STAMPS = {"created_at", "updated_at"}


def _without_stamps(df):
    return df.select(*[c for c in df.columns if c not in STAMPS])


def _expected_without_stamps(con, sql, columns):
    keep = ", ".join(c for c in columns if c not in STAMPS)
    return sorted(duck_rows(con, f"SELECT {keep} FROM ({sql})"), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_of_one_file_equals_batch_cycle(spark, scale):
    sf001 = data_dir(scale)
    con = duck(sf001)
    ledger = payment_stream(spark, sf001)
    got = sorted(spark_rows(_without_stamps(ledger)), key=repr)
    assert got == _expected_without_stamps(con, catalog_sql.INCREMENTAL_RUN, ledger.columns)
    board = leaderboard_stream(spark, sf001)
    got = sorted(spark_rows(_without_stamps(board)), key=repr)
    assert got == _expected_without_stamps(con, catalog_sql.INCREMENTAL_LEADERBOARD, board.columns)


def test_stream_restarted_from_checkpoint_equals_batch_cycle(spark, sf001, tmp_path):
    """Transfers split into files by landing day arrive in two waves; the job restarts in between."""
    source = str(tmp_path / "landing")
    transfers = spark.read.parquet(os.path.join(sf001, "transfers.parquet"))
    days = transfers.withColumn("day", F.date_format("landed_at", "yyyy-MM"))
    months = sorted(r.day for r in days.select("day").distinct().collect())
    half = len(months) // 2
    state = new_state_dir(spark, "stream-test")

    def add(month_list, wave):
        for m in month_list:
            (days.where(F.col("day") == m).drop("day").coalesce(1).write.mode("overwrite")
             .parquet(os.path.join(source, f"wave{wave}-{m}")))

    add(months[:half], 1)
    first = PaymentStream(spark, sf001, source + "/*", state, max_files_per_trigger=1)
    first.start().awaitTermination()
    add(months[half:], 2)
    stream = run_stream_to_end(spark, sf001, source + "/*", state, max_files_per_trigger=1)
    con = duck(sf001)
    ledger = stream.ledger()
    got = sorted(spark_rows(_without_stamps(ledger)), key=repr)
    assert got == _expected_without_stamps(con, catalog_sql.INCREMENTAL_RUN, ledger.columns)
    board = stream.leaderboard()
    got = sorted(spark_rows(_without_stamps(board)), key=repr)
    assert got == _expected_without_stamps(con, catalog_sql.INCREMENTAL_LEADERBOARD, board.columns)
    assert stream.store.committed_batch() >= 2
