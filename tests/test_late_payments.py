"""Payments that arrive late, or again, through landed files, explorer answers and the stream.

Registry, transfers and answers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from paytally import __main__ as command_line
from paytally.plans import cycle
from paytally.plans.store import new_state_dir
from paytally.settings import DEFAULT_CONTRACT
from paytally.sources import landing, schemas
from paytally.streaming.payment_stream import PaymentStream
from tests.golden import A, H, LANDED, T0, write_tables

LATER = dt.datetime(2024, 4, 2)


def transfer(seq, block, landed_at=LANDED, value="1000000", name=None):
    return (H(name or f"{seq:02x}"), str(block), str(T0 + block), A("c1"), A("aa"), value, "21000", DEFAULT_CONTRACT, 8453, seq, landed_at)


def put(spark, folder, rows, name="transfers", schema=schemas.TRANSFERS):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def hashes(df):
    return sorted(r.tx_hash for r in df.select("tx_hash").collect())


def test_streamed_rows_that_land_before_any_chain_head_are_credited_later(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 1, d)
    folder = write_tables(spark, str(tmp_path / "t"), polls=[(1, 8453, 200, '{"result":"0xd2"}', day(10))])
    source, state = str(tmp_path / "source"), new_state_dir(spark, "stream-test")
    # the second file moves the cursor; the first one's blocks are passed by then
    waves = [[transfer(2, 190, day(11))], [transfer(1, 150, day(9))], [transfer(3, 160, day(12))]]
    for wave, rows in enumerate(waves):
        put(spark, source, rows, f"wave{wave}")
        stream = PaymentStream(spark, folder, source + "/*", state)
        stream.start().awaitTermination()
        assert stream.ledger().count() == (1, 1, 3)[wave]
    assert stream.finish() is None and hashes(stream.ledger()) == [H("01"), H("02"), H("03")]


def test_the_last_cycle_credits_what_no_micro_batch_could(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "t"))
    source, state = str(tmp_path / "source"), new_state_dir(spark, "stream-test")
    for wave, rows in enumerate([[transfer(2, 190)], [transfer(1, 150, dt.datetime(2024, 1, 1))]]):
        put(spark, source, rows, f"wave{wave}")
        stream = PaymentStream(spark, folder, source + "/*", state)
        stream.start().awaitTermination()
    assert hashes(stream.ledger()) == [H("02")]
    stream.finish()
    assert hashes(stream.ledger()) == [H("01"), H("02")]


def test_jobs_read_only_the_needed_buckets_of_the_landed_table(spark, tmp_path, capsys):
    width = landing.BLOCK_BUCKET_WIDTH
    folder = write_tables(spark, str(tmp_path / "t"), head_hex=hex(30 * width + 10), cursor=29 * width)
    put(spark, folder, [transfer(i + 1, i * width + 5) for i in range(30)])
    landed, state = str(tmp_path / "landed"), new_state_dir(spark, "runs")
    paths = ["--tables", folder, "--landed", landed]
    assert command_line.main(["land", *paths]) == 0
    rows = landing.read_arrivals(spark, landed)
    assert rows.where(landing.bucket_range_filter(29 * width, 30 * width)).inputFiles() and len(rows.inputFiles()) == 30
    # files of other buckets are made unreadable: a job that touches them fails
    for path in rows.inputFiles():
        if "block_bucket=29" not in path and "block_bucket=3/" not in path:
            with open(path.removeprefix("file://"), "w") as broken:
                broken.write("not a table")
    command_line.main(["cycle", *paths, "--state", state])
    command_line.main(["backfill", *paths, "--state", state, "--from-block", str(3 * width), "--to-block", str(3 * width + 9)])
    out = capsys.readouterr().out
    assert "committed=True" in out and "batch 2: added 1 rows" in out
