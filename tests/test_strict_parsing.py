"""Malformed numbers, heads and answers, zero-length runs, small distinct counts, and folder tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from paytally.functions import amount_from_micro_units, epoch_seconds_to_utc, hex_height, parse_digits
from paytally.operators.reports import run_overlaps
from paytally.operators.transfers import approx_unique_senders
from paytally.settings import DEFAULT_CHAIN_ID, DEFAULT_CONTRACT
from paytally.sources import schemas
from paytally.sources.heads import decoded_polls
from paytally.sources.responses import json_object, response_classify, response_landing
from paytally.streaming.payment_stream import payment_stream


def test_trailing_line_breaks_are_not_digits(spark):
    row = spark.createDataFrame([("123\n",), ("123\r\n",)], "t string").select(
        parse_digits("t").alias("a"), amount_from_micro_units("t").alias("b"), epoch_seconds_to_utc("t").alias("c")).collect()
    assert [tuple(r) for r in row] == [(None,) * 3] * 2


def test_heights_of_any_length_are_decoded_or_null(spark):
    given = {"0x10": 16, "0x" + "0" * 30 + "ff": 255, "0x0": 0, "0x" + "f" * 17: None, "0x" + "f" * 16: None, "0x10\n": None, "0x": None, None: None}
    rows = spark.createDataFrame([(k,) for k in given], "t string").select("t", hex_height("t").alias("h")).collect()
    assert {r.t: r.h for r in rows} == given


def test_only_whole_objects_count_as_json_objects(spark):
    given = {'{"a":1}': True, '\n\t {"a":1} \n': True, '{"a":1}<html>': False, '{"a":1} {"b":2}': False, '{"a":1}],[{"b":2}': False, '{"a":1}},{"b":{"c":2}': False, '{"a":[{"b":1}]}': True,
             '{"a":1},{"b":2}': False,
             "[1]": False, '"x"': False, "": False, '{"a":': False, None: False}
    rows = spark.createDataFrame([(k,) for k in given], "body string").select("body", json_object("body").isNotNull().alias("ok")).collect()
    assert {r.body: r.ok for r in rows} == given


def test_the_last_of_repeated_names_counts(spark):
    at = dt.datetime(2024, 1, 1)
    polls = [(1, 8453, 200, '{"result":"0x1","result":"0x10"}', at), (2, 8453, 200, '{"result":"0xff"}],[{"result":"0xff"}', at)]
    assert [r.height for r in decoded_polls(spark.createDataFrame(polls, schemas.HEAD_RESPONSES)).orderBy("poll_id").collect()] == [16, None]
    body = '{"status":"0","status":"1","result":[{"hash":"a","hash":"b"}]}'
    answers = spark.createDataFrame([(1, "0xAB", "c", 8453, 1, 2, 200, body, at)], schemas.RESPONSES)
    assert response_classify(answers).first()[-2:] == ("ok", 1) and response_landing(answers).first().hash == "b"


def test_runs_without_duration_overlap_nothing_but_are_overlapped(spark):
    at = lambda m: dt.datetime(2024, 1, 1, 0, m)
    runs = [(1, at(0), at(10)), (2, at(5), at(5)), (3, at(5), at(8)), (4, at(20), at(20)), (5, at(20), at(21))]
    found = run_overlaps(spark.createDataFrame(runs, "run_id long, started_at timestamp_ntz, finished_at timestamp_ntz")).collect()
    assert {r.run_id: r.overlapping_runs for r in found} == {2: 1, 3: 1}


def test_sender_estimates_hold_for_many_small_wallets_and_a_large_one(spark):
    small = spark.range(200_000).select((F.col("id") % 40_000).cast("string").alias("to"), F.col("id").alias("seq"))
    large = spark.range(200_000, 400_000).select(F.lit("big").alias("to"), F.col("id").alias("seq"))
    rows = small.union(large).select("to", "seq", F.concat(F.lit("s"), "seq").alias("from"), F.lit(DEFAULT_CONTRACT).alias("contract"),
                                     F.lit(DEFAULT_CHAIN_ID).cast("long").alias("chain_id"))
    exact = F.when(F.col("to_address") == "big", 200_000).otherwise(5)
    assert approx_unique_senders(rows).where(F.abs(F.col("sender_estimate") / exact - 1) > 0.05).count() == 0


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "transfers.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(os.path.join(sf0001, "transfers.parquet")).repartition(3).write.parquet(str(tmp_path / "transfers.parquet"))
    keys = lambda d: sorted(r.tx_hash for r in payment_stream(spark, d).select("tx_hash").collect())
    assert keys(str(tmp_path)) == keys(sf0001)
