"""Scalar column functions on odd inputs."""

from __future__ import annotations

from decimal import Decimal

from paytally.functions import (
    amount_from_micro_units,
    ascii_lower,
    epoch_seconds_to_utc,
    fixed_two_decimals,
    hex_height,
    parse_digits,
)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr("v").alias("r")).first().r


def test_amount_is_exact_and_strict(spark):
    assert _one(spark, amount_from_micro_units, "9007199254740993") == Decimal("9007199254.740993")
    assert _one(spark, amount_from_micro_units, "00000000000000000001") == Decimal("0.000001")
    assert _one(spark, amount_from_micro_units, "99999999999999999999") == Decimal("99999999999999.999999")
    for bad in ["-5000", "12.50", " 250000", "", "0x1e8480", "1e6", "123456789012345678901", None]:
        assert _one(spark, amount_from_micro_units, bad) is None, bad


def test_digits_and_epoch(spark):
    import datetime as dt
    assert _one(spark, parse_digits, "0042") == 42
    assert _one(spark, parse_digits, "+42") is None
    assert _one(spark, parse_digits, "99999999999999999999") is None
    assert _one(spark, epoch_seconds_to_utc, "1704067200") == dt.datetime(2024, 1, 1)
    assert _one(spark, epoch_seconds_to_utc, "1704067200.5") is None


def test_hex_height(spark):
    assert _one(spark, hex_height, "0xd2") == 210
    assert _one(spark, hex_height, "0xD2") == 210
    for bad in ["0x", "busy", "", "0xZZ", "d2", None]:
        assert _one(spark, hex_height, bad) is None, bad


def test_ascii_lower_leaves_other_letters(spark):
    assert _one(spark, ascii_lower, "0xAbCÄ") == "0xabcÄ"


def test_two_decimals_round_half_away_from_zero(spark):
    cases = {"0": "0.00", "1.005": "1.01", "0.125": "0.13", "9007199254.740993": "9007199254.74",
             "1.75": "1.75", "123456.994999": "123456.99"}
    for value, text in cases.items():
        assert _one(spark, fixed_two_decimals, Decimal(value), "decimal(20,6)") == text
