"""Scalar column functions of the ledger.

Addresses compare without regard to letter case, amounts are exact decimals of
token micro-units, and block times are UTC wall-clock timestamps without a zone.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from paytally.settings import TOKEN_DECIMALS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

AMOUNT_TYPE = DecimalType(20, 6)

# Latest second a timestamp can hold (9999-12-31 23:59:59 UTC).
_MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other characters are kept as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def is_digits(c: Column | str, max_len: int | None = None) -> Column:
    """True when the text is one or more ASCII digits (at most ``max_len``), and nothing else."""
    quant = "+" if max_len is None else "{1,%d}" % max_len
    return F.coalesce(_col(c).rlike("^[0-9]" + quant + r"\z"), F.lit(False))


def parse_digits(c: Column | str) -> Column:
    """The integer value of an all-digit text, null for any other text or on overflow."""
    return F.when(is_digits(c), _col(c).try_cast(LongType()))


def amount_from_micro_units(c: Column | str, decimals: int = TOKEN_DECIMALS) -> Column:
    """Exact token amount of an integer count of micro-units, as ``decimal(20,6)``.

    Only 1 to 20 ASCII digits are accepted; signs, decimals, exponents, hex, padding and
    longer numbers give null. The value never passes through floating point.
    """
    scale = Decimal(1).scaleb(-decimals)
    units = _col(c).try_cast(DecimalType(20, 0))
    return F.when(is_digits(c, 20), (units * F.lit(scale)).cast(AMOUNT_TYPE))


def epoch_seconds_to_utc(c: Column | str) -> Column:
    """Timestamp without zone holding the UTC time of all-digit epoch seconds, else null."""
    secs = parse_digits(c)
    return F.when(
        secs <= _MAX_EPOCH_SECONDS,
        F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )


def hex_height(c: Column | str) -> Column:
    """Block height of a ``0x``-prefixed hex text (either case), null for anything else.

    Leading zeros carry no meaning; heights beyond a signed 64-bit integer give null.
    """
    digits = F.regexp_extract(_col(c), r"^0x0*([0-9a-fA-F]{1,16})\z", 1)
    return F.when(digits != "", F.conv(digits, 16, 10).try_cast(LongType()))


def utc_literal(value: _dt.datetime) -> Column:
    """A timestamp-without-zone literal holding ``value``'s wall clock (UTC by convention).

    Built from text, so neither the Python process's nor the session's time zone shifts it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(1_000_000)).cast(LongType())


def fixed_two_decimals(c: Column | str) -> Column:
    """Amount printed with two decimals: halves away from zero, no grouping, no sign on zero."""
    return F.round(_col(c), 2).cast(DecimalType(38, 2)).cast("string")
