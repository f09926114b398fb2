"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from paytally.functions.columns import (
    amount_from_micro_units,
    ascii_lower,
    epoch_seconds_to_utc,
    fixed_two_decimals,
    hex_height,
    is_digits,
    parse_digits,
    utc_literal,
    whole_seconds_between,
)

__all__ = [
    "amount_from_micro_units",
    "ascii_lower",
    "epoch_seconds_to_utc",
    "fixed_two_decimals",
    "hex_height",
    "is_digits",
    "parse_digits",
    "utc_literal",
    "whole_seconds_between",
]
