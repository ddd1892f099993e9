"""Normalization of member IDs entered manually in spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING_PATTERN = r"[ \t\r\n]*+"
_DECIMAL_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?{_PADDING_PATTERN}\z"
# Fast path that matches nearly all IDs: the capture group is already the normalized value.
_SHORT_INTEGER_PATTERN = (
    rf"\A{_PADDING_PATTERN}0*+([0-9]{{1,18}})(?:\.0*+)?{_PADDING_PATTERN}\z"
)
_MAX_LONG_DIGITS = 19


def normalize_id(raw_id: Column) -> Column:
    """Normalize a member ID to the warehouse format: ' 007 ', '7.0' and '0.7E1' all become '7'.

    Values that are not integers within the 64-bit range become null, so they never match a member.
    Parsing avoids floating point, so long IDs do not lose precision.
    """
    text = raw_id.cast("string")
    fast_path = F.nullif(F.regexp_extract(text, _SHORT_INTEGER_PATTERN, 1), F.lit(""))
    fallback = F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN),
        _to_integer_string(text).try_cast("long").cast("string"),
    )
    return F.coalesce(fast_path, fallback)


def _to_integer_string(number: Column) -> Column:
    """Expand decimal or scientific notation to an integer string. Return null if fractional or far too large."""
    sign, whole, fraction, exponent = (
        F.regexp_extract(number, _DECIMAL_NUMBER_PATTERN, group)
        for group in range(1, 5)
    )
    zero = F.lit("0")
    without_trailing_zeros = F.rtrim(F.concat(whole, fraction), zero)
    significand = F.ltrim(without_trailing_zeros, zero)
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    zeros_to_add = power + F.length(whole) - F.length(without_trailing_zeros)
    return F.when(significand == "", zero).when(
        zeros_to_add.between(0, _MAX_LONG_DIGITS),
        F.concat(sign, significand, F.repeat(zero, zeros_to_add.cast("int"))),
    )
