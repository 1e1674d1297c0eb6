"""Column expressions for parsing comma-separated export lines.

The export format is positional text, not CSV: quotes are ordinary characters and fields are
found by splitting at every comma. Every helper here is a built-in Spark expression, so the
parse stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest and largest 32-bit signed integers: ids must fit in them.
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# An id is an optional sign followed by ASCII digits, nothing else (no spaces, no points).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An amount is a decimal number with optional sign, fraction and exponent, NaN, or a signed
# or unsigned Infinity: the spellings a JVM double parser accepts for these exports.
AMOUNT_PATTERN = r"^(?:[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

# Characters up to U+0020 (controls and space) are trimmed from both ends of an amount.
_EDGE_CONTROLS = "".join(map(chr, range(0x21)))


def strip_trailing_commas(line: Column) -> Column:
    """Remove trailing commas, as a JVM ``split`` drops trailing empty fields."""
    return F.rtrim(line, F.lit(","))


def split_fields(line: Column, keep_trailing_empty: bool = False) -> Column:
    """Split a line at every comma into an array of strings."""
    body = line if keep_trailing_empty else strip_trailing_commas(line)
    return F.split(body, ",", -1)


def field(parts: Column, index: int) -> Column:
    """0-based field access that yields NULL out of range instead of failing."""
    return F.get(parts, index)


def trim_controls(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends of ``text``."""
    return F.btrim(text, F.lit(_EDGE_CONTROLS))


def parse_amount(text: Column) -> Column:
    """The amount as a double (NaN and infinities kept), or NULL when it is not a number."""
    trimmed = trim_controls(text)
    return F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed.cast("double"))


def parse_int32(text: Column) -> Column:
    """An optional sign plus ASCII digits within 32-bit range, as int; else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def binarize(amount: Column, threshold: float = 1000.0) -> Column:
    """1.0 when ``amount >= threshold`` and the amount is not NaN, else 0.0.

    Spark orders NaN above every number, so the NaN guard is needed to keep NaN amounts at 0.
    """
    return F.when(~F.isnan(amount) & (amount >= F.lit(threshold)), 1.0).otherwise(0.0)


def only_digits(text: Column) -> Column:
    """True when ``text`` holds only decimal digits of any script; the empty string passes."""
    return text.rlike(r"^\p{Nd}*\z")
