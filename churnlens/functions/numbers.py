"""Numeric column helpers that stay inside Spark's generated code."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# A JSON-style decimal number written as text: sign, digits, point, exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite number."""
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def all_finite(cols: list[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & is_finite(c)
    return out


def strict_int(c: Column) -> Column:
    """Text that is an optional minus and digits, as int; anything else null."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def strict_decimal(c: Column) -> Column:
    """Text that is an optional minus, digits, and an optional point and digits."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


@lru_cache(maxsize=1)
def _unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII, and its ASCII digit.

    Built from the Unicode database by rule rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        d = unicodedata.decimal(ch, None)
        if d is not None and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(d))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Replace any Unicode decimal digit by its ASCII digit."""
    src, dst = _unicode_digit_map()
    return F.translate(c, src, dst)


def unicode_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def number_from_text(c: Column) -> Column:
    """A decimal number written as text (any Unicode digits), else null."""
    t = ascii_digits(unicode_trim(c))
    return F.when(t.rlike(NUMBER_TEXT_PATTERN), t.try_cast("double"))
