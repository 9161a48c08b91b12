"""Count parsing and decimal-exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as a person would write it: optional sign, digits with an
# optional fraction (single underscores allowed between digits), optional
# exponent, surrounding white space allowed.  No group repeats, so text of any
# length matches without deep recursion.
NUMBER_TEXT = (r"^(?s)(?!.*(?:_(?![0-9])|(?<![0-9])_))\s*+[+-]?(?:[0-9][0-9_]*+(?:\.[0-9_]*+)?|\.[0-9][0-9_]*+)"
               r"(?:[eE][+-]?[0-9][0-9_]*+)?\s*$")


def parse_count(text: Column) -> Column:
    """Whole count from text: decimal text truncated toward zero, else 0.

    NULL, blank, non-numeric, infinite text, and numbers that no bigint
    holds, give 0; '3.7' gives 3 and '-3.7' gives -3.  Digits are never
    lost: the whole part goes through an exact decimal.
    """
    number = F.when(text.rlike(NUMBER_TEXT), F.trim(F.regexp_replace(text, r"[_\s]", "")))
    whole = F.regexp_extract(number, r"^([+-]?[0-9]*)", 1).try_cast("decimal(38,0)")
    scaled = number.try_cast("decimal(38,12)")
    plain = (F.length(text) > 0) & (F.translate(text, "0123456789", "") == "")
    exact = F.when(plain, text.try_cast("decimal(38,0)")).when(F.lower(number).contains("e"), scaled).otherwise(whole)
    return F.coalesce(exact.try_cast("bigint"), F.lit(0).cast("bigint"))


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double half away from zero at ``scale`` decimals of its written digits, as a double."""
    return F.round(value, scale)


def exact_mean(value: Column) -> Column:
    """Mean of doubles, from the decimals they were written as where these fit; larger values count as doubles."""
    written = value.try_cast("decimal(30,9)")
    exact = F.when(F.count(value) == F.count(written), F.try_avg(written).cast("double"))
    return F.coalesce(exact, F.avg(value))


def percent_change(now: Column, before: Column) -> Column:
    """Change in percent, rounded once to 1 decimal, half away from zero; NULL from a base of zero or NULL."""
    a, b = now.try_cast("decimal(32,12)"), before.try_cast("decimal(32,12)")
    gap, base = F.abs(a - b), F.abs(b)
    ratio = (now - before) / F.nullif(before, F.lit(0.0)) * 100
    # Whole tenths of a percent by integer division, which rounds nothing before the end.
    tenths = F.when((base > 0) & (F.abs(ratio) < 1e14), F.call_function("div", gap * 2000 + base, base * 2))
    return F.coalesce(tenths / F.lit(10.0) * F.signum(ratio), F.round(ratio, 1))


def round_decimal(value: Column, scale: int) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(value, scale).cast("double")
