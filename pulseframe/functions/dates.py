"""Parsing of the mixed date text found in catalogue records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseframe.functions.numbers import NUMBER_TEXT

# Dates a calendar can hold: 0001-01-01 to 9999-12-31, in seconds from the epoch.
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300799


def _epoch_date(number: Column) -> Column:
    seconds = (F.when(number > F.lit(1e15), number / F.lit(1e9))
               .when(number > F.lit(1e12), number / F.lit(1e3))
               .otherwise(number))
    in_range = ~F.isnan(seconds) & (seconds >= F.lit(_MIN_SECONDS)) & (seconds <= F.lit(_MAX_SECONDS))
    return F.when(in_range, F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int")))


def digits_only(text: Column) -> Column:
    """True for non-empty text made only of ASCII digits (no regex needed)."""
    return (F.length(text) > 0) & (F.translate(text, "0123456789", "") == "")


def parse_mixed_date(text: Column) -> Column:
    """Date from catalogue text in any of the formats the feeds use.

    Text that reads as a number is an epoch: above 1e15 nanoseconds, above
    1e12 milliseconds, else seconds, taken as a UTC date.  Other text is cut
    to its first 10 characters and read as YYYY-MM-DD, then DD/MM/YYYY, then
    MM/DD/YYYY.  Anything else, or an impossible date, is NULL.

    A number never has the shape of either date form, so the forms are told
    apart by cheap character tests and only the rare rest meets the general
    number pattern.  Every cast carries its own shape test inside it: Spark
    may evaluate a repeated sub-expression for all rows, and a cast that
    fails (throws internally) costs far more than the test.
    """
    head = F.substring(text, 1, 10)
    digits = F.when(digits_only(text), text).try_cast("double")
    general = F.when(text.rlike(NUMBER_TEXT), F.regexp_replace(text, "_", "")).try_cast("double")
    ymd = F.when(head.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), head).try_cast("date")
    # The usual shape first.  A '-' in fifth place after 'e' or white space belongs to a number.
    dashed = (F.substring(text, 5, 1) == "-") & ~F.substring(text, 4, 1).isin("e", "E", " ", "\t")
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast("date"))
            .when(dashed, ymd)
            .when(digits_only(text), _epoch_date(digits))
            .when(F.instr(head, "/") > 0, F.coalesce(F.try_to_date(head, "d/M/yyyy"), F.try_to_date(head, "M/d/yyyy")))
            .otherwise(_epoch_date(general)))


def parse_iso_date(text: Column) -> Column:
    """Date from YYYY-MM-DD text; NULL when the text is not such a date."""
    return F.try_to_date(text, "yyyy-MM-dd")
