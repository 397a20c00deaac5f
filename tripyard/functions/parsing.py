"""Typing rules for delivered text values.

Every value is trimmed; empty text and the missing-value markers are
null.  Counts and codes must be whole decimal numbers within INT range,
the twelve measures decimal numbers, and the two times ISO-8601 local
date-times (``T`` or space, up to six fraction digits).  Each rule is a
pair of expressions: the typed value, and a flag for a present value that
breaks the rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.schema import (
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    MISSING_MARKERS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    TIME_COLUMNS,
)

TimeRule = Callable[[Column], Column]

# Characters removed from both ends of every delivered value.
WHITESPACE = " \t\r\n\f\u000b"

# Decimal number: optional sign, digits with an optional fraction or a
# leading dot, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Whole number written with any number of zeros after the point.
WHOLE_PATTERN = r"^[+-]?[0-9]+\.?0*$"

# Local date-time: date, space or T, time, up to six fraction digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# The same on a 12-hour clock, month first.
CLOCK_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]$"

_MARKERS_UPPER = [m.upper() for m in MISSING_MARKERS]

INT_MIN = -2147483648
INT_MAX = 2147483647


def trimmed(c: Column) -> Column:
    """The value with white space removed from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_marker(t: Column) -> Column:
    """True when trimmed text is one of the missing-value markers (any case)."""
    return F.upper(t).isin(_MARKERS_UPPER)


def is_tidy(c: Column) -> Column:
    """True for text from a digit, sign or point to a digit, as nearly all numbers and times are.

    Such text has no white space around it and is no marker, and that is
    much cheaper to see than to trim and compare it.
    """
    return c.between("+", ":") & F.substring(c, -1, 1).between("0", "9")


def cleaned(c: Column) -> Column:
    """Trimmed text, or null when empty or a missing-value marker."""
    t = trimmed(c)
    return F.when(is_tidy(c), c).when(~F.upper(t).isin([*_MARKERS_UPPER, ""]), t)


def is_number(t: Column) -> Column:
    return t.rlike(NUMBER_PATTERN)


def is_local_time(t: Column) -> Column:
    return t.rlike(TIME_PATTERN)


def parse_int(t: Column) -> Column:
    """INT value of a cleaned text, or null when it is not a whole number in range."""
    return F.coalesce(_plain_int(t), _spelled_int(t))


def _plain_int(t: Column) -> Column:
    """INT value of a short text that is written as Spark writes it, else null.

    A cast that fails costs far more than one that succeeds, so other text is kept from it.
    """
    i = F.when((F.length(t) < 8) & is_tidy(t) & ~F.contains(t, F.lit(".")), t.try_cast("int"))
    return F.when(i.cast("string") == t, i)


def _spelled_int(t: Column) -> Column:
    """INT value of a whole number in any spelling, such as ``+1.0`` or ``1e2``, else null."""
    d = F.when(is_number(t), t).try_cast("decimal(38,27)")
    # try_cast to INT is null out of range and drops a fraction, so the
    # value is whole and in range exactly when it equals the decimal.
    # What the decimal rounds away is told by the text or by the double.
    i = d.try_cast("int")
    kept = (F.length(t) <= 28) | t.rlike(WHOLE_PATTERN)
    return F.when((i == d) & kept & ((i != 0) | (t.try_cast("double") == 0)), i)


def parse_double(t: Column) -> Column:
    """DOUBLE value of a cleaned text, or null when it is not a decimal number.

    Of tidy text the cast itself refuses all but decimal and hexadecimal
    numbers, so only other text is matched with the pattern.
    """
    decimal = is_tidy(t) & ~F.contains(t, F.lit("x")) & ~F.contains(t, F.lit("X"))
    return F.when(decimal | is_number(t), t.try_cast("double"))


def parse_local_time(t: Column) -> Column:
    """TIMESTAMP_NTZ of a cleaned text, or null when not a valid local date-time."""
    return F.when(is_local_time(t), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_clock_time(t: Column) -> Column:
    """:func:`parse_local_time`, also for ``MM/dd/yyyy hh:mm:ss`` with AM or PM in any case."""
    hour = F.substring(t, 12, 2).try_cast("int")
    hour = F.when(hour.between(1, 12), hour % 12 + F.when(F.upper(t).endswith("PM"), 12).otherwise(0))
    date = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 1, 2), F.substring(t, 4, 2))
    iso = F.concat(date, F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.substring(t, 14, 6))
    return F.when(t.rlike(CLOCK_PATTERN), iso.try_cast("timestamp_ntz")).otherwise(parse_local_time(t))


def typed_value(name: str, raw: Column) -> Column:
    """The typed value of stored column ``name`` from its delivered text."""
    return typed_from_cleaned(name, cleaned(raw))


def typed_from_cleaned(name: str, t: Column, parse_time: TimeRule = parse_local_time) -> Column:
    """The typed value of stored column ``name`` from its cleaned text; ``parse_time`` types the two times."""
    if name in INT_COLUMNS:
        return parse_int(t)
    if name in DOUBLE_COLUMNS:
        return parse_double(t)
    if name in TIME_COLUMNS:
        return parse_time(t)
    return t


def breaks_rule(name: str, raw: Column) -> Column:
    """True when the delivered text of ``name`` cannot be typed.

    Counts and codes are required, so a missing one breaks the rule; a
    missing measure, time or flag is allowed and stays null.
    """
    t = cleaned(raw)
    return breaks_rule_typed(name, t, typed_from_cleaned(name, t))


def breaks_rule_typed(name: str, t: Column, value: Column) -> Column:
    """:func:`breaks_rule` from an already cleaned text and its typed value."""
    if name in INT_COLUMNS:
        return value.isNull()
    if name in TEXT_COLUMNS:
        return F.lit(False)
    return t.isNotNull() & value.isNull()


def breaks_rule_when_present(name: str, raw: Column) -> Column:
    """True when a present, non-marker value of ``name`` cannot be typed."""
    t = cleaned(raw)
    if name in TEXT_COLUMNS:
        return F.lit(False)
    if name in INT_COLUMNS:
        value = parse_int(t)
    elif name in DOUBLE_COLUMNS:
        value = parse_double(t)
    else:
        value = parse_local_time(t)
    return t.isNotNull() & value.isNull()


def comparable_value(name: str, raw: Column) -> Column:
    """A text form under which equal delivered values compare equal.

    Numbers compare by value where the text parses (``1``, ``1.0`` and
    ``1.00`` are one value, ``-0.0`` equals ``0.0``), times as timestamps
    where they parse, anything else as its trimmed text; missing values
    and markers are null.  A one-letter tag keeps a number apart from
    text that happens to print the same.
    """
    return comparable_from_cleaned(name, cleaned(raw))


def comparable_from_cleaned(name: str, t: Column) -> Column:
    """:func:`comparable_value` from an already cleaned text."""
    text = F.concat(F.lit("t"), t)
    if name in NUMERIC_COLUMNS:
        number = parse_double(t) + F.lit(0.0)
        # A double below ten million prints as its digits, so a short whole number needs no parsing.
        whole = F.when(_plain_int(t).isNotNull(), F.concat(F.lit("n"), t, F.lit(".0")))
        return F.coalesce(whole, F.concat(F.lit("n"), number.cast("string")), text)
    if name in TIME_COLUMNS:
        return F.coalesce(F.concat(F.lit("d"), parse_local_time(t).cast("string")), text)
    return text
