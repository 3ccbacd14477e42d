"""Typed conversion of text fields.

Two policies exist. *Strict* casts raise on text that does not convert, so a
bad file stops the load, whatever the session's ANSI setting. *Lenient*
casts give null instead, so a caller can route the row to a reject table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """The empty string becomes null; any other text is kept exactly."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def _or_fail(text: Column, value: Column, kind: str) -> Column:
    """``value``, converted from ``text``; fails the job where there is text but no value."""
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"not {kind}: "), text))).otherwise(value)


def strict_int(c: Column) -> Column:
    """Text to int; blank is null, other bad text fails the job."""
    text = blank_to_null(c)
    return _or_fail(text, text.try_cast("int"), "an integer")


def strict_double(c: Column) -> Column:
    text = blank_to_null(c)
    return _or_fail(text, text.try_cast("double"), "a number")


def strict_decimal_long(c: Column) -> Column:
    """Decimal text, possibly in scientific notation ('1.54111E+12'), to its exact long value."""
    text = blank_to_null(c)
    return _or_fail(text, text.try_cast("decimal(38,6)").try_cast("long"), "a number")


def required_int(c: Column, what: str) -> Column:
    """Text to int, failing the job on blank or bad text (a key must be present)."""
    return F.when(c.isNull() | (c == F.lit("")), F.raise_error(F.lit(f"blank {what} in key"))) \
        .otherwise(strict_int(c))


def required_text(c: Column, what: str) -> Column:
    """Text kept exactly, failing the job when blank or missing."""
    return F.when(c.isNull() | (c == F.lit("")), F.raise_error(F.lit(f"blank {what} in key"))) \
        .otherwise(c)


def lenient_int(c: Column) -> Column:
    """Text to int or null when it does not convert."""
    return c.try_cast("int")


def lenient_long(c: Column) -> Column:
    return c.try_cast("long")


def lenient_double(c: Column) -> Column:
    return c.try_cast("double")


def numeric(c: Column, precision: int = 18, scale: int = 0) -> Column:
    """A number, or text that holds one, as an exact decimal; halves are rounded away from zero.

    Null where it isn't a number or has more digits than ``precision`` allows,
    whatever the session's ANSI setting.
    """
    return c.try_cast(f"decimal({precision},{scale})")


def utf8_longer_than(c: Column, width: int) -> Column:
    """True when the text is longer than ``width`` UTF-8 bytes; null is never longer."""
    return F.coalesce(F.octet_length(c) > F.lit(width), F.lit(False))
