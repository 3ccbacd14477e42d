"""Text fields parsed into analysis dimensions, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser-string markers tested in this order, first hit wins; case-sensitive.
PLATFORM_MARKERS = [("iPhone", "iPhone"), ("iPad", "iPad"), ("Macintosh", "Mac"),
                    ("Windows", "Windows"), ("Linux", "Linux")]


def platform(user_agent: Column) -> Column:
    """Device platform from a browser string: 'Unknown' for null, 'Other' if no marker."""
    expr = F.when(user_agent.isNull(), F.lit("Unknown"))
    for marker, name in PLATFORM_MARKERS:
        expr = expr.when(user_agent.contains(marker), F.lit(name))
    return expr.otherwise(F.lit("Other"))


def state_codes(location: Column) -> Column:
    """State codes of a location such as 'Kesbrook-Valford, OR-WA': [OR, WA].

    The codes are the text after the last ', ', split on '-'. A null location
    or one without ', ' gives an array holding a single null.
    """
    has_sep = F.coalesce(F.instr(location, ", ") > 0, F.lit(False))
    tail = F.substring_index(location, ", ", -1)
    return F.when(has_sep, F.array_distinct(F.split(tail, "-"))) \
        .otherwise(F.array(F.lit(None).cast("string")))


def file_date(path: Column) -> Column:
    """The yyyy-mm-dd date written in a log file's name."""
    return F.to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def repaired_encoding(c: Column) -> Column:
    """Text that was UTF-8 but read as Latin-1 becomes what it was; any other text stays.

    ``BeyoncÃ©`` is ``Beyoncé``: its characters, taken as bytes, are valid UTF-8.
    """
    as_bytes = F.when(c.rlike(r"\A[\x{0}-\x{FF}]*\z"), F.encode(c, "ISO-8859-1"))
    return F.coalesce(F.try_validate_utf8(as_bytes.cast("string")), c)


def cleaned_name(c: Column) -> Column:
    """A name for comparing: encoding repaired, lower case, single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(repaired_encoding(c)), r"[ \t\r\n]+", " "))
