"""Strict, lenient-on-failure parsers for the raw log's text columns.

Spark's own casts accept more than the log's formats (exponents, blanks,
single-digit months), so each parser first checks the text against the exact
form and only then casts; anything else becomes NULL instead of failing. The
forms end in ``\\z``, since ``$`` would also accept a line break at the end.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' with an optional fraction of a second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# A whole number written with digits only.
DIGITS = r"^[0-9]+\z"
# An optionally signed whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

ISO_DATE = "yyyy-MM-dd"
DECIMAL_TYPE = "decimal(28,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_decimal(c) -> Column:
    """Read a plain signed decimal as decimal(28,10); other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(DECIMAL_TYPE))


def parse_comma_decimal(c) -> Column:
    """Turn every ',' into '.', then read a plain decimal.

    Text such as '1.234,5' becomes '1.234.5' and so NULL.
    """
    return parse_plain_decimal(F.translate(_col(c), ",", "."))


def iso_date_text(c, date_format: str = ISO_DATE) -> Column:
    """Text that begins with a date in ``date_format``, with that date as YYYY-MM-DD; other text is NULL.

    The format is made of ``yyyy``, ``MM`` and ``dd`` and what stands between
    them, such as ``dd.MM.yyyy``. What follows the date is kept, so times and
    fractions stay. Formats are never guessed.
    """
    c = _col(c)
    if date_format == ISO_DATE:
        return c
    parts = re.split("(yyyy|MM|dd)", date_format)
    if sorted(parts[1::2]) != ["MM", "dd", "yyyy"]:
        raise ValueError(f"date format needs yyyy, MM and dd once each: {date_format!r}")
    form = "".join(f"([0-9]{{{len(p)}}})" if k % 2 else re.escape(p) for k, p in enumerate(parts))
    year, month, day = (parts[1::2].index(p) + 1 for p in ("yyyy", "MM", "dd"))
    return F.when(c.rlike("^" + form), F.regexp_replace(c, "^" + form, f"${year}-${month}-${day}"))


def parse_timestamp(c) -> Column:
    """Read 'YYYY-MM-DD[ HH:MM:SS[.f]]' as timestamp_ntz; a bare date is midnight.

    Impossible dates and times (Feb 30, hour 24) are NULL.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_month(c) -> Column:
    """Read 'YYYY-MM' as the first day of that month."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.concat(c, F.lit("-01")).try_cast("date"))


def parse_year(c) -> Column:
    """Read 'YYYY' as the first day of that year."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}\z"), F.concat(c, F.lit("-01-01")).try_cast("date"))


def parse_int(c) -> Column:
    """Read an optionally signed whole number as int; other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def location_part(c, pos: int, length: int, strict: bool = True, what: str = "location") -> Column:
    """The integer at one-based characters pos..pos+length-1 of a location code.

    With ``strict`` a slice that is not all digits (or a NULL code) stops the
    job with an error naming the code, as the staging contract requires;
    otherwise it becomes NULL.
    """
    c = _col(c)
    part = F.substring(c, pos, length)
    ok = part.rlike(DIGITS)
    value = F.when(ok, part.cast("int"))
    if not strict:
        return value
    message = F.concat(F.lit(f"{what} slice {pos}-{pos + length - 1} is not an integer: "),
                       F.coalesce(c, F.lit("NULL")))
    return F.when(ok, part.cast("int")).otherwise(F.raise_error(message).cast("int"))
