"""Column expressions that read raw landed text into typed values.

Every parser here is a plain Catalyst expression (regex test, substring,
``try_cast``), so it runs inside whole-stage codegen and never fails a job
on bad input: text that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# An optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# 'YYYY-MM-DD HH:MM:SS'
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# 'MM/DD/YYYY HH:MM'
US_DATETIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"
# 'YYYY-MM-DDTHH:MM:SS.000Z'
UTC_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space."""
    return F.btrim(_col(c), F.lit(" \t\n\r\x0b\x0c"))


def text_to_long(c: Column | str) -> Column:
    """Trimmed whole-number text as bigint; anything else (``7.5``, ``n/a``) is NULL."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def text_to_double(c: Column | str) -> Column:
    """Trimmed decimal text (``7``, ``7.5``, ``-2.5``) as double; anything else is NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def text_to_boolean(c: Column | str) -> Column:
    """``true`` or ``false`` in any case as boolean; anything else is NULL."""
    t = F.lower(trimmed(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def text_to(c: Column | str, data_type: str) -> Column:
    """Read text as ``bigint``, ``double``, ``boolean`` or ``string`` (unchanged)."""
    kind = data_type.lower()
    if kind in ("bigint", "long"):
        return text_to_long(c)
    if kind in ("int", "integer"):
        return text_to_long(c).try_cast("int")
    if kind == "double":
        return text_to_double(c)
    if kind == "boolean":
        return text_to_boolean(c)
    if kind == "string":
        return _col(c).cast("string")
    return _col(c).try_cast(kind)


def wallclock_timestamp(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD HH:MM:SS`` or ``MM/DD/YYYY HH:MM`` as ``timestamp_ntz``.

    The value is a local wall-clock time, so no session time zone takes part.
    Impossible dates (``2024-02-30``) and unreadable text give NULL.
    """
    t = trimmed(c)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    iso = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    us = F.try_make_timestamp_ntz(
        part(7, 4), part(1, 2), part(4, 2), part(12, 2), part(15, 2), F.lit(0)
    )
    return F.when(t.rlike(ISO_DATETIME), iso).when(t.rlike(US_DATETIME), us)


def iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date, NULL when it does not parse."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def utc_instant(c: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.000Z`` text as a UTC timestamp, NULL when it does not parse."""
    s = _col(c)
    instant = F.try_make_timestamp(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"),
        F.substring(s, 18, 2).cast("int"),
        F.lit("UTC"),
    )
    return F.when(s.rlike(UTC_INSTANT), instant)
