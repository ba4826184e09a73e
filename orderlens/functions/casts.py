"""Strict casts of exported text into the shop's types, as Column expressions.

Every function returns a pair (value, failed): `value` is the typed value or
null, `failed` is true when the input was non-null text that does not cast.
Everything stays a JVM expression, so the casts run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats accepted by the strict casts.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Date, a space or 'T', time, up to six fraction digits, optional zone offset.
TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def strip_space(text: Column) -> Column:
    """Remove white space (blanks, tabs, newlines) around a text value."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _checked(text: Column, value: Column) -> tuple[Column, Column]:
    failed = text.isNotNull() & value.isNull()
    return value, failed


def to_long(text: Column) -> tuple[Column, Column]:
    """Optional sign and decimal digits to bigint; out of range fails."""
    t = strip_space(text)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    return _checked(text, value)


def to_int(text: Column) -> tuple[Column, Column]:
    """Optional sign and decimal digits to int; out of range fails."""
    t = strip_space(text)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
    return _checked(text, value)


def to_money(text: Column) -> tuple[Column, Column]:
    """Sign, digits and an optional dot with digits to decimal(18,2).

    The cast rounds half up to cents. Decimal commas and grouping marks fail.
    """
    t = strip_space(text)
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(18,2)"))
    return _checked(text, value)


def to_wallclock(text: Column) -> tuple[Column, Column]:
    """ISO-like date and time to timestamp_ntz, dropping any zone offset.

    Accepts 'yyyy-MM-dd HH:mm:ss' with a space or 'T' before the time and an
    optional fraction of up to six digits. The offset is ignored, so the
    written wall-clock time is kept. Impossible dates fail.
    """
    t = strip_space(text)
    day = F.regexp_extract(t, TIMESTAMP_TEXT, 1)
    clock = F.regexp_extract(t, TIMESTAMP_TEXT, 2)
    fraction = F.regexp_extract(t, TIMESTAMP_TEXT, 3)
    normal = F.concat(day, F.lit(" "), clock, fraction)
    value = F.when(t.rlike(TIMESTAMP_TEXT), normal.try_cast("timestamp_ntz"))
    return _checked(text, value)


def keep_text(text: Column) -> tuple[Column, Column]:
    """Text columns are kept unchanged and never fail."""
    return text, F.lit(False)
