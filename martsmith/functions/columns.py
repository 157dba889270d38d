"""Column expressions shared by the models.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; none of them is a UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal type of staged money columns.
CENTS_TYPE = "decimal(12,2)"

MICROS_PER_HOUR = 3_600_000_000.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column, type_: str = CENTS_TYPE) -> Column:
    """Round a decimal half away from zero to two places and cast it.

    ``round`` on a decimal rounds half-up on the magnitude, which is half away
    from zero. With ANSI mode on, a value that does not fit ``type_`` raises.
    """
    return F.round(col_of(c), 2).cast(type_)


def md5_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of one column; NULL stays NULL."""
    return F.md5(col_of(c).cast("string"))


def _escape_part(c: Column) -> Column:
    text = c.cast("string")
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    return F.coalesce(escaped, F.lit("\\N"))


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic key over several columns that never collides by construction.

    Each part has ``\\`` doubled and ``|`` escaped, a NULL part is written
    ``\\N`` and parts are joined with ``|``, so distinct tuples never share the
    hashed text and the key is never NULL. A single non-NULL column hashes to
    the plain MD5 of its text, the same as :func:`md5_key`.
    """
    if len(cols) == 1:
        c = col_of(cols[0])
        return F.coalesce(F.md5(c.cast("string")), F.md5(F.lit("\\N")))
    parts = [_escape_part(col_of(c)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``: NULL when either part is NULL, no trimming."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``; independent of the session time zone for NTZ."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(MICROS_PER_HOUR)


def ts_literal(value, type_: str | T.DataType = "timestamp_ntz") -> Column:
    """A timestamp literal of ``type_`` from a string, a ``datetime`` or None.

    A ``datetime`` is written out as text and cast, so a value collected from
    a ``timestamp_ntz`` column comes back unchanged whatever the time zones of
    the Python process and of the Spark session.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(type_)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col_of(c).cast("date"), "month")
