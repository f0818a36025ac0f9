"""Scalar column helpers.

All helpers compose ``pyspark.sql.functions`` built-ins, so Catalyst can fold,
push down and code-generate them like any other expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spanish month names, January to December, used by the calendar dimension.
MONTH_NAMES_ES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Spanish weekday names, Monday to Sunday, used by the calendar dimension.
WEEKDAY_NAMES_ES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_labels(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Map codes to labels with a literal map; unknown codes give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def day_of_week_iso(c: Column | str) -> Column:
    """ISO weekday number: 1 for Monday through 7 for Sunday."""
    return F.weekday(_col(c)) + 1


def month_name_es(c: Column | str) -> Column:
    """Spanish month name of a date or timestamp."""
    return decode_labels(F.month(_col(c)), dict(enumerate(MONTH_NAMES_ES, start=1)))


def weekday_name_es(c: Column | str) -> Column:
    """Spanish weekday name of a date or timestamp."""
    return decode_labels(day_of_week_iso(c), dict(enumerate(WEEKDAY_NAMES_ES, start=1)))


def int_to_binary(c: Column | str, width: int = 8) -> Column:
    """Big-endian two's complement bytes of an integer, ``width`` bytes long.

    ``hex`` of a bigint prints negative values as 16 hex digits of their two's
    complement, so left-padding to 16 digits and keeping the rightmost
    ``2 * width`` digits gives the same bytes as a non-ANSI integer-to-binary
    cast, while staying valid under ANSI mode.
    """
    if width not in (1, 2, 4, 8):
        raise ValueError(f"width must be 1, 2, 4 or 8 bytes, got {width}")
    digits = F.lpad(F.hex(_col(c).cast("bigint")), 16, "0")
    return F.unhex(F.substring(digits, 17 - 2 * width, 2 * width))


def link_key(c: Column | str, width: int = 8) -> Column:
    """Lowercase hex md5 of an integer id's big-endian bytes.

    Two tables that share an id derive the same key without joining; NULL
    ids give NULL keys.
    """
    return F.md5(int_to_binary(c, width))


def _wall_clock(c: Column, dtype: T.DataType, session_tz: str) -> Column:
    """A zoneless timestamp for any date-like or text column (NULL if unreadable)."""
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.DateType):
        return c.cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        # An instant: express it on the UTC wall clock, whatever the session zone.
        return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), c.cast("timestamp_ntz"))
    if isinstance(dtype, T.StringType):
        return c.try_cast("timestamp_ntz")
    # Numbers read as epoch seconds, then shown in UTC.
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), c.try_cast("timestamp").cast("timestamp_ntz"))


def day_text(c: Column | str, dtype: T.DataType, session_tz: str = "UTC") -> Column:
    """Calendar day of a value as ``yyyy-MM-dd`` text, independent of the session zone.

    Zoneless values keep their own day, instants are read in UTC and text is
    parsed leniently; unreadable values give NULL.
    """
    return F.date_format(_wall_clock(_col(c), dtype, session_tz), "yyyy-MM-dd")


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_email(c: Column | str) -> Column:
    """E-mail match key: outer blanks removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def norm_phone(c: Column | str, min_digits: int = 7) -> Column:
    """Phone match key: the digits only, or NULL when fewer than ``min_digits``."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(c: Column | str) -> Column:
    """A zoneless timestamp read as UTC, as an instant (``timestamp``) for event-time operators.

    The epoch microseconds are assembled from the day number and the time of
    day, which are zone-free for zoneless values, so neither the session zone
    nor its daylight-saving gaps can shift the result.
    """
    t = _col(c)
    micros = (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    )
    return F.timestamp_micros(micros)


def instant_to_ntz(c: Column | str) -> Column:
    """The UTC wall clock of an instant, as a zoneless timestamp (inverse of ``ntz_to_instant``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from text or a naive datetime, independent of any zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
