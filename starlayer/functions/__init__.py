"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` and stays inside whole-stage codegen.
"""

from starlayer.functions.columns import (
    MONTH_NAMES_ES,
    WEEKDAY_NAMES_ES,
    day_of_week_iso,
    day_text,
    decode_labels,
    int_to_binary,
    link_key,
    month_name_es,
    norm_email,
    norm_phone,
    strip_white,
    weekday_name_es,
)

__all__ = [
    "MONTH_NAMES_ES",
    "WEEKDAY_NAMES_ES",
    "day_of_week_iso",
    "day_text",
    "decode_labels",
    "int_to_binary",
    "link_key",
    "month_name_es",
    "norm_email",
    "norm_phone",
    "strip_white",
    "weekday_name_es",
]
