"""Column expressions shared by the models: plain built-ins, no Python UDFs."""

from medallion.functions.keys import surrogate_key
from medallion.functions.numeric import null_unless_positive, to_decimal, to_int, zero_if_null
from medallion.functions.temporal import (
    date_key,
    duration_minutes,
    period_from_path,
    seconds_between,
    time_key,
    year_month,
)
from medallion.functions.text import clean_label, flag_to_boolean, trim_spaces, upper_trimmed

__all__ = [
    "clean_label",
    "date_key",
    "duration_minutes",
    "flag_to_boolean",
    "null_unless_positive",
    "period_from_path",
    "seconds_between",
    "surrogate_key",
    "time_key",
    "to_decimal",
    "to_int",
    "trim_spaces",
    "upper_trimmed",
    "year_month",
    "zero_if_null",
]
