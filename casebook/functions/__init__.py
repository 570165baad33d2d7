"""Column expressions: text cleaning, exact rounding and calendar helpers."""
from casebook.functions.temporal import (
    WEEKDAY_NAMES,
    period_index,
    seconds_between,
    weekday_index,
    ymd_number,
)
from casebook.functions.text import (
    NULL_TOKENS,
    as_column,
    decimal_from_text,
    id_list,
    int_from_text,
    null_tokens,
    timestamp_from_text,
)

__all__ = [
    "NULL_TOKENS",
    "WEEKDAY_NAMES",
    "as_column",
    "decimal_from_text",
    "id_list",
    "int_from_text",
    "null_tokens",
    "period_index",
    "seconds_between",
    "timestamp_from_text",
    "weekday_index",
    "ymd_number",
]
