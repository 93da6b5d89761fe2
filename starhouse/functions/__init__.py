"""Column expressions used by the jobs."""

from starhouse.functions.text import (
    array_literal_text,
    capitalize,
    concat_strict,
    group_concat_distinct,
    sorted_join,
)
from starhouse.functions.timeparts import (
    calendar_parts,
    date_key,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    epoch_seconds,
    is_weekend,
    iso_week,
    weekday_sunday0,
)

__all__ = [
    "array_literal_text", "capitalize", "concat_strict", "group_concat_distinct", "sorted_join",
    "calendar_parts", "date_key", "epoch_ms_to_second", "epoch_ms_to_timestamp", "epoch_seconds",
    "is_weekend", "iso_week", "weekday_sunday0",
]
