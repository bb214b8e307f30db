"""Column expressions used by the operators and jobs."""

from trackline.functions.codes import (
    count_missing,
    latitude_of,
    longitude_of,
    nan_to_null,
    pad_code,
    to_number,
)
from trackline.functions.dates import (
    iso_date,
    local_date,
    month_end,
    month_start,
    parse_date,
    period_month,
    series_length,
)
from trackline.functions.records import is_rate_limited, json_record, null_nans
from trackline.functions.text import ascii_residue, is_all_digits, name_key, strip_whitespace

__all__ = [
    "ascii_residue",
    "count_missing",
    "is_all_digits",
    "is_rate_limited",
    "iso_date",
    "json_record",
    "latitude_of",
    "local_date",
    "longitude_of",
    "month_end",
    "month_start",
    "name_key",
    "nan_to_null",
    "null_nans",
    "pad_code",
    "parse_date",
    "period_month",
    "series_length",
    "strip_whitespace",
    "to_number",
]
