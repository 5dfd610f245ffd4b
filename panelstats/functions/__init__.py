"""Native column expressions used by every operator."""

from panelstats.functions.labels import (
    clean_name,
    extract_code,
    normalize_name,
    pad_code,
    province_of,
    strip_code,
    trim_ws,
)
from panelstats.functions.numeric import (
    format_count,
    format_grouped,
    format_one_decimal,
    is_finite,
    parse_locale_number,
    parse_period,
    percent_change,
    round_half_even,
    scale_position,
    trunc_long,
)

__all__ = [
    "clean_name",
    "extract_code",
    "format_count",
    "format_grouped",
    "format_one_decimal",
    "is_finite",
    "normalize_name",
    "pad_code",
    "parse_locale_number",
    "parse_period",
    "percent_change",
    "province_of",
    "round_half_even",
    "scale_position",
    "strip_code",
    "trim_ws",
    "trunc_long",
]
