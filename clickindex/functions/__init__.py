"""Column -> Column building blocks shared by the operators."""

from clickindex.functions.adlog import (
    click_rate,
    event_time,
    is_impression,
    parse_event_fields,
    placement_label,
    rate_text,
    seconds_between,
    strip_log_prefix,
    utc_day,
)
from clickindex.functions.text import (
    base_name,
    drop_terminator,
    is_readable_path,
    lines_with_terminators,
    strip_bom,
    tokens,
    utf8_length,
)

__all__ = [
    "base_name",
    "click_rate",
    "drop_terminator",
    "event_time",
    "is_impression",
    "is_readable_path",
    "lines_with_terminators",
    "parse_event_fields",
    "placement_label",
    "rate_text",
    "seconds_between",
    "strip_bom",
    "strip_log_prefix",
    "tokens",
    "utc_day",
    "utf8_length",
]
