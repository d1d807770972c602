"""Column helpers: lenient JSON fields, number coercion, time formats, labels, report lines."""

from eventide.functions.json_fields import json_object_fields, looks_like_object, strip_trailing_comma
from eventide.functions.numbers import lenient_integral, strict_integral
from eventide.functions.render import (
    chat_type_line,
    chat_user_line,
    login_line,
    login_result_record,
    render_record,
)
from eventide.functions.timefmt import (
    REPORT_TIME_PATTERN,
    event_time_millis,
    event_time_seconds,
    report_time,
    row_time,
    timestamp_text,
    truncated_event_time,
)

__all__ = [
    "REPORT_TIME_PATTERN",
    "chat_type_line",
    "chat_user_line",
    "event_time_millis",
    "event_time_seconds",
    "json_object_fields",
    "lenient_integral",
    "login_line",
    "login_result_record",
    "looks_like_object",
    "render_record",
    "report_time",
    "row_time",
    "strict_integral",
    "strip_trailing_comma",
    "timestamp_text",
    "truncated_event_time",
]
