"""Report lines and record renderings, built with ``format_string``.

``format_string`` prints NULL as ``null``, where ``concat`` would return NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.timefmt import report_time, timestamp_text

# Per-user line: user id, message count, window bounds (three spaces before each bound).
USER_LINE = "用户ID :%s 发言数 :%s   windowStart :%s   windowSEnd :%s"
# Per-type line: label, code, message count, window bounds.
TYPE_LINE = "%s :%s 发言数 :%s   windowStart :%s   windowSEnd :%s"
# Login total line: name and total.
LOGIN_LINE = "用户 : %s login num : %s"
# Login count record inside its changelog tuple.
RESULT_RECORD = "(%s,Result{name='%s', cnt=%s, start=%s, end=%s, rowTime=%s})"


def chat_user_line(user: Column, count: Column, start: Column, end: Column, tz: str | None = None) -> Column:
    return F.format_string(USER_LINE, user, count, report_time(start, tz), report_time(end, tz))


def chat_type_line(
    label: Column, code: Column, count: Column, start: Column, end: Column, tz: str | None = None
) -> Column:
    """Per-type line; the empty string when the code has no label."""
    line = F.format_string(TYPE_LINE, label, code, count, report_time(start, tz), report_time(end, tz))
    return F.when(label.isNull(), F.lit("")).otherwise(line)


def login_line(name: Column, total: Column) -> Column:
    return F.format_string(LOGIN_LINE, name, total)


def login_result_record(
    is_add: Column, name: Column, cnt: Column, start: Column, end: Column, rowtime: Column, tz: str | None = None
) -> Column:
    return F.format_string(
        RESULT_RECORD,
        F.when(is_add, F.lit("true")).otherwise(F.lit("false")),
        name,
        cnt,
        timestamp_text(start, tz),
        timestamp_text(end, tz),
        timestamp_text(rowtime, tz),
    )


def render_record(class_name: str, fields: dict[str, Column], quoted: tuple[str, ...] = ()) -> Column:
    """Render ``Name{field=value, ...}``; fields in ``quoted`` are wrapped in single quotes."""
    parts, args = [], []
    for name, col in fields.items():
        parts.append(f"{name}='%s'" if name in quoted else f"{name}=%s")
        args.append(col)
    return F.format_string(class_name + "{" + ", ".join(parts) + "}", *args)
