"""DataFrame operators: decoding, de-duplication, windowed aggregates, watermark replay."""

from eventide.operators.decode import (
    ON_ERROR,
    emit_rows,
    undecodable_rows,
    decode_chat,
    decode_event,
    decode_login_lines,
)
from eventide.operators.windows import (
    first_by,
    tumble,
    window_aggregate,
    with_window_bounds,
)
from eventide.operators.watermark import closed_windows_cutoff, replay_watermark

__all__ = [
    "ON_ERROR",
    "emit_rows",
    "undecodable_rows",
    "closed_windows_cutoff",
    "decode_chat",
    "decode_event",
    "decode_login_lines",
    "first_by",
    "replay_watermark",
    "tumble",
    "window_aggregate",
    "with_window_bounds",
]
