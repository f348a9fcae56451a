"""Column expressions used inside the jobs: splitting, hashing, time, text."""

from eventide.functions.text import (
    WHITESPACE, split_tokens, java_string_hash, double_text, register_string_hash,
)
from eventide.functions.time import (
    epoch_seconds_to_ts, parse_log_time, format_utc, window_bounds,
)

__all__ = [
    "WHITESPACE", "split_tokens", "java_string_hash", "double_text",
    "register_string_hash", "epoch_seconds_to_ts", "parse_log_time",
    "format_utc", "window_bounds",
]
