"""Column expressions: every helper returns a ``Column`` built from Spark built-ins."""

from topuplens.functions.timefmt import (
    compact_date,
    compact_time_part,
    compact_timestamp,
    elapsed_ms,
    epoch_millis,
    format_epoch_millis,
)
from topuplens.functions.values import json_field, parse_amount, rounded_ratio
from topuplens.functions.text import tokens, wildcard_to_like

__all__ = [
    "compact_date", "compact_time_part", "compact_timestamp", "elapsed_ms",
    "epoch_millis", "format_epoch_millis", "json_field", "parse_amount",
    "rounded_ratio", "tokens", "wildcard_to_like",
]
