"""Column-level functions: time parsing, hashing, risk rule, text formats."""

from squall.functions.columns import (
    event_time_from_text,
    format_double,
    location_label,
    pseudonym,
    risk_level,
    round_confidence,
)

__all__ = [
    "event_time_from_text",
    "format_double",
    "location_label",
    "pseudonym",
    "risk_level",
    "round_confidence",
]
