"""Column expressions shared by the operators (all built-in, JVM-side)."""

from edgeweave.functions.ids import (
    BAD_ID,
    OK,
    WRONG_FIELD_COUNT,
    edge_line_fields,
    line_status,
    parse_id,
    trim_control,
)
from edgeweave.functions.hashing import coin_flip

__all__ = [
    "BAD_ID",
    "OK",
    "WRONG_FIELD_COUNT",
    "coin_flip",
    "edge_line_fields",
    "line_status",
    "parse_id",
    "trim_control",
]
