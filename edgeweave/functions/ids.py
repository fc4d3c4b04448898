"""Parsing of account ids and raw ``follower,followed`` text lines.

Rules, shared by the batch readers, the validator and the streaming
validator:

* all trailing commas of a line are dropped, then the line is split on ``,``;
  a line that does not give exactly two fields is a wrong field count;
* characters with code <= 32 (space, tab, carriage return, other control
  characters) are trimmed from both ends of each field;
* a field is a valid id when what remains is an optional ``+``/``-`` sign
  followed by ASCII digits whose value fits a signed 64-bit integer.
  Leading zeros are allowed, so ``007`` and ``7`` are the same account.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values of a validated line.
OK = "ok"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_ID = "bad_id"

_CONTROL_AT_ENDS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def trim_control(col: Column) -> Column:
    """Remove characters with code <= 32 from both ends of a string."""
    return F.regexp_replace(col, _CONTROL_AT_ENDS, "")


def parse_id(col: Column) -> Column:
    """String -> bigint id, or null when the text is not a 64-bit integer."""
    text = trim_control(col)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def edge_line_fields(line: Column) -> Column:
    """Split a line into its fields after dropping all trailing commas."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def line_status(fields: Column, src: Column, dst: Column) -> Column:
    """Status of a line given its split fields and parsed ids."""
    return (F.when(F.size(fields) != 2, F.lit(WRONG_FIELD_COUNT))
            .when(src.isNull() | dst.isNull(), F.lit(BAD_ID))
            .otherwise(F.lit(OK)))
