"""Raw edge text lines: parsing, permissive reading and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.operators import quality as qa
from edgeweave.plans import ingest
from edgeweave.session import scratch_dir
from edgeweave.sources import edges as se
from edgeweave.sources import tables as tb


def read_edges_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges of every accepted raw line (bad-id lines dropped)."""
    return se.parse_edge_lines(tb.edge_lines(spark, tables_dir), on_bad_id="drop")


# DuckDB statement of the line rule: drop trailing commas, split on ',',
# exactly two fields, trim characters with code <= 32, optional sign and
# ASCII digits within 64 bits.
VALIDATED_LINES_SQL = r"""
WITH f AS (
  SELECT line_id, file_name, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS parts
  FROM edge_lines),
t AS (
  SELECT *, len(parts) = 2 AS two,
    regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
    regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM f),
p AS (
  SELECT *,
    CASE WHEN two AND regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS s,
    CASE WHEN two AND regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS d
  FROM t)
SELECT line_id, file_name, line_no, line,
  CASE WHEN NOT two THEN 'wrong_field_count'
       WHEN s IS NULL OR d IS NULL THEN 'bad_id' ELSE 'ok' END AS status,
  CASE WHEN two AND s IS NOT NULL AND d IS NOT NULL THEN s END AS src,
  CASE WHEN two AND s IS NOT NULL AND d IS NOT NULL THEN d END AS dst
FROM p
"""

READ_EDGES_TEXT_SQL = f"SELECT src, dst FROM ({VALIDATED_LINES_SQL}) WHERE status = 'ok'"


def read_edges_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permissive CSV reading of raw lines: null where a field is missing or bad."""
    return se.read_edges_csv(tb.edge_lines(spark, tables_dir))


READ_EDGES_CSV_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS parts FROM edge_lines WHERE line <> ''),
t AS (SELECT
    regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
    regexp_replace(coalesce(parts[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM f)
SELECT CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS src,
       CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS dst
FROM t
"""


def edge_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and typed ids of every raw line, stored in a new folder with one
    part for accepted edges and a quarantine for rejected lines."""
    return ingest.write_validated(tb.edge_lines(spark, tables_dir),
                                  scratch_dir(spark, "edge_line_validation"))


EDGE_LINE_VALIDATION_SQL = f"SELECT line_id, status, src, dst FROM ({VALIDATED_LINES_SQL})"


def edge_line_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected lines per raw file."""
    return qa.edge_line_status_summary(se.validate_edge_lines(tb.edge_lines(spark, tables_dir)))


EDGE_LINE_STATUS_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'wrong_field_count') AS wrong_field_count,
  count(*) FILTER (WHERE status = 'bad_id') AS bad_id
FROM ({VALIDATED_LINES_SQL}) GROUP BY file_name
"""
