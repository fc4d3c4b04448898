"""Edge readers: raw ``follower,followed`` text lines to typed edges.

``parse_edge_lines`` and ``validate_edge_lines`` work on any DataFrame with a
string ``line`` column, whether it comes from a table of lines or from text
files read by ``read_edges``.  Everything is a column expression, so parsing
stays inside whole-stage code generation and scales with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeweave.functions.ids import (
    BAD_ID,
    OK,
    edge_line_fields,
    line_status,
    parse_id,
)
from edgeweave.plans.iterate import materialize


class BadEdgeLineError(ValueError):
    """Raised in strict mode when a line with two fields holds a bad id."""


def validate_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``src`` and ``dst`` to every line.

    ``status`` is ``ok``, ``wrong_field_count`` or ``bad_id``; ``src`` and
    ``dst`` are null unless the line is ``ok``.
    """
    fields = "__fields"
    parsed = lines.withColumn(fields, edge_line_fields(F.col(line_col)))
    two = F.size(F.col(fields)) == 2
    src = F.when(two, parse_id(F.get(F.col(fields), 0)))
    dst = F.when(two, parse_id(F.get(F.col(fields), 1)))
    parsed = (parsed.withColumn("__src", src).withColumn("__dst", dst)
              .withColumn("status", line_status(F.col(fields), F.col("__src"), F.col("__dst"))))
    is_ok = F.col("status") == OK
    return (parsed
            .withColumn("src", F.when(is_ok, F.col("__src")))
            .withColumn("dst", F.when(is_ok, F.col("__dst")))
            .drop(fields, "__src", "__dst"))


def parse_edge_lines(lines: DataFrame, on_bad_id: str = "fail",
                     line_col: str = "line") -> DataFrame:
    """Typed ``(src, dst)`` edges from raw lines.

    Lines without exactly two fields are skipped.  A line with two fields and
    a bad id is skipped when ``on_bad_id="drop"``; with ``"fail"`` the job
    raises ``BadEdgeLineError`` if there is such a line.  To know that without
    reading the input twice, ``"fail"`` parses it at once and stores the edges.
    """
    if on_bad_id not in ("fail", "drop"):
        raise ValueError("on_bad_id must be 'fail' or 'drop'")
    checked = validate_edge_lines(lines, line_col)
    status = F.col("status")
    if on_bad_id == "drop":
        return checked.where(status == OK).select("src", "dst")
    seen = Observation()
    checked = checked.observe(seen, F.min(F.when(status == BAD_ID, F.col(line_col))).alias("bad"))
    edges = materialize(checked.where(status == OK).select("src", "dst"))
    if seen.get["bad"] is not None:
        raise BadEdgeLineError(f"edge line with a bad id: {seen.get['bad']!r}")
    return edges


def read_edges(spark: SparkSession, path: str, on_bad_id: str = "fail") -> DataFrame:
    """Read headerless edge text files (a file or a folder) into ``(src, dst)``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_edge_lines(lines, on_bad_id=on_bad_id)


def read_edges_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Permissive CSV reading of raw lines: one row per non-empty line.

    Fields are split on ``,`` without quoting; fields after the second are
    ignored; a missing, empty or non-integer field becomes null.
    """
    fields = F.split(F.col(line_col), ",", -1)
    return (lines.where(F.col(line_col) != "")
            .select(parse_id(F.get(fields, 0)).alias("src"),
                    parse_id(F.get(fields, 1)).alias("dst")))


def read_edges_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """``read_edges_csv`` over headerless text files."""
    return read_edges_csv(spark.read.text(path).withColumnRenamed("value", "line"))


def chain_graph(spark: SparkSession, k: int = 100) -> DataFrame:
    """``k`` disjoint chains of ``k`` vertices ``1..k*k``; each chain's tail
    points to the dummy vertex 0.  Generated distributed with ``range``."""
    ids = spark.range(1, k * k + 1).withColumnRenamed("id", "src")
    return ids.select(
        F.col("src"),
        F.when(F.col("src") % k == 0, F.lit(0).cast("bigint"))
        .otherwise(F.col("src") + 1).alias("dst"))
