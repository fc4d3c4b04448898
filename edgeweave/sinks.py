"""Writers for the text outputs of the batch jobs.

Every writer replaces an existing output folder by default
(``mode="overwrite"``).  ``single_file=True`` produces one part file for
consumers that need it; the rows are still computed in parallel and only
the final write runs in one task (``repartition(1)``, not ``coalesce(1)``,
which would also pull the upstream computation into one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_file(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def _joined(df: DataFrame, sep: str):
    """All columns as text joined by ``sep``; a null is an empty field."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def write_delimited(df: DataFrame, path: str, sep: str = ",", sort_by: list | None = None,
                    single_file: bool = False, mode: str = "overwrite") -> None:
    """Key/value text lines joined by ``sep``; with ``sort_by`` each file is
    sorted by those columns (as a MapReduce reducer's output is)."""
    df = _one_file(df, single_file)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    lines = df.select(_joined(df, sep).alias("value"))
    lines.write.mode(mode).text(path)


def write_tuples(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """``(a,b)`` text lines."""
    fmt = "(" + ",".join(["%s"] * len(df.columns)) + ")"
    df.select(F.format_string(fmt, *[F.col(c) for c in df.columns]).alias("value")) \
        .write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Headerless CSV."""
    _one_file(df, single_file).write.mode(mode).option("header", "false").csv(path)


def write_summary(df: DataFrame, path: str, label: str | None = None, mode: str = "overwrite") -> None:
    """A one-row result as one text line, bare (``v1,v2``) or labelled
    (``label v1,v2``)."""
    text = _joined(df, ",")
    if label:
        text = F.concat(F.lit(f"{label} "), text)
    df.select(text.alias("value")).repartition(1).write.mode(mode).text(path)


def write_history(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Per-iteration results, one folder per ``iteration`` value."""
    df.write.mode(mode).partitionBy("iteration").option("header", "false").csv(path)
