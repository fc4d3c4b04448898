"""Exact duplicates by composable polynomial fingerprints.

A text is cut into pieces of a fixed size.  All pieces are hashed side by side
as polynomials, and the hash of the text is put together from theirs:
``hash(a + b) = hash(a) * base ** len(b) + hash(b)``.  So the cost of a huge
document is that of its pieces.  Texts of equal length and fingerprint are
then compared piece by piece; the comparison is an aggregation, so that a
group of copies of any size shrinks inside each task before it moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.rows import (
    by_id,
    keep_rows,
    map_batches,
    read_table,
    row_key,
    table,
    utf8,
    whole_text,
)
from edgeweave.plans.iterate import materialize

PIECE = 4096
"""Bytes of a hashed piece.  255 * 2**31 * 4096 < 2**53 keeps sums exact in doubles."""

PRIMES = np.array([2147483647, 2147483629])
BASES = (1_103_515_247, 1_594_871_233)


def _powers(base: int, prime: int, n: int) -> list[int]:
    out = [1]
    for _ in range(n - 1):
        out.append(out[-1] * base % prime)
    return out


_WEIGHTS = np.array([_powers(b, int(p), PIECE)[::-1] for b, p in zip(BASES, PRIMES)], float).T
_SHIFTS = tuple(pow(b, PIECE, int(p)) for b, p in zip(BASES, PRIMES))


def piece_hashes(pieces: np.ndarray) -> np.ndarray:
    """Two hashes for each row of ``PIECE`` bytes."""
    parts = [(pieces[i:i + 512].astype(float) @ _WEIGHTS).astype(np.int64) % PRIMES
             for i in range(0, len(pieces), 512)]
    return np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)


def combine(hashes: np.ndarray) -> int:
    """The fingerprint (below 2**62) of consecutive pieces from their hashes."""
    last = len(hashes) - 1
    both = []
    for k, prime in enumerate(PRIMES.tolist()):
        shifts = np.array(_powers(_SHIFTS[k], prime, last + 1)[::-1], np.int64)
        both.append(int((hashes[:, k] * shifts % prime).sum() % prime))
    return both[0] << 31 | both[1]


def fingerprints(texts: list[bytes]) -> list[int]:
    """Polynomial fingerprints; zeros before a text do not change its value,
    so each text is padded in front to whole pieces."""
    counts = [max(1, -(-len(t) // PIECE)) for t in texts]
    padded = b"".join(t.rjust(n * PIECE, b"\0") for t, n in zip(texts, counts))
    hashes = piece_hashes(np.frombuffer(padded, np.uint8).reshape(-1, PIECE))
    out, at = [], 0
    for n in counts:
        out.append(combine(hashes[at:at + n]))
        at += n
    return out


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _add_fingerprints(df: DataFrame, keep: list[str], kinds: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8(batch, "text")
        return table(batch, keep, size=pa.array([len(t) for t in texts], pa.int64()),
                     print=pa.array(fingerprints(texts), pa.int64()))

    return map_batches(df, run, f"{kinds}, size long, print long")


def _pieces(texts: DataFrame) -> DataFrame:
    """``size`` and ``print`` of every text with each ``piece`` and its place ``at``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = utf8(batch, "text")
        cut = [[t[i:i + PIECE] for i in range(0, max(1, len(t)), PIECE)] for t in data]
        n = [len(parts) for parts in cut]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["size"].to_numpy(), n)),
             pa.array(np.repeat(batch["print"].to_numpy(), n)),
             pa.array([at for k in n for at in range(k)], pa.int32()),
             pa.array([piece for parts in cut for piece in parts], pa.binary())],
            names=["size", "print", "at", "piece"])

    marked = _add_fingerprints(texts, ["text"], "text string")
    return map_batches(marked, run, "size long, print long, at int, piece binary")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose normalised texts are identical.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty one, other
    columns are ignored.  Returns one row per input row: ``doc_id``,
    ``keep_id`` (smallest id of the group; null only if all its ids are),
    ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.  Exactly one
    row of each group is kept, also where rows are repeated with one id.  An
    empty table gives an empty result.
    """
    texts = docs.select("doc_id", row_key().alias("row_key"),
                        normalised(whole_text()).alias("text"))
    prints = materialize(_add_fingerprints(
        texts.withColumn("text_sha256", F.sha2("text", 256)),
        ["doc_id", "row_key", "text_sha256"],
        "doc_id long, row_key long, text_sha256 string",
    ).withColumn("row", F.monotonically_increasing_id()))

    same_print = ["size", "print"]
    pieces = _pieces(texts)
    differing = (pieces.groupBy(*same_print, "at")
                 .agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
                 .where("low != high").select(*same_print).distinct()
                 .withColumn("differs", F.lit(True)))
    # One row per distinct text from here on, so that copies never meet in one task.
    text_of = [*same_print, "text_sha256"]
    variants = prints.groupBy(*text_of).agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("rows"),
        F.min(by_id()).alias("by"), F.min_by("row", by_id()).alias("row"))
    variants = variants.join(differing, same_print, "left").withColumn(
        "variant", F.when(F.col("differs"), F.col("text_sha256")).otherwise(F.lit("")))
    group = [*same_print, "variant"]
    groups = variants.groupBy(*group).agg(F.min("least_id").alias("keep_id"),
                                          F.sum("rows").alias("group_size"),
                                          F.min_by("row", "by").alias("keep_row"))
    named = variants.select(*text_of, "variant").join(groups, group).drop("variant")
    return prints.join(named, text_of).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256", "row_key")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of identical texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).drop("row_key")
