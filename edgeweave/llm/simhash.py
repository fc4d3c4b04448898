"""Near duplicates by SimHash, linked through segment bit counts.

A 64-bit fingerprint is mapped to 32 counts: the set bits of each two-bit
segment.  Two fingerprints differ in at least as many bits as the Manhattan
distance of their counts.  The segments are dealt to a few blocks; when at
most ``d`` bits differ, all but ``d`` blocks have equal counts, so each choice
of that many blocks is a grid whose cells are joined.  Pairs from one cell are
filtered by the distance of the counts and then by the bits themselves.
Documents with equal fingerprints enter as one, whatever their number.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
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
from edgeweave.operators.components import connected_components
from edgeweave.plans.iterate import materialize

LOW_BITS = 0x5555555555555555
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTES = 256 * np.arange(8)


def simhash(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number; 0 without words.

    Words are lower-cased (A-Z) and end at ASCII white space.  Each run of
    ``shingle`` words, repeats included, votes with its XXH64 (seed 42); a
    shorter text votes as one run.  A bit is set if over half the votes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words) - shingle + 1
    if n <= 1:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:n - 1].tolist()]
        hashed = xxhash.xxh64_intdigest
        hashes = [hashed(joined[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    votes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + _BYTES
    counts = np.bincount(votes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def segment_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment, written as 00, 01 or 11, so that
    the Manhattan distance of two count vectors is the number of differing bits."""
    shifted = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(distance: int, blocks: int) -> list[int]:
    """For each choice of ``blocks - distance`` blocks, a signed mask of their segments."""
    of_block = [sum(3 << 2 * s for s in range(b, 32, blocks)) for b in range(blocks)]
    masks = [sum(c) for c in combinations(of_block, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in ``prints.bits`` that differ in
    at most ``distance`` bits, each once.  More ``blocks`` mean smaller cells and
    more of them, which pays off from about a billion fingerprints on."""
    masks = grid_masks(distance, blocks)
    counts = prints.withColumn("counts", segment_counts(F.col("bits")))
    cells = counts.select("bits", "counts", F.posexplode(F.array(
        *[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])).alias("grid", "cell"))
    a, b = cells.alias("a"), cells.alias("b")
    apart = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    first_grid = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, i)
                              for i, m in enumerate(masks)])
    return a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.bits") < F.col("b.bits"))
                  & (F.bit_count(apart) <= distance)
                  & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= distance)
                  & (first_grid == F.col("a.grid"))
                  ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents through links between fingerprints at most ``distance`` bits apart.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty one, and
    texts without words share fingerprint zero.  Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (smallest id reachable; null only if all those ids are), ``kept`` (true
    for one row of each group) and ``row_key``.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return table(batch, ["doc_id", "row_key"],
                     bits=pa.array([simhash(t, shingle) for t in utf8(batch, "text")], pa.int64()))

    prints = materialize(map_batches(
        docs.select("doc_id", row_key().alias("row_key"), whole_text().alias("text")),
        run, "doc_id long, row_key long, bits long",
    ).withColumn("row", F.monotonically_increasing_id()))

    classes = materialize(prints.groupBy("bits").agg(
        F.min("doc_id").alias("least_id"), F.min(by_id()).alias("by"),
        F.min_by("row", by_id()).alias("row")))
    joined = connected_components(close_fingerprints(classes.select("bits"), distance))
    rooted = classes.join(joined.withColumnRenamed("id", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    components = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"),
                                                 F.min_by("row", "by").alias("keep_row"))
    named = rooted.select("bits", "component").join(components, "component")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col("row") == F.col("keep_row")).alias("kept"), "row_key")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    return keep_rows(docs, near_duplicates(docs, shingle, distance).where("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("row_key")
