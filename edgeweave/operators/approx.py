"""Approximate operators for graphs too large for exact answers.

* quantiles of the follower-count distribution (``percentile_approx``);
* distinct accounts and distinct followers per account (HyperLogLog
  sketches, merged across partitions by Spark's aggregation);
* heavy followed accounts in one bounded-memory pass: every partition keeps
  a Misra-Gries summary of at most ``k`` counters (Misra & Gries 1982;
  mergeable summaries, Agarwal et al. 2012), and summing the summaries of
  all partitions underestimates each count by at most M / (k + 1);
* two-hop reach as a union of sketches of the middle accounts' out-neighbours:
  their smallest hashes (Bar-Yossef et al., "Counting distinct elements in a data
  stream", 2002), which are short for accounts that follow few;
* triangle counts from a seeded sample of account pairs (edge sampling as
  in Tsourakakis et al., "DOULION", 2009), scaled back by 1 / p^3.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.functions.hashing import hash32
from edgeweave.operators.degrees import follower_counts, non_null_edges
from edgeweave.operators import motifs
from edgeweave.operators.two_steps import Block, by_start
from edgeweave.plans.iterate import materialize

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def follower_quantiles(edges: DataFrame, probabilities=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``(q, followers)``: approximate quantiles of the follower counts, with
    rank error at most about 1 / ``accuracy`` of the number of accounts."""
    probs = [float(p) for p in probabilities]
    values = follower_counts(edges).agg(
        F.percentile_approx("followers", probs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias("f"))
    return (values.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.f").cast("bigint").alias("followers")))


def distinct_accounts(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``(accounts)``: approximate number of distinct ids in either column."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("accounts"))


def distinct_followers(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(user_id, followers)``: approximate distinct other followers per account."""
    e = non_null_edges(edges).where(F.col("src") != F.col("dst"))
    return (e.groupBy(F.col("dst").alias("user_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).cast("double")
                 .alias("followers")))


def _misra_gries(counters: int):
    """Per-partition summary of ``dst``: at most ``counters`` keys with
    underestimated counts, plus the partition's row count (key null)."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            ids = batch["dst"].dropna().astype("int64")
            rows += len(ids)
            if ids.empty:
                continue
            summary = summary.add(ids.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"user_id": summary.index.astype("int64"),
                            "n": summary.values.astype("int64")})
        total = pd.DataFrame({"user_id": pd.array([None], dtype="Int64"), "n": [rows]})
        yield pd.concat([out.astype({"user_id": "Int64"}), total], ignore_index=True)
    return summarize


def heavy_followed(edges: DataFrame, share: float = 0.001, counters: int = 20_000) -> DataFrame:
    """Accounts receiving at least ``share`` of all rows with a non-null dst.

    One pass: each task summarizes its rows into at most ``counters``
    Misra-Gries counters; the summaries are summed per account.  An
    estimate is below the true count by at most M / (counters + 1), so
    keeping estimates >= (share - 1 / (counters + 1)) * M lists every
    account at or above the share and none below share - 1 / (counters + 1).
    """
    summaries = (edges.select("dst").where(F.col("dst").isNotNull())
                 .mapInPandas(_misra_gries(counters), "user_id long, n long"))
    # At most counters rows per task: small enough to store, read twice.
    summed = materialize(summaries.groupBy("user_id").agg(F.sum("n").alias("n")))
    total = summed.where(F.col("user_id").isNull()).first()
    m = int(total["n"]) if total is not None and total["n"] is not None else 0
    eps = 1.0 / (counters + 1)
    heavy = summed.where(F.col("user_id").isNotNull() & (F.col("n") >= (share - eps) * m))
    # Centre the estimate inside its error interval [n, n + eps * m].
    return heavy.select("user_id", (F.col("n") + F.lit(eps / 2 * m)).cast("double")
                        .alias("followers"))


def _union_sizes(k: int):
    """Estimated size of the union of the sketches that each start of a block leads to."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(batches, ["start"], ["end"])
        for steps in block.pieces():
            ids, account = np.unique(block.starts["start"][steps], return_inverse=True)
            step, at = block.paths(steps)
            hashes = block.ends["end"][at].astype(np.int64) + (1 << 31)
            found = np.sort(account[step] << 32 | hashes)
            found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
            n = np.bincount(found >> 32, minlength=len(ids))
            # With k hashes or more, the k-th smallest tells how dense they lie.
            kth = found[(np.cumsum(n) - n + k - 1)[n >= k]] & 0xFFFFFFFF
            used = n.astype(np.float64)
            used[n >= k] = (k - 1) * 2.0**32 / np.maximum(kth, k)
            reach = -np.log1p(-np.minimum(used / 2.0**32, 0.999)) * 2.0**32  # some share a hash
            yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(reach[n > 0])], ["id", "reach"])
    return estimate


def two_hop_reach(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(id, reach)``: approximate distinct accounts reached in two steps.

    Each middle account's distinct out-neighbours are summarized once as a sketch of
    at most 2^lg_k hashes; an account's reach is the union of the sketches of the
    accounts it follows.  A union with fewer hashes is counted, else the standard
    error is 2^(-lg_k / 2).
    """
    d = materialize(non_null_edges(edges).distinct())
    hashed = F.shiftright(F.xxhash64("dst"), 32).cast("int").alias("end")
    met = by_start(d.select(F.col("src").alias("start"), F.col("dst").alias("mid")),
                   d.select(F.col("src").alias("mid"), hashed), 1 << lg_k)
    return met.mapInArrow(_union_sizes(1 << lg_k), "id long, reach double")


def sampled_triangle_count(edges: DataFrame, p: float = 0.5, seed: int = 7) -> DataFrame:
    """Estimate ``triangle_count`` by sampling account pairs.

    Each undirected pair of different accounts is kept with probability
    ``p`` (all its rows in both directions together, by a seeded hash);
    walks over three distinct accounts survive with probability p^3 and are
    scaled back.  Walks that use self-follows need no wedge join and are
    counted exactly.

    Returns ``(closed_walks, triangles, sample_rate, std_error)``.  The
    estimate of ``closed_walks`` is unbiased and within three ``std_error`` of
    the exact count for at least 8 of 9 seeds (Chebyshev), in practice for
    nearly all.  The variance is the sum of w^2 (1/p^3 - 1) over triangles of
    w walks and of v w (1/p - 1) over triangles that share a pair; both sums
    are estimated from the sample, from each pair's triangles.
    """
    pairs = motifs.undirected_pairs(edges)
    pair_key = F.concat_ws(",", F.col("lo").cast("string"), F.col("hi").cast("string"))
    keep = hash32(pair_key, seed).cast("double") < F.lit(p * float(1 << 32))
    cycles = (F.col("mxy") * F.col("myz") * F.col("mzx")
              + F.col("mxz") * F.col("mzy") * F.col("myx"))
    sides = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in
                      (("x", "y"), ("y", "z"), ("x", "z"))])
    per_pair = (motifs.triangles(pairs.where(keep))[0]
                .select((3 * cycles).cast("double").alias("w"), F.explode(sides).alias("pair"))
                .where(F.col("w") > 0)
                .groupBy("pair").agg(F.sum("w").alias("w"),
                                     F.sum(F.col("w") * F.col("w")).alias("w2")))
    # Every triangle appears under its three pairs, so walks are summed threefold.
    alone = F.col("w2") / (3 * p ** 3) * (1 / p ** 3 - 1)
    shared = (F.col("w") * F.col("w") - F.col("w2")) / p ** 5 * (1 / p - 1)
    sampled = per_pair.select((F.col("w") / p ** 3).alias("walks"),
                              (alone + shared).alias("variance"))
    loops = motifs.self_loops(edges)
    exact = (loops.select((F.col("l") * F.col("l") * F.col("l")).alias("walks"))
             .unionByName(motifs.mutual_with_loop(pairs, loops)
                          .select((3 * F.col("l") * F.col("f") * F.col("r")).alias("walks")))
             .select((3 * F.col("walks")).cast("double").alias("walks"), F.lit(0.0).alias("variance")))
    total = sampled.unionByName(exact).agg(
        (F.coalesce(F.sum("walks"), F.lit(0.0)) / 3).alias("closed_walks"),
        F.sqrt(F.coalesce(F.sum("variance"), F.lit(0.0))).alias("std_error"))
    triangles = F.floor(F.col("closed_walks") / 3).cast("double").alias("triangles")
    return total.select("closed_walks", triangles, F.lit(float(p)).alias("sample_rate"),
                        "std_error")
