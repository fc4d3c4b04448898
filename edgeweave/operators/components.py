"""Connected components of an undirected link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.plans.iterate import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has two columns of comparable ids; direction, repeats, nulls and
    self-links do not matter.  Returns ``id, component`` for every id that is
    linked to another one.

    Links are rewired round by round until every id points straight at the
    smallest id of its component: first each id hands its own smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the component size, also for long
    chains.  A hub is one aggregated row joined back to its links, which are
    neither sorted nor collected for that, so a task needs no more memory for a
    hub than for others.  Every round is stored in the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.where(a != b)
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = materialize(both.where("v > u").join(least.hint("shuffle_hash"), "u")
                            .select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .repartition("u", "v").distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        met = edges.join(least.hint("shuffle_hash"), "u").where("v != m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(least.withColumnRenamed("m", "v").union(met).repartition("u", "v").distinct())
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            roots = edges.select("v", F.col("v").alias("component")).distinct()
            return edges.union(roots).toDF("id", "component")
        before = state
