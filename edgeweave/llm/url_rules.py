"""URL filtering with given rules and mined association rules.

Given rules judge a host with its subdomains and a path prefix.  The urls that
they judge serve as labels: FP-growth mines combinations of url tokens that go
with one verdict, and those with enough support and confidence judge the other
urls.  Mined rules are found through an index from their rarest item: a token, or
tokens that always occur together.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeweave.llm.rows import read_table
from edgeweave.plans.iterate import materialize

# (verdict, host, path prefix): the longest rule that fits decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and ``/``, ``?``, ``#`` or the end, in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``rule, verdict``; else null."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                   & F.col("path").startswith(path),
                   F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, host, path in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: labels from the right with their
    place, words of the path, and numbers as their first digit."""
    labels = F.transform(F.reverse(F.split("host", r"\.")), lambda x, i: F.concat(
        F.lit("host"), F.least(i, F.lit(3)).cast("string"), F.lit(":"), x))
    words = F.transform(F.split("path", "[/._-]+"), lambda x: F.concat(
        F.lit("path:"), F.regexp_replace(F.lower(x), r"^(\d)\d*$", "$1#")))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.endswith(":")))


def token_items(labelled: DataFrame, support: float) -> DataFrame:
    """``token, item, support, verdict`` for every token in at least ``support`` of the urls.

    Tokens that always occur together share an ``item``: mining them one by one
    would list every subset of them.  ``verdict`` is null for tokens that go
    with more than one.  ``labelled`` has distinct ``host, path`` and ``verdict``.
    """
    url = [F.xxhash64("host", "path").alias("h"), F.xxhash64("path", "host").alias("g")]
    tokens = (labelled.select("verdict", *url, F.explode(url_tokens()).alias("token"))
              .groupBy("token").agg(F.count("*").alias("n"), F.bit_xor("h").alias("h"),
                                    F.bit_xor("g").alias("g"), F.min("verdict").alias("verdict"),
                                    F.max("verdict").alias("other")))
    share = F.col("n") / max(1, labelled.count())
    together = Window.partitionBy("n", "h", "g")
    return tokens.where(share >= support).select(
        "token", F.min("token").over(together).alias("item"), share.alias("support"),
        F.when(F.col("verdict") == F.col("other"), F.col("verdict")).alias("verdict"))


def mine_rules(labelled: DataFrame, support: float = 0.01,
               confidence: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Association rules ``items -> verdict`` from rows with ``host, path, verdict``.

    Returns the rules and the ``token, item`` pairs that lead to them.  Equal
    urls count once.  A rule is dropped if one with fewer items is as confident.
    An item that goes with one verdict only is thus a rule by itself, and only
    the others are combined.  ``support`` bounds the number of frequent tokens,
    whatever the number of urls.
    """
    urls = labelled.dropDuplicates(["host", "path"])
    known = materialize(token_items(urls, support))
    sure = known.where("verdict is not null and token = item").select(
        F.array("item").alias("items"), "verdict", F.lit(1.0).alias("confidence"), "support")

    mixed = known.where("verdict is null and token = item").select("token", "item")
    baskets = (urls.select("host", "path", F.col("verdict").alias("own"),
                           F.explode_outer(url_tokens()).alias("token"))
               .join(mixed, "token", "left").groupBy("host", "path", "own")
               .agg(F.collect_set("item").alias("items"))
               .select(F.concat("items", F.array(F.concat(F.lit("="), "own"))).alias("items")))
    mined = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = mined.where(F.col("consequent")[0].startswith("=")).select(
        F.array_sort("antecedent").alias("items"),
        F.substring(F.col("consequent")[0], 2, 99).alias("verdict"), "confidence", "support")
    shared = F.array_intersect("g.items", "r.items")
    by_item = rules.select("*", F.explode("items").alias("item"))
    worse = (by_item.alias("r").join(by_item.alias("g"), "item").where(
        (F.size("g.items") < F.size("r.items")) & (F.size(shared) == F.size("g.items"))
        & (F.col("g.verdict") == F.col("r.verdict"))
        & (F.col("g.confidence") >= F.col("r.confidence"))).select("r.items", "r.verdict").distinct())
    return (rules.join(worse, ["items", "verdict"], "left_anti").unionByName(sure),
            known.select("token", "item"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None,
          otherwise: str = "allow") -> DataFrame:
    """Judge every ``url`` of ``pages``.

    Returns ``page_id, host, path, rule, verdict, confidence`` for each input
    row; ``rule`` is null where no given rule fits and then ``confidence`` is
    that of the mined rule, if one fits: the most confident, then the one with
    the most items.  Urls that no rule fits get ``otherwise``.  Null urls and
    those without ``://`` have an empty host and path.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    known = parts.withColumn("given", fitting_rule(rules or RULES))
    labelled = known.where("given is not null").select("host", "path", "given.verdict")
    mined, items = mine_rules(labelled)
    mined = materialize(mined)

    urls = (known.where("given is null").select("host", "path").distinct()
            .select("host", "path", F.explode(url_tokens()).alias("token")).join(items, "token")
            .groupBy("host", "path").agg(F.collect_set("item").alias("items")))
    frequency = mined.select(F.explode("items").alias("item")).groupBy("item").count()
    index = (mined.select("*", F.explode("items").alias("item")).join(frequency, "item")
             .groupBy("items", "verdict", "confidence", "support")
             .agg(F.min_by("item", F.struct("count", "item")).alias("item"))
             .withColumnRenamed("items", "needed"))
    best = (urls.select("*", F.explode("items").alias("item")).join(index, "item")
            .where(F.size(F.array_except("needed", "items")) == 0)
            .groupBy("host", "path")
            .agg(F.max(F.struct("confidence", F.size("needed").alias("size"), "support",
                                F.col("verdict").alias("found"))).alias("best")))
    return known.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(F.col("given").isNull(), F.col("best.found")),
                   F.lit(otherwise)).alias("verdict"),
        F.when(F.col("given").isNull(), F.col("best.confidence")).alias("confidence"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge(read_table(spark, tables_dir, "pages").select("page_id", "url"))
