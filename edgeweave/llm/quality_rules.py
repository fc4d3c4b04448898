"""Text quality from a sparse ensemble of rules.

A forest is grown over plain statistics of labelled texts.  Every path in its
trees is a rule such as ``symbols > 0.04 AND distinct_words <= 0.6``.  A lasso
logistic regression keeps the few rules that matter, and the result is one
Spark expression that scores any table with these statistics.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.rows import crc_fold, map_batches, read_table, table, utf8, whole_text
from edgeweave.plans.iterate import materialize

TREES, DEPTH = 20, 3
PENALTY = 0.002
"""Weight of the L1 penalty; larger values keep fewer rules."""

STATISTICS = ["words", "word_length", "distinct_words", "repeated_words", "lines", "distinct_lines",
              "letters", "capitals", "digits", "marks", "symbols", "compressed"]
"""Counts of words and lines, and shares between 0 and 1 except ``word_length``."""

_KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
          "marks": b".,;:!?'\"()-", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~"}


def _kind_of_byte() -> np.ndarray:
    """Place of each byte's kind in ``_KINDS``, then small letters (with all
    bytes of other scripts) and at last white space and control characters."""
    kinds = np.full(256, len(_KINDS), np.uint8)
    kinds[:33] = len(_KINDS) + 1
    for i, members in enumerate(_KINDS.values()):
        kinds[list(members)] = i
    return kinds


KIND_OF_BYTE = _kind_of_byte()


def text_statistics(data: bytes) -> list[float]:
    """The ``STATISTICS`` of a text in UTF-8; an empty text has only zeros."""
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in data.splitlines() if line.strip()]
    capitals, digits, marks, symbols, small, _ = np.bincount(
        KIND_OF_BYTE[np.frombuffer(data, np.uint8)], minlength=len(_KINDS) + 2).tolist()
    visible = capitals + digits + marks + symbols + small
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [len(words), visible / len(words), len(set(words)) / len(words), repeated / len(words),
            len(lines), len(set(lines)) / len(lines), (capitals + small) / visible,
            capitals / max(1, capitals + small), digits / visible, marks / visible,
            symbols / visible, len(zlib.compress(data, 1)) / len(data)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every whole text; null counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([text_statistics(t) for t in utf8(batch, "text")], np.float64)
        return table(batch, ["doc_id"], **dict(zip(STATISTICS, found.T)))

    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return map_batches(docs.select("doc_id", whole_text().alias("text")), run,
                       f"doc_id {dict(docs.dtypes)['doc_id']}, {schema}")


@dataclass(frozen=True)
class Rule:
    """Open lower and closed upper bounds of some statistics, all of which must hold."""

    bounds: tuple[tuple[str, float, float], ...]

    def also(self, name: str, low: float, high: float) -> "Rule":
        """This rule and ``low < name <= high``, with one pair of bounds a statistic."""
        merged = {n: (lo, hi) for n, lo, hi in self.bounds}
        lo, hi = merged.get(name, (-math.inf, math.inf))
        merged[name] = max(lo, low), min(hi, high)
        return Rule(tuple((n, *merged[n]) for n in sorted(merged)))

    def column(self) -> Column:
        holds = F.lit(True)
        for name, low, high in self.bounds:
            if low > -math.inf:
                holds = holds & (F.col(name) > low)
            if high < math.inf:
                holds = holds & (F.col(name) <= high)
        return holds.cast("double")

    def __str__(self) -> str:
        return " AND ".join(
            " AND ".join([f"{name} > {low:.4g}"] * (low > -math.inf)
                         + [f"{name} <= {high:.4g}"] * (high < math.inf))
            for name, low, high in self.bounds)


def _paths(node, rule: Rule) -> Iterator[Rule]:
    """The rule of every node below the root of a fitted tree."""
    if rule.bounds:
        yield rule
    if node.numDescendants():
        split = node.split()
        name = STATISTICS[split.featureIndex()]
        yield from _paths(node.leftChild(), rule.also(name, -math.inf, split.threshold()))
        yield from _paths(node.rightChild(), rule.also(name, split.threshold(), math.inf))


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; ``score`` is the probability that a text is good."""

    rules: tuple[tuple[Rule, float], ...]
    bias: float

    def score(self) -> Column:
        """An expression over the ``STATISTICS`` columns."""
        total = sum((rule.column() * weight for rule, weight in self.rules), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def train(statistics: DataFrame, labels: DataFrame, trees: int = TREES, depth: int = DEPTH,
          penalty: float = PENALTY) -> QualityModel:
    """Fit rules to ``quality`` (0 or 1) of ``labels``, joined by ``doc_id``.

    All labelled rows are used and stay distributed.  Rows with a null id or
    another label are left out.  With fewer than two classes every text scores
    the share of good labels; without labels, one half.
    """
    known = labels.where("quality in (0, 1)").select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label"))
    rows = materialize(statistics.join(known, F.col("doc_id") == F.col("_id")).select(
        "label", *STATISTICS, array_to_vector(F.array(*STATISTICS)).alias("features")))
    n, good = rows.agg(F.count("label"), F.sum("label")).first()
    if not n or good in (0, n):
        share = min(max(good / n, 1e-4), 1 - 1e-4) if n else 0.5
        return QualityModel((), math.log(share / (1 - share)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), Rule(()))},
                   key=str)
    if not rules:
        return QualityModel((), math.log(good / (n - good)))
    held = rows.select("label", array_to_vector(F.array(*[r.column() for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w]
    return QualityModel(tuple(kept), float(lasso.intercept))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out by id."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    statistics = materialize(with_statistics(docs))
    model = train(statistics, labels.where(crc_fold(3) != 1))
    return statistics.select("doc_id", (crc_fold(3) == 1).alias("held_out"),
                             model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
