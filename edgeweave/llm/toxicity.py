"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words of a text is fitted to labelled documents.
Labelled sentences that mention a group of people are repeated with other
groups in its place, and a change of the score is penalised: so a neutral
mention of a group does not make a text toxic.
"""

from __future__ import annotations

import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.rows import crc_fold, map_batches, read_table, table, whole_text

PER_LABEL = 2048
"""Most labelled documents of each class in the training sample."""

MOST_WORDS = 3000
"""Most words in the model, those that tell the classes apart best."""

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+")

# Terms of one line may stand for each other in a sentence.
IDENTITY_TERMS = [line.split() for line in """
women men girls boys
woman man girl boy
muslim christian jewish hindu buddhist atheist catholic
muslims christians jews hindus buddhists atheists catholics
black white asian latino african european american arab mexican chinese indian
gay straight lesbian bisexual transgender heterosexual homosexual queer
immigrants refugees foreigners migrants natives
old young elderly
deaf blind disabled paralyzed autistic
""".strip().splitlines()]
SWAPS = {term: [t for t in group if t != term] for group in IDENTITY_TERMS for term in group}


def words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def swaps(text: str) -> list[str]:
    """``term other`` for each group term of each sentence and each term that may replace it;
    ``other`` is empty if the sentence has it already, as the swap then only removes the term."""
    found = []
    for sentence in SENTENCE.split(text):
        own = words(sentence)
        found += [f"{term} {'' if other in own else other}"
                  for term in own & SWAPS.keys() for other in SWAPS[term]]
    return found


class ToxicityModel:
    """Weights of words; ``score`` is the probability that a text is toxic."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias

    def score(self, text: str) -> float:
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & words(text))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _vocabulary(texts: list[set[str]], toxic: np.ndarray, most: int) -> list[str]:
    """Identity terms and the words whose frequency differs most between the classes."""
    seen = [Counter(w for t, y in zip(texts, toxic) if y == k for w in t) for k in (0, 1)]
    n = [max(1, int((toxic == k).sum())) for k in (0, 1)]

    def difference(w: str) -> float:
        p, q = seen[1][w] / n[1], seen[0][w] / n[0]
        both = (seen[0][w] + seen[1][w]) / sum(n)
        return abs(p - q) / (both * (1 - both) + 1e-3) ** 0.5

    common = [w for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= 4]
    chosen = sorted(common, key=lambda w: (-difference(w), w))[:most]
    return sorted({*chosen, *SWAPS})


def _matrix(texts: list[set[str]], place: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(texts), len(place)), np.float32)
    for row, t in enumerate(texts):
        out[row, [place[w] for w in t if w in place]] = 1
    return out


def fit(texts: list[str], toxic: np.ndarray, prior: float, **settings) -> ToxicityModel:
    """``fit_words`` for whole texts."""
    return fit_words([words(t) for t in texts], Counter(s for t in texts for s in swaps(t)),
                     toxic, prior, **settings)


def fit_words(sets: list[set[str]], swapped: Counter, toxic: np.ndarray, prior: float,
              fairness: float = 4.0, sparsity: float = 2e-3, steps: int = 400,
              most_words: int = MOST_WORDS) -> ToxicityModel:
    """Logistic regression with an L1 penalty and a penalty on counterfactual score changes.

    ``sets`` has the words of each text, ``swapped`` counts the ``swaps`` of all
    texts.  A swap changes the score by the weights of its two terms, so equal
    swaps are one row with two places, however many sentences have them.
    ``prior`` is the share of toxic documents; the sample may have another one.
    With fewer than two classes every text scores the prior.
    """
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel({}, float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    vocabulary = _vocabulary(sets, toxic, most_words)
    place = {w: i for i, w in enumerate(vocabulary)}
    x, y = _matrix(sets, place), toxic.astype(np.float32)
    # The place after the last word stands for a term that is only removed.
    pairs = np.array([[place.get(w, len(place)) for w in s.split(" ")] for s in swapped],
                     np.int64).reshape(-1, 2)
    share = np.array([*swapped.values()], np.float32) / max(1, swapped.total())
    kept = (pairs < len(place)).astype(np.float32)

    def unfairness(weights: np.ndarray) -> np.ndarray:
        """Slope of half the mean squared score change."""
        own = np.append(weights, 0)[pairs]
        change = share * (own[:, 0] - own[:, 1])
        return (np.bincount(pairs[:, 0], change, len(place) + 1)
                - np.bincount(pairs[:, 1], change, len(place) + 1))[:-1].astype(np.float32)

    sample = y.mean()
    weights, bias = np.zeros(len(place), np.float32), 0.0
    ahead, before, momentum = weights, weights, 1.0
    curvature = 0.25 * float(np.linalg.norm(x @ (x.T @ np.ones(len(x), np.float32))) / len(x) ** 1.5)
    rate = 1 / (curvature + 1 + 2 * fairness * float(share @ kept.sum(1)))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + bias))) - y
        slope = x.T @ error / len(x)
        slope = slope + 2 * fairness * unfairness(ahead)
        bias -= rate * float(error.mean()) * 4
        moved = ahead - rate * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        momentum, last = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2, momentum
        ahead, before = weights + (last - 1) / momentum * (weights - before), weights

    # The L1 penalty shrinks weights: refit the scale and the bias of the result.
    total, scale = x @ weights, 1.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-(scale * total + bias))) - y
        scale -= 0.3 * float((error * total).mean())
        bias -= 0.3 * float(error.mean())
    shift = np.log(prior / (1 - prior)) - np.log(sample / (1 - sample))
    return ToxicityModel({w: float(scale * weights[i]) for w, i in place.items() if weights[i]},
                         float(bias + shift))


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Fit to ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined by ``doc_id``.

    The sample has at most ``per_label`` documents of each class, chosen by a
    hash of the id; rows with a null id, text or label are left out.  Only the
    distinct words and swaps of these documents reach the driver.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    hashed = known.withColumn("h", F.xxhash64("doc_id"))
    picked = hashed.groupBy("toxic", F.pmod("h", F.lit(per_label)).alias("slot")).agg(
        F.min("h").alias("h"), F.min_by("doc_id", "h").alias("doc_id"))
    sampled = (docs.where("text is not null").select("doc_id", "text")
               .join(F.broadcast(picked.select("doc_id", "toxic")), "doc_id")
               .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        counted = [Counter(swaps(t)) for t in texts]
        return table(batch, ["doc_id", "toxic"],
                     words=pa.array([sorted(words(t)) for t in texts], pa.list_(pa.string())),
                     swaps=pa.array([[*c] for c in counted], pa.list_(pa.string())),
                     times=pa.array([[*c.values()] for c in counted], pa.list_(pa.int64())))

    kinds = dict(docs.dtypes)["doc_id"], dict(labels.dtypes)["toxic"]
    sample, swapped = [], Counter()
    for r in map_batches(sampled, run, f"doc_id {kinds[0]}, toxic {kinds[1]}, words array<string>, "
                                       "swaps array<string>, times array<long>").toLocalIterator():
        sample.append((r.doc_id, r.toxic, {*map(sys.intern, r.words)}))
        for swap, times in zip(r.swaps, r.times):
            swapped[swap] += times
    sample.sort(key=lambda r: r[:2])
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_words([w for *_, w in sample], swapped,
                     np.array([y for _, y, _ in sample], np.int64), min(max(prior, 1e-4), 1 - 1e-4))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(t) for t in batch.column("text").to_pylist()]
        return table(batch, ["doc_id"], score=pa.array(scores, pa.float64()),
                     predicted=pa.array([int(s >= 0.5) for s in scores], pa.int32()))

    return map_batches(docs.select("doc_id", whole_text().alias("text")), run,
                       f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels is held out by id."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = train(docs, labels.where(crc_fold(5) != 0))
    return score(docs, model).select("doc_id", (crc_fold(5) == 0).alias("held_out"), "score",
                                     "predicted")
