"""Language identification by a byte convolutional network.

Bytes are embedded, filters of several widths slide over windows of fixed
length, the largest response of each filter goes to a softmax layer.  The
network is trained in numpy on a bounded sample and applied to all windows of
a text.  For that, embedding and filters are folded into lookup tables of byte
pairs: a response is a sum of a few table rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.rows import (
    crc_fold,
    free_name,
    map_batches,
    read_table,
    table,
    utf8,
    whole_text,
)

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 12
EMBEDDING = 8
PER_LANGUAGE = 512
"""Most labelled texts of a language in the training sample."""

SAMPLED_CHARS = 1024
UNKNOWN = "und"


def has_letters(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def training_sample(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> list[tuple[str, bytes]]:
    """An excerpt of up to ``per_language`` texts of each ``lang``, chosen by a hash of the id."""
    hashed = labelled.where("lang is not null and doc_id is not null").withColumn(
        "h", F.xxhash64("doc_id"))
    picked = hashed.groupBy("lang", F.pmod("h", F.lit(per_language)).alias("slot")).agg(
        F.min("h").alias("h"))
    at = F.pmod("h", F.greatest(F.length("text") - SAMPLED_CHARS, F.lit(1))).cast("int") + 1
    # ``picked`` has at most ``per_language`` rows for each output of the network.
    rows = (hashed.join(F.broadcast(picked.select("lang", "h")), ["lang", "h"])
            .where(has_letters(F.col("text")))
            .select("lang", "h", F.substr("text", at, F.lit(SAMPLED_CHARS)).alias("text"))
            .groupBy("lang", "h").agg(F.min("text").alias("text")).collect())
    return [(r.lang, r.text.encode().lower()) for r in sorted(rows, key=lambda r: (r.lang, r.h))]


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Zero-padded windows of all texts, and how many each text has."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class ByteNetwork:
    """The network; ``fit`` learns its weights, ``predict`` scores whole texts."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.embedding = rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.filters = [rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS))
                        .astype(np.float32) for w in WIDTHS]
        self.output = np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), np.float32)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 64) -> None:
        """Adam on windows of random length, so that short texts are learned too."""
        rng = np.random.default_rng(11)
        weights = [self.embedding, *self.filters, self.output]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                x = np.zeros((len(some), WINDOW), np.uint8)
                for row, i in enumerate(some):
                    n = int(rng.choice([24, 64, WINDOW]))
                    begin = int(rng.integers(0, max(1, len(texts[i]) - n)))
                    piece = np.frombuffer(texts[i][begin:begin + n], np.uint8)
                    x[row, :len(piece)] = piece
                step += 1
                for w, g, (m, v) in zip(weights, self._gradients(x, labels[some]), moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        rows = np.arange(len(x))
        embedded = self.embedding[x]
        pooled, best = [], []
        for w, f in zip(WIDTHS, self.filters):
            patches = np.concatenate([embedded[:, k:WINDOW - w + 1 + k] for k in range(w)], 2)
            response = patches @ f
            best.append(response.argmax(1))
            pooled.append(np.maximum(response.max(1), 0))
        hidden = np.concatenate([*pooled, np.ones((len(x), 1), np.float32)], 1)
        error = _softmax(hidden @ self.output)
        error[rows, y] -= 1
        error /= len(x)
        back = (error @ self.output.T)[:, :-1] * (hidden[:, :-1] > 0)
        d_embedding, d_filters = np.zeros_like(self.embedding), []
        for k, (w, f) in enumerate(zip(WIDTHS, self.filters)):
            g = back[:, k * FILTERS:(k + 1) * FILTERS]
            used = x[rows[:, None, None], best[k][:, :, None] + np.arange(w)]
            patches = self.embedding[used].reshape(len(x), FILTERS, -1)
            d_filters.append(np.einsum("bf,bfi->if", g, patches))
            np.add.at(d_embedding, used, (g[:, :, None] * f.T).reshape(*used.shape, EMBEDDING))
        return [d_embedding, *d_filters, hidden.T @ error]

    def tables(self) -> list[list[np.ndarray]]:
        """For each width, the responses to the byte pairs that make up a filter."""
        out = []
        for w, f in zip(WIDTHS, self.filters):
            single = [self.embedding @ f[k * EMBEDDING:(k + 1) * EMBEDDING] for k in range(w)]
            out.append([(single[k][:, None] + single[k + 1]).reshape(-1, FILTERS)
                        for k in range(0, w, 2)])
        return out

    def predict(self, texts: list[bytes], tables: list[list[np.ndarray]]) -> np.ndarray:
        """Mean softmax output over the windows of each lower-cased text."""
        windows, counts = _windows(texts)
        parts = []
        for at in range(0, len(windows), 64):
            x = windows[at:at + 64].astype(np.int32)
            pairs = x[:, :-1] << 8 | x[:, 1:]
            hidden = [np.ones((len(x), 1), np.float32)]
            for w, own in reversed([*zip(WIDTHS, tables)]):
                n = WINDOW - w + 1
                response = own[0].take(pairs[:, :n], 0)
                for k in range(1, len(own)):
                    response += own[k].take(pairs[:, 2 * k:2 * k + n], 0)
                hidden.insert(0, np.maximum(response.max(1), 0))
            parts.append(_softmax(np.concatenate(hidden, 1) @ self.output))
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(np.concatenate(parts), starts) / counts[:, None]


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> ByteNetwork:
    """Fit the network on ``text`` and ``lang`` of a bounded sample of ``labelled``."""
    sample = training_sample(labelled, per_language)
    languages = sorted({lang for lang, _ in sample})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        network.fit([t for _, t in sample], np.array([languages.index(x) for x, _ in sample]))
    return network


def identify(docs: DataFrame, network: ByteNetwork, prediction: str = "lang_pred",
             certainty: str = "score") -> DataFrame:
    """Predict the language of every whole text.

    Adds ``lang_pred`` and ``score`` (0 to 1), or columns with the given names,
    to the columns of ``docs``.  A
    text that is null or has no letters gets ``und`` with score 0, as does
    every text if the network knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((network, network.tables()))
    keep = docs.columns
    text, letters = free_name(docs, "_text"), free_name(docs, "_letters")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, tables = shared.value
        texts = [t.lower() for t in utf8(batch, text)]
        best = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if model.languages and texts:
            found = model.predict(texts, tables)
            best, score = found.argmax(1), found.max(1).astype(float)
        some = np.array(batch.column(letters).to_pylist(), bool) & bool(model.languages)
        names = [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), some)]
        return table(batch, keep, **{prediction: pa.array(names, pa.string()),
                                     certainty: np.where(some, np.minimum(score, 1), 0)})

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    whole = whole_text()
    return map_batches(docs.withColumns({text: whole, letters: has_letters(whole)}), run,
                       f"{schema}, `{prediction}` string, `{certainty}` double")


def training_rows(docs: DataFrame) -> DataFrame:
    """The documents whose labels may be learned; a quarter is held out by id."""
    return docs.where(crc_fold(4) != 2).select("doc_id", "lang", "text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), train(training_rows(docs)))
    return found.select("doc_id", (crc_fold(4) == 2).alias("held_out"), "lang_pred", "score")
