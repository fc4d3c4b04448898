"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks.  A bidirectional LSTM reads a
vector for each, made of its tag path and its hashed words, and so labels
every block with the whole page in view.  It is trained in numpy on layouts
made up from sentences of a few pages.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.page_layouts import layout
from edgeweave.llm.rows import map_batches, read_table, table, whole_text

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|iframe|textarea)\b"
    r".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>",
    re.S | re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that are left out with all they hold, if they end.
SKIPPED = frozenset("noscript template svg select button".split())
# Elements within a line of text; all others start a new block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label
mark q s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element of the same kind ends where the next one begins.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

TAG_BINS, WORD_BINS, NUMBERS, HIDDEN = 256, 256, 5, 16
INPUTS = TAG_BINS + WORD_BINS + NUMBERS
PAGES, LAYOUTS = 256, 1200
"""Most pages that lend sentences to the training layouts, and the layouts made."""


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float
    """Share of the characters that lie in links."""


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; white space is one space."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    out: list[Block] = []
    text: list[str] = []
    linked = at = 0
    started = False
    path: tuple[str, ...] = ()
    endless: set[str] = set()

    def end() -> None:
        nonlocal linked, started
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            out.append(Block(path, joined, min(1.0, linked / len(joined))))
        text.clear()
        linked, started = 0, False

    def add(piece: str) -> None:
        nonlocal linked, path, started
        if piece:
            if not started and not piece.isspace():
                started = True
                path = tuple(name for _, names in stack for name in names)
            text.append(piece)
            linked += len(piece) * any(tag == "a" for tag, _ in stack)

    while token := TOKEN.search(html, at):
        add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end()
        elif tag == "br":
            text.append(" ")
        if token[2]:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
        elif tag == "head":
            continue  # It has no text of its own, and its end tag may be left out.
        elif tag not in VOID and not token[4].endswith("/"):
            if tag in SKIPPED and tag not in endless:
                if close := re.compile(rf"</{tag}\s*>", re.I).search(html, at):
                    at = close.end()
                    continue
                endless.add(tag)
            if tag in SIBLINGS:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE:
                        break
            names = re.findall(r"[a-z]+", " ".join(
                next(filter(None, m), "") for m in NAMES.findall(token[4])).lower())
            stack.append((tag, (f"<{tag}>", *names)))
    add(html[at:])
    end()
    return out


def _bin(name: str, bins: int) -> int:
    return crc32(name.encode()) % bins


def vectors(page: list[Block]) -> np.ndarray:
    """A row for each block: tag path, hashed words, length, links and marks."""
    out = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(out, page):
        row[[_bin(name, TAG_BINS) for name in block.path]] = 1
        words = block.text.lower().split()
        for word in words:
            row[TAG_BINS + _bin(word, WORD_BINS)] += 1 / (len(words) + 4)
        row[-NUMBERS:] = (np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?…\"”",
                          "©" in block.text, 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM over padded sequences, shape (pages, blocks, inputs)."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.enter = rng.normal(0, 0.15, (INPUTS, 4 * HIDDEN)).astype(np.float32)
        self.again = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states, and what ``backward`` needs; masked blocks keep the state."""
        state = np.zeros((len(x), HIDDEN), np.float32)
        cell, entered = state.copy(), x @ self.enter
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            z = entered[:, t] + state @ self.again
            i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN:]), mask[:, t, None]
            new = f * cell + i * g
            kept.append((state, cell, i, f, o, g, np.tanh(new), m))
            state = m * o * kept[-1][6] + (1 - m) * state
            cell = m * new + (1 - m) * cell
            states[:, t] = state
        return states, kept

    def backward(self, x: np.ndarray, kept: list, error: np.ndarray) -> list[np.ndarray]:
        d_z = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        d_again = np.zeros_like(self.again)
        d_state = np.zeros((len(x), HIDDEN), np.float32)
        d_cell = d_state.copy()
        for t in range(x.shape[1] - 1, -1, -1):
            before, cell, i, f, o, g, squashed, m = kept[t]
            d_state = d_state + error[:, t]
            d_new = m * (d_cell + d_state * o * (1 - squashed ** 2))
            z = np.concatenate([d_new * g * i * (1 - i), d_new * cell * f * (1 - f),
                                m * d_state * squashed * o * (1 - o), d_new * i * (1 - g ** 2)], 1)
            d_z[:, t] = z
            d_again += before.T @ z
            d_state = z @ self.again.T + (1 - m) * d_state
            d_cell = d_new * f + (1 - m) * d_cell
        return [np.tensordot(x, d_z, ((0, 1), (0, 1))), d_again]


class BlockLabeller:
    """Bidirectional LSTM with one logistic output for each block."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.output = np.zeros((2 * HIDDEN + 1, 1), np.float32)

    def _run(self, pages: list[np.ndarray]) -> tuple:
        longest = max(map(len, pages))
        x = np.zeros((len(pages), longest, INPUTS), np.float32)
        mask = np.zeros((len(pages), longest), np.float32)
        for k, page in enumerate(pages):
            x[k, :len(page)], mask[k, :len(page)] = page, 1
        a, kept_a = self.ahead.forward(x, mask)
        b, kept_b = self.back.forward(x[:, ::-1], mask[:, ::-1])
        hidden = np.concatenate([a, b[:, ::-1], np.ones((*mask.shape, 1), np.float32)], 2)
        return x, mask, hidden, kept_a, kept_b, _sigmoid(hidden @ self.output)[..., 0]

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability of each block to be main text.

        Pages of similar length run together; batches shrink for long pages."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        todo = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while todo:
            size = max(1, 4096 // len(pages[todo[-1]]))
            some, todo = todo[-size:], todo[:-size]
            for k, found in zip(some, self._run([pages[k] for k in some])[-1]):
                out[k] = found[:len(pages[k])]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6) -> None:
        rng = np.random.default_rng(3)
        weights = [self.ahead.enter, self.ahead.again, self.back.enter, self.back.again, self.output]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 32):
                some = order[at:at + 32]
                x, mask, hidden, kept_a, kept_b, p = self._run([pages[k] for k in some])
                y = np.zeros_like(mask)
                for row, k in enumerate(some):
                    y[row, :len(labels[k])] = labels[k]
                error = ((p - y) * mask / mask.sum())[..., None]
                d_hidden = error @ self.output.T
                slopes = [*self.ahead.backward(x, kept_a, d_hidden[..., :HIDDEN]),
                          *self.back.backward(x[:, ::-1], kept_b,
                                              d_hidden[:, ::-1, HIDDEN:2 * HIDDEN]),
                          np.tensordot(hidden, error, ((0, 1), (0, 1)))]
                step += 1
                for w, g, (m, v) in zip(weights, slopes, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)


def train(sentences: list[str], layouts: int = LAYOUTS) -> BlockLabeller:
    """Fit a labeller to made-up layouts of the given sentences."""
    rng = np.random.default_rng(17)
    sentences = sentences or ["A plain sentence of several words.", "Another one."]
    pages, labels = [], []
    for _ in range(layouts):
        marked = "".join(f"{piece}<hr>" if not main else piece.replace(">", ">\x01", 1) + "<hr>"
                         for piece, main in layout(sentences, rng))
        found = blocks(marked)
        labels.append(np.array(["\x01" in b.text for b in found], np.float32))
        pages.append(vectors([b._replace(text=b.text.replace("\x01", "") or " ") for b in found]))
    labeller = BlockLabeller()
    labeller.fit(pages, labels)
    return labeller


def sentences_of(pages: DataFrame, most: int = PAGES) -> list[str]:
    """Sentences of up to ``most`` pages, chosen by a hash of the id."""
    hashed = pages.where("html is not null and page_id is not null").select(
        F.xxhash64("page_id").alias("h"), "html")
    picked = hashed.groupBy(F.pmod("h", F.lit(most)).alias("slot")).agg(F.min("h").alias("h"))
    rows = (hashed.join(F.broadcast(picked.select("h")), "h").groupBy("h")
            .agg(F.substring(F.min("html"), 1, 20_000).alias("html")).collect())
    found = {s for r in sorted(rows, key=lambda r: r.h) for b in blocks(r.html)
             for s in re.split(r"(?<=[.!?])\s+", b.text) if len(s) < 300}
    return sorted(found)


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Main text of every ``html``, blocks joined by line ends.

    Replaces ``html`` by ``text`` and ``n_chars``; null and empty pages and
    those without main text have an empty one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)
    keep = [c for c in pages.columns if c != "html"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [blocks(html) for html in batch.column("html").to_pylist()]
        main = shared.value.predict([vectors(page) for page in found])
        texts = ["\n".join(b.text for b, p in zip(page, own) if p >= 0.5)
                 for page, own in zip(found, main)]
        return table(batch, keep, text=pa.array(texts, pa.string()),
                     n_chars=pa.array(map(len, texts), pa.int64()))

    kinds = ", ".join(f"`{c}` {kind}" for c, kind in pages.dtypes if c != "html")
    return map_batches(pages.select(*keep, whole_text("html").alias("html")), run,
                       f"{kinds}, text string, n_chars long", rows=64)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text(pages, train(sentences_of(pages)))
