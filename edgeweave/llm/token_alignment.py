"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text at byte offsets.  Where they cut together, their
tokens are linked, and the tokens since the last common cut form a group.
Counting the links of a whole corpus tells which tokens of the two
vocabularies stand for each other, for instance to carry embeddings over.

Texts are aligned in lockstep: one vector holds a pointer pair for every text
of a batch, and each step moves all of them.  As neither tokenizer joins a word
to the white space after it, texts enter word by word, and words that a batch
repeats enter once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.packing import TokenIds
from edgeweave.llm.rows import read_table, whole_text
from edgeweave.plans.iterate import materialize

LANE_BYTES = 256
"""Longer stretches enter the lockstep as several lanes of about so many bytes."""

CHUNK_CHARS = 8 << 20
"""Texts that are aligned together; a longer text is a chunk of its own."""

WORD = re.compile(" +[^ ]*")
MIXED_SPACE = re.compile(r"[^\S ] ")


def _byte_alphabet() -> dict[str, int]:
    """The byte of each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, code points from 256 for the rest in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """Token ids of many texts in one row; those of text ``k`` lie between
    ``bounds[k]`` and ``bounds[k + 1]``."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.ids = np.fromiter(chain.from_iterable(texts), np.int64)
        self.bounds = np.cumsum([0, *map(len, texts)])


class TokenizerPair:
    """Encoders of both sides with the bytes of their tokens.  Strings of
    special tokens count as plain text."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.first = TokenIds(byte_level)
        self.first.tokenizer.encode_special_tokens = True
        alphabet = _byte_alphabet()
        vocabulary = self.first.tokenizer.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = (bytes(map(alphabet.__getitem__, token))
                               if alphabet.keys() >= set(token) else token.encode())
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.second.IdToPiece(i) for i in range(self.second.GetPieceSize())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.second.IsByte(i)
                        else name.replace("\u2581", " ").encode() for i, name in enumerate(names)]
        self.space = self.second.PieceToId("\u2581")
        self.apart = not any(re.search("[^\u2581]\u2581", name) for name in names)

    def stretches(self, text: str) -> list[str]:
        """A space and the text, cut where neither side has a token across the
        cut: between a word and the spaces after it."""
        if not text:
            return []
        text = " " + text
        return WORD.findall(text) if self.apart and not MIXED_SPACE.search(text) else [text]

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of both sides for texts that begin with a space, and whether both
        spell the text byte for byte."""
        first = [np.frombuffer(self.first.encode(t), "<u4").tolist() for t in texts]
        # The second side puts a space before every text, but not before an empty one.
        second = [ids or [self.space] for ids in self.second.encode([t[1:] for t in texts], num_threads=1)]
        kept = np.array([b"".join([self.bytes_a[i] for i in x]) == t.encode()
                         == b"".join([self.bytes_b[i] for i in y])
                         for x, y, t in zip(first, second, texts)], bool)
        # Others enter as a single space, so that the offsets after them still agree.
        for k in np.flatnonzero(~kept).tolist():
            first[k], second[k] = [self.bytes_a.index(b" ")], [self.space]
        return Tokens(first), Tokens(second), kept


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """One pair of encoders for each worker process and pair of files."""
    return TokenizerPair(byte_level, pieces)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray,
                lane: int = LANE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ends_a`` and ``ends_b`` of the ends that both have.

    The ends of all texts lie in one row of byte offsets, increasing; ``starts``
    has the offset where each text begins, and the offset where the last one
    ends.  Each step moves the pointer of the smaller end in every lane, or
    both pointers if the ends are equal, which is a link.  Lanes that have
    reached their end leave the vectors.
    """
    cuts = [np.arange(lo, hi, lane) for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist())]
    cuts = np.concatenate([*cuts, starts[-1:]])
    first_a = np.searchsorted(ends_a, cuts, "right")
    first_b = np.searchsorted(ends_b, cuts, "right")
    i, j, last_i, last_j = first_a[:-1], first_b[:-1], first_a[1:], first_b[1:]
    links_a, links_b = [], []
    while len(i):
        active = (i < last_i) & (j < last_j)
        if not active.all():
            i, j, last_i, last_j = i[active], j[active], last_i[active], last_j[active]
            continue
        a, b = ends_a[i], ends_b[j]
        equal = a == b
        links_a.append(i[equal])
        links_b.append(j[equal])
        i, j = i + (a <= b), j + (b <= a)
    if not links_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


def written_groups(a: Tokens, b: Tokens, cuts_a: np.ndarray, cuts_b: np.ndarray) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; the cuts are the places
    of the groups' last tokens."""
    n = len(a.ids)
    marks = np.full(n + len(b.ids), ord(","), np.uint8)
    marks[cuts_a] = ord("|")
    marks[n + cuts_b] = ord(";")
    marks[n + b.bounds[1:] - 1] = ord("\n")
    # A group's first-side tokens follow the second-side tokens of the groups before it.
    group_a = np.searchsorted(cuts_a, np.arange(n))
    group_b = np.searchsorted(cuts_b, np.arange(len(b.ids)))
    place = np.concatenate([np.arange(n) + np.append(0, cuts_b + 1)[group_a],
                            np.arange(len(b.ids)) + (cuts_a + 1)[group_b]])
    order = np.empty_like(place)
    order[place] = np.arange(len(place))
    ids = np.concatenate([a.ids, b.ids])[order].tolist()
    written = "".join(chain.from_iterable(zip(map(str, ids), marks[order].tobytes().decode())))
    return written.encode().split(b"\n")[:-1]


class Chunk:
    """Texts aligned together.

    ``codes`` has the stretches of each text as places in the list of distinct
    ones.  The links of stretch ``k`` lie between ``bounds[k]`` and
    ``bounds[k + 1]`` in ``links``, as places in the list ``pairs`` of linked ids
    (``a << 32 | b``); ``counts`` tells how often the texts link each pair.
    """

    def __init__(self, pair: TokenizerPair, texts: list[str]) -> None:
        place: dict[str, int] = {}
        codes = [np.array([place.setdefault(s, len(place)) for s in pair.stretches(t)], np.int64)
                 for t in texts]
        a, b, kept = pair.encode(list(place))
        codes = [c if kept[c].all() else c[:0] for c in codes]
        ends_a = np.cumsum(np.array([len(t) for t in pair.bytes_a])[a.ids])
        ends_b = np.cumsum(np.array([len(t) for t in pair.bytes_b])[b.ids])
        link_a, link_b = common_ends(ends_a, ends_b, np.append(0, ends_a)[a.bounds])
        written = written_groups(a, b, link_a, link_b)
        self.bounds = np.searchsorted(link_a, a.bounds)
        self.pairs, self.links = np.unique(a.ids[link_a] << 32 | b.ids[link_b], return_inverse=True)
        times = np.bincount(np.concatenate([*codes, np.zeros(0, np.int64)]), minlength=len(place))
        self.counts = np.bincount(self.links, np.repeat(times, np.diff(self.bounds)),
                                  len(self.pairs)).astype(np.int64)
        self.codes = codes
        self.n_a, self.n_b, self.n_links = (
            [int(n[c].sum()) for c in codes] for n in map(np.diff, (a.bounds, b.bounds, self.bounds)))
        self.digests = [hashlib.sha256(b";".join([written[i] for i in c.tolist()])).hexdigest()
                        if len(c) else "" for c in codes]


_CHUNK = ("docs array<struct<doc_id: {id}, n_a: long, n_b: long, n_links: long, groups_sha256: string,"
          " codes: binary>>, bounds array<long>, links array<int>, pairs array<long>, counts array<long>")


def aligned_chunks(docs: DataFrame, byte_level: str, pieces: str,
                   chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Align all texts; a row is a ``Chunk`` of up to ``chunk_chars`` characters."""
    schema = _CHUNK.format(id=dict(docs.dtypes)["doc_id"])

    def row(ids: list[pa.Scalar], texts: list[str]) -> pa.RecordBatch:
        done = Chunk(tokenizer_pair(byte_level, pieces), texts)
        found = pa.StructArray.from_arrays(
            [pa.array([i.as_py() for i in ids], ids[0].type),
             *(pa.array(x, pa.int64()) for x in (done.n_a, done.n_b, done.n_links)),
             pa.array(done.digests), pa.array([c.astype("<u4").tobytes() for c in done.codes])],
            names=["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "codes"])
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(ids)], found), pa.array([done.bounds]), pa.array([done.links.astype(np.int32)]),
             pa.array([done.pairs]), pa.array([done.counts])],
            names=["docs", "bounds", "links", "pairs", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, value in zip(batch.column("doc_id"), batch.column("text")):
                text = value.as_py()
                if texts and size + len(text) > chunk_chars:
                    yield row(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(i)
                texts.append(text)
                size += len(text)
        if texts:
            yield row(ids, texts)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, schema)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """``pair``, its links in the whole corpus ``n``, and whether no other first-side
    token is linked to the second-side token more often (``best``)."""
    counts = (chunks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n")))
    counts = materialize(counts)
    most = counts.groupBy(F.col("pair").bitwiseAND((1 << 32) - 1).alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("pair").bitwiseAND((1 << 32) - 1) == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of two tokenizers in every text of ``docs``.

    ``byte_level`` is the file of a byte-level vocabulary and ``pieces`` that of
    a sentence-piece model, both readable by every worker.  Returns for each row
    ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the second-side token's most frequent partner),
    ``count_sum`` (corpus-wide counts of all its links) and ``groups_sha256``.
    Null and empty texts, and texts that a tokenizer does not keep byte for byte,
    have zeros and an empty digest.

    Corpus-wide counts come back to a chunk of texts, not to single links: a
    pair that occurs in every text is looked up once a chunk.
    """
    chunks = materialize(aligned_chunks(docs, byte_level, pieces)
                         .withColumn("chunk", F.monotonically_increasing_id()))
    wanted = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair"))
    found = wanted.join(pair_counts(chunks), "pair").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("place", "n", "best"))).alias("known"))
    rows = chunks.select("chunk", "docs", "bounds", "links").join(found, "chunk", "left").select(
        "docs", "bounds", "links", F.col("known.n").alias("n"), F.col("known.best").alias("best"))
    names = ["doc_id", "n_a", "n_b", "n_links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                texts = batch.column("docs").slice(k, 1).flatten()
                bounds, links, n, best = (
                    batch.column(c).slice(k, 1).flatten().to_numpy(zero_copy_only=False)
                    for c in ("bounds", "links", "n", "best"))
                # Running sums over the links of all stretches give those of each one.
                sums = [np.diff(np.append(0, np.cumsum(x[links].astype(np.int64)))[bounds])
                        if len(links) else np.zeros(1, np.int64) for x in (best, n)]
                codes = [np.frombuffer(x, "<u4") for x in texts.field("codes").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(texts.field(c) for c in names),
                     *(pa.array([int(x[c].sum()) for c in codes], pa.int64()) for x in sums)],
                    names=[*names, "n_best", "count_sum"])

    out = rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_a long, n_b long, n_links long, "
                               "groups_sha256 string, n_best long, count_sum long")
    return out.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
                      "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment figures of every document for the two vocabularies in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, tables_dir, "documents"),
                 os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
