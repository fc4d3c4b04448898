"""Packing of documents into training sequences by a grouping genetic algorithm.

Every document becomes pieces of at most one sequence length.  Pieces that do
not fill a sequence are dealt at random to worlds of bounded size.  Each world
is evolved on a few islands: a child takes over well-filled bins of one parent,
the bins of the other parent that hold the same pieces are dissolved, and
their remaining pieces go where they fit best.  Between epochs the best
packing of each island moves on to the next one.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgeweave.llm.rows import map_batches, read_table, table, whole_text
from edgeweave.plans.iterate import materialize

CAPACITY = 2048
WORLD = 4096
"""Pieces that are packed together, on average."""

ISLANDS, EPOCHS, GENERATIONS = 2, 2, 12
END_ID = 0

# The split rule of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts that both encoders split alike: Latin, Cyrillic, Chinese, Japanese and
# Korean letters, common punctuation and the white space of ASCII.
PLAIN = re.compile("[\t\n\r -~\u00A1-\u024F\u0400-\u0481\u048A-\u052F\u2010-\u2027\u2030-\u205E\u20AC"
                   "\u3001-\u3003\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]*")


class TokenIds:
    """Token ids of texts, as little-endian 32-bit numbers.

    If the vocabulary also lies beside ``path`` as a ``.tiktoken`` rank file,
    texts of common letters are encoded with it: the same ids in less time.
    It does not know added tokens such as end marks, so texts with one are not.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")
        self.ranked = None
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        if os.path.exists(ranks):
            with open(ranks, "rb") as lines:
                pairs = [line.split() for line in lines]
            self.ranked = tiktoken.Encoding(
                os.path.basename(ranks), pat_str=SPLIT, special_tokens={},
                mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str) -> bytes:
        if self.ranked and PLAIN.fullmatch(text) and not self.added.search(text):
            ids = self.ranked.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=4)
def token_ids(path: str) -> TokenIds:
    """One encoder for each worker process and file."""
    return TokenIds(path)


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Piece lengths of ``n`` tokens: full ones after a first one with the rest."""
    first = n % capacity
    return [first] * (first > 0) + [capacity] * (n // capacity)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every document.

    A document is its token ids and then id 0; a null text is an empty one.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, piece, start, length, crc = [], [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            ids = token_ids(tokenizer).encode(text) + END_ID.to_bytes(4, "little")
            at = 0
            for k, n in enumerate(cut_lengths(len(ids) // 4, capacity)):
                row.append(i)
                piece.append(k)
                start.append(at)
                length.append(n)
                crc.append(zlib.crc32(ids[4 * at:4 * (at + n)]))
                at += n
        return table(batch.take(pa.array(row, pa.int64())), ["doc_id"],
                     piece=pa.array(piece, pa.int32()), start=pa.array(start, pa.int64()),
                     length=pa.array(length, pa.int64()), ids_crc32=pa.array(crc, pa.int64()))

    return map_batches(
        docs.select("doc_id", whole_text().alias("text")), run,
        f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Bins of items, with the free space of each; ``best_fit`` finds the bin
    with the least space that is enough through a bit mask of all free spaces."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []

    def best_fit(self, items: list[int]) -> "Packing":
        """Add ``items``, longest first."""
        free: dict[int, list[int]] = {}
        space, mask = [], 0
        for b, items_in in enumerate(self.bins):
            left = self.capacity - sum(self.lengths[i] for i in items_in)
            space.append(left)
            free.setdefault(left, []).append(b)
            mask |= 1 << left
        for i in sorted(items, key=self.lengths.__getitem__, reverse=True):
            n = self.lengths[i]
            fitting = mask >> n
            if fitting:
                left = n + (fitting & -fitting).bit_length() - 1
                b = free[left].pop()
                if not free[left]:
                    mask &= ~(1 << left)
                self.bins[b].append(i)
            else:
                left, b = self.capacity, len(self.bins)
                self.bins.append([i])
                space.append(left)
            space[b] = left - n
            free.setdefault(left - n, []).append(b)
            mask |= 1 << left - n
        return self

    def fitness(self) -> tuple[int, int]:
        """Fewer bins are better, then fuller ones."""
        return -len(self.bins), sum(sum(self.lengths[i] for i in b) ** 2 for b in self.bins)

    def child(self, other: "Packing", rng: np.random.Generator) -> "Packing":
        """Well-filled bins of ``other`` put into this packing."""
        fill = np.array([sum(self.lengths[i] for i in b) for b in other.bins])
        good = np.flatnonzero(fill >= np.median(fill))
        taken = [other.bins[b] for b in good[rng.random(len(good)) < rng.uniform(0.1, 0.6)]]
        inside = {i for b in taken for i in b}
        out, displaced = Packing(self.lengths, self.capacity), []
        for b in self.bins:
            if inside.isdisjoint(b):
                out.bins.append(b[:])
            else:
                displaced += [i for i in b if i not in inside]
        worst = sorted(range(len(out.bins)), reverse=True, key=lambda k: self.capacity - sum(
            self.lengths[i] for i in out.bins[k]))[:max(1, len(out.bins) // 50)]
        for k in sorted(worst, reverse=True):
            displaced += out.bins.pop(k)
        out.bins += [b[:] for b in taken]
        return out.best_fit(displaced)

    def assignment(self) -> np.ndarray:
        out = np.zeros(len(self.lengths), np.int32)
        for b, items in enumerate(self.bins):
            out[items] = b
        return out

    @classmethod
    def of(cls, lengths: list[int], capacity: int, assignment: np.ndarray) -> "Packing":
        out = cls(lengths, capacity)
        out.bins = [[] for _ in range(int(assignment.max(initial=-1)) + 1)]
        for i, b in enumerate(assignment.tolist()):
            out.bins[b].append(i)
        return out


def evolve(lengths: list[int], capacity: int, population: list[np.ndarray],
           seed: int) -> list[np.ndarray]:
    """One epoch of one island; returns its packings, the best one first.

    An empty population starts with best fit of the sorted items and of items
    of which a random half goes first.
    """
    rng = np.random.default_rng(seed)
    people = [Packing.of(lengths, capacity, a) for a in population]
    if not people:
        people = [Packing(lengths, capacity).best_fit(list(range(len(lengths))))]
        for _ in range(2):
            early = rng.random(len(lengths)) < 0.5
            people.append(Packing(lengths, capacity).best_fit(np.flatnonzero(early).tolist())
                          .best_fit(np.flatnonzero(~early).tolist()))
    least = -(-sum(lengths) // capacity)
    people.sort(key=Packing.fitness, reverse=True)
    for _ in range(GENERATIONS):
        if len(people[0].bins) <= least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(people[a].child(people[b], rng))
        people.sort(key=Packing.fitness, reverse=True)
        people.pop()
    return [p.assignment() for p in people]


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve every island; ``population`` is a list of packed assignments."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        people, best = [], []
        for world, island, lengths, before in zip(*(batch.column(c).to_pylist() for c in (
                "world", "island", "lengths", "population"))):
            found = evolve(lengths, capacity, [np.frombuffer(p, np.int32) for p in before],
                           hash((world, island, epoch)) & 0xFFFFFFFF)
            people.append([p.tobytes() for p in found])
            best.append(int(found[0].max(initial=-1)) + 1)
        return table(batch, ["world", "island", "lengths"],
                     population=pa.array(people, pa.list_(pa.binary())),
                     bins=pa.array(best, pa.int32()))

    return map_batches(islands, run, "world long, island int, lengths array<int>, "
                                     "population array<binary>, bins int", rows=1)


def pack(pieces: DataFrame, capacity: int = CAPACITY, world: int = WORLD) -> DataFrame:
    """Deal pieces to as few sequences of ``capacity`` tokens as possible.

    Adds ``sequence_id`` and ``offset`` to the rows of ``pieces``, which need a
    ``length`` from 1 to ``capacity``.  Places in a sequence have no gaps.
    Repeated rows are pieces of their own; an empty table stays empty.
    """
    pieces = materialize(pieces.withColumn("_item", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    worlds = max(1, -(-rest.count() // world))
    dealt = rest.select("_item", F.col("length").cast("int").alias("length"),
                        F.pmod(F.xxhash64("_item"), F.lit(worlds)).alias("world"))
    members = materialize(dealt.groupBy("world").agg(
        F.array_sort(F.collect_list(F.struct("_item", "length"))).alias("items")))
    islands = members.select(
        "world", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("items.length").alias("lengths"),
        F.expr("cast(array() as array<binary>)").alias("population"))
    islands = islands.repartition(min(worlds * ISLANDS, 10_000), "world", "island")
    for epoch in range(EPOCHS):
        if epoch:
            elite = islands.select("world", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                                   F.slice("population", 1, 1).alias("elite"))
            islands = islands.join(elite, ["world", "island"]).withColumn(
                "population", F.concat("elite", "population"))
        islands = materialize(_epoch(islands, capacity, epoch))
    best = islands.groupBy("world").agg(F.min_by(F.col("population")[0], "bins").alias("packing"))

    def places(batch: pa.RecordBatch) -> pa.RecordBatch:
        item, sequence, offset = [], [], []
        for which, items, packing in zip(*(batch.column(c).to_pylist() for c in (
                "world", "items", "packing"))):
            used: dict[int, int] = {}
            for one, b in zip(items, np.frombuffer(packing, np.int32).tolist()):
                item.append(one["_item"])
                sequence.append(which << 32 | b)
                offset.append(used.get(b, 0))
                used[b] = offset[-1] + one["length"]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, sequence, offset)],
                                          names=["_item", "sequence_id", "offset"])

    placed = map_batches(members.join(best, "world"), places,
                         "_item long, sequence_id long, offset long", rows=1)
    alone = full.withColumns({"sequence_id": -1 - F.col("_item"), "offset": F.lit(0).cast("long")})
    return rest.join(placed, "_item").unionByName(alone).drop("_item")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack all documents; see ``tokenized_pieces`` and ``pack``.

    ``tokenizer`` is the file of a byte-level vocabulary that every worker can
    open; by default that of 50,000 merges in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tokenized_pieces(docs, tokenizer))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
