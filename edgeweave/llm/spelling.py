"""Grouping of spelling variants such as typing errors.

Two words that differ by one letter have letter multisets that differ in at
most two places.  Seen as binary vectors, with a place for every letter and
each of its repetitions, they are within Hamming distance two.  The places are
partitioned by letter, and a word signs with its letters outside every choice
of as many parts as may differ: such words share a signature, so that an
equi-join finds them all.  As the letter that differs lies in one half of the
word, the other half joins the signature as it stands, which keeps words apart
that only have letters in common.  An exact comparison follows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.rows import read_table, whole_text
from edgeweave.plans.iterate import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SMALL = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
DROP_ONE_IN = 97
HELD_WORDS = 200_000
"""Distinct words that a task counts before it hands them on."""

PARTS = 4
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
"""From the most frequent one on, so that each part gets letters of every frequency."""


def noisy_word(doc_id: int | None, word: str) -> str:
    """The word, or in one of 97 cases the word without one letter.

    A checksum of the document's id and the word decides, so that a document
    treats a word always alike.  Documents without an id keep their words.
    """
    if doc_id is None:
        return word
    h = zlib.crc32(f"{doc_id}:{word}".encode())
    at = h % len(word)
    return word if h % DROP_ONE_IN else word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its occurrences ``n`` in all whole texts, with errors put in
    by ``noisy_word``; shorter and rarer words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                names=["word", "n"])

        seen: dict[str, int] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for run_, n in Counter(RUN.findall(text.as_py())).items():
                    word = noisy_word(doc_id, run_.lower() if run_.isascii() else run_.translate(SMALL))
                    if len(word) >= least_length:
                        seen[word] = seen.get(word, 0) + n
                if len(seen) > HELD_WORDS:
                    yield done()
                    seen.clear()
        yield done()

    counted = docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _part_letters(part: int) -> str:
    """The letters of a part; those other than a to z belong to the parts by code point."""
    return LETTERS[part::PARTS] + "".join(chr(c) for c in range(0xC0, 0x100) if c % PARTS == part)


def signatures(words: DataFrame) -> DataFrame:
    """``word``, ``role`` and a hash as ``signature``.

    Words of one length that differ in one letter share a signature with role
    0, which leaves out two parts.  A word with role 1 shares one with the word
    with role 2 that lacks one of its letters; these leave out one part.
    """
    alone = [(p,) for p in range(PARTS)]
    signed = []
    for role, choices in ((0, list(combinations(range(PARTS), 2))), (1, alone), (2, alone)):
        # Lengths as those of the shorter word, whose halves both words are compared by.
        length = F.length("word") - int(role == 1)
        half = F.floor(length / 2).cast("int")
        for parts in choices:
            name = "-".join(map(str, parts))
            left = F.translate("letters", "".join(map(_part_letters, parts)), "")
            for side, kept in (("<", F.left("word", half)), (">", F.right("word", length - half))):
                signed.append(F.struct(F.lit(role).alias("role"), F.xxhash64(
                    F.lit(name + side), length, left, kept).alias("signature")))
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    return (words.withColumn("letters", letters)
            .select("word", F.explode(F.array(*signed)).alias("s")).select("word", "s.*"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct ``word`` values that differ by exactly one
    inserted, deleted or replaced letter, in both orders."""
    signed = signatures(words)
    a = signed.where("role < 2").select(F.col("word").alias("a"), "role", "signature")
    b = signed.where("role != 1").select(F.col("word").alias("b"), F.col("role").alias("role_b"), "signature")
    same_length = (F.col("role") == 0) & (F.col("role_b") == 0) & (F.col("a") < F.col("b"))
    one_longer = (F.col("role") == 1) & (F.col("role_b") == 2)
    found = (a.join(b, "signature").where(same_length | one_longer)
             .where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct())
    return found.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                                      F.col("a").alias("b")))).alias("p")).select("p.*")


def spelling_forms(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """The usual form of every ``word`` with ``n`` occurrences.

    ``form`` is the most frequent near word (the first in code-point order of
    equally frequent ones) if it occurs at least ``ratio`` times as often, else
    null; ``root`` is where following the forms ends.  Also returns ``n``,
    the number of near words ``n_near``, and ``form_n``.  An empty table gives an
    empty result.
    """
    words = materialize(words)
    pairs = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
    best = pairs.groupBy(F.col("a").alias("word")).agg(
        F.count("b").alias("n_near"), F.min(F.struct(-F.col("m"), F.col("b"))).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.b")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.col1")).alias("form_n")))
    # Each round doubles how many forms are followed; frequencies rise along them, so they end.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(onward, "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root"),
                                      F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual form of every frequent word of all documents."""
    return spelling_forms(word_counts(read_table(spark, tables_dir, "documents")))
