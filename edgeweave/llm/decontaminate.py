"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed
placeholders, other words are lower-cased and lose their punctuation.  Windows
of a few template words are hashed and joined with those of the benchmark.  A
run of matches counts only if its slots are filled consistently: one value of
the question always stands for one value in the document.

The capital at the start of a sentence does not tell a name from another word,
so windows with such a word are hashed in both forms.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeweave.llm.rows import (
    map_batches,
    named_in,
    read_table,
    row_key,
    table,
    whole_text,
)
from edgeweave.plans.iterate import materialize

# Units of measure and money that a changed question may swap.
UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometers
mg g kg gram grams kilogram kilograms ton tons tonnes ounce ounces pound pounds lb lbs
ml l liter liters litre litres gallon gallons cup cups
second seconds minute minutes hour hours day days week weeks month months year years
percent degrees dollar dollars euro euros cent cents usd eur mph kmh
""".split())
NUMBER = re.compile(r"[+-]?\d[\d.,:/]*(st|nd|rd|th|%)?|one|two|three|four|five|six|seven|eight|nine"
                    r"|ten|eleven|twelve|twenty|thirty|forty|fifty|hundred|thousand|million")
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”‘’«»…–—¿¡"
SLOTS = {"number": 1, "name": 2, "unit": 3}
FILTER_BITS = 1 << 24
MOST_WORDS = 500_000


class Words(dict):
    """Words seen by a Python worker: word -> row of ``codes``.

    Columns: template code within a sentence, template code at its start,
    hash of the word, whether it ends a sentence.  A code up to 3 is a slot.
    """

    def __init__(self) -> None:
        super().__init__()
        self.codes = np.zeros((1024, 4), np.uint64)

    def __missing__(self, word: str) -> int:
        core = word.strip(PUNCTUATION)
        low = core.lower()
        value = xxhash.xxh64_intdigest(low) | 4
        if NUMBER.fullmatch(low):
            inside = first = SLOTS["number"]
        elif low in UNITS:
            inside = first = SLOTS["unit"]
        else:
            inside, first = SLOTS["name"] if core[:1].isupper() else value, value
        at = self[word] = len(self)
        if at == len(self.codes):
            self.codes = np.concatenate([self.codes, np.zeros_like(self.codes)])
        ends = word.rstrip("\"')”’*&%$#").endswith((".", "!", "?"))
        self.codes[at] = (inside, first, value, ends) if core else (0, 0, 0, ends)
        return at


_words = Words()


def template(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template codes of a text's words, the same with capitalised words at the
    start of a sentence as names, and the value of each word."""
    global _words
    if len(_words) > MOST_WORDS:
        _words = Words()
    words = text.split()
    at = np.fromiter(map(_words.__getitem__, words), np.int64, len(words))
    rows = _words.codes[at]
    first = np.concatenate(([True], rows[:-1, 3] > 0))[:len(rows)]
    codes = np.where(first, rows[:, 1], rows[:, 0])
    some = codes > 0
    return codes[some], rows[some, 0], rows[some, 2]


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of ``width`` codes; 0 for windows of slots only."""
    n = max(0, len(codes) - width + 1)
    out, plain = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(width):
        out = (out ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        plain |= codes[k:k + n] > 3
    return np.where(plain, out, 0)


WINDOWS = "window long, at int, slots array<long>, named boolean"


def _windows(df: DataFrame, keys: list[str], kinds: str, width: int, wanted=None) -> DataFrame:
    """One row for each window (of those that ``wanted`` may hold), and one more,
    ``named``, if it has another form with a sentence's first word as a name."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, hashes, at, slots, named, count, whole = [], [], [], [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            plain, names, values = template(text)
            found, other = window_hashes(plain, width), window_hashes(names, width)
            if wanted is None:
                first: dict[int, int] = {}
                equal = [first.setdefault(v, len(first))
                         for v in np.where(names <= 3, values, 0).tolist()]
                same = xxhash.xxh64_intdigest(plain.tobytes() + np.array(equal).tobytes()) >> 1
            for codes, own in ((plain, found), (names, np.where(other == found, 0, other))):
                use = own > 0
                if wanted is not None:
                    low = (own % FILTER_BITS).astype(np.int64)
                    use &= (wanted.value[low >> 3] >> (low & 7) & 1).astype(bool)
                some = np.flatnonzero(use)
                if not len(some):
                    continue
                row += [i] * len(some)
                hashes.append(own[some])
                at += some.tolist()
                filled = np.where(codes <= 3, values, 0).view(np.int64)
                slots += [filled[k:k + width] for k in some]
                named += [codes is names] * len(some)
                if wanted is None:
                    count += [np.count_nonzero(found)] * len(some)
                    whole += [same] * len(some)
        hashes = np.concatenate(hashes).view(np.int64) if hashes else np.zeros(0, np.int64)
        more = {"count": pa.array(count, pa.int32()), "template": pa.array(whole, pa.int64())}
        return table(batch.take(pa.array(row, pa.int64())), keys, window=hashes,
                     at=pa.array(at, pa.int32()), slots=pa.array(slots, pa.list_(pa.int64())),
                     named=pa.array(named, pa.bool_()), **(more if wanted is None else {}))

    more = ", count int, template long" if wanted is None else ""
    return map_batches(df, run, f"{kinds}, {WINDOWS}{more}")


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A bit for each remainder of a benchmark window: 2 MB for any benchmark."""
    def run(batches):
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[batch.column("window").to_numpy().view(np.uint64) % FILTER_BITS] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.packbits(bits, bitorder="little").tobytes()])], names=["bits"])

    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in windows.select("window").coalesce(8).mapInArrow(run, "bits binary").toLocalIterator():
        out |= np.frombuffer(row.bits, np.uint8)
    return out


def _pairs_to_compare(seen: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """``row_key, item_id`` of documents that hold one of an item's rarest windows.

    A document that lacks as many of an item's windows as ``coverage`` allows
    still has one of the next-rarest, so no match is lost, while a phrase that
    many items and documents share brings no pairs.
    """
    # Rows that each window would give if all documents were joined with all items.
    rows = (items.groupBy("window").agg(F.count("*").alias("n"))
            .join(seen.groupBy("window").agg(F.count("*").alias("m")), "window")
            .select("window", (F.col("n").cast("double") * F.col("m")).alias("rows")))
    places = (items.join(rows, "window", "left").groupBy("item_id", "count", "item_at")
              .agg(F.sum(F.coalesce("rows", F.lit(0.0))).alias("rows")))
    rarest = places.withColumn("rank", F.row_number().over(
        Window.partitionBy("item_id").orderBy("rows", "item_at"))).where(
        F.col("rank") <= F.floor(F.col("count") * (1 - coverage) + 1e-9) + 1)
    chosen = items.join(rarest, ["item_id", "item_at"], "left_semi").select("item_id", "window")
    return seen.join(chosen, "window").select("row_key", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5,
                 coverage: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark text, perhaps with other slot values.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``coverage`` (share of the
    item's windows found in consistent runs, at least the given one) and
    ``row_key``; benchmark texts with one template, in which the same slots are
    equal, count as the item with the smallest id.  Null and empty texts match nothing, nor do benchmark texts
    with fewer than ``width`` words or with slots only: they fit anywhere.
    """
    spark = docs.sparkSession
    items = _windows(benchmark.select("item_id", whole_text().alias("text")), ["item_id"],
                     f"item_id {dict(benchmark.dtypes)['item_id']}", width)
    items = materialize(items)
    one_each = items.groupBy("template").agg(F.min("item_id").alias("item_id"))
    items = (items.join(one_each, ["template", "item_id"], "left_semi")
             .dropDuplicates(["item_id", "at", "named"])
             .select("item_id", "window", "count", F.col("at").alias("item_at"),
                     F.col("slots").alias("item_slots"), F.col("named").alias("item_named")))

    wanted = spark.sparkContext.broadcast(_window_filter(items))
    seen = materialize(_windows(
        docs.select("doc_id", row_key().alias("row_key"), whole_text().alias("text")),
        ["doc_id", "row_key"], f"doc_id {dict(docs.dtypes)['doc_id']}, row_key long", width, wanted))
    found = (seen.join(_pairs_to_compare(seen, items, coverage), "row_key")
             .join(items, ["item_id", "window"]))
    pair = ["doc_id", "row_key", "item_id", "count"]
    filled = F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["item_slots"] != 0)
    plain = ~F.col("named") & ~F.col("item_named")

    def consistent(name: str) -> Column:
        return F.size(name) == F.size(F.array_distinct(F.col(f"{name}.item_slots")))

    # A run whose slots disagree only through first words as names counts without these.
    runs = (found.groupBy(*pair, (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.collect_set("item_at").alias("all_ats"),
                 F.collect_set(F.when(plain, F.col("item_at"))).alias("plain_ats"),
                 F.array_distinct(F.flatten(F.collect_set(filled))).alias("all_filled"),
                 F.array_distinct(F.flatten(F.collect_set(F.when(plain, filled)))).alias("plain_filled"))
            .withColumn("ats", F.when(consistent("all_filled"), F.col("all_ats"))
                        .when(consistent("plain_filled"), F.col("plain_ats")))
            .where("ats is not null"))
    return (runs.groupBy(*pair)
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("ats")))).alias("hits"))
            .withColumn("coverage", F.col("hits") / F.col("count"))
            .where(F.col("coverage") >= coverage)
            .select("doc_id", "item_id", "coverage", "row_key"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    return named_in(docs, contaminated(docs, benchmark), "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a text of the benchmark table, with the item."""
    return contaminated(read_table(spark, tables_dir, "documents"),
                        read_table(spark, tables_dir, "benchmark")).drop("row_key")
