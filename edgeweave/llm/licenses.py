"""License texts and notices by conditional compression.

A notice compresses better when the compressor already knows its license.
Candidate blocks (sentences, also over wrapped lines) are compressed with each
license text as a raw zstandard dictionary and the licenses ranked by the bytes
they save.  A license stays if one of its sentences has the block's wording,
without a difference in a telling word such as a version or ``Lesser``.

Licenses share sentences, so neighbouring blocks are judged together: those
licenses remain that most of the blocks fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.license_texts import TEXTS
from edgeweave.llm.rows import map_batches, read_table, table, whole_text

CANDIDATE = (r"(?i)licen[sc]e|public domain|hereby granted|redistribution|copyright notice|\"as is\""
             r"|in no event shall|endorse or promote|without any warranty|anyone is free to copy|copy of the mpl")
# Sentences end at an empty line, before a numbered clause or after a full stop; a title is a line.
BLOCK_END = re.compile(r"\n[\s#*/;-]*\n[\s#*/;-]*|(?:(?<=[.!?])\s|(?<=:)\n)\s*(?:[#*/;-]+\s+)?(?=[A-Z]|[1-9][.)]\s)"
                       r"|\n(?=(?:Copyright|Permission|Redistribution|Licensed|Released|This|SPDX)\b)")
MARGIN = re.compile(r"\n[ \t]*(?:#+|\*+|//+|;+|--)?[ \t]*")
SPDX = re.compile(r"SPDX-License-Identifier:\s*\(?([\w.+-]+)")
WORD = re.compile(r"\w+(?:\.\d+)*")

# Words that tell licenses apart: a notice that differs in one of them is another license.
TELLING = frozenset("""
mit apache gnu lesser affero general mozilla bsd isc cc cc0 by sa nc nd attribution sharealike
noncommercial noderivatives clause 1 2 3 4 1.0 2.0 2.1 3.0 4.0 1.1 2.5 not non
""".split())

FRAME_BYTES = len(zstandard.ZstdCompressor().compress(b""))
"""What compression adds to any text."""

LEAST_BYTES = 16
"""Shorter blocks cannot be compressed: only a title's exact wording counts."""


@lru_cache(maxsize=1)
def _compressors() -> dict[str | None, zstandard.ZstdCompressor]:
    known = {name: zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(
        text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, text in TEXTS.items()}
    return {None: zstandard.ZstdCompressor(level=19), **known}


def wording_differs(block: str, notice: str) -> bool:
    """Whether the texts differ in a telling word or in over three tenths of their words."""
    a, b = (WORD.findall(t.lower()) for t in (block, notice))
    match = SequenceMatcher(None, a, b, autojunk=False)
    changed = {w for kind, i, j, k, m in match.get_opcodes() if kind != "equal"
               for w in a[i:j] + b[k:m]}
    return match.ratio() < 0.7 or bool(changed & TELLING)


@lru_cache(maxsize=4096)
def identify(block: str, least_saving: float = 0.25) -> dict[str, float]:
    """The licenses that have the wording of a block, and the share of bytes each saves."""
    if named := SPDX.search(block):
        known = [n for n in TEXTS if re.fullmatch(re.escape(n) + r"(-only|-or-later|\+)?", named[1])]
        return dict.fromkeys(known, 1.0)
    data = block.encode()
    if len(data) < LEAST_BYTES:
        return {name: 1.0 for name, text in TEXTS.items()
                if block.lower() in text.lower().splitlines()}
    sizes = {name: len(c.compress(data)) - FRAME_BYTES for name, c in _compressors().items()}
    plain = sizes.pop(None)
    savings = {name: 1 - size / plain for name, size in sizes.items()}
    return {name: saving for name, saving in savings.items() if saving >= least_saving
            and not all(wording_differs(block, own) for own in TEXTS[name].splitlines())}


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each block of a text."""
    at = 0
    for end in BLOCK_END.finditer(text):
        yield at, end.start()
        at = end.end()
    yield at, len(text)


def find_notices(text: str) -> list[tuple[str, int, int, float]]:
    """License, start, end and saving of each run of neighbouring license blocks."""
    groups: list[list[tuple[int, int, dict[str, float]]]] = [[]]
    for start, end in blocks(text):
        block = text[start:end]
        if not re.search(r"[^\W\d_]", block):   # the number of a clause
            continue
        plain = MARGIN.sub(" ", block).strip(" \t\n#*/;-")
        plain = re.sub(r"^\(?\w[.)]\s+", "", plain)
        fits = identify(plain) if re.search(CANDIDATE, block) else {}
        # A block that shares no license with those before it begins another notice.
        if groups[-1] and not all(fits.keys() & own for *_, own in groups[-1]):
            groups.append([])
        if fits:
            groups[-1].append((start, end, fits))
    found = []
    for group in filter(None, groups):
        shared = set.intersection(*({*own} for *_, own in group))
        saved = {n: sum(own[n] for *_, own in group) / len(group) for n in shared}
        # A license with a sentence more than the whole text found is another one.
        whole = [n for n in shared if len(group) >= 4 and len(group) >= len(TEXTS[n].splitlines()) - 2]
        names = whole if len(whole) == 1 else sorted(shared)
        found.append((" OR ".join(names), group[0][0], group[-1][1], max(saved[n] for n in names)))
    return found


def license_notices(docs: DataFrame) -> DataFrame:
    """Every license text or notice in ``text`` of ``docs``.

    Returns ``doc_id``, ``license``, ``start`` (code points before the notice),
    ``notice`` and ``saving``.  Where the wording belongs to several licenses,
    ``license`` names all of them, joined by ``OR``.  Documents without a
    notice, with null or empty text give no row; repeated documents give their
    rows again.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, found = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for name, start, end, saving in find_notices(text):
                row.append(i)
                found.append((name, start, text[start:end].strip(), saving))
        name, start, notice, saving = zip(*found) if found else ((),) * 4
        return table(batch.take(pa.array(row, pa.int64())), ["doc_id"],
                     license=pa.array(name, pa.string()), start=pa.array(start, pa.int64()),
                     notice=pa.array(notice, pa.string()), saving=pa.array(saving, pa.float64()))

    texts = docs.select("doc_id", whole_text().alias("text")).where(F.col("text").rlike(CANDIDATE))
    return map_batches(texts, run, f"doc_id {dict(docs.dtypes)['doc_id']}, license string, "
                                   "start long, notice string, saving double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))
