"""Token alignment against a plain comparison of token ends."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from edgeweave.llm.token_alignment import align, common_ends, tokenizer_pair

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
NONE = 0, 0, 0, 0, 0, 0, ""
TEXTS = ["Plain words, twice: plain words.", "Plain words again", None, "", " ", "  two  spaces ", "one\ntwo\n  three\t4",
         "a▁b", "a \n \xa0 b", "x\r y\r\n", "<|endoftext|> <s> </s>", "naïve ﬁn 日本語 😀 x", "\x00 \x1c !",
         "word " * 30_000, "unbroken" * 4_000, "Plain words again"]


def expected(texts):
    """Counts and digests from whole texts, token by token."""
    pair = tokenizer_pair(*FILES)
    links, rows = [], []
    for text in texts:
        a = pair.first.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.second.encode(text) if text else []
        bytes_a, bytes_b = [pair.bytes_a[i] for i in a], [pair.bytes_b[i] for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            links.append([])
            rows.append(None)
            continue
        ends = {int(e): k for k, e in enumerate(np.cumsum([len(t) for t in bytes_b]))}
        groups, mine, at, seen_a, seen_b = [], [], 0, 0, 0
        for k, token in enumerate(bytes_a):
            at += len(token)
            if at in ends:
                groups.append("|".join(",".join(map(str, ids)) for ids in (
                    a[seen_a:k + 1], b[seen_b:ends[at] + 1])))
                mine.append((a[k], b[ends[at]]))
                seen_a, seen_b = k + 1, ends[at] + 1
        links.append(mine)
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for mine in links for link in mine)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [NONE if row is None else
            (*row[:3], len(mine), sum(counts[x] == most[x[1]] for x in mine), sum(counts[x] for x in mine), row[3])
            for row, mine in zip(rows, links)]


def test_matches_plain_comparison(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, chunk string, n_a int")
    found = {r.doc_id: tuple(r)[1:] for r in align(docs, *FILES).collect()}
    want = expected(TEXTS)
    assert found == dict(enumerate(want))
    assert sum(row == NONE for row in want) == 3


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    found = align(spark.createDataFrame([(None, "same text"), (7, "same text"), (7, "same text")], schema), *FILES)
    rows = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found.collect())
    n = rows[0][1]
    assert rows == [(0, n, 3 * n), (7, n, 3 * n), (7, n, 3 * n)]
    assert align(spark.createDataFrame([], schema), *FILES).count() == 0


@pytest.mark.parametrize("lane", [1, 7, 1000])
def test_common_ends_do_not_depend_on_lanes(lane):
    rng = np.random.default_rng(3)
    ends_a, ends_b = (np.unique(np.append(rng.integers(1, 5000, 1500), [2000, 5000])) for _ in range(2))
    links_a, links_b = common_ends(ends_a, ends_b, np.array([0, 2000, 5000]), lane)
    assert ends_a[links_a].tolist() == ends_b[links_b].tolist() == np.intersect1d(ends_a, ends_b).tolist()
