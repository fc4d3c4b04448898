"""Every text operator on small rows made up for the test, against brute-force
versions, round trips or held-out accuracy."""

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from edgeweave.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    licenses,
    main_text,
    packing,
    simhash,
    toxicity,
    url_rules,
)

LONG = "alpha beta gamma delta " * 3000
ODD_TEXTS = [None, "", " \t\n", "a", "a", "a  b", "a\tb", "a b", "ß \x1c x", "1 2 3", LONG,
             LONG + "end", "A B c d", "a b C D", "emoji 😀 text", "<|endoftext|> x", "  two  blanks "]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "a", "x"), (None, "a", "x"), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row_key string").repartition(3)


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


def squeezed(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    while "  " in text:
        text = text.replace("  ", " ")
    return text


def test_exact_duplicates_match_grouping_by_text(odd):
    groups = defaultdict(list)
    for r in odd.collect():
        groups[squeezed(r.text or "")].append(r.doc_id)
    expected = sorted((str(i), min(x for x in ids if x is not None), len(ids))
                      for ids in groups.values() for i in ids)
    found = exact_dedup.exact_duplicates(odd).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0
    assert exact_dedup.without_duplicates(odd).columns == odd.columns
    assert exact_dedup.without_duplicates(odd).count() == len(groups)


def test_texts_with_one_fingerprint_are_told_apart_by_their_pieces(odd, monkeypatch):
    """All texts of one length share a fingerprint here."""
    right = sorted(map(str, exact_dedup.exact_duplicates(odd).collect()))
    real = exact_dedup._add_fingerprints
    from pyspark.sql import functions as F
    monkeypatch.setattr(exact_dedup, "_add_fingerprints",
                        lambda *a: real(*a).withColumn("print", F.lit(0).cast("long")))
    assert sorted(map(str, exact_dedup.exact_duplicates(odd).collect())) == right


def test_fingerprints_combine_over_pieces():
    rng = np.random.default_rng(1)
    for n in (0, 1, 4095, 4096, 4097, 20_000):
        data = rng.integers(0, 256, n, np.uint8).tobytes()
        both = []
        for base, prime in zip(exact_dedup.BASES, exact_dedup.PRIMES.tolist()):
            value = 0
            for byte in data:
                value = (value * base + byte) % prime
            both.append(value)
        assert exact_dedup.fingerprints([data]) == [both[0] << 31 | both[1]]


def brute_simhash(text, shingle):
    words = text.lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, odd):
    for docs in (documents, odd):
        rows = docs.collect()
        prints = [brute_simhash((r.text or "").encode(), 3) for r in rows]
        root = {p: p for p in prints}
        for _ in range(len(root)):
            before = dict(root)
            for a in root:
                root[a] = min(root[b] for b in root if (a ^ b).bit_count() <= 3)
            if root == before:
                break
        least = {}
        for r, p in zip(rows, prints):
            if r.doc_id is not None:
                least[root[p]] = min(least.get(root[p], r.doc_id), r.doc_id)
        expected = sorted((str(r.doc_id), f"{p:016x}", least[root[p]]) for r, p in zip(rows, prints))
        found = simhash.near_duplicates(docs).collect()
        assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == expected
        assert sum(r.kept for r in found) == len(set(root.values()))
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_grid_join_finds_every_close_pair(spark):
    rng = np.random.default_rng(2)
    base = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)]
    values = set(base)
    for b in base:
        for k in (1, 2, 3, 4):
            flips = sum(1 << int(i) for i in rng.choice(63, k, replace=False))
            values.add(b ^ flips)
    expected = {(a, b) for a in values for b in values
                if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    pairs = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"))
    found = [tuple(r) for r in pairs.collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_changed_questions_are_found_if_their_slots_agree(spark):
    item = "A train leaves Paris with 12 people and 12 bags, then meets Anna after 3 hours on the way home."
    changed = item.replace("12", "45").replace("3 hours", "7 days").replace("Anna", "Omar")
    mixed = item.replace("12 people", "45 people")
    docs = spark.createDataFrame([
        (1, f"Some words before. {item} And after."), (2, f"Intro here. {changed}"),
        (3, f"Intro here. {mixed}"), (4, "A train leaves the station with people."), (5, None), (6, "")],
        "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (8, item), (7, None), (6, "too short")],
                                  "item_id long, text string")
    found = decontaminate.contaminated(docs, bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 8), (2, 8)]
    left = decontaminate.without_contaminated(docs, bench)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6]
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_language_of_held_out_documents(spark, data_dir, odd):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    network = language_id.train(language_id.training_rows(docs))
    found = language_id.identify(docs.where("crc32(string(doc_id)) % 4 = 2"), network).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd_rows = language_id.identify(odd, network).collect()
    assert len(odd_rows) == odd.count()
    for r in odd_rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.score <= 1


def test_packed_pieces_give_back_the_documents(documents, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for docs in (documents, odd):
        expected = Counter()
        for r in docs.collect():
            ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
            at = 0
            for k, n in enumerate([len(ids) % 2048] * (len(ids) % 2048 > 0) + [2048] * (len(ids) // 2048)):
                expected[r.doc_id, k, at, n, zlib.crc32(np.array(ids[at:at + n], "<u4").tobytes())] += 1
                at += n
        found = packing.pack_documents(docs).collect()
        assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
        places = defaultdict(list)
        for r in found:
            places[r.sequence_id].append((r.offset, r.length))
        for own in places.values():
            own.sort()
            assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
            assert sum(n for _, n in own) <= 2048
        least = math.ceil(sum(r.length for r in found) / 2048)
        assert len(places) <= least * 1.02 + 1
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_both_encoders_give_the_same_ids():
    both = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    letters = [c for c in map(chr, range(0xD800)) if packing.PLAIN.fullmatch(c)]
    rng = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(rng.choice(letters if rng.random() < 0.3 else list(" \n\t'st1,Ab"), 20))
        ids = both.tokenizer.encode(text, add_special_tokens=False).ids
        assert both.encode(text) == np.array(ids, "<u4").tobytes()


def test_added_tokens_have_one_id():
    ids = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = np.frombuffer(ids.encode("a <|endoftext|> b"), "<u4").tolist()
    assert len(found) == 4 and found[2] == 50256


def test_main_text_of_a_page(spark):
    words = "The river rose in spring. People moved their boats. Nobody was surprised by the water."
    labeller = main_text.train(words.split(". ") + ["Another plain sentence with several words."], 600)
    page = ("<html><head><title>No</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
            f"<p>{words}<p>Second\n  paragraph &lt;here&gt;.</article><div class='ad'>Buy now</div>"
            "<script>var a='<p>x</p>'</script><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(pages, labeller).collect()}
    text = f"A & B\n{words}\nSecond paragraph <here>."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_url_rules_and_mined_rules(spark):
    urls = ["https://A.example.org/en/12?x#y", "http://example.org/es/", "http://x.org", "http://x.org/a",
            "http://shop.com/de/1", "http://notorg/a", "none", None, "http://news.com/fr/1#://b"]
    urls += [f"http://casino{i % 3}.com/de/{i}" for i in range(40)]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    rows = url_rules.judge(pages).collect()
    assert len(rows) == len(urls) + 1
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert found[1][2:] == ("example.org/es/", "block")
    assert found[2] == ("x.org", "", None, found[2][3]) and found[3][2:] == ("org/", "allow")
    assert found[4][2:] == ("com/de/", "block") and found[5][2] is None
    assert found[6][:3] == found[7][:3] == ("", "", None)
    assert found[8][1:] == ("/fr/1", "com/fr/", "allow")
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_neutral_mentions_of_groups_are_not_toxic(spark):
    toxic = [f"You are a stupid muslim {w}." for w in "one two three four five six".split()] * 5
    clean = [f"We saw a {w} christian today." for w in "one two three four five six".split()] * 5
    model = toxicity.fit(toxic + clean, np.array([1] * 30 + [0] * 30), 0.5)
    assert model.score("such a stupid thing") > 0.5
    assert abs(model.score("a muslim") - model.score("a christian")) < 0.1
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "stupid")], "doc_id long, text string")
    assert [r.predicted in (0, 1) for r in toxicity.score(docs, model).collect()] == [True] * 3


def test_license_notices_are_told_apart_by_wording(spark):
    docs = spark.createDataFrame([
        (1, "Some text.\nThis work is licensed under the GNU General Public License, version 3.\nMore."),
        (2, "This work is licensed under the GNU General Public License, version 2."),
        (3, "Licensed under CC BY-NC 4.0. Next sentence."), (4, "A driving license costs money."),
        (5, None), (6, "")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.start) for r in licenses.license_notices(docs).collect()}
    assert found == {1: ("GPL-3.0", 11), 2: ("GPL-2.0", 0), 3: ("CC-BY-NC-4.0", 0)}
