"""Spelling variants against a comparison of all pairs of words."""

import zlib
from collections import Counter

from edgeweave.llm.spelling import near_words, spelling_forms, word_counts

DOCS = "doc_id long, text string, lang string, n long, word string"


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_are_those_one_letter_apart(spark):
    words = ["aaaaa", "aaaab", "aaaa", "abcde", "abced", "abcd", "bcde", "abcdeé", "abcdé", "xbcde",
             "ñandú", "nandú", "nandu", "eeeeeeeeee", "eeeeeeeeeee", "zzzzz", "azzzz", "×÷×÷×", "×÷×÷"]
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, found.collect())) == sorted(
        (a, b) for a in words for b in words if one_letter_apart(a, b))


def test_forms_follow_the_most_frequent_near_word(spark):
    words = [("house", 100), ("hous", 10), ("houss", 4), ("hose", 50), ("mouse", 100), ("alone", 7)]
    found = {r.word: tuple(r)[1:] for r in spelling_forms(
        spark.createDataFrame(words, "word string, n long")).collect()}
    assert found == {
        "house": (None, "house", 100, 4, None), "hous": ("house", "house", 10, 2, 100),
        "houss": ("house", "house", 4, 2, 100), "hose": ("house", "house", 50, 1, 100),
        "mouse": (None, "mouse", 100, 1, None), "alone": (None, "alone", 7, 0, None)}


def test_counts_cover_whole_texts_with_their_errors(spark):
    rows = [(1, "Stone stone, STONE! stones Äpfel äpfel Äpfel"), (2, None), (3, ""), (None, "stones stones"),
            (4, "stone " * 50_000 + "lastword lastword lastword"), (4, "stone " * 3)]
    rows += [(i, "harbour lantern") for i in range(10, 400)]
    expected = Counter()
    for doc_id, text in rows:
        for word in (text or "").replace(",", "").replace("!", "").split():
            word = "".join(c.lower() if c.isascii() else c for c in word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if doc_id is not None and h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            expected[word] += 1
    found = word_counts(spark.createDataFrame([(*r, "xx", 1, "w") for r in rows], DOCS))
    assert {r.word: r.n for r in found.collect()} == {
        w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert len(expected) > 8  # some words lost a letter


def test_empty_table(spark):
    assert spelling_forms(word_counts(spark.createDataFrame([], DOCS))).count() == 0
