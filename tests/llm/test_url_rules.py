"""Mined url rules on urls made up for the test."""

from edgeweave.llm import url_rules


def brute_confident(urls, support, confidence):
    """Every single token that is frequent and confident enough, with its verdict."""
    found = set()
    for token in {t for tokens, _ in urls for t in tokens}:
        own = [v for tokens, v in urls if token in tokens]
        for verdict in set(own):
            if len(own) and own.count(verdict) >= max(confidence * len(own), support * len(urls)):
                found.add((token, verdict))
    return found


def test_many_words_that_occur_together(spark):
    """Forty words in one url, repeated, and in urls that each lack another of them."""
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    rows = [("a.com", "/de/" + "/".join(words), "block")] * 50
    rows += [("b.com", "/de/" + "/".join(words[:i] + words[i + 1:]), "block") for i in range(40)]
    rows += [(f"c{i}.org", f"/news/{'old' if i % 9 else 'new'}/x", "allow" if i % 5 else "block")
             for i in range(60)]
    labelled = spark.createDataFrame(rows, "host string, path string, verdict string")
    rules, items = url_rules.mine_rules(labelled)
    item = dict(map(tuple, items.collect()))
    single = {(r["items"][0], r.verdict) for r in rules.collect() if len(r["items"]) == 1}
    tokens = [(set(r.tokens), r.verdict) for r in
              labelled.distinct().select(url_rules.url_tokens().alias("tokens"), "verdict").collect()]
    assert single == {(item[t], v) for t, v in brute_confident(tokens, 0.01, 0.8)}

    urls = ["http://x.com/fr/a", "http://y.net/de/" + words[7], "http://y.net/none", None]
    pages = spark.createDataFrame(
        [*enumerate(urls + [f"http://{h}{p}" for h, p, _ in rows])], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_rules.judge(pages).collect()}
    assert [found[i] for i in range(4)] == ["allow", "block", "allow", "allow"]
    assert url_rules.judge(pages.limit(0)).count() == 0
