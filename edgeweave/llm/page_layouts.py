"""Made-up page layouts with known main text, to train the block labeller.

A layout is an article among menus, notices, adverts, forms, comments and
footers, in the tags and class names that sites commonly use.  Its sentences
come from real pages.
"""

from __future__ import annotations

from html import escape

import numpy as np

# Parts around an article: opening tag, with the kind of blocks inside.
AROUND = {
    "menu": ['<nav>', '<div class="menu">', '<ul id="nav">', '<div class="navbar">',
             '<div role="navigation">', '<div class="breadcrumb">', '<nav class="main-nav">'],
    "short": ['<header>', '<div class="header">', '<div id="masthead">', '<div class="cookie-notice">',
              '<div class="banner">', '<form>', '<form class="newsletter">', '<form id="search">',
              '<div class="share">', '<div class="tags">', '<div class="login">'],
    "text": ['<aside>', '<div class="sidebar">', '<div class="ad">', '<div class="advert">',
             '<div class="ads">', '<div class="promo">', '<div class="sponsored">', '<div id="related">',
             '<section class="comments">', '<div id="comments">', '<div class="comment">',
             '<ol class="commentlist">', '<aside class="related">', '<div class="widget">',
             '<div class="notice">', '<div id="cookie-banner">', '<div class="popup">'],
    "end": ['<footer>', '<div class="footer">', '<div id="footer">', '<div class="copyright">'],
}
MAIN = ['<article>', '<main>', '<main><article>', '<div class="content">', '<div id="content">',
        '<div class="post-body">', '<div class="entry-content">', '<section class="article">',
        '<div class="story">', '<div>', '<article class="post">', '<div role="main">']


def _closing(opening: str) -> str:
    return "".join(f"</{tag.split()[0].strip('<>')}>" for tag in reversed(opening.split("<")[1:]))


def layout(sentences: list[str], rng: np.random.Generator) -> list[tuple[str, bool]]:
    """Pieces of one page, each with whether it belongs to the main text."""
    def some(low: int, high: int) -> str:
        picked = rng.integers(0, len(sentences), int(rng.integers(low, high)))
        return escape(" ".join(sentences[i] for i in picked))

    def part(kind: str) -> list[tuple[str, bool]]:
        opening = str(rng.choice(AROUND[kind]))
        if kind == "menu":
            words = some(1, 3).split()[:int(rng.integers(2, 9))]
            inner = "".join(f'<li><a href="/x">{w}</a></li>' for w in words)
        elif kind == "short":
            inner = " ".join(some(1, 2).split()[:int(rng.integers(1, 7))])
        elif kind == "end":
            inner = "&copy; " + some(1, 3)
        else:
            inner = "".join(f"<p>{some(1, 4)}</p>" for _ in range(rng.integers(1, 4)))
            inner = inner if rng.random() < 0.6 else some(1, 3)
        return [(opening + inner + _closing(opening), False)]

    def body() -> list[tuple[str, bool]]:
        opening = str(rng.choice(MAIN))
        out = [(opening, False)]
        if rng.random() < 0.8:
            out.append((f"<h1>{some(1, 2)[:60]}</h1>", True))
        for _ in range(rng.integers(1, 12)):
            form = rng.choice(["<p>{}</p>", "<p>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                               "<blockquote>{}</blockquote>", "<p><b>{}</b></p>", "<div>{}</div>"],
                              p=[.68, .06, .08, .06, .04, .05, .03])
            out.append((form.format(some(1, 2)[:50] if "h2" in form else some(1, 7)), True))
            if rng.random() < 0.05:
                out += part("text")
        return [*out, (_closing(opening), False)]

    pieces = [("<body>", False)]
    for kind in ("short", "menu", "short", "text"):
        pieces += part(kind) if rng.random() < 0.6 else []
    pieces += body()
    for kind in ("text", "text", "short", "menu", "end"):
        pieces += part(kind) if rng.random() < 0.5 else []
    return pieces
