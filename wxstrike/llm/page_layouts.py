"""Labelled web pages to train the text extractor on, put together from common layouts.

Each page is a list of (html, label): label 1 for blocks of the article, 0 for blocks around or between them.
The words are invented, since the extractor looks at markup and form, not at vocabulary.
"""

from __future__ import annotations

import random

#: Containers of an article, as tag and attributes.
ARTICLES = ["article", "main", 'div class="content"', 'div class="article-body"', 'section class="post"', 'div id="main-content"', 'div class="entry text"', "article", "article"]
#: Page furniture, as tag, attributes and the kind of text that it holds.
FURNITURE = [
    ("nav", "links"), ("header", "short"), ("footer", "notice"), ("aside", "prose"), ("form", "short"), ('div class="ad"', "prose"),
    ('div class="advert banner"', "prose"), ('div class="sidebar"', "links"), ('div class="menu"', "links"), ('div class="cookie-notice"', "prose"),
    ('div role="alert"', "prose"), ('section class="comments"', "prose"), ('div id="comments"', "prose"), ('div class="related"', "links"),
    ('div class="share social"', "links"), ('div class="newsletter promo"', "prose"), ('ul class="breadcrumb"', "links"), ('div class="footer"', "notice"), ('div class="header"', "short"),
]


def _sentence(draw: random.Random, least: int = 1, most: int = 18) -> str:
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
    return " ".join(words).capitalize()


def _furniture(draw: random.Random) -> tuple[str, int]:
    tag, kind = draw.choice(FURNITURE)
    name = tag.split()[0]
    if kind == "links":
        inner = "<ul>" + "".join(f'<li><a href="/{i}">{_sentence(draw, 1, 3)}</a></li>' for i in range(draw.randint(2, 7))) + "</ul>"
    elif kind == "prose":
        inner = "".join(draw.choice(["<p>{}.</p>", "{}.", "<div>{}.</div>"]).format(_sentence(draw)) for _ in range(draw.randint(1, 4)))
    else:
        inner = ("&copy; " if kind == "notice" else "") + _sentence(draw, 1, 8) + draw.choice(["", "."])
    return f"<{tag}>{inner}</{name}>", 0


def _article(draw: random.Random) -> list[tuple[str, int]]:
    tag = draw.choice(ARTICLES)
    blocks = [(f"<{tag}>", 1), (f"<h1>{_sentence(draw, 2)}</h1>", 1)]
    for _ in range(draw.randint(1, 9)):
        text = ". ".join(_sentence(draw) for _ in range(draw.choice([1, 1, 2, 5]))) + "."
        if draw.random() < 0.2:
            text += f' <a href="/more">{_sentence(draw, 1, 3)}</a>.'
        blocks.append((draw.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>"]).format(text), 1))
        if draw.random() < 0.08:
            blocks.append(_furniture(draw))
    return [*blocks, (f"</{tag.split()[0]}>", 1)]


def labelled_pages(count: int = 400, seed: int = 3) -> list[list[tuple[str, int]]]:
    draw = random.Random(seed)
    return [[*(_furniture(draw) for _ in range(draw.randint(0, 4))), *_article(draw), *(_furniture(draw) for _ in range(draw.randint(0, 4)))] for _ in range(count)]
