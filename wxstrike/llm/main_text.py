"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the page.

A page is read into its blocks of text in order. Each block has features of its ancestors (tags, class and id
words) and of its text (length, share of links, closing mark). The field weighs these features and the change
from one block to the next; Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wxstrike.llm.page_layouts import labelled_pages

#: What follows a tag's name. A quote counts only where a value begins and only if it is closed; else the tag ends at the next >.
ATTRIBUTES = r"""(?>[^>"'=]+|=\s*(?:"[^"]*"|'[^']*')|["'=])*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|select|button)\b{ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content, which never stay open.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SECTIONS = frozenset("article aside footer form header main nav".split())
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str]


def _form(text: str, linked: int) -> list[str]:
    share = linked / len(text)
    return [f"length {min(len(text).bit_length(), 10)}", f"links {0 if not share else 1 if share < 0.5 else 2}", f"end {text[-1] in '.!?:;'}", f"notice {text[0] == '©'}"]


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, with white space joined and character references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[str]]] = []  # open elements with the features that they hand down
    handed: Counter[str] = Counter()  # how many open elements hand down each feature
    opened: Counter[str] = Counter()
    sections = ["none"]
    parts: list[str] = []
    linked = links = position = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(text, [*handed, f"section {sections[-1]}", *_form(text, linked)]))
        parts.clear()
        linked = 0

    def close() -> str:
        name, own = stack.pop()
        opened[name] -= 1
        if name in SECTIONS:
            sections.pop()
        for feature in own:
            handed[feature] -= 1
            if not handed[feature]:
                del handed[feature]
        return name

    for token in TOKEN.finditer(page):
        if token.start() > position:
            parts.append(page[position : token.start()])
            linked += (token.start() - position) * (links > 0)
        position = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = max(links + (-1 if token[2] else 1), 0)
        if name in INLINE:
            continue
        finish()
        if token[2]:
            if opened[name]:
                while close() != name:
                    pass
        elif name not in VOID:
            if stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ())):
                close()
            words = {w for found in NAMES.findall(token[4]) for w in WORD.findall("".join(found).lower())} if token[4] else ()
            stack.append((name, [f"in {name}", *(f"named {w}" for w in sorted(words))]))
            handed.update(stack[-1][1])
            opened[name] += 1
            if name in SECTIONS:
                sections.append(name)
    parts.append(page[position:])
    finish()
    return blocks


@dataclass
class Field:
    """How much each feature speaks for article text, and what changing or keeping the label weighs."""

    weights: dict[str, float]
    start: np.ndarray  # of the two labels
    change: np.ndarray  # from label to label

    def decode(self, blocks: list[Block]) -> list[int]:
        """The best labelling, by Viterbi's algorithm."""
        (aa, ab), (ba, bb) = self.change.tolist()
        other, main = self.start.tolist()
        back = []
        for i, block in enumerate(blocks):
            if i:
                back.append((ba + main > aa + other, bb + main > ab + other))
                other, main = max(aa + other, ba + main), max(ab + other, bb + main)
            main += sum(map(self.weights.get, block.features, [0.0] * len(block.features)))
        labels = [int(main > other)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def _softmax(x: np.ndarray, axis: int | None = None) -> np.ndarray:
    x = np.exp(x - x.max(axis=axis, keepdims=True))
    return x / x.sum(axis=axis, keepdims=True)


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Fit the field to labelled pages by stochastic gradients of the conditional likelihood."""
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b.features}))}
    weights, start, change = np.zeros(len(names)), np.zeros(2), np.zeros((2, 2))
    squares = [np.full_like(x, 1e-6) for x in (weights, start, change)]
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(pages)):
            blocks, labels = pages[i]
            own = [np.array([names[f] for f in b.features]) for b in blocks]
            emit = np.array([[0.0, weights[ids].sum()] for ids in own])
            forward, backward = np.zeros_like(emit), np.zeros_like(emit)
            forward[0] = start + emit[0]
            for t in range(1, len(blocks)):
                forward[t] = emit[t] + np.logaddexp.reduce(forward[t - 1][:, None] + change, axis=0)
            for t in range(len(blocks) - 2, -1, -1):
                backward[t] = np.logaddexp.reduce(change + emit[t + 1] + backward[t + 1], axis=1)
            likely = _softmax(forward + backward, axis=1)
            slopes = [decay * weights, decay * start, decay * change]
            for t, ids in enumerate(own):
                slopes[0][ids] += likely[t, 1] - labels[t]
                if t:
                    slopes[2] += _softmax(forward[t - 1][:, None] + change + emit[t] + backward[t])
                    slopes[2][labels[t - 1], labels[t]] -= 1
            slopes[1] += likely[0]
            slopes[1][labels[0]] -= 1
            for value, slope, square in zip((weights, start, change), slopes, squares, strict=True):
                square += slope**2
                value -= rate * slope / np.sqrt(square)
    return Field({f: float(weights[i]) for f, i in names.items()}, start, change)


def read_labelled(parts: list[tuple[str, int]]) -> tuple[list[Block], list[int]]:
    """The blocks of a page given in labelled parts, each with the label of its part."""
    blocks, ends = read_blocks("".join(part for part, _ in parts)), []
    for i in range(len(parts)):
        ends.append(len(read_blocks("".join(part for part, _ in parts[: i + 1]))))
    labels = np.repeat([label for _, label in parts], np.diff([0, *ends]))
    return blocks, labels.tolist()


@cache
def trained_field() -> Field:
    return train([read_labelled(parts) for parts in labelled_pages()])


def extract_text(page: str | None, field: Field) -> str:
    """The blocks labelled as article, one a line."""
    blocks = read_blocks(page or "")
    return "\n".join(b.text for b, label in zip(blocks, field.decode(blocks), strict=True) if label) if blocks else ""


def main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every page; the text of a null or empty page is empty.

    Repeated rows are read alike. Other columns of ``pages`` are ignored.
    """
    field = field or trained_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [extract_text(page, field) for page in part.column("html").to_pylist()]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
