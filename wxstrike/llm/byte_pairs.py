"""Byte-level BPE: texts to token numbers and back, many words at once in numpy.

Text is first cut into words (letters, digits or marks with the space before them, endings such as 's, and runs
of white space). Inside a word, neighbouring symbols merge, the pair of lowest rank first. Here the symbols of
all distinct words of a slice lie in one flat array, and each round merges the best pair of every word that
still has one: pairs are looked up by binary search over the sorted pair keys, and only pairs next to a merge
are looked up again. Words are cut further where two bytes meet that no token holds side by side, so that long
words without spaces also take few rounds.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from wxstrike.llm.text import SLICE_BYTES, Texts

#: A longer text is encoded in parts, cut before white space.
LONG_TEXT = 1_000_000
NEVER = np.int32(2**31 - 1)
LETTER, DIGIT, SPACE, MARK = 0, 1, 2, 3
#: Endings that form a word of their own after an apostrophe, as the two code points that start them.
_ENDINGS = {"s": 1, "t": 1, "m": 1, "d": 1, "re": 2, "ve": 2, "ll": 2}


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@cache
def character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Where runs of letters, digits, white space and other characters start among all code points.

    The tokenizers library says which characters are which, so that both follow the same version of Unicode.
    """
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        inside = np.ones(len(points), bool)
        for _, (start, end) in Split(Regex(pattern), "removed").pre_tokenize_str(text):
            inside[start:end] = False
        kinds[points[inside]] = kind
    starts = np.flatnonzero(np.append(True, kinds[1:] != kinds[:-1]))
    return starts.astype(np.int32), kinds[starts]


class BytePairs:
    """A vocabulary with its merges in order of rank."""

    def __init__(self, source: str, kinds: tuple[np.ndarray, np.ndarray]) -> None:
        described = json.loads(source)
        model, splitter, added = described["model"], described["pre_tokenizer"], described.get("added_tokens") or []
        plain = model["type"] == "BPE" and splitter["type"] == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        if not plain or described.get("normalizer") or any(model.get(x) for x in extras) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        numbers = model["vocab"] | {t["content"]: t["id"] for t in added}
        symbols = byte_symbols()
        value = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.tokens: list[bytes] = [b""] * (max(numbers.values()) + 1)
        for token, number in numbers.items():
            self.tokens[number] = bytes(map(value.__getitem__, token)) if value.keys() >= set(token) else token.encode()
        self.first = np.array([model["vocab"][s] for s in symbols], np.int64)
        self.special = {t["content"].encode(): t["id"] for t in added}
        self.special_pattern = re.compile(b"|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) or rb"(?!)")

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left, right, made = (np.array([model["vocab"][t] for t in tokens], np.int64) for tokens in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        born = np.full(len(self.tokens), -1)
        born[made] = np.arange(len(made))
        if (np.maximum(born[left], born[right]) >= np.arange(len(made))).any():
            raise ValueError("a merge comes before the merges that make its halves")
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made[order]

        self.meet = np.zeros((256, 256), bool)  # bytes that some token holds side by side
        for number in set(made.tolist()):
            token = np.frombuffer(self.tokens[number], np.uint8)
            self.meet[token[:-1], token[1:]] = True
        starts, kind = kinds
        self.kinds = np.repeat(kind, np.diff(np.append(starts, 0x110000)))
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        self.data = np.frombuffer(b"".join(self.tokens), np.uint8)

    # ------------------------------------------------------------------ words

    def word_starts(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """True at every byte that begins a word; no word crosses ``cuts``, the bytes at which a new text begins."""
        at = np.flatnonzero(data & 0xC0 != 0x80)  # the first byte of every character
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kind, n = self.kinds[points], len(points)
        new_text = np.zeros(n + 1, bool)
        new_text[np.searchsorted(at, cuts)] = True
        new_text[0] = new_text[n] = True
        run = new_text.copy()  # a run of one kind begins
        run[1:n] |= kind[1:] != kind[:-1]
        space = kind == SPACE
        begins = run[:n].copy()
        # the last white space before a word leaves its run; if it is a plain space, it joins the word
        last = np.flatnonzero(space[:-1] & run[1:n] & ~new_text[1:n])
        begins[last] = True
        begins[last[points[last] == 32] + 1] = False

        # endings: an apostrophe that begins a word, followed by letters of the same text
        marks = np.flatnonzero((points == 39) & begins)
        marks = marks[marks + 1 < n]
        marks = marks[~new_text[marks + 1]]
        one, two = points[marks + 1], np.where(marks + 2 < n, points[np.minimum(marks + 2, n - 1)], 0)
        two = np.where(new_text[np.minimum(marks + 2, n)], 0, two)
        for ending, size in _ENDINGS.items():
            found = marks[(one == ord(ending[0])) & ((two == ord(ending[-1])) if size == 2 else True)]
            begins[found + 1] = False
            after = found + 1 + size
            begins[after[after < n]] = True  # what follows begins anew, be it more letters or another kind
        out = np.zeros(len(data) + 1, bool)
        out[at[begins]] = True
        out[-1] = True
        return out

    # ------------------------------------------------------------------ merging

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of pairs; pairs that never merge have the rank NEVER."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), self.made[at]

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, none of them empty; returns the tokens and where each word's begin."""
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        final = np.zeros(len(offsets), np.int64)
        rank, made = np.full(len(symbols), NEVER), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1]) if len(word) else np.zeros(0, np.int64)
        rank[inner], made[inner] = self.look_up(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            open_ = np.repeat(best < NEVER, sizes)
            if not open_.all():  # words without a pair leave
                done.append((word[~open_], symbols[~open_]))
                word, symbols, rank, made = word[open_], symbols[open_], rank[open_], made[open_]
                best, sizes = best[best < NEVER], sizes[best < NEVER]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, sizes))
            # equal symbols in a row overlap: of neighbouring hits, every second one merges, from the left
            run = np.append(True, np.diff(hit) != 1)
            hit = hit[(np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            symbols[hit] = made[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            hit = hit - np.arange(len(hit))  # their places once the right halves are gone
            word, symbols, rank, made = word[keep], symbols[keep], rank[keep], made[keep]
            beside = np.zeros(len(word) + 1, bool)  # the last place catches -1
            beside[hit] = beside[hit - 1] = True
            changed = np.flatnonzero(beside[:-1])
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], made[changed] = self.look_up(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, final
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        final[1:] = np.cumsum(np.bincount(word, minlength=len(offsets) - 1))
        return symbols[np.argsort(word, kind="stable")], final

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts that lie in a row, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        spans = self.special_spans(data, offsets)
        cuts = offsets[:-1][np.diff(offsets) > 0]
        begins = self.word_starts(data, np.unique(np.concatenate([cuts, spans[:, 0], spans[:, 1][spans[:, 1] < len(data)]])))
        begins[1:-1] |= ~self.meet[data[:-1], data[1:]]
        for start, end, _ in spans:
            begins[start + 1 : end] = False
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        _, chosen, same = np.unique(Texts(data, offsets, 0).spans(starts, ends), return_index=True, return_inverse=True)
        moved = np.repeat(starts[chosen][same] - starts, ends - starts) + np.arange(len(data))
        if not np.array_equal(ends - starts, (ends - starts)[chosen][same]) or not np.array_equal(data[np.minimum(moved, len(data) - 1)], data):
            chosen = same = np.arange(len(starts))  # two different words share a fingerprint: take each by itself
        sizes = (ends - starts)[chosen]
        flat, word_offsets = _gather(self.first[data], starts[chosen], sizes)
        tokens, firsts = self.merge(flat, word_offsets)
        if len(spans):
            tokens, firsts = self._put_special(tokens, firsts, starts[chosen], spans)
        out, token_offsets = _gather(tokens, firsts[same], np.diff(firsts)[same])
        return out.astype(np.int32), np.diff(token_offsets[np.searchsorted(starts, offsets)])

    def special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Start, end and number of special tokens written out in the texts."""
        raw = data.tobytes()
        found: list[tuple[int, int, int]] = []
        if self.special_pattern.search(raw):
            for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                found += [(m.start(), m.end(), self.special[m.group()]) for m in self.special_pattern.finditer(raw, i, j)]
        return np.array(found, np.int64).reshape(-1, 3)

    @staticmethod
    def _put_special(tokens: np.ndarray, firsts: np.ndarray, starts: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = dict(zip(spans[:, 0].tolist(), spans[:, 2].tolist(), strict=True))
        parts = [np.array([number[s]]) if s in number else tokens[i:j] for s, i, j in zip(starts.tolist(), firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that tokens stand for; unknown numbers stand for nothing, broken characters for U+FFFD."""
        known = (ids >= 0) & (ids < len(self.tokens))
        ids = np.where(known, ids, 0)
        data, ends = _gather(self.data, self.offsets[ids], np.where(known, self.lengths[ids], 0))
        raw, cuts = data.tobytes(), ends[offsets].tolist()
        return [raw[i:j].decode("utf-8", "replace") for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``values`` one after another, and where each begins in the result."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def parts(data: np.ndarray) -> np.ndarray:
    """Where to cut a long text: before white space that follows a visible ASCII character.

    A word always begins there, whatever stands around it.
    """
    free = np.flatnonzero((data[:-1] > 32) & (data[:-1] < 127) & (data[1:] == 32)) + 1
    wanted = np.searchsorted(free, np.arange(SLICE_BYTES, len(data), SLICE_BYTES))
    return np.concatenate([[0], np.unique(free[wanted[wanted < len(free)]]), [len(data)]])


@cache
def _vocabulary(name: str, starts: bytes, kinds: bytes) -> BytePairs:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairs(file.read(), (np.frombuffer(starts, np.int32), np.frombuffer(kinds, np.uint8)))


def _shared(docs: DataFrame, vocabulary: str) -> tuple[str, bytes, bytes]:
    docs.sparkSession.sparkContext.addFile(vocabulary)
    starts, kinds = character_kinds()
    return vocabulary.rstrip("/").rpartition("/")[2], starts.tobytes(), kinds.tobytes()


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of together up to SLICE_BYTES bytes; a longer text is alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, min(last, len(offsets) - 1)
        first = last


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ids, the token numbers, of every document.

    ``vocabulary`` is the path, on Spark's driver, of a byte-level BPE vocabulary in the tokenizers library's JSON
    format; Spark hands it to the executors. Ids equal those of that library without added special tokens; one
    that is written out in a text is read as that token. Null and empty texts have no tokens. Repeated rows
    are encoded alike, a null doc_id stays null, and other columns of ``docs`` are ignored.
    """
    shared = _shared(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(*shared)
        for batch in batches:
            text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            _, places, data = text.buffers()
            offsets = np.frombuffer(places, np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
            data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
            for i, j in _slices(offsets):
                own = data[offsets[i] : offsets[j]]
                if len(own) > LONG_TEXT:  # one text alone
                    cuts = parts(own)
                    ids = np.concatenate([pairs.encode(own[a:b], np.array([0, b - a]))[0] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
                    sizes = np.array([len(ids)])
                else:
                    ids, sizes = pairs.encode(own, offsets[i : j + 1] - offsets[i])
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.record_batch([batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(ends, pa.array(ids))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the text that its ids stand for as the column decoded; without ids it is empty."""
    shared = _shared(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(*shared)
        for batch in batches:
            lists = batch.column("ids")
            offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
            values = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
            texts: list[str] = []
            for i, j in _slices(offsets):
                texts += pairs.decode(values[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, encoded.schema.simpleString()[7:-1] + ",decoded:string")
