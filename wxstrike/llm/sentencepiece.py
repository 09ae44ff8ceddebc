"""SentencePiece encoding and decoding, with a parallel scan over giant documents.

The vocabulary file is a SentencePiece model of the BPE kind with byte fallback; the encoding equals the one
its merges define. A sequence of pieces is that encoding exactly if every two neighbours are what their own
joined text encodes to. So the encoding is the one path of weight 0 in a max-plus graph whose edges weigh 0 for
such neighbours and minus infinity for others.

A giant document is cut into chunks. The piece that lies over a cut is the boundary state. Each chunk yields
its transfer matrix: which state at its end can follow which state at its start. The matrices of a document are
combined in order, which fixes the state at every cut, and each chunk then traces its own pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 16_384  # characters
GIANT = 2 * CHUNK
SHORT = 48  # characters of a word that is merged directly
MEMO = 500_000

State = tuple[int, int]  # characters of a piece before and after a cut
UNIT = re.compile(" *[^ ]+| +")
PART = re.compile(r" *(?:[^\W_]+|(?:[^\w ]|_)+)| +")  # letters and marks apart
BREAK = re.compile("(?<=[^ ])(?= )")


class Words(dict):
    """Piece numbers of words seen so far; starts anew when full."""

    def __init__(self, pieces: Pieces) -> None:
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > MEMO:
            self.clear()
        found = self[word] = tuple(self.pieces.numbers(self.pieces.split(word)))
        return found


class Pieces:
    """A vocabulary and the encoding of single words by it. Texts start with a space, as the model asks."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normalizer = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix:
            raise ValueError("expected a BPE model with byte fallback that keeps texts as they are")
        self.scores, self.ids, self.raw = {}, {}, []
        self.bytes = [0] * 256
        for number, piece in enumerate(proto.pieces):
            text = piece.piece.replace("▁", " ")
            self.raw.append(text.encode() if piece.type == 1 else b"")
            if piece.type == 1:
                if " " in text.lstrip(" "):
                    raise ValueError("a piece that goes beyond a word")
                self.scores[text], self.ids[text] = piece.score, number
            elif piece.type == 6:
                self.bytes[int(text[3:5], 16)] = number
                self.raw[-1] = bytes([int(text[3:5], 16)])
        self.longest = max(map(len, self.scores))
        self.mixed = [text for text in self.scores if not PART.fullmatch(text)]
        self.agree = lru_cache(MEMO)(lambda one, two: self.merge(one + two) == [one, two])
        self.words = Words(self)

    def merge(self, text: str) -> list[str]:
        """Join the neighbours with the best-scored result, the leftmost first, while there are any."""
        parts, none = list(text), float("-inf")
        score = self.scores.get
        pairs = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs:
            best = max(pairs)
            if best == none:
                break
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def split(self, word: str) -> list[str]:
        if len(word) <= SHORT:
            return self.merge(word)
        nodes = self.spread(word, 0, "", len(word))
        return self.trace(word, nodes, next(i for i in range(len(nodes) - 1, -1, -1) if nodes[i][1] == len(word)))

    def numbers(self, parts: list[str]) -> list[int]:
        found = list(map(self.ids.get, parts))
        if None not in found:
            return found
        return list(chain.from_iterable([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()] for p in parts))

    def spread(self, text: str, at: int, before: str, stop: int) -> list[tuple[int, int, int]]:
        """All pieces (start, end, index of the one before) that allowed paths reach from ``at``, starting before ``stop``."""
        nodes: list[tuple[int, int, int]] = []
        ending: dict[int, list[int]] = {at: [-1]}
        for i in range(at, stop):
            for earlier in ending.pop(i, ()):
                last = before if earlier < 0 else text[nodes[earlier][0] : i]
                for j in range(i + 1, min(i + self.longest, len(text)) + 1):
                    piece = text[i:j]
                    if (j == i + 1 or piece in self.scores) and (self.agree(last, piece) if last else self.merge(piece) == [piece]):
                        ending.setdefault(j, []).append(len(nodes))
                        nodes.append((i, j, earlier))
        return nodes

    @staticmethod
    def trace(text: str, nodes: list[tuple[int, int, int]], at: int) -> list[str]:
        parts = []
        while at >= 0:
            start, end, at = nodes[at]
            parts.append(text[start:end])
        return parts[::-1]

    def known(self, text: str) -> list[int]:
        """Piece numbers of whole words, looked up in the smallest units that no piece of this text goes beyond."""
        units = UNIT if any(piece in text for piece in self.mixed) else PART
        return list(chain.from_iterable(map(self.words.__getitem__, units.findall(text))))

    def encode(self, text: str) -> list[int]:
        return self.known(" " + text.replace("▁", " ")) if text else []

    def decode(self, ids: list[int]) -> str:
        """Bytes that form no character become U+FFFD."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def _middle(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """First and last word break of a chunk; no piece lies over a break."""
        found = [m.start() for m in BREAK.finditer(text, begin, end)]
        return (found[0], found[-1]) if found else None

    def transfers(self, text: str, begin: int, end: int) -> list[tuple[State, State]]:
        """Pairs of states at the start and the end of a chunk that allowed paths connect; ``text`` reaches a piece's length beyond both cuts."""
        entries = [(b, a) for b in range(1, min(begin, self.longest) + 1) for a in range(self.longest - b + 1) if begin + a <= len(text) and (b + a == 1 or text[begin - b : begin + a] in self.scores)] if begin else [(0, 0)]
        middle = self._middle(text, begin, end)
        leave = lambda nodes: {(end - i, j - end) for i, j, _ in nodes if i < end <= j}
        if not middle:
            return [(s, out) for s in entries for out in leave(self.spread(text, begin + s[1], text[begin - s[0] : begin + s[1]], end))]
        first, last = middle
        arrive = [s for s in entries if begin + s[1] == first or any(j == first for _, j, _ in self.spread(text, begin + s[1], text[begin - s[0] : begin + s[1]], first))]
        return [(s, out) for s in arrive for out in leave(self.spread(text, last, "", end))]

    def between(self, text: str, begin: int, end: int, enter: State, out: State) -> list[int]:
        """The pieces that start inside a chunk, given the states at both cuts."""
        at, before, middle = begin + enter[1], text[begin - enter[0] : begin + enter[1]], self._middle(text, begin, end)
        parts: list[str] = []
        ids: list[int] = []
        if middle:
            first, last = middle
            if at < first:
                nodes = self.spread(text, at, before, first)
                parts = self.trace(text, nodes, next(i for i, n in enumerate(nodes) if n[1] == first))
            ids = self.numbers(parts) + self.known(text[first:last])
            at, before = last, ""
        nodes = self.spread(text, at, before, end)
        goal = (end - out[0], end + out[1])
        return ids + self.numbers(self.trace(text, nodes, next(i for i, n in enumerate(nodes) if n[:2] == goal)))


@cache
def _pieces(name: str) -> Pieces:
    with open(SparkFiles.get(name), "rb") as file:
        return Pieces(file.read())


def cut(text: str, size: int, reach: int) -> Iterator[tuple[str, int, int]]:
    """Chunks of a text with up to ``reach`` characters around them, and where each starts and ends therein.

    None is shorter than ``reach``, so a piece lies over one cut at most.
    """
    begins = [i for i in range(0, len(text), size) if not i or len(text) - i >= reach]
    for begin, end in zip(begins, [*begins[1:], len(text)], strict=True):
        left = max(begin - reach, 0)
        yield text[left : end + reach], begin - left, end - left


def _lists(found: list[list[int]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(found), np.int32, offsets[-1])))


def states(matrices: list[list[tuple[State, State]]]) -> list[State]:
    """The boundary state at every cut, from the chunks' transfer matrices in order."""
    reached = [{(0, 0)}]
    for matrix in matrices:
        reached.append({out for enter, out in matrix if enter in reached[-1]})
    (state,) = {s for s in reached[-1] if s[1] == 0}
    found = [state]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1]), strict=True):
        (state,) = {enter for enter, out in matrix if out == state and enter in before}
        found.append(state)
    return found[::-1]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, text and ids, the piece numbers, of every document.

    ``model`` is the path of the vocabulary file on the driver; Spark hands it to the executors. Null and empty
    texts have no pieces. Repeated rows are encoded alike. Other columns of ``docs`` are ignored. The
    character U+2581 stands for a space in this encoding, so a text that holds it decodes to spaces.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rstrip("/").rpartition("/")[2]
    docs = docs.select("doc_id", "text", (F.coalesce(F.length("text"), F.lit(0)) > GIANT).alias("giant"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield pa.record_batch([part.column("doc_id"), part.column("text"), _lists([pieces.encode(t or "") for t in part.column("text").to_pylist()])], ["doc_id", "text", "ids"])

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = _pieces(name).longest
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for i, part in enumerate(cut(" " + text.replace("▁", " "), CHUNK, reach)):
                    yield pa.record_batch([pa.array([x], kind) for x, kind in zip((row, i, *part), (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()), strict=True)], ["row", "chunk", "part", "begin", "end"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [[[*a, *b] for a, b in _pieces(name).transfers(r["part"], r["begin"], r["end"])] for r in batch.to_pylist()]
            yield pa.record_batch([batch.column("row"), batch.column("chunk"), pa.array(matrices, pa.list_(pa.list_(pa.int32())))], ["row", "chunk", "matrix"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = states([[((a, b), (c, d)) for a, b, c, d in m["matrix"]] for m in row["matrices"]])
                n = len(found) - 1
                yield pa.record_batch([pa.array([row["row"]] * n), pa.array(np.arange(n, dtype=np.int32)), pa.array([[*a, *b] for a, b in zip(found, found[1:])], pa.list_(pa.int32()))], ["row", "chunk", "states"])

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_pieces(name).between(r["part"], r["begin"], r["end"], tuple(r["states"][:2]), tuple(r["states"][2:])) for r in batch.to_pylist()]
            yield pa.record_batch([batch.column("row"), batch.column("chunk"), _lists(ids)], ["row", "chunk", "ids"])

    giants = docs.where("giant").select("doc_id", "text", F.xxhash64("text").alias("row"))
    chunks = giants.dropDuplicates(["row"]).select("row", "text").mapInArrow(chunked, "row long, chunk int, part string, begin int, end int").repartition("row", "chunk")
    matrices = chunks.mapInArrow(transfer, "row long, chunk int, matrix array<array<int>>")
    ordered = matrices.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("matrices"))
    at_cuts = ordered.mapInArrow(combine, "row long, chunk int, states array<int>")
    traced = chunks.join(at_cuts, ["row", "chunk"]).mapInArrow(backtrace, "row long, chunk int, ids array<int>")
    ids = traced.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"))
    small = docs.where("not giant").select("doc_id", "text").mapInArrow(whole, "doc_id long, text string, ids array<int>")
    return small.unionByName(giants.join(ids, "row").drop("row"))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the text that its ids stand for as the column decoded; without ids it is empty."""
    encoded.sparkSession.sparkContext.addFile(model)
    name = model.rstrip("/").rpartition("/")[2]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield part.append_column("decoded", pa.array([pieces.decode(x or ()) for x in part.column("ids").to_pylist()], pa.string()))

    return encoded.mapInArrow(read, encoded.schema.simpleString()[7:-1] + ",decoded:string")
