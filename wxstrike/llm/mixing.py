"""Mixing sources to target weights, in blocks of equal length.

The words of each source form one stream, cut into blocks. Every output shard draws how many of its slots
each source fills: a multinomial draw, conditioned on the totals so that the shards together hit every target.
A source's slots are numbered through all shards, and a pseudorandom permutation of its own maps the
number to a block, so shards can be written independently. Slots then meet the documents by block number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstrike.llm.text import mix, slices
from wxstrike.sources.store import checkpointed

BLOCK = 1024  # words
SHARD_SLOTS = 1024
MAX_SHARDS = 10_000  # a larger mix gets larger shards, since the draws are made for all shards at once
BUCKET_DOCS = 100_000
AT_ONCE = 100_000  # slots


@dataclass
class Source:
    """One source of the mix: its words, how many of them to take, and the seed of its permutations."""

    key: str
    size: int
    target: float
    seed: int

    @property
    def blocks(self) -> int:
        return -(-self.size // BLOCK)

    def slots(self) -> tuple[int, int]:
        """Number of slots that reach the target, and the words to leave out of the last one."""
        passes, rest = divmod(round(self.target), max(self.size, 1))
        if not rest:
            return passes * self.blocks, 0
        # only the last block is shorter; its slot tells whether it is among those that the rest needs
        short = self.blocks * BLOCK - self.size
        needed = -(-rest // BLOCK)
        if permuted(np.array([self.blocks - 1]), self.blocks, self.seed + passes, back=True)[0] >= needed:
            short = 0
        elif needed * BLOCK - short < rest:
            needed += 1
        return passes * self.blocks + needed, needed * BLOCK - short - rest


def permuted(index: np.ndarray, n: int, seed: int, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 at the given places, by a Feistel network that walks back into range.

    With ``back`` the places at which the permutation has the given values.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for turn in reversed(range(4)) if back else range(4):
            key = np.uint64((seed * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)
            if back:
                left, right = right ^ (mix(left + key) & mask), left
            else:
                left, right = right, left ^ (mix(right + key) & mask)
        out[todo] = left << half | right
        todo = out >= n
    return out.astype(np.int64)


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Targets in proportion to the weights, none above ``most`` times its size; the excess is shared again by weight."""
    limits = np.array(sizes, float) * most
    weights, targets = np.array(weights, float), np.zeros(len(sizes))
    free = limits > 0
    while free.any():
        left = total - targets[~free].sum()
        targets[free] = left * weights[free] / weights[free].sum()
        over = free & (targets > limits)
        if not over.any():
            break
        targets[over] = limits[over]
        free &= ~over
    return targets.tolist()


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.concatenate([np.zeros(0, np.int64), *(np.diff(texts.word_offsets) for texts in slices(batch.column("text")))])
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "source", "row")), pa.array(size)], ["doc_id", "source", "row", "size"])


def _drawn(random: np.random.Generator, left: np.ndarray, size: int) -> np.ndarray:
    """How many of ``size`` slots, drawn without replacement, come from each source."""
    if left.sum() < 10**9:  # NumPy's limit
        return random.multivariate_hypergeometric(left, size, method="marginals")
    out, rest = np.zeros_like(left), int(left.sum())
    for i, own in enumerate(left.tolist()):  # beyond it the draws follow a normal curve all but exactly
        share, rest = own / rest, rest - own
        spread = size * share * (1 - share) * max(rest + own - size, 0) / max(rest + own - 1, 1)
        out[i] = min(max(round(random.normal(size * share, spread**0.5)), size - rest, 0), own, size)
        size -= int(out[i])
        if not rest:
            break
    return out


def _draw_shards(sources: list[Source], seed: int) -> list[tuple[str, int, int, int]]:
    """For each shard and source: key, shard, first slot number and number of slots."""
    left = np.array([s.slots()[0] for s in sources], np.int64)
    total, done, out = int(left.sum()), np.zeros(len(sources), np.int64), []
    size = max(SHARD_SLOTS, -(-total // MAX_SHARDS))
    random = np.random.default_rng(seed)
    for shard in range(-(-total // size)):
        drawn = _drawn(random, left, min(size, int(left.sum())))
        out += [(sources[i].key, shard, int(done[i]), int(drawn[i])) for i in np.flatnonzero(drawn)]
        left, done = left - drawn, done + drawn
    return out


def _slots(sources: dict[str, Source]):
    ends = {key: source.slots() for key, source in sources.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for key, shard, first, count in ((k, s, i, min(AT_ONCE, f + c - i)) for k, s, f, c in rows for i in range(f, f + c, AT_ONCE)):
                source, number = sources[key], np.arange(first, first + count)
                turn, place = np.divmod(number, source.blocks)
                block = np.empty(count, np.int64)
                for one in np.unique(turn):
                    block[turn == one] = permuted(place[turn == one], source.blocks, source.seed + int(one))
                last, cut = ends[key]
                words = np.minimum(BLOCK, source.size - block * BLOCK) - np.where(number == last - 1, cut, 0)
                yield pa.record_batch([pa.array([key] * count), *map(pa.array, (np.full(count, shard), number, block, words))], ["key", "shard", "slot", "block", "words"])

    return fill


@dataclass
class Mix:
    """documents: one row each with its size and its place in its source's stream.
    pieces: one row for each stretch of a document (first word, number of words) that a slot takes."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> Mix:
    """Plan a mix that holds ``share`` times the words of all documents.

    Sources, in code point order with null last, weigh ``weights`` over and over; none is taken more than ``most``
    times. Texts without words, null or empty, take no part. Repeated rows are documents of their own. The
    list of sources must fit the driver; nothing else passes through it. Reruns give the same mix.
    """
    spark = docs.sparkSession
    row = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "source", "text").alias("row"))
    sized = checkpointed(row.mapInArrow(_sizes, "doc_id long, source string, row long, size long").withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    found = {r.key: r.size for r in sized.groupBy("key").agg(F.sum("size").alias("size")).collect()}
    keys = sorted(found, key=lambda k: (not k, k))
    targets = share_out([found[k] for k in keys], [weights[i % len(weights)] for i in range(len(keys))], share * sum(found.values()), most)
    sources = [Source(k, found[k], t, seed + 1000 * i) for i, (k, t) in enumerate(zip(keys, targets, strict=True))]

    # a document's place in the stream: words of earlier buckets, then of earlier documents in its own
    buckets = sized.count() // BUCKET_DOCS + 1
    sized = sized.withColumn("bucket", F.pmod("row", F.lit(buckets)))
    before = sized.groupBy("key", "bucket").agg(F.sum("size").alias("n"))
    before = before.select("key", "bucket", (F.sum("n").over(Window.partitionBy("key").orderBy("bucket")) - F.col("n")).alias("before"))
    own = Window.partitionBy("key", "bucket").orderBy("row")
    placed = sized.withColumns({"number": F.row_number().over(own), "ahead": F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")})
    table = spark.createDataFrame([(s.key, s.size, s.target) for s in sources], "key string, source_size long, target double")
    placed = placed.join(before, ["key", "bucket"]).withColumn("start", F.col("before") + F.col("ahead")).join(F.broadcast(table), "key")
    placed = checkpointed(placed.select("doc_id", "row", "key", "bucket", "number", "size", "start", "source_size", "target"))

    drawn = spark.createDataFrame(_draw_shards([s for s in sources if s.size], seed), "key string, shard long, first long, count long")
    slots = drawn.repartition(F.col("shard")).mapInArrow(_slots({s.key: s for s in sources}), "key string, shard long, slot long, block long, words long")
    end = F.col("start") + F.col("size")
    parts = placed.where("size > 0").select("doc_id", "row", "key", "bucket", "number", "start", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))).alias("block"))
    first = F.greatest("start", F.col("block") * BLOCK)
    taken = F.least("end", F.col("block") * BLOCK + F.col("words")) - first
    # Spark takes the slots for a small table, whatever their number
    pieces = parts.join(slots.hint("merge"), ["key", "block"]).select("doc_id", "row", "key", "bucket", "number", "shard", "slot", (first - F.col("start")).alias("first_word"), taken.alias("words")).where("words > 0")
    return Mix(placed, pieces)


def taken_words(mixed: Mix) -> DataFrame:
    """doc_id, size, source_size, target and taken words, repeats counted, of every document."""
    taken = mixed.pieces.groupBy("key", "bucket", "number").agg(F.sum("words").alias("taken"))
    return mixed.documents.join(taken, ["key", "bucket", "number"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, found, pieces = [], [], batch.column("pieces").to_pylist()
        for texts in slices(batch.column("text")):
            starts, offsets = texts.words[0], texts.word_offsets
            for i in range(len(texts)):
                begins = np.append(starts[offsets[i] : offsets[i + 1]], texts.offsets[i + 1])
                begins[0] = texts.offsets[i]  # white space before the first word goes with it
                for piece in pieces[texts.first + i]:
                    a, b = begins[piece["first_word"]], begins[piece["first_word"] + piece["words"]]
                    owner.append(texts.first + i)
                    found.append(texts.data[a:b].tobytes().decode())
        rows = batch.drop_columns(["text", "pieces"]).take(pa.array(owner, pa.int64()))
        yield pa.record_batch([*rows.columns, pa.array(found, pa.string())], [*rows.schema.names, "text"])


def mixed_documents(docs: DataFrame, mixed: Mix) -> DataFrame:
    """The mix as documents: a row for each piece, with the columns of ``docs`` and n_chars as its own length."""
    pieces = mixed.pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("shard", "slot", "first_word", "words"))).alias("pieces"))
    rows = docs.select("doc_id", "text", "lang", "source", F.xxhash64("doc_id", "source", "text").alias("row")).dropDuplicates(["row"]).join(pieces, "row").drop("row")
    cut = rows.select("doc_id", "lang", "source", "text", "pieces").mapInArrow(_cut, "doc_id long, lang string, source string, text string")
    return cut.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
