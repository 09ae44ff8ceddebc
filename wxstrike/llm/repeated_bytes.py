"""Passages of 200 bytes or more that also stand elsewhere, found with a family of suffix indexes.

A suffix is known by the fingerprint of its leading bytes, and a suffix array holds suffixes in the order of
their fingerprints; that is enough to find equal beginnings. Sorting every suffix of a corpus would move many
times its size, so the search narrows in steps:

1. Sampled suffixes. Each 200-byte window elects the lowest-ranked 40-byte string inside it. Equal windows
   elect equal strings, so only neighbouring windows around a string that was elected in two places can
   be repeated. Whole runs of windows with equal content are settled here.
2. The distinct runs that remain lie at the edges of repeated passages. They are searched again with 160-byte
   strings, which form shorter runs, and what then remains suffix by suffix.

In each step every task keeps a logarithmic family of arrays for its range of fingerprints: a new batch is
sorted, merge-scanned against the levels for matches, and levels of about equal size merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstrike.llm.text import Texts, slices
from wxstrike.settings import BROADCAST_MAX_ROWS
from wxstrike.sources.store import checkpointed

LENGTH = 200
ANCHORS = (40, 160, LENGTH)  # bytes of the elected strings, step by step
FREQUENT = 10_000
_PLACE = np.uint64(2**31 - 1)  # the low bits of a rank hold the place in the slice
_SPAN = 2**32  # a span is one number: its start times this, plus its size


class SuffixLevels:
    """Sorted arrays of suffixes, each level at least twice as large as the next; no fingerprint is held twice."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, rows: np.ndarray) -> np.ndarray:
        """Add suffixes, one column each with the fingerprint on top; returns all columns newly known to match."""
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        keys = rows[0]
        same = keys[1:] == keys[:-1]
        first, matched = np.append(True, ~same)[: len(keys)], np.append(False, same)[: len(keys)]
        matched[:-1] |= same
        held, out = np.zeros(len(keys), bool), []
        for known, values, told in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            fresh = np.unique(at[hit & ~told[at]])
            out.append(values[:, fresh])
            told[fresh] = True
            held |= hit
        matched |= held
        new = first & ~held
        if new.any():
            self.levels.append((keys[new], rows[:, new], matched[new]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            one, two = self.levels.pop(), self.levels.pop()
            order = np.argsort(np.concatenate([one[0], two[0]]), kind="stable")
            self.levels.append(tuple(np.concatenate([x, y], axis=-1)[..., order] for x, y in zip(one, two, strict=True)))
        return np.concatenate([*out, rows[:, matched]], axis=1)


def matching(suffixes: DataFrame) -> DataFrame:
    """Rows of longs whose first column, a fingerprint, also occurs in another row."""
    names = suffixes.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixLevels()
        for batch in batches:
            if batch.num_rows:
                found = family.add(np.stack([batch.column(c).to_numpy() for c in names]))
                yield pa.record_batch([pa.array(x) for x in found], names)

    return suffixes.repartition(names[0]).mapInArrow(scan, ", ".join(f"{c} long" for c in names))


def window_runs(texts: Texts, at: np.ndarray, part: np.ndarray, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one part that elect the same string: index of the first, number, string, content.

    All windows of a run differ, since equal ones elect strings at different places.
    """
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    places = np.arange(len(texts.data) - anchor + 1)
    strings = texts.spans(places, places + anchor)
    rank = (strings & ~_PLACE) | places.astype(np.uint64)
    width, reach = 1, LENGTH - anchor + 1
    while 2 * width <= reach:
        rank, width = np.minimum(rank[:-width], rank[width:]), 2 * width
    rank = np.minimum(rank[: len(rank) - (reach - width)], rank[reach - width :])
    elected = (rank[at] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, (elected[1:] != elected[:-1]) | (part[1:] != part[:-1])))
    size = np.diff(np.append(first, len(at)))
    return first, size, strings[elected[first]].view(np.int64), texts.spans(at[first], at[first] + size - 1 + LENGTH).view(np.int64)


def document_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs over all windows of each document: document, start in it, number, string, content."""
    counts = np.maximum(np.diff(texts.offsets) - LENGTH + 1, 0)
    at = np.arange(counts.sum()) + np.repeat(texts.offsets[:-1] - (np.cumsum(counts) - counts), counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    first, size, anchor, content = window_runs(texts, at, owner, ANCHORS[0])
    return owner[first], at[first] - texts.offsets[owner[first]], size, anchor, content


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            keys, copies = np.unique(document_runs(texts)[3], return_counts=True)
            yield pa.record_batch([pa.array(np.concatenate([keys, keys[copies > 1]]))], ["anchor"])  # two stand for many


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for texts in slices(batch.column("text")):
            owner, start, size, anchor, content = document_runs(texts)
            yield pa.record_batch([pa.array(x) for x in (anchor, content, rows[texts.first + owner], start * _SPAN + size)], ["anchor", "content", "row", "span"])


INNER = ["anchor", "content", "parent", "step", "row", "span"]


def _inner_runs(anchor: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rows = batch.column("runs").to_pylist(), batch.column("row").to_numpy()
            for texts in slices(batch.column("text")):
                own = [(r["content"], i, r["span"]) for i in range(len(texts)) for r in runs[texts.first + i]]
                parent, owner, span = np.array(own, np.int64).T
                start, size = np.divmod(span, _SPAN)
                part = np.repeat(np.arange(len(size)), size)
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                first, count, elected, content = window_runs(texts, (texts.offsets[owner] + start)[part] + step, part, anchor)
                part, step = part[first], step[first]
                yield pa.record_batch([pa.array(x) for x in (elected, content, parent[part], step, rows[texts.first + owner[part]], (start[part] + step) * _SPAN + count)], INNER)

    return search


def _held(runs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Runs whose anchor is one of ``anchors``, which also tell how many places each was found in.

    Fewer than FREQUENT anchors can have more than that part of all places. They are known everywhere, so that their
    runs are dealt by place and no task gets all runs of a frequent passage.
    """
    places = anchors.agg(F.sum("places")).first()[0] or 0
    frequent = anchors.where(F.col("places") * FREQUENT > places).select("anchor", F.lit(True).alias("frequent"))
    marked = runs.join(F.broadcast(frequent), "anchor", "left")
    rare = anchors.join(frequent, "anchor", "left_anti").select(F.col("anchor").alias("known"))
    key = F.when(F.col("frequent"), F.xxhash64("row", "span")).otherwise(F.col("anchor"))
    return marked.join(rare, key == F.col("known"), "left").where("frequent or known is not null").select(runs.columns)


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contents that occur more than once, as (content, step, size), and by document one run of each content still open."""
    contents = checkpointed(runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "span")).alias("first")))
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 and least = 1")
    edges = contents.join(mixed, "anchor").groupBy("first.row").agg(F.collect_list(F.struct("content", "first.span")).alias("runs"))
    return contents.where("copies > 1").select("content", F.lit(0).cast("long").alias("step"), (F.col("first.span") % _SPAN).alias("size")), checkpointed(edges)


def _joined_steps(steps: DataFrame) -> DataFrame:
    """Neighbouring windows of a run, at most 161 of them, as ranges (content, step, size)."""
    place = F.dense_rank().over(Window.partitionBy("content").orderBy("step"))
    ranges = steps.withColumn("range", F.col("step") - place).groupBy("content", "range")
    return ranges.agg(F.min("step").alias("step"), (F.max("step") - F.min("step") + 1).alias("size")).drop("range")


def _verdicts(whole: DataFrame, parts: DataFrame) -> DataFrame:
    """Runs repeated as a whole need no parts."""
    return whole.union(parts.join(whole.select("content"), "content", "left_anti"))


def _search_edges(docs: DataFrame, edges: DataFrame, anchors: tuple[int, ...]) -> DataFrame:
    """Repeated windows inside the given runs, as (content of the run, step, size)."""
    inner = _attach(docs, edges, rest=False).select("text", "row", "runs").mapInArrow(_inner_runs(anchors[0]), ", ".join(f"{c} long" for c in INNER))
    if anchors[0] == LENGTH:
        return _joined_steps(matching(inner.select("anchor", "parent", "step")).select(F.col("parent").alias("content"), "step"))
    inner = checkpointed(matching(inner))
    whole, open_runs = _settle(inner)
    found = _verdicts(whole, _search_edges(docs, open_runs, anchors[1:])).withColumnsRenamed({"step": "more", "size": "n"})
    return inner.join(found, "content").select(F.col("parent").alias("content"), (F.col("step") + F.col("more")).alias("step"), F.col("n").alias("size"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows = batch.column("found").to_pylist(), []
        for texts in slices(batch.column("text")):
            for i in range(len(texts)):
                data = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                edges = np.zeros(len(data) + 1, np.int32)
                if found[texts.first + i]:
                    start, size = np.divmod(np.array(found[texts.first + i], np.int64), _SPAN)
                    np.add.at(edges, start, 1)
                    np.subtract.at(edges, start + size - 1 + LENGTH, 1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        n, removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        own = batch.drop_columns(["text", "found"])
        yield pa.record_batch([*own.columns, *(pa.array(x, pa.int64()) for x in (n, removed, spans)), pa.array(kept, pa.binary())], [*own.schema.names, "n_bytes", "n_removed", "n_spans", "kept"])


def _attach(docs: DataFrame, found: DataFrame, rest: bool) -> DataFrame:
    """Documents with what was found in them; with ``rest``, the others too.

    While the ids of the documents concerned are few enough to broadcast, only those texts are shuffled.
    """
    if found.count() > BROADCAST_MAX_ROWS:
        return docs.join(found, "row", "left" if rest else "inner")
    ids = F.broadcast(found.select("row"))
    out = docs.join(ids, "row", "left_semi").join(found, "row")
    if rest:
        out = out.unionByName(docs.join(ids, "row", "left_anti"), allowMissingColumns=True)
    return out


def remove_repeated_bytes(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns to ``carry``, n_bytes, n_removed, n_spans and the kept bytes of every document.

    A byte goes if a 200-byte string that covers it also starts anywhere else, in the same document or another,
    judged on the texts as given; strings never cross documents. A null text is empty. Repeated rows are
    copies of each other and lose everything from 200 bytes on. Cuts fall between bytes, so ``kept`` may
    hold parts of characters.
    """
    own = ["doc_id", *carry]
    schema = f"{docs.select(own).schema.simpleString()[7:-1]},n_bytes:long,n_removed:long,n_spans:long,kept:binary"
    docs = docs.select(*own, "text", F.xxhash64("doc_id", "text").alias("row"))
    anchors = matching(docs.select("text").mapInArrow(_anchors, "anchor long"))
    runs = docs.select("text", "row").mapInArrow(_runs, "anchor long, content long, row long, span long")
    runs = checkpointed(_held(runs, checkpointed(anchors.groupBy("anchor").agg(F.count("*").alias("places")))))
    whole, edges = _settle(runs)
    repeated = _verdicts(whole, _search_edges(docs, edges, ANCHORS[1:])).withColumnRenamed("size", "n")
    found = runs.join(repeated, "content").groupBy("row").agg(F.collect_set(F.col("span") - F.col("span") % _SPAN + F.col("step") * _SPAN + F.col("n")).alias("found"))
    return _attach(docs, checkpointed(found), rest=True).select(*own, "text", "found").mapInArrow(_remove, schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents with what is left of their texts; characters that a cut went through go too.

    A document left without any text goes, and so do replacement characters, which mark such cuts. n_chars becomes
    the new length.
    """
    cut = remove_repeated_bytes(docs, ("lang", "source"))
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return cut.select("doc_id", text.alias("text"), "lang", "source").where("text != ''").withColumn("n_chars", F.length("text").cast("long"))
