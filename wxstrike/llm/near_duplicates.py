"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

1. Every document becomes its set of five-word shingles, a digest of that set and a SetSketch:
   per register the smallest hash over the set, stored on an exponential scale and truncated to 16
   bits. Documents with equal sets form one class and go on as one.
2. Bands of registers name buckets. Within a bucket the likelihood of the registers' order relations
   tells which pairs can be similar enough; connected candidates form a cluster.
3. Each cluster is compared on full sets, in blocks of bounded size, and the confirmed links are
   joined to components. Of a large cluster only what its most typical members do not connect is compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxstrike.llm.graph import components
from wxstrike.llm.text import Texts, mix, slices, sums, whole_groups, windows
from wxstrike.settings import BROADCAST_MAX_ROWS
from wxstrike.sources.store import checkpointed

SHINGLE = 5
BANDS, ROWS = 46, 6  # a pair of similarity 0.8 shares a band but for one in a million
REGISTERS = BANDS * ROWS
BASE, RATE = 1.001, 20.0  # of the registers' scale
POSSIBLE = 0.7  # more than four standard errors of the estimate below 0.8
BUCKET_ROWS = 1_000
BLOCK_DOCS, BLOCK_SHINGLES = 2_000, 300_000
PIVOTS = 8  # typical members of a large cluster that every part of it is compared with

_FACTORS = np.random.default_rng(5).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each document, sorted within it, and where each document starts.

    A text of one to four words is one shingle; without words the set is empty.
    """
    low = texts.lowered()
    words, offsets = low.spans(*low.words), low.word_offsets
    found, at = windows(words, offsets, SHINGLE)
    owner = np.searchsorted(offsets, at, "right") - 1
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [mix(np.uint64(counts[i]) + mix(words[offsets[i] : offsets[i + 1]] * _FACTORS[: counts[i]]).sum(keepdims=True)) for i in short]
    found, owner = np.concatenate([found, *whole]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
    return found[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def registers(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers of each non-empty set: floor(1 - log_b x) of its smallest exponential x."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    lowest = np.stack([np.minimum.reduceat(found * factor, starts) for factor in _FACTORS], axis=1) if len(starts) else np.zeros((0, REGISTERS))
    smallest = -np.log1p(-np.minimum((lowest.astype(np.float64) + 1) / 2**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            found, offsets = shingles(texts)
            sizes = np.diff(offsets)
            rows = iter(registers(found, offsets))
            sketches = [next(rows).tobytes() if n else None for n in sizes]
            digest = [sums(mix(found ^ np.uint64(seed)), offsets).view(np.int64) for seed in (1, 2)]
            yield pa.record_batch([batch.column("doc_id").slice(texts.first, len(texts)), pa.array(sizes), *map(pa.array, digest), pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "set1", "set2", "sketch"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = mix((rows * _FACTORS[:ROWS]).sum(axis=2) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), BANDS))], ["bucket", "id"])


def possible(one: np.ndarray, n_one: int, many: np.ndarray, n_many: np.ndarray) -> np.ndarray:
    """Whether the joint likelihood of two sketches peaks at a similarity of POSSIBLE or more.

    With u and v the sets' shares of both sizes, a register is larger in the first with probability
    u - vJ, in the second with v - uJ, and equal with J. The log-likelihood is concave in J, so its
    slope at POSSIBLE tells on which side the maximum lies.
    """
    equal = (many == one).sum(axis=1)
    above = (one > many).sum(axis=1)
    u = n_one / (n_one + n_many)
    v = 1 - u
    left, right = u - v * POSSIBLE, v - u * POSSIBLE
    fits = (left > 0) & (right > 0)
    left, right = np.where(fits, left, 1), np.where(fits, right, 1)
    return fits & (equal / POSSIBLE >= above * v / left + (REGISTERS - equal - above) * u / right)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect, within each bucket, what may be similar."""
    for rows, starts in whole_groups(batches, "bucket"):
        ids, sizes = rows.column("id").to_numpy(), rows.column("n_shingles").to_numpy()
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        a, b = [], []
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            group = np.arange(j - i)
            for k in range(1, j - i):
                others = np.flatnonzero(group[:k] != k)
                near = others[possible(sketches[i + k], sizes[i + k], sketches[i : i + k], sizes[i : i + k])]
                if len(near):
                    joined = np.unique(group[near])
                    group[np.isin(group, joined)] = joined[0]
                    group[k] = joined[0]
            moved = np.flatnonzero(group != np.arange(j - i))
            a.append(ids[i + moved])
            b.append(ids[i + group[moved]])
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def similar_groups(found: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """The first member of each set's component under links of ``percent`` similarity.

    An inverted index yields one set's overlap with all earlier ones in a single count.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(found, kind="stable")
    holders, keys = owner[order], found[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    place = np.empty(len(found), np.int64)
    place[order] = np.arange(len(found))  # of each shingle among the holders of its kind
    first = np.empty(len(found), np.int64)
    first[order] = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    group = np.arange(n)
    for k in range(1, n):
        begin, end = first[offsets[k] : offsets[k + 1]], place[offsets[k] : offsets[k + 1]]
        lengths = end - begin
        total = int(lengths.sum())
        if not total:
            continue
        at = np.arange(total) + np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(holders[at], minlength=k)[:k]
        linked = np.flatnonzero(100 * common >= percent * (sizes[:k] + sizes[k] - common))
        if len(linked):
            joined = np.unique(group[linked])
            group[np.isin(group, joined)] = joined[0]
            group[k] = joined[0]
    return group


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "block"):
            ids = rows.column("id").to_numpy()
            for i, j in zip(starts[:-1], starts[1:], strict=True):
                parts = [shingles(texts) for texts in slices(rows.column("text").slice(i, j - i))]
                offsets = np.cumsum(np.concatenate([[0], *(np.diff(o) for _, o in parts)]))
                group = similar_groups(np.concatenate([f for f, _ in parts]), offsets, percent)
                yield pa.record_batch([pa.array(ids[i:j]), pa.array(ids[i + group])], ["a", "b"])

    return confirm


def _shared_buckets(bands: DataFrame) -> DataFrame:
    """The rows (bucket, id) of every bucket with several members: how many these are, and the smallest as their hub.

    There is a row for each band of each set, so they are moved once only.
    """
    bucket = Window.partitionBy("bucket")
    return bands.withColumns({"members": F.count("*").over(bucket), "hub": F.min("id").over(bucket)}).where("members > 1")


def _parts(size: str, shingles: str) -> Column:
    """How many parts of bounded size a set of documents needs."""
    return F.greatest(F.ceil(F.col(size) / BLOCK_DOCS), F.ceil(F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def _links(clusters: DataFrame, members: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all that is similar enough within each cluster (id, component).

    A small cluster is one block. A large one is dealt into parts, and its pivots, the members that share most buckets with
    others, join every part. That usually connects nearly all of it, so each text is read once. What is not
    connected to the cluster's largest group then meets all other parts; two members of that group need not meet.
    """
    def confirmed(blocks: DataFrame) -> DataFrame:
        blocks = checkpointed(blocks)
        blocks = F.broadcast(blocks) if blocks.count() <= BROADCAST_MAX_ROWS else blocks  # texts are then moved once, not twice
        texts = blocks.join(docs.withColumnRenamed("doc_id", "id"), "id")
        return texts.repartition("block").sortWithinPartitions("block").mapInArrow(_confirm(percent), "a long, b long")

    part = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    sized = clusters.join(classes.groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
    parts = sized.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n").alias("size")).select("component", _parts("docs", "size").alias("parts"))
    sized = checkpointed(sized.join(parts, "component"))
    large = sized.where("parts > 1")
    shared = members.join(large.select("id"), "id", "left_semi").groupBy("id").agg(F.sum("members").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("component").orderBy(F.desc("shared"), "id"))
    pivots = large.join(shared, "id", "left").withColumn("rank", rank).where(F.col("rank") <= PIVOTS)
    everywhere = pivots.select("id", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = sized.select("id", "component", part("parts").alias("part")).union(everywhere).distinct()
    links = checkpointed(confirmed(dealt.select("id", F.xxhash64("component", "part").alias("block"))))
    if large.isEmpty():
        return links

    group = components(links.join(large.select(F.col("id").alias("a")), "a", "left_semi")).withColumnRenamed("component", "group")
    grouped = checkpointed(large.drop("parts").join(group, "id", "left").withColumn("group", F.coalesce("group", "id")))
    largest = grouped.groupBy("component", "group").agg(F.count("*").alias("docs")).groupBy("component").agg(F.max_by("group", F.struct("docs", "group")).alias("largest"))
    grouped = grouped.join(largest, "component").withColumn("rest", F.col("group") != F.col("largest"))
    sums = [F.sum(F.when(F.col("rest") == rest, value).otherwise(0)).alias(name) for rest, names in ((True, ("docs", "size")), (False, ("own_docs", "own_size"))) for name, value in zip(names, (F.lit(1), F.col("n")), strict=True)]
    counts = grouped.groupBy("component").agg(*sums).where("docs > 0").select("component", _parts("docs", "size").alias("open"), _parts("own_docs", "own_size").alias("own"))
    # parts 0 to open - 1 hold the rest and meet all parts; the others hold the largest group and meet the rest only
    met = grouped.join(counts, "component").withColumn("part", F.when(F.col("rest"), part("open")).otherwise(F.col("open") + part("own")))
    other = F.explode(F.expr("filter(sequence(0, if(rest, open + own, open) - 1), x -> x != part)"))
    met = met.withColumn("other", other).select("id", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    return links.union(confirmed(met))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept, for every row.

    Two documents are linked when their shingle sets overlap by at least ``percent`` of their union;
    ``percent`` must be 80 or more, which is what the sketches are sized for. Texts without words, null
    or empty, are linked with nothing. Rows that share a doc_id count as one document. A row without
    doc_id is linked with nothing and kept.
    """
    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80 percent or more")
    docs = docs.select("doc_id", "text")
    sketched = checkpointed(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set1 long, set2 long, sketch binary"))
    digest = ["n_shingles", "set1", "set2"]
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*digest).agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
    classes = checkpointed(classes.select(*digest, F.col("first.doc_id").alias("id"), "first.sketch"))

    bands = classes.select("id", "sketch").mapInArrow(_bands, "bucket long, id long")
    members = checkpointed(_shared_buckets(bands))
    small = members.where(F.col("members") <= BUCKET_ROWS).select("bucket", "id").join(classes.select("id", "n_shingles", "sketch"), "id")
    likely = small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_candidates, "a long, b long")
    crowded = members.where(F.col("members") > BUCKET_ROWS).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    clusters = components(likely.union(crowded))

    links = _links(clusters, members, classes, docs, percent)
    found = classes.select(*digest, "id").join(components(links), "id", "left").select(*digest, F.coalesce("component", "id").alias("component_id"))
    joined = sketched.drop("sketch").join(found, digest, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The first document, by doc_id, of every group of near duplicates, with all its columns.

    Of rows that share a doc_id one stays, that with the greatest text. All rows without doc_id stay.
    """
    judged = near_duplicates(docs, percent).where("doc_id is not null").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("copies"))
    judged = checkpointed(judged.where("not kept or copies > 1"))
    repeated = docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    repeated = repeated.groupBy("doc_id").agg(F.max_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return docs.join(judged.select("doc_id"), "doc_id", "left_anti").select(docs.columns).union(repeated)
