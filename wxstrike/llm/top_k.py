"""Exact top-k search by inner product, with cover trees over queries and vectors.

Queries and vectors are grouped by the nearest of some pivots, and a fixed sample of vectors gives every query a first
k-th score. The groups' covering radii bound every inner product between them; a pair of groups whose bound lies
below the worst k-th score of its queries never meets. The others meet in blocks, one pair of blocks a task, where both
get a cover tree, and pairs of nodes are visited together and left out by the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxstrike.llm.text import whole_groups
from wxstrike.sources.store import checkpointed

PIVOTS = 64
SAMPLE = 2_048
VECTOR_BLOCK, QUERY_BLOCK = 8_192, 1_024
LEAF, BRANCHES = 64, 16


@dataclass
class Node:
    """Rows within ``radius`` of ``center``; a leaf has no children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Children lie around up to BRANCHES rows that are far from each other, until these cover all within half the radius."""
    center = points[rows[0]]
    away = np.sqrt(((points[rows] - center) ** 2).sum(axis=1))
    node = Node(rows, center, float(away.max()), [])
    if len(rows) <= LEAF or not node.radius:
        return node
    owner, count = np.zeros(len(rows), np.int64), 1
    while count < BRANCHES and away.max() > node.radius / 2:
        other = np.sqrt(((points[rows] - points[rows[away.argmax()]]) ** 2).sum(axis=1))
        nearer = other < away
        owner[nearer], away[nearer] = count, other[nearer]
        count += 1
    for child in range(count):
        own = rows[owner == child]
        if len(own):
            node.children.append(cover_tree(points, own))
    return node


def highest(one: np.ndarray, one_radius: float, two: np.ndarray, two_radius: float) -> float:
    """A bound on the inner products between two groups, given their centres and radii."""
    bound = one @ two + one_radius * np.linalg.norm(two) + two_radius * np.linalg.norm(one) + one_radius * two_radius
    return float(bound + 1e-9 * abs(bound) + 1e-6)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point while every sum fits, else as integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class Best:
    """The k best (score, smaller id first) vectors of each query so far, and the scores to beat."""

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray) -> None:
        self.query_ids, self.k, self.worst = ids, k, floor.astype(float)
        self.ids = [np.zeros(0, np.int64)] * len(ids)
        self.scores = [np.zeros(0, np.int64)] * len(ids)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        better = (scores >= self.worst[queries][:, None]) & (ids != self.query_ids[queries][:, None])
        for row in np.flatnonzero(better.any(axis=1)):
            q, keep = queries[row], better[row]
            found, score = np.append(self.ids[q], ids[keep]), np.append(self.scores[q], scores[row][keep])
            order = np.lexsort((found, -score))[: self.k]
            self.ids[q], self.scores[q] = found[order], score[order]
            if len(order) == self.k:
                self.worst[q] = max(self.worst[q], score[order[-1]])


def search(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> int:
    """Visit node pairs, the most promising first, and leave out those that cannot improve any query's list.

    Returns how many inner products were computed.
    """
    todo, computed = [(cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(len(vectors))))], 0
    while todo:
        one, two = todo.pop()
        if highest(one.center, one.radius, two.center, two.radius) < best.worst[one.rows].min():
            continue
        if not one.children and not two.children:
            computed += len(one.rows) * len(two.rows)
            best.add(one.rows, ids[two.rows], products(queries[one.rows], vectors[two.rows]))
        elif one.children and (not two.children or one.radius > two.radius):
            todo += [(child, two) for child in one.children]
        else:
            todo += sorted(((one, child) for child in two.children), key=lambda x: float(one.center @ x[1].center))
    return computed


def meetings(groups: list[dict], pivots: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of pivots (of queries, of vectors) whose groups can hold a score that some query still needs.

    Each group has its ``pivot``, the ``radius`` around it, and for its queries ``query_radius`` and ``floor``, the lowest score to beat.
    """
    return [
        (q["pivot"], v["pivot"]) for q in groups for v in groups
        if q["floor"] is not None and highest(pivots[q["pivot"]], q["query_radius"], pivots[v["pivot"]], v["radius"]) >= q["floor"]
    ]


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as ending in zeros."""
    lists = [np.frombuffer(x, np.float64) for x in column.to_pylist()]
    out = np.zeros((len(lists), max([width, *map(len, lists)])))
    for row, values in zip(out, lists, strict=True):
        row[: len(values)] = values
    return out


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [None if x is None or None in x else np.array(x, float) for x in batch.column("embedding").to_pylist()]
        fit = [x is not None and bool(np.isfinite(x).all()) for x in lists]
        kept = batch.column("vec_id").filter(pa.array(fit, pa.bool_()))
        yield pa.record_batch([kept, pa.array([np.floor(256 * x).tobytes() for x, f in zip(lists, fit, strict=True) if f], pa.binary())], ["vec_id", "v"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors of each query, fewer if there are fewer.

    A component x counts as floor(256 x); the score is the whole-number inner product, ties go to the smaller
    vec_id. All rows but the query's own vec_id are candidates. Vectors that are null or hold null or non-finite
    components, and rows without vec_id, take no part. A shorter vector counts as ending in zeros. Rows that
    share a vec_id count as one; if their vectors differ, always the same one of them is taken. The work is the
    product of queries and vectors less what the groups and trees prune: most of it where vectors form clusters,
    little where they point in all directions alike.
    """
    points = vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(_whole_numbers, "vec_id long, v binary")
    points = points.groupBy("vec_id").agg(F.max("v").alias("v"))
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()  # fits blocks and first bounds only
    known, known_ids = _matrix(sample.column("v"), 1), sample.column("vec_id").to_numpy()

    asked = F.coalesce(is_query, F.lit(False)).alias("query")
    pivots = known[: min(PIVOTS, vectors.where(asked).count() // QUERY_BLOCK + 1)]  # more would only make small blocks

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pivot of each vector, its distance from it, and for queries the score that the sample sets."""
        for batch in batches:
            own, asked, ids = _matrix(batch.column("v"), known.shape[1]), batch.column("query").to_numpy(zero_copy_only=False), batch.column("vec_id").to_numpy()
            around = np.zeros((len(known), own.shape[1]))
            around[:, : known.shape[1]] = known
            centers = around[: len(pivots)]
            pivot = ((centers**2).sum(axis=1) - 2 * own @ centers.T).argmin(axis=1) if len(own) else np.zeros(0, np.int64)
            away, floor = np.sqrt(((own - centers[pivot]) ** 2).sum(axis=1)), np.full(len(own), -np.inf)
            for some in np.array_split(np.flatnonzero(asked), asked.sum() // 1024 + 1):
                scores = products(own[some], around).astype(float)
                scores[ids[some][:, None] == known_ids] = -np.inf
                if len(known) >= k:
                    floor[some] = np.partition(scores, len(known) - k, axis=1)[:, len(known) - k]
            yield pa.record_batch([*batch.columns, pa.array(pivot, pa.int32()), pa.array(away), pa.array(floor)], ["vec_id", "v", "query", "pivot", "away", "floor"])

    placed = checkpointed(points.select("vec_id", "v", asked).mapInArrow(nearest, "vec_id long, v binary, query boolean, pivot int, away double, floor double"))
    of_queries = lambda c: F.when(F.col("query"), F.col(c))
    groups = [r.asDict() for r in placed.groupBy("pivot").agg(
        F.count("*").alias("n"), F.max("away").alias("radius"), F.count(of_queries("vec_id")).alias("queries"),
        F.max(of_queries("away")).alias("query_radius"), F.min(of_queries("floor")).alias("floor")).collect()]  # a row per pivot
    blocks = {g["pivot"]: (-(-g["queries"] // QUERY_BLOCK), -(-g["n"] // VECTOR_BLOCK)) for g in groups}
    pairs = vectors.sparkSession.createDataFrame([(q, v, blocks[q][0], blocks[v][1]) for q, v in meetings(groups, pivots)], "q int, v_pivot int, q_blocks int, v_blocks int")

    # a query meets all blocks of the vectors' groups that its own group needs, and the other way round
    each = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    some = lambda c: F.pmod(F.xxhash64("vec_id"), F.col(c)).cast("int")
    task = F.xxhash64("q", "v_pivot", "q_block", "v_block").alias("task")
    ask = placed.where("query").join(F.broadcast(pairs), F.col("pivot") == F.col("q")).withColumn("q_block", some("q_blocks")).withColumn("v_block", each("v_blocks"))
    answer = placed.withColumn("query", F.lit(False)).join(F.broadcast(pairs), F.col("pivot") == F.col("v_pivot")).withColumn("v_block", some("v_blocks")).withColumn("q_block", each("q_blocks"))
    columns = ["vec_id", "v", "query", "floor", task]
    meeting = ask.select(columns).unionByName(answer.select(columns)).repartition("task").sortWithinPartitions("task")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "task"):
            all_ids, all_asked, floors = (rows.column(c).to_numpy() for c in ("vec_id", "query", "floor"))
            values = _matrix(rows.column("v"), known.shape[1])
            for i, j in zip(starts[:-1], starts[1:], strict=True):
                ids, own, points = all_ids[i:j], all_asked[i:j].astype(bool), values[i:j]
                if own.all() or not own.any():
                    continue
                best = Best(ids[own], k, floors[i:j][own])
                search(points[own], points[~own], ids[~own], best)
                yield pa.record_batch([pa.array(np.repeat(best.query_ids, [len(x) for x in best.ids])), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))], ["query_id", "vec_id", "score"])

    found = meeting.mapInArrow(find, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
