"""Tries of conversation openings: which first turns conversations share, and what each shared opening saves.

Conversations are sorted by their turns, so that those with a common opening lie next to each other, and dealt
to tasks as ranges of that order. A task reads its range in shards of bounded size. For each shard it numbers
the distinct turns densely and packs a double-array trie: the child of node s by turn t lies at BASE[s] + t, and CHECK
there names s. All conversations of the shard walk through the arrays to find their nodes.

Only nodes on the path of a shard's first or last conversation can also occur in other shards. These carry a
fingerprint of their path, by which their sums are merged. What a conversation adds to its nodes depends on
its two neighbours in the sorted order alone (how far it agrees with each), so all sums can simply be added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstrike.operators.temporal import sized_broadcast
from wxstrike.sources.store import checkpointed

#: The most turns that one double array holds, unless a single conversation has more.
SHARD_TURNS = 100_000
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODES = (
    "shard string, path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
    "n_leaves long, saved_tokens long, ends string, ends_sha256 string"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie over sorted, distinct rows of dense turn numbers. Node 0 is the root."""

    def __init__(self, rows: list[list[int]], shared: list[int]) -> None:
        """``shared`` tells how many turns each row has in common with the one before it."""
        follow: list[dict[int, int]] = [{}]  # of each node: the turns after it, and the nodes they lead to
        path = [0]
        for row, common in zip(rows, shared, strict=True):
            del path[common + 1 :]
            for turn in row[common:]:
                follow[path[-1]][turn] = len(follow)
                path.append(len(follow))
                follow.append({})
        self._base, self._check, self._free = [0], [0], 1
        places = [0] * len(follow)
        for node, turns in enumerate(follow):  # a node comes before those after it
            if turns:
                base = self._base[places[node]] = self._room(sorted(turns))
                for turn, child in turns.items():
                    places[child] = base + turn
                    self._check[base + turn] = places[node]
        self.base, self.check = np.array(self._base, np.int64), np.array(self._check, np.int64)

    def _room(self, turns: list[int]) -> int:
        """A BASE at which all turns find a free place; behind everything if the gaps are crowded."""
        while self._free < len(self._check) and self._check[self._free] >= 0:
            self._free += 1
        width = turns[-1] - turns[0] + 1
        for place in (*range(self._free, min(self._free + 64, len(self._check))), len(self._check)):
            missing = place + width - len(self._check)
            if missing > 0:
                self._base += [0] * missing
                self._check += [-1] * missing
            base = place - turns[0]
            if all(self._check[base + turn] < 0 for turn in turns):
                return base
        raise AssertionError("the place behind everything is free")

    def walk(self, at: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The nodes that ``turns`` lead to from the nodes ``at``; -1 where there is none."""
        to = self.base[at] + turns
        known = (to > 0) & (to < len(self.check))
        return np.where(known & (self.check[np.where(known, to, 0)] == at), to, -1)


def _common(one: np.ndarray, two: np.ndarray) -> int:
    """How many first turns two conversations share; turns are rows of two fingerprints."""
    n = min(len(one), len(two))
    differ = np.flatnonzero((one[:n] != two[:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


class Shard:
    """Some conversations in sorted order: their ids, and their turns in a row."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.part: int = rows.column("part")[0].as_py()
        self.ids = rows.column("conv_id").to_numpy()
        sizes = np.diff(rows.column("turns").offsets.to_numpy())
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        turns = rows.column("turns").flatten()
        self.prints = np.column_stack([turns.field("a").to_numpy(), turns.field("b").to_numpy()])
        self.lengths = turns.field("n").to_numpy().astype(np.int64)

    def turns(self, row: int) -> np.ndarray:
        row %= len(self.ids)
        return self.prints[self.offsets[row] : self.offsets[row + 1]]

    def nodes(self, name: str, before: int, after: int) -> pa.RecordBatch:
        """The shard's nodes. ``before`` and ``after``: turns shared with the conversations next to it, -1 if there is none."""
        offsets, sizes, n = self.offsets, np.diff(self.offsets), len(self.ids)
        numbers = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(self.prints), [None, pa.py_buffer(self.prints.tobytes())]).dictionary_encode().indices.to_numpy()
        row = np.repeat(np.arange(n), sizes)
        depth = np.arange(len(row)) - offsets[row]  # from 0, without the root

        # turns in common with the row before
        common = np.zeros(n, np.int64)
        other = np.where((row > 0) & (depth < sizes[row - 1]), offsets[row - 1] + depth, -1)
        agree = (other >= 0) & (numbers[other] == numbers)
        full = np.flatnonzero(sizes)
        common[full] = np.minimum.reduceat(np.where(agree, sizes[row], depth), offsets[full]) if len(full) else 0

        distinct = np.append(True, (common[1:] < sizes[1:]) | (sizes[1:] > sizes[:-1]))
        texts = numbers.tolist()
        trie = DoubleArray([texts[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(distinct)], common[distinct].tolist())
        at = np.zeros(len(row), np.int64)
        here, rows, d = np.zeros(n, np.int64), np.flatnonzero(sizes), 0
        while len(rows):
            here = trie.walk(here[rows] if d == 0 else here, numbers[offsets[rows] + d])
            at[offsets[rows] + d] = here
            d += 1
            longer = sizes[rows] > d
            rows, here = rows[longer], here[longer]

        # what each conversation adds to its nodes, the root among them
        common[0] = before
        leaf = np.append(common[1:], after) < sizes
        place = np.concatenate([np.zeros(n, np.int64), at])
        owner = np.concatenate([np.arange(n), row])
        level = np.concatenate([np.zeros(n, np.int64), depth + 1])
        chars = np.concatenate([[0], np.cumsum(self.lengths)])
        shared_chars = chars[offsets[:-1] + np.maximum(common, 0)]
        saved = np.maximum(shared_chars[owner] - chars[offsets[owner] + np.maximum(level - 1, 0)], 0)
        size = len(trie.check)
        total = lambda places, values: _sums(places, values, size)
        convs, leaves, saved = total(place, np.ones(len(place), np.int64)), total(place, leaf[owner].astype(np.int64)), total(place, saved)
        children = total(trie.check[at[depth >= common[row]]], np.ones(int((depth >= common[row]).sum()), np.int64))
        smallest, deep = np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
        np.minimum.at(smallest, place, self.ids[owner])
        deep[place] = level

        # conversations that end at each node; equal ones lie in a row, by id
        last = np.where(sizes > 0, at[np.maximum(offsets[1:] - 1, 0)] if len(at) else 0, 0)
        starts = np.flatnonzero(distinct)
        ids = self.ids.tolist()
        ends = {int(last[i]): ",".join(map(str, ids[i:j])) for i, j in zip(starts, [*starts[1:], n], strict=True)}

        paths = {0: b"root"}
        for edge in (0, n - 1):
            path = b"root"
            for node, turn in zip(at[offsets[edge] : offsets[edge + 1]].tolist(), self.turns(edge), strict=True):
                path = paths[node] = hashlib.blake2b(path + turn.tobytes(), digest_size=16).digest()

        found = np.flatnonzero(convs)
        parents = np.where(found > 0, trie.check[found], -1)
        listed, above = found.tolist(), parents.tolist()
        inside = np.array([p not in paths for p in above])
        columns = [
            pa.array([name] * len(found)), pa.array([paths.get(x) for x in listed], pa.binary()), pa.array([paths.get(p) for p in above], pa.binary()),
            pa.array(smallest[found]), pa.array(deep[found]), pa.array(smallest[parents], mask=~inside | (parents < 0)),
            *(pa.array(x[found]) for x in (convs, children, leaves, saved)),
            pa.array([ends.get(x) if x in paths else None for x in listed], pa.string()),
            pa.array([None if x in paths else hashlib.sha256(ends[x].encode()).hexdigest() if x in ends else _NO_ENDS for x in listed], pa.string()),
        ]
        return pa.record_batch(columns, [c.split()[0] for c in _NODES.split(",")])


def _sums(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    np.add.at(out, places, values)
    return out


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Shard]:
    """Pieces of up to ``limit`` turns; a longer conversation is alone."""
    for batch in batches:
        ends = np.cumsum(np.diff(batch.column("turns").offsets.to_numpy()))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield Shard(batch.slice(first, last - first))
            first = last


def sorted_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and turns (fingerprints and length of each), in order of the turns; ``part`` numbers the ranges."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct(F.col("turn").isNotNull().alias("known"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.length(text).alias("n"))
    rows = turns.select("conv_id", one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    ordered = F.sort_array(F.collect_list("one"))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["n"].alias("n"))).alias("turns"))
    return whole.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").withColumn("part", F.spark_partition_id())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (the root) to whole conversations.

    ``turns`` holds conv_id, turn, role and text; a conversation's turns are ordered by ``turn``, null first, and
    equal ones by content. A null role or text counts as empty. Rows without conv_id are left out, repeated rows
    are turns of their own, and other columns are ignored. ``conversations`` may name, by conv_id, conversations
    that count even if they have no turn; they end at the root. Without any conversation there is no row.

    conv_id is the smallest id of those that begin with the opening, n_convs their number, parent_conv_id the
    conv_id of the opening one turn shorter. n_children counts the openings one turn longer, n_leaves those among
    it and its continuations that nothing continues. saved_tokens sums, over the same openings, the characters of
    the last turn, once for each conversation but the first. ends_sha256 is the digest of the ids, ascending and
    joined by commas, of the conversations that consist of just this opening.

    A conversation's turns lie in one row as fingerprints, 20 bytes each, never as texts.
    """
    rows = checkpointed(sorted_conversations(turns, conversations))  # ranges and their order stay as they are
    edges = rows.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    differ = F.array_position(F.zip_with(F.lag("last").over(Window.orderBy("part")), "first", lambda x, y: x.eqNullSafe(y)), False)
    common = F.when(differ > 0, differ - 1).otherwise(F.size("first"))
    found = edges.select("part", common.cast("int").alias("common")).orderBy("part").collect()  # a number per range
    before = {r.part: r.common if i else -1 for i, r in enumerate(found)}
    after = {r.part: before[s.part] for r, s in zip(found, found[1:])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, common, i = None, -1, 0
        for shard in _shards(batches, shard_turns):
            if held is None:
                common = before[shard.part]
            else:
                between = _common(held.turns(-1), shard.turns(0))
                yield held.nodes(f"{held.part:09}-{i:09}", common, between)
                common, i = between, i + 1
            held = shard
        if held is not None:
            yield held.nodes(f"{held.part:09}-{i:09}", common, after.get(held.part, -1))

    return _merged(checkpointed(rows.mapInArrow(run, _NODES)))


def _merged(nodes: DataFrame) -> DataFrame:
    """Nodes of all shards, those that several shards may share merged into one."""
    upper = nodes.where("path is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = upper.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_path").alias("parent_path"), *sums)
    ends = upper.where("ends is not null").select("path", "shard", "ends").repartition("path").sortWithinPartitions("path", "shard").mapInArrow(_digests, "path binary, ends_sha256 string")
    merged = checkpointed(merged.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))))

    # a node below an upper one looks its parent up among those of its own shard, so that no parent gathers all its children
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"))
    near = sized_broadcast(upper.select("shard", F.col("path").alias("parent_path")).join(parents, "parent_path"))
    lower = nodes.where("path is null").join(near, ["shard", "parent_path"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    return lower.select(COLUMNS).unionByName(merged.join(parents, "parent_path", "left").withColumnRenamed("parent", "parent_conv_id").select(COLUMNS))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's texts, joined by commas in the order of the shards, one text at a time."""
    path, digest = None, hashlib.sha256()
    row = lambda: pa.record_batch([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])
    for batch in batches:
        for p, text in zip(batch.column("path"), batch.column("ends"), strict=True):
            if p.as_py() == path:
                digest.update(b",")
            else:
                if path is not None:
                    yield row()
                path, digest = p.as_py(), hashlib.sha256()
            digest.update(text.as_py().encode())
    if path is not None:
        yield row()
