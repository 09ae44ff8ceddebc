"""Shared openings, vector clusters and byte-level BPE against brute force and the tokenizers library.

All texts, conversations and vectors are made up for the tests and include odd rows.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from wxstrike.llm import byte_pairs, centroid_clusters, prefix_trie

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------ shared openings

def openings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every opening with its figures, found by listing all of them."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        parent = min(members[node[:-1]]) if node else None
        rows.append((ids[0], len(node), parent, len(ids), children[node], sum(not children[other] for other in below), saved, digest(",".join(map(str, ends[node])))))
    return sorted(rows, key=str)


TURNS = "conv_id long, turn long, role string, text string, conversations string"


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 5])
def test_openings_equal_brute_force(spark, shard_turns):
    draw = random.Random(5)
    conversations = {i: [(draw.choice(["user", "assistant"]), draw.choice(["Hi.", "Yes", "", "Größe?"])) for _ in range(draw.randint(1, 4))] for i in range(60)}
    conversations |= {i: [("user", "Hello")] for i in range(60, 90)}  # copies
    conversations |= {90: [("user", "Hello")] + [("assistant", f"{i}") for i in range(300)], 91: [], 92: []}
    rows = [(c, None if i == 0 and c % 2 else i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, shard_turns)
    assert found.columns == prefix_trie.COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == openings(conversations)


def test_openings_of_few_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(empty).count() == 0
    alone = prefix_trie.prefix_trie(empty, spark.createDataFrame([(7,)], "conv_id long"))
    assert [tuple(r) for r in alone.collect()] == [(7, 0, None, 1, 0, 1, 0, digest("7"))]


def test_double_array_finds_exactly_its_rows():
    draw = random.Random(1)
    rows = sorted({tuple(draw.choices(range(50), k=draw.randint(1, 5))) for _ in range(400)})
    shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(rows, rows[1:])]
    trie = prefix_trie.DoubleArray([list(r) for r in rows], shared)
    openings = {r[:n] for r in rows for n in range(len(r) + 1)}
    nodes = {}
    for row in openings:
        at = np.zeros(1, np.int64)
        for turn in row:
            at = trie.walk(at, np.array([turn]))
        nodes[row] = int(at[0])
        follow = trie.walk(np.repeat(at, 50), np.arange(50)) >= 0
        assert {t for t in range(50) if follow[t]} == {r[len(row)] for r in openings if len(r) == len(row) + 1 and r[:-1] == row}
    assert len(set(nodes.values())) == len(openings) and min(nodes.values()) == 0


# ------------------------------------------------------------------ vector clusters

def lloyd(ids: list[int], points: np.ndarray, count: int, rounds: int) -> tuple[list[tuple[int, int, int]], list[list[int]]]:
    centroids = points[sorted(range(len(ids)), key=lambda i: digest(f"1:{ids[i]}"))[:count]].copy()
    for left in range(rounds, -1, -1):
        distance = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if left:
            for j in set(cluster.tolist()):
                centroids[j] = points[cluster == j].sum(axis=0) // (cluster == j).sum()
    return sorted(zip(ids, cluster.tolist(), distance.min(axis=1).tolist(), strict=True)), centroids.tolist()


def test_clusters_equal_plain_k_means(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8)) * 3
    values = (centres[draw.integers(0, 6, 900)] + draw.normal(size=(900, 8)) * 0.05).astype(np.float32)
    values[1] = values[0]  # a repeated vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [(1000, None, 1), (1001, [1.0] * 7, 1), (1002, [None] + [1.0] * 7, 1), (1003, [float("nan")] * 8, 1), (1004, [float("inf")] * 8, 1), (1005, [1e30] * 8, 1), (1006, [], 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, cluster int").repartition(3)
    found, centroids = centroid_clusters.clusters(table, count=6, rounds=4, width=8)
    want, moved = lloyd(list(range(900)), np.floor(64 * values.astype(float)).astype(np.int64), 6, 4)
    got = found.collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want and centroids == moved
    assert sum(r.scanned for r in got) < 450  # the bounds settle most vectors


def test_clusters_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, centroids = centroid_clusters.clusters(spark.createDataFrame([], schema), width=2)
    assert found.count() == 0 and centroids == []
    found, centroids = centroid_clusters.clusters(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [2.0, 2.0])], schema), width=2)
    assert len(centroids) == 3 and [r.distance for r in found.collect()] == [0, 0, 0]


def test_drift_bounds_what_vectors_gain():
    draw = np.random.default_rng(3)
    tighter = 0
    for _ in range(200):
        old = draw.normal(size=(5, 3)) * 3
        new = old + draw.normal(size=(5, 3)) * draw.choice([0, 0.1, 1, 3])
        radius = np.abs(draw.normal(size=5)) * draw.choice([0, 0.1, 1, 5])
        found = centroid_clusters.drift(old, new, radius)
        moves = np.linalg.norm(old - new, axis=1)
        for i in range(5):
            ray = draw.normal(size=(300, 3))
            points = old[i] + ray / np.linalg.norm(ray, axis=1)[:, None] * radius[i] * draw.random((300, 1))
            others = [j for j in range(5) if j != i]
            gained = max((np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)).max() for j in others)
            assert gained - 1e-9 <= found[i] <= moves[others].max() + 1e-9
            tighter += found[i] < 0.9 * moves[others].max()
    assert tighter > 200


# ------------------------------------------------------------------ byte-level BPE

@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    draw = random.Random(6)
    bits = ["'", "s", "t", "re", "ve", "'ll", "'d", "'S", " ", "  ", "\n", "\t", " ", "a", "B", "1", "23", "²", "!", "...", "é", "ß", "日本", "😀", "̈", "qz", "<|endoftext|>", "<|endo"]
    texts: list[str | None] = [None, "", " ", "a" * 5000, "ab" * 3000, " " * 1000, "thequickbrownfox" * 300, "word, and more " * 90_000]
    texts += ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(3000)]
    table = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (None, "a null id", "x")], "doc_id long, text string, ids string").repartition(3)
    found = {r.doc_id: (r.ids, r.decoded) for r in byte_pairs.decode(byte_pairs.encode(table, vocabulary), vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        assert found[i] == (library.encode(text or "", add_special_tokens=False).ids, text or "")


def test_decoding_odd_numbers(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    lists = [[], [172, 253], [10, 20, 30, 50256], library.encode("日", add_special_tokens=False).ids[:1]]
    table = spark.createDataFrame([*enumerate(lists), (9, None)], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded for r in byte_pairs.decode(table, vocabulary).collect()}
    assert found == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(lists)} | {9: ""}
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
