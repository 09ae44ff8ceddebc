"""Corpus operations against brute force, round trips and held-out rows, on small texts made up for the tests.

Every table holds odd rows too: null and empty texts, repeated rows, a very long text and clashing extra columns.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wxstrike.llm import graph, main_text, mixing, near_duplicates, page_layouts, quality_rules, quality_svm, repeated_bytes, sentencepiece, top_k, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, label int, found string"
INSULTS = ["blarg", "snerk", "frumpf"]  # invented words that stand for toxic ones


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(["the", "of", "Über", "año"]) if draw.random() < 0.3 else "".join(draw.choices("aeilmnorstu", k=draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    draw = random.Random(4)
    base, passage = prose(draw, 120).split(), prose(draw, 60)
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One TWO"), (6, prose(draw, 9000)), (7, "x" * 700), (8, "ab " * 300)]
    for i in range(10, 40):
        words = list(base)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(i, f"{prose(draw, 50)} {passage} {prose(draw, 50)}") for i in range(50, 60)]
    rows += [(i, prose(draw, draw.randint(1, 200))) for i in range(70, 100)]
    return [*rows, (200, rows[20][1]), (201, rows[20][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, 5, 6, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(docs, texts, empty, percent):
    def shingles(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(docs, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted((i, len(s), group[i], group[i] == i) for i, s in sets.items())
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_large_clusters_equal_all_pairs(spark, monkeypatch):
    """Variants of one text, each changed elsewhere, and two more texts that only some variants resemble."""
    draw = random.Random(11)
    base = prose(draw, 300).split()

    def variant(words, changes):
        words = list(words)
        for at in draw.sample(range(len(words)), changes):
            words[at] = f"w{draw.random()}"
        return words

    bridge = variant(base, 7)
    rows = [base, *(variant(base, draw.randint(1, 6)) for _ in range(50)), *(variant(bridge, draw.randint(1, 5)) for _ in range(30)), *(variant(base, 11) for _ in range(20))]
    draw.shuffle(rows)
    sets = [{tuple(r[i : i + 5]) for i in range(len(r) - 4)} for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert 2 < len(set(group)) < 60
    sent = []
    confirm = near_duplicates._confirm
    monkeypatch.setattr(near_duplicates, "_confirm", lambda percent: sent.append(percent) or confirm(percent))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 9)
    table = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()} == dict(enumerate(group))
    assert len(sent) == 2  # the parts with their pivots, then what was still open


def test_repeated_rows_leave_one_copy(spark):
    text = prose(random.Random(1), 80)
    table = spark.createDataFrame([(1, text, "en", "s", 1), (1, text, "en", "s", 1), (2, None, "en", "s", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = near_duplicates.drop_near_duplicates(table)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert [(r.doc_id, r.text) for r in repeated_bytes.drop_repeated_passages(kept).collect()] == [(1, text)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    assert {(r.id, r.component) for r in graph.components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_repeated_bytes_equal_brute_force(docs, texts, empty):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(d[i : i + 200] for _, d in data for i in range(len(d) - 199))
    want = []
    for doc_id, d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = len(re.findall(b"\x01+", gone.astype(np.uint8).tobytes()))
        want.append((doc_id, len(d), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(d, np.uint8)[~gone])).hexdigest()))
    found = repeated_bytes.remove_repeated_bytes(docs).withColumn("kept", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_suffix_levels_report_every_match_once():
    draw, family, told, rows = np.random.default_rng(2), repeated_bytes.SuffixLevels(), [], []
    for _ in range(20):
        batch = np.stack([draw.integers(0, 300, 30), np.arange(30) + 100 * len(rows)])
        rows.append(batch)
        told += family.add(batch)[1].tolist()
    keys, names = np.concatenate(rows, axis=1)
    counts = Counter(keys.tolist())
    assert sorted(told) == sorted(n for k, n in zip(keys.tolist(), names.tolist(), strict=True) if counts[k] > 1)
    assert all(len(a[0]) >= len(b[0]) for a, b in zip(family.levels, family.levels[1:]))


def test_mix_meets_targets(docs, texts, empty):
    mixed = mixing.mix_sources(docs)
    rows = mixing.taken_words(mixed).collect()
    assert sorted(r.size for r in rows) == sorted(len(WORD.findall(t or "")) for _, t in texts)
    assert all(r.taken <= 2 * r.size for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(r.size for r in rows))
    sources = {i: None if i % 7 == 0 else f"s{i % 3}" for i, _ in texts}
    sizes = Counter()
    for i, text in texts:
        sizes[sources[i]] += len(WORD.findall(text or ""))
    wanted, free, left = {}, {"s0": 3, "s1": 1, "s2": 2, None: 3}, 1.5 * sum(sizes.values())
    while True:  # by hand: whoever gets more than twice its size stops there, and the others share the rest
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if shares[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            wanted[s] = 2 * sizes[s]
            left -= wanted[s]
            del free[s]
    wanted |= shares
    assert all((r.source_size, r.target) == (sizes[sources[r.doc_id]], pytest.approx(wanted[sources[r.doc_id]])) for r in rows)
    assert all(abs(sum(r.taken for r in rows if (r.source_size, r.target) == key) - key[1]) < 1 for key in targets)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.taken_words(mixing.mix_sources(docs)).collect()))
    pieces = mixing.mixed_documents(docs, mixed).collect()
    assert sum(len(WORD.findall(r.text)) for r in pieces) == sum(r.taken for r in rows)
    assert mixing.taken_words(mixing.mix_sources(empty)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_permutation_hits_every_place(n):
    assert sorted(mixing.permuted(np.arange(n), n, 5).tolist()) == list(range(n))


@pytest.mark.parametrize("n", [1, 5, 1000])
def test_permutation_goes_back(n):
    assert mixing.permuted(mixing.permuted(np.arange(n), n, 8), n, 8, back=True).tolist() == list(range(n))


def test_slots_reach_the_target():
    draw = random.Random(8)
    for _ in range(300):
        source = mixing.Source("a", draw.randint(1, 9000), 0, draw.randint(0, 99))
        source.target = draw.random() * 2 * source.size
        last, cut = source.slots()
        passes = [mixing.permuted(np.arange(source.blocks), source.blocks, source.seed + i) for i in range(3)]
        words = [min(mixing.BLOCK, source.size - b * mixing.BLOCK) for b in np.concatenate(passes).tolist()]
        assert sum(words[:last]) - cut == round(source.target) and 0 <= cut < max(words[last - 1 : last], default=1)


def test_a_mix_of_ten_trillion_words_is_planned_at_once():
    sources = [mixing.Source(str(i), (i + 1) * 10**12 + i, 1.5 * (i + 1) * 10**12, i) for i in range(4)]
    drawn = mixing._draw_shards(sources, 0)
    assert len(drawn) <= 4 * mixing.MAX_SHARDS
    for source in sources:
        own = [(first, n) for key, _, first, n in drawn if key == source.key]
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) == source.slots()[0]


def test_encoding_equals_the_library(docs, texts, empty, monkeypatch):
    library = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = library.SentencePieceProcessor(model_file=model)
    rows = sentencepiece.decode(sentencepiece.encode(docs, model), model).collect()
    assert sorted((r.doc_id, r.ids) for r in rows) == sorted((i, own.encode(t or "")) for i, t in texts)
    assert all(r.decoded == (r.text or "") for r in rows)
    assert any(len(t or "") > sentencepiece.GIANT for _, t in texts)
    assert sentencepiece.encode(empty, model).count() == 0


def test_scan_over_small_chunks_equals_the_library():
    library = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, draw = library.SentencePieceProcessor(model_file=model), random.Random(8)
    with open(model, "rb") as file:
        pieces = sentencepiece.Pieces(file.read())
    for _ in range(60):
        text = "".join(draw.choice(["the", "ing", " ", "  ", "é", "😀", "\n", "0", "tion", "er"]) for _ in range(90))
        text = text if draw.random() < 0.5 else text.replace(" ", "")
        chunks = list(sentencepiece.cut(" " + text, 32, pieces.longest))
        cuts = sentencepiece.states([pieces.transfers(*c) for c in chunks])
        assert [i for c, a, b in zip(chunks, cuts, cuts[1:]) for i in pieces.between(*c, a, b)] == own.encode(text)


def test_top_k_equals_all_products(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 8))
    vectors[50:80] = vectors[49]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900, None, 1), (950, [1.0, None], 1), (1000, [float("nan")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query int")
    whole, want = np.floor(256 * vectors).astype(int), []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, top_k.top_k(table, F.col("vec_id") % 50 == 0).collect())) == want
    assert sorted(map(tuple, top_k.top_k(table.union(table), F.col("vec_id") % 50 == 0).collect())) == want
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0
    assert top_k.top_k(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_top_k_leaves_out_what_cannot_score():
    draw = np.random.default_rng(7)
    centres = np.linalg.qr(draw.normal(size=(16, 16)))[0] * 1000
    vectors = np.floor(centres[np.arange(3200) % 16] + draw.normal(size=(3200, 16)) * 20)
    queries, whole = vectors[:320], vectors @ vectors[:320].T
    best = top_k.Best(np.arange(320), 5, np.sort(whole[:800], axis=0)[-6])  # scores that a sample sets
    assert top_k.search(queries, vectors, np.arange(3200), best) < 0.5 * 320 * 3200
    for q in range(320):
        assert best.ids[q].tolist() == [i for i in np.lexsort((np.arange(3200), -whole[:, q])) if i != q][:5]
    floors = np.sort(whole, axis=0)[-6]
    groups = [{"pivot": i, "radius": 200.0, "query_radius": 200.0, "floor": float(floors[i::16].min())} for i in range(16)]
    assert top_k.meetings(groups, centres) == [(i, i) for i in range(16)]  # groups in other directions never meet


def test_bucket_rows_are_moved_once(spark):
    rows = [(bucket, i) for i in range(40) for bucket in {i % 7, 100 + i // 2, 1000 + i}]
    found = near_duplicates._shared_buckets(spark.createDataFrame(rows, "bucket long, id long"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    members = {bucket: [i for b, i in rows if b == bucket] for bucket, _ in rows}
    assert sorted(map(tuple, found.collect())) == sorted((b, i, len(members[b]), min(members[b])) for b, i in rows if len(members[b]) > 1)


def test_main_text(spark):
    field = main_text.trained_field()
    pages = [main_text.read_labelled(parts) for parts in page_layouts.labelled_pages(100, seed=77)]
    right = [a == b for blocks, labels in pages for a, b in zip(field.decode(blocks), labels, strict=True)]
    assert np.mean(right) > 0.98
    page = '<title>T</title><nav><a href="/">Home</a></nav><article><h1>A  title</h1><p>One &amp; <b>two</b>\nthree.<script>var x = "</p>";</script><p>Four.</article><footer>&copy; Us</footer>'
    table = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p", 0)], "page_id long, url string, html string, text int")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(table).collect()}
    assert found[1] == ("A title\nOne & two three.\nFour.", 30)
    assert found[2] == found[3] == ("", 0)
    assert len(found) == 4


def test_main_text_of_broken_and_long_pages():
    """Hand-written pages with other layouts than the field was trained on."""
    field = main_text.trained_field()
    read = lambda page: main_text.extract_text(page, field)
    assert read("<article><p title=it's>First one's here.</p><p alt='a>b'>Second is there.</p></article>") == "First one's here.\nSecond is there."
    assert read('<body><div class="menu"><a href="/">Home</a></div><main><h1>Some title</h1><p data-x="1">It has one long sentence with a stop.</p></main></body>') == "Some title\nIt has one long sentence with a stop."
    assert "<" not in read('<article><p class="open>Text that is lost.</p><p>And text that is kept.</p></article>')
    assert read("<article>" + "<div><p>A sentence of some words.</p>" * 20_000) == "\n".join(["A sentence of some words."] * 20_000)
    assert read("<p " * 50_000) == read("<!" * 50_000) == ""


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean prose, texts with invented insults, and shouted junk, with their labels."""
    draw, rows = random.Random(9), []
    for i in range(300):
        words = prose(draw, draw.randint(30, 120)).split()
        if i % 5 == 0:
            for _ in range(4):
                words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 5 == 1 else text, int(i % 5 != 1), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (400, None, None, None), (401, "", None, None), (402, "", None, None)], "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize(("job", "label"), [(toxicity.toxicity, "toxic"), (quality_svm.quality, "quality")])
def test_held_out_accuracy(labelled, job, label):
    docs, labels = labelled
    rows = job(docs, labels, F.col("doc_id") % 3 != 0).join(labels, "doc_id").collect()
    held = [r for r in rows if r.doc_id % 3 == 0 and r[label] is not None]
    assert len(rows) == 303 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == r[label] for r in held]) > 0.95
    assert job(docs, labels.limit(0)).count() == 303
    assert job(docs.limit(0), labels).count() == 0


def test_segments_equal_brute_force():
    """A maximal segment is the best of any stretch that holds it, and the best stretch found by splitting at it."""
    def best(scores, at):
        stretches = [(sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        total, length, first = max(stretches, key=lambda s: (s[0], s[1]), default=(0, 0, 0))
        if total <= 0:
            return []
        i, j = -first, -first - length
        return best(scores[:i], at) + [(at + i, at + j - 1, total)] + best(scores[j:], at + j)

    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.uniform(-3, 3) for _ in range(draw.randint(0, 14))]
        assert [x[:2] for x in toxicity.maximal_segments(scores)] == [x[:2] for x in best(scores, 0)]
    assert len(toxicity.maximal_segments([1.0, -1.5] * 200_000)) == 200_000  # separate passages, in linear time


def test_segments_are_maximal():
    assert toxicity.maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 0, 4), (2, 2, 3), (4, 10, 7)]


def test_quality_rules(spark, docs, texts, labelled):
    def counts(text):
        words, lines, seen = WORD.findall(text), text.split("\n"), set()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        copies = 0
        for line in filter(WORD.search, lines):
            copies += line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again)

    extra = [(500, "a b\n\na b\na b \n#*|<\n#*|<"), (501, "\n\n"), (502, None)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    rows = quality_rules.quality_rules(both, labelled[1], limit=10).collect()
    want = {i: counts(t or "") for i, t in [*texts, *extra]}
    assert {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in rows} == want
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.kept and r.base_failed) for r in rows)
    judged = quality_rules.quality_rules(*labelled, F.col("doc_id") % 3 != 0).join(labelled[1], "doc_id").where("doc_id % 3 = 0 and toxic is not null").collect()
    assert np.mean([r.kept == (r.doc_id % 5 != 1) for r in judged]) > 0.95
