"""The cleaning pipeline on small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def text(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("aeilmnorstu", k=draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    draw, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(draw, 80), "en", f"s{i % 2}", 1) for i in range(120)]
    toxic = [(i, f"{text(draw, 30)} {'blarg snerk ' * 6} {text(draw, 30)}", "en", "s0", 1) for i in range(200, 240)]
    odd = [rows[0], rows[0], (None, text(draw, 70), None, None, None), (None, toxic[0][1], None, None, None), (300, None, "en", None, 0), (301, "", "en", "s1", 0), (302, rows[5][1] + " more", "en", "s1", 1)]
    spark.createDataFrame([*rows, *toxic, *odd], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 1, int(r[0] >= 200)) for r in [*rows, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_step_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, tables)
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        left[name] = docs.collect()
        docs = spark.createDataFrame(left[name], DOCUMENTS)
    assert not [r for r in left["toxicity"] if "blarg" in (r.text or "")] and len(left["toxicity"]) > 120
    ids = [r.doc_id for r in left["near duplicates"]]
    assert ids.count(0) == 1 and 302 not in ids and 5 in ids
    assert any(r.doc_id is None for r in left["near duplicates"])


def test_the_whole_run_encodes_the_mix(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert found and all(len(r.ids) == r.n_pieces > 0 for r in found)
    assert {r.doc_id for r in found} & set(range(200, 240)) == set()


def test_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
