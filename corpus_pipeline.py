"""Clean a text corpus and encode it: toxic texts go, near duplicates and repeated passages go, sources are mixed.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it left, and the
folder of tables, from which only the toxicity step reads: the labels it learns from.

Documents without an id or a source pass like any others, except that repeated rows leave one copy. One without text
holds nothing to mix and leaves with the steps that cut and mix texts. Without documents every step gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstrike.llm import mixing, near_duplicates, repeated_bytes, sentencepiece, toxicity
from wxstrike.llm.queries import piece_model, read
from wxstrike.sources.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    return toxicity.drop_toxic(docs, read(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, which agree to 80 percent or more."""
    return near_duplicates.drop_near_duplicates(docs, 80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without their passages that also stand elsewhere; one that is left without text goes."""
    return repeated_bytes.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of documents that a mix of all sources takes, each as often as it takes it."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id and piece numbers of every text."""
    return sentencepiece.encode(docs, piece_model()).select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All steps over the documents; each result is stored and read again as the next step's input."""
    store, docs = Store.fresh(spark, "corpus"), read(spark, tables, "documents")
    for name, step in STAGES:
        docs = store.replace(step(spark, docs, tables), name.replace(" ", "_"))
    return docs
