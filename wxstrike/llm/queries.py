"""Corpus jobs over the stored tables: each takes the session and the folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstrike.llm import byte_pairs, centroid_clusters, main_text, mixing, near_duplicates, quality_rules, quality_svm, repeated_bytes, sentencepiece, top_k, toxicity
from wxstrike.llm.learning import remainder
from wxstrike.sources.tables import table_path


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is never learned from."""
    docs, held = read(spark, tables, "documents"), remainder("doc_id", 5) == 0
    scored = toxicity.toxicity(docs, read(spark, tables, "labels"), ~held)
    return scored.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "score", "predicted", "passages")


def classify_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a third of the labelled ones is never learned from."""
    docs, held = read(spark, tables, "documents"), remainder("doc_id", 3) == 1
    scored = quality_svm.quality(docs, read(spark, tables, "labels"), ~held)
    return scored.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "score", "predicted")


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, base verdict and final verdict of the quality rules for every document."""
    judged = quality_rules.quality_rules(read(spark, tables, "documents"), read(spark, tables, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "quality")


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The component of near duplicates that each document belongs to, and which one of it stays."""
    return near_duplicates.near_duplicates(read(spark, tables, "documents"))


def remove_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document once passages that stand elsewhere too are cut out."""
    cut = repeated_bytes.remove_repeated_bytes(read(spark, tables, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.taken_words(mixing.mix_sources(read(spark, tables, "documents")))


def piece_model() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece numbers of every document, and whether decoding them gives the text back."""
    model = piece_model()
    both = sentencepiece.decode(sentencepiece.encode(read(spark, tables, "documents"), model), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k.top_k(read(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    return main_text.main_text(read(spark, tables, "pages"))


def byte_pair_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_byte_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token numbers and of the text that they decode to."""
    vocabulary = byte_pair_vocabulary()
    both = byte_pairs.decode(byte_pairs.encode(read(spark, tables, "documents"), vocabulary), vocabulary)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def cluster_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, with how tight it and the whole clustering are."""
    found, centroids = centroid_clusters.clusters(read(spark, tables, "embeddings"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row per cluster
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    each = spark.createDataFrame([(i, inertia[i], sum(inertia.values()), digest(centroids[i])) for i in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
