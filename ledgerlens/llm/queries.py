"""Queries that apply the text operators to the stored tables.

Each takes (spark, tables_dir) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe, clustering, decontamination, html, jaccard, linededup, mixing, quality, resampling, substrings, topk, toxicity,
)
from ledgerlens.model import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document taken into a mix of all sources by weight."""
    return mixing.mix_plan(read_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return html.extract_main_text(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = topk.quantized(read_table(spark, tables_dir, "embeddings"))
    return topk.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return linededup.dedup_lines(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of similar documents that each document belongs to."""
    return jaccard.link_similar(read_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when each repeated 200-byte string is cut out."""
    return substrings.remove_repeats(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every stored vector with 64 finite components, with the spread of its cluster."""
    return clustering.with_inertia(*clustering.cluster_vectors(clustering.usable_vectors(read_table(spark, tables_dir, "embeddings"))))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark texts, and the rank of those drawn."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    The ranks come from ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
