"""The corpus pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read back as the next stage's documents. All stages but
the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, jaccard, linededup, mixing, toxicity
from ledgerlens.llm.storage import stored
from ledgerlens.model import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity network rejects."""
    return toxicity.remove_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds; documents of which nothing is left go."""
    return linededup.remove_repeated_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.keep_one_of_similar(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark text."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
