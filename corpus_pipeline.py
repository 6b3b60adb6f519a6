"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's documents. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vhostwatch.llm import decontaminate, language, line_dedup, packing, simhash
from vhostwatch.llm.jobs import read
from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; models come from the labelled documents."""
    return language.drop_unidentified(docs, language.train(read(spark, sf_dir, "documents")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten or more documents share."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with close fingerprints."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
