"""The operators of this package applied to a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and covers the whole table it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vhostwatch.llm import (decontaminate, language, line_dedup, neighbours, ngram_score, packing,
                            quality_rules, repeats, shards, simhash, vector_codes, whitening)
from vhostwatch.session import configure, new_run_dir, table_path
from vhostwatch.sinks.tables import write_table

BATCH_ROWS = "2000"  # rows per Arrow batch: texts are far longer than usual rows


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return decontaminate.contamination_report(read(spark, data_dir, "documents"),
                                              read(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under the corpus's own word sequences."""
    return ngram_score.score_documents(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal shards that keep copies together."""
    return shards.shard_report(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 4096 tokens."""
    return packing.pack(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.line_dedup_report(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that occurred before."""
    return repeats.repeat_report(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their four leading components, each with variance one.

    ``deviation`` is null where it exceeds a long.
    """
    found = whitening.whitened_components(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings compressed to sixteen bytes each."""
    return vector_codes.vector_codes(read(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measurements behind it.

    The ledger is written first, so policies can be compared without the texts.
    """
    ledger = write_table(quality_rules.rule_ledger(read(spark, data_dir, "documents")),
                         new_run_dir(spark, "quality_rules") + "/ledger")
    return quality_rules.apply_policy(ledger)
