"""Remove lines that repeat across documents, with built-in functions only.

Line hashes are range-partitioned with a secondary sort by document and
position, so one pass over each sorted partition sees first occurrences in
order and a line found in a third of all documents still spreads over many
tasks. The operator returns compressed keep bitmaps, not text; ``apply_keep``
cuts the texts with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vhostwatch.session import new_run_dir
from vhostwatch.sinks.tables import write_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def text_lines(text: str = "text") -> Column:
    """All lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_keep_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to keep: ``doc_id, keep`` for documents that lose lines.

    A line's key is the line without blanks at both ends, A-Z lower-cased.
    Keys of at least ``min_chars`` characters found in at least
    ``min_documents`` documents are dropped everywhere, or everywhere but at
    their first occurrence (by document, then position) with ``keep_first``.
    ``keep`` is compressed: it lists ``(word, bits)`` only for those words of
    64 lines that lose any; a set bit keeps its line. A document whose row is
    repeated counts once. Documents that keep all lines have no row.
    """
    folder = new_run_dir(docs.sparkSession, "line-dedup")
    keys = F.transform(text_lines(), lambda x: F.btrim(F.translate(x, UPPER, LOWER), F.lit(BLANKS)))
    lines = (docs.select("doc_id", F.posexplode(keys).alias("pos", "key"))
             .where(F.length("key") >= max(min_chars, 1))
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     "doc_id", "pos"))
    lines = write_table(lines, f"{folder}/lines")
    ordered = (lines.repartitionByRange("h1", "h2", "doc_id")
               .sortWithinPartitions("h1", "h2", "doc_id", "pos"))
    in_document = Window.partitionBy("h1", "h2", "doc_id").orderBy("pos")
    firsts = ordered.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    frequent = write_table(
        firsts.groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"),
             F.min(F.struct("doc_id", "pos")).alias("first"))
        .where(F.col("documents") >= min_documents).select("h1", "h2", "first"),
        f"{folder}/frequent")
    dropped = lines.join(frequent, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(F.struct("doc_id", "pos") != F.col("first"))
    words = (dropped.groupBy("doc_id", F.expr("pos div 64").cast("int").alias("word"))
             .agg(F.expr("~bit_or(shiftleft(1L, pos % 64))").alias("bits")))
    return words.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits")))
                                       .alias("keep"))


def apply_keep(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the remaining lines), ``n_lines`` and ``n_dropped``.

    Clashing names among the other columns of ``docs`` are overwritten.
    """
    bits = F.map_from_entries(F.coalesce("keep", F.array().cast("array<struct<word:int,bits:bigint>>")))
    marked = (docs.join(bitmaps.select(F.col("doc_id").alias("_doc"), "keep"),
                        F.col("doc_id") == F.col("_doc"), "left")
              .withColumn("_lines", text_lines()).withColumn("_bits", bits)
              .withColumn("_words", F.transform(
                  F.sequence(F.lit(0), F.expr("cast((size(_lines) - 1) div 64 as int)")),
                  lambda w: F.coalesce(F.element_at("_bits", w), F.lit(-1).cast("bigint")))))
    kept = F.expr("filter(_lines, (x, i) -> (shiftright(_words[i div 64], i % 64) & 1) = 1)")
    return (marked.withColumn("_kept", kept)
            .withColumn("kept", F.when(F.col("keep").isNull(), F.coalesce("text", F.lit("")))
                        .otherwise(F.array_join("_kept", "\n")))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", (F.size("_lines") - F.size("_kept")).cast("long"))
            .drop("_doc", "keep", "_lines", "_bits", "_words", "_kept"))


def line_dedup_report(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Per document its line counts and the digest of what remains."""
    docs = docs.select("doc_id", "text")
    return apply_keep(docs, line_keep_bitmaps(docs, min_documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256)
        .alias("kept_sha256"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """The documents without their repeated lines; ``n_chars`` follows the text.

    All other columns keep their values, whatever their names. A null text
    stays null; a document without any line left has an empty text.
    """
    others = [c for c in docs.columns if c != "text"]
    texts = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    kept = apply_keep(texts, line_keep_bitmaps(docs.select("doc_id", "text"), min_documents))
    has_text, row = F.col("text").isNotNull(), F.col("row")
    return kept.select(*[F.when(has_text, F.col("kept")).alias(c) if c == "text" else
                         F.when(has_text, F.length("kept")).otherwise(row[c]).cast("long").alias(c)
                         if c == "n_chars" else row[c].alias(c) for c in docs.columns])
