"""Search file texts for any number of literal signatures at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vhostwatch.sinks.tables import write_table

RULES_PER_SCAN = 500_000
CHARS_PER_SCAN = 32 << 20
_FOUND = "rule string, server string, path string, line int"


def _search(rules):
    """A function that finds the broadcast ``rules`` in batches of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for rule in rules.value:
            automaton.add_word(rule, rule)
        automaton.make_automaton()
        for batch in batches:
            found = [[], [], [], []]
            for server, path, text in zip(*(batch.column(c).to_pylist() for c in ("server", "path", "content"))):
                first: dict[str, int] = {}
                for end, rule in automaton.iter(text):
                    first.setdefault(rule, end + 1 - len(rule))
                lines, at = 1, 0
                for rule, start in sorted(first.items(), key=lambda hit: hit[1]):
                    lines, at = lines + text.count("\n", at, start), start
                    for column, value in zip(found, (rule, server, path, lines)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, pa.int32() if i == 3 else pa.string()) for i, v in enumerate(found)],
                names=["rule", "server", "path", "line"])
    return run


def signature_hits(files: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """Every rule in every PHP file that contains it, with the line of its first occurrence.

    ``rules`` has a column ``rule`` of literal texts; null and empty ones are
    no rules. All rules are looked for in one pass over a text, by an automaton
    whose speed doesn't depend on their number. Rule tables that would not fit
    a worker's memory are cut into blocks of bounded size, one scan each.
    Repeated files count once. Results are written below ``folder``.
    """
    spark = files.sparkSession
    rules = write_table(rules.select("rule").filter("rule <> ''").distinct(), f"{folder}/rules")
    count, chars = rules.agg(F.count("*"), F.coalesce(F.sum(F.length("rule")), F.lit(0))).first()
    php = files.filter((F.col("kind") == "file") & F.col("path").endswith(".php")
                       & F.col("content").isNotNull()).select("server", "path", "content")
    blocks = 1 + max(2 * count // RULES_PER_SCAN, 2 * chars // CHARS_PER_SCAN)
    found = []
    for i in range(blocks if count else 0):
        mine = rules.filter(F.pmod(F.xxhash64("rule"), F.lit(blocks)) == i)
        block = spark.sparkContext.broadcast([r.rule for r in mine.select("rule").collect()])
        path = f"{folder}/hits-{i}"
        write_table(php.mapInArrow(_search(block), _FOUND), path)
        found.append(path)
    hits = spark.read.schema(_FOUND).parquet(*found) if found else spark.createDataFrame([], _FOUND)
    return hits.distinct()


# The search runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
