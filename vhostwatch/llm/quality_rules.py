"""Quality rules kept as a ledger of bits, so that policies need no second look at texts.

Every rule is evaluated once per document. The ledger holds the measurements
and one bit for each rule that failed. A policy is a named set of rules: its
verdict is one bitwise test, and the effect of leaving a rule out is a count
over the few different bit patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\\x20\\x09-\\x0D]"

#: Rule name and the condition under which a document fails it. A rule's place
#: is its bit in stored ledgers: add new rules at the end and never reorder.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("capitals", "10 * n_capitals > 3 * word_chars"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)

#: Policy version and the rules it applies. Published versions never change.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "repeated_lines", "capitals"),
    3: tuple(name for name, _ in RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines",
            "n_repeat_words")


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it in ``body`` under ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words() -> str:
    """Words of ``words`` inside three-word windows that occur at least twice.

    Windows are compared by 64-bit hash; sorting puts equal ones side by side.
    """
    windows = ("sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> "
               "struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) AS h, i AS at)))")
    repeated = ("sort_array(transform(filter(wins, (x, k) -> x.h = get(wins, k - 1).h "
                "OR x.h = get(wins, k + 1).h), x -> x.at))")
    covered = (f"aggregate({repeated}, struct(0L AS n, 0 AS upto), (a, i) -> "
               "struct(a.n + i + 3 - greatest(i, a.upto) AS n, i + 3 AS upto), a -> a.n)")
    return _let(windows, "wins", covered)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, a bit for every failed rule.

    One row per row of ``docs``, repeated rows included; a null text has no
    words. Columns other than ``doc_id`` and ``text`` are ignored. Texts are
    read whole and never shuffled.
    """
    measures = {
        "n_words": "size(words)",
        "word_chars": "char_length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, '\\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words(),
    }
    words = f"filter(split(text, '{_SPACE}+'), w -> w <> '')"
    lines = r"filter(split(text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"
    # One expression per document: a second projection would copy the word lists.
    all_measures = ", ".join(f"bigint({e}) AS {n}" for n, e in measures.items())
    measured = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .select("doc_id", F.expr(_let(words, "words", _let(lines, "lines", f"struct({all_measures})")))
                        .alias("measured")).select("doc_id", "measured.*"))
    failures = F.lit(0).cast("bigint")
    for i, (_, failed) in enumerate(RULES):
        failures = failures.bitwiseOR(F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)))
    return measured.withColumn("failures", failures)


def mask(policy: int) -> int:
    """The bits of the rules in a policy."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def fails(policy: int) -> Column:
    """Whether a ledger's document fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) != 0


def ablations(ledger: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy does: ``rule, failed, failed_alone``.

    ``failed_alone`` counts the documents that only this rule removes, so they
    would be kept without it. Documents are first counted per bit pattern;
    there are at most as many patterns as sets of rules.
    """
    patterns = (ledger.select(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits"))
                .groupBy("bits").count())
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    return (patterns.select("bits", "count", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(count(hit).alias("failed"), count(F.col("bits") == F.col("r.bit")).alias("failed_alone")))


def apply_policy(ledger: DataFrame, policy: int = 2, base: int = 1) -> DataFrame:
    """The ledger with ``base_failed`` (fails policy ``base``) and ``kept`` (passes both)."""
    return (ledger.withColumn("base_failed", fails(base))
            .withColumn("kept", ~fails(base) & ~fails(policy)))
