"""Quality rules for text, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule; a policy is a set of rules, so applying another
version of it, or asking what a single rule costs, reads the small ledger and
never the texts again.  Everything is built from SQL functions on single rows:
no text is shuffled and no Python worker is started.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of consecutive words in the windows that are searched for repeats.
WINDOW_WORDS = 8

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")

# Rules and the condition under which a document fails each.  A rule's place is its bit
# in stored ledgers: add new rules at the end and never reorder them.
RULES = {
    "few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "many_exclamations": "2 * n_exclamations > n_words",
}

# Versions of the acceptance policy: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}
CURRENT_POLICY = "v2"


def _repeated_window_words(words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that occur more than once in the row's ``_words``.

    Windows are compared by 64-bit hashes, which are joined from hashes of one, two
    and four words.  Rows whose hashes all differ, nearly all of a clean corpus,
    stop there; for the others the repeated places are found by sorting.
    """
    hashed = words.withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
    width = 1
    while width < WINDOW_WORDS:
        later = F.slice("_h", F.lit(width + 1), F.size("_h"))
        hashed = hashed.withColumn("_h", F.zip_with("_h", later, lambda a, b: F.xxhash64(a, b)))
        width *= 2
    whole = F.slice("_h", F.lit(1), F.greatest(F.size("_h") - (WINDOW_WORDS - 1), F.lit(0)))
    windows = hashed.withColumn("_h", whole)
    repeats = F.when(F.size(F.array_distinct("_h")) < F.size("_h"), F.col("_h"))
    placed = windows.withColumn("_h", repeats).withColumn(
        "_h", F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    equal = F.zip_with("_h", F.slice("_h", F.lit(2), F.size("_h")),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = placed.withColumn("_h", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda e: e.isNotNull())))))
    # A window covers its words up to the next repeated window; the last one covers all of them.
    covered = F.zip_with("_h", F.slice("_h", F.lit(2), F.size("_h")), lambda a, b: F.least(F.lit(WINDOW_WORDS), b - a))
    total = F.aggregate(covered, F.lit(0), lambda s, x: s + x)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("_h")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and the measurements.

    Words are runs without ASCII white space.  A null text counts as an empty one: all
    measurements are 0.  Repeated rows and null keys are measured like any others, and
    other columns of ``docs`` are not read.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.col(key), body.alias("_text"))
    words = F.array_remove(F.split("_text", "[ \t-\r]+"), "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \t-\r]"))
    split = texts.select(key, "_text", words.alias("_words"), lines.alias("_lines"))
    size = F.length("_text")
    counted = split.select(
        key, "_words",
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        (size - F.length(F.regexp_replace("_text", "[#*$%&|<>]+", ""))).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.size("_lines").alias("n_lines"),
        F.length(F.regexp_replace("_text", r"\P{Lu}+", "")).alias("n_capitals"),
        (size - F.length(F.replace("_text", F.lit("!"), F.lit("")))).alias("n_exclamations"),
    )
    return _repeated_window_words(counted).select(key, *[F.col(m).cast("long").alias(m) for m in MEASUREMENTS])


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text",
           rules: Mapping[str, str] = RULES) -> DataFrame:
    """Measurements of every document and ``failures``, with bit k set where it fails rule k."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = F.lit(0).cast("long")
    for place, condition in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, key, text).withColumn("failures", bits)


def policy_mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    places = {name: place for place, name in enumerate(rules)}
    return sum(1 << places[name] for name in set(policy))


def fails(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) != 0


def ablations(entries: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
              rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule costs under each policy, from the ledger alone.

    ``rejected`` counts the documents the policy rejects, ``failed`` those that fail the
    rule, and ``only_this_rule`` those that would be kept without it.  Documents are
    first counted per combination of failures, so a few rows a task are shuffled.
    """
    asked = [(version, name, policy_mask(policy, rules), policy_mask([name], rules))
             for version, policy in policies.items() for name in policy]
    cases = F.array(*[
        F.struct(F.lit(v).alias("policy"), F.lit(n).alias("rule"), F.lit(m).cast("long").alias("mask"),
                 F.lit(b).cast("long").alias("bit")) for v, n, m, b in asked])
    combined = entries.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    failed = F.col("failures").bitwiseAND(F.col("c.mask"))

    def documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    return combined.select("failures", "n", F.explode(cases).alias("c")).groupBy("c.policy", "c.rule").agg(
        documents(failed != 0).alias("rejected"),
        documents(failed.bitwiseAND(F.col("c.bit")) != 0).alias("failed"),
        documents(failed == F.col("c.bit")).alias("only_this_rule"))
