"""Rule-based quality filtering: compute a ledger of metrics once, then apply any number of policies.

The ledger has one row per document, with its metrics and one failure bit per rule. A policy is a
bitmask over those bits, so switching policies or ablating a rule never rescans the text.
Everything is a Spark expression, and building the ledger requires no shuffle.

A null text has no words. Every input row gets its own ledger row, including duplicates and null
ids, and empty input gives an empty ledger. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    count_matches,
    non_blank_lines,
    with_columns_evaluated_once,
    words,
)
from tillroll.sources.parquet_files import parquet_writer

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A check on a document's metrics. Never reuse a bit: stored ledgers depend on its meaning."""

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass, with a version that results can reference."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def keeps(self) -> Column:
        """Return whether a ledger row passes every rule in the policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "short_words", "word_chars < 3 * n_words"),
    Rule(5, "long_words", "word_chars > 12 * n_words"),
    Rule(6, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(7, "few_letters", "100 * n_non_letters > 40 * word_chars"),
)
BASE_POLICY = Policy(1, RULES[:2])
PROSE_POLICY = Policy(2, RULES[:8])
POLICIES = (BASE_POLICY, PROSE_POLICY)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts that are the only inputs to the rules.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    tokenized = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        words=words("text"),
        lines=non_blank_lines("text"),
    )
    with_ngrams = with_columns_evaluated_once(
        tokenized, windows=_sorted_ngrams(F.col("words"))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches(SYMBOL_PATTERN, "text"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": count_matches(r"\p{Lu}", "text"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]", "text"),
    }
    return with_ngrams.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the metrics and ``failure_bits`` of every document."""
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62")
    failure_bits = F.lit(0).cast("long")
    for rule in rules:
        failure_bits = failure_bits.bitwiseOR(
            F.when(F.expr(rule.fails_when), rule.mask).otherwise(0)
        )
    return compute_metrics(docs).withColumn("failure_bits", failure_bits)


def store_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the ledger as Parquet to ``path``, which must not exist yet, and read it back."""
    ledger = build_ledger(docs, rules)
    parquet_writer(ledger).save(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` to the ledger for the given policy."""
    failed_rules = (
        F.when(_fails_any_rule(rule.mask), rule.name) for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy.

    ``n_failed`` documents fail the rule. ``n_regained`` of them, with ``words_regained`` words,
    fail no other rule in the policy; removing the rule would keep ``n_kept_without`` documents.
    ``implied_bits`` is the mask of rules that all failing documents fail, or null if none fail.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    ablations = (
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.mask).cast("long").alias("own"),
            F.lit(policy.mask & ~rule.mask).cast("long").alias("others"),
        )
        for policy in policies
        for rule in policy.rules
    )
    fails_rule = _fails_any_rule(F.col("own"))
    passes_others = ~_fails_any_rule(F.col("others"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", fails_rule).alias("n_failed"),
            sum_if("n_docs", fails_rule & passes_others).alias("n_regained"),
            sum_if("n_words", fails_rule & passes_others).alias("words_regained"),
            sum_if("n_docs", passes_others).alias("n_kept_without"),
            F.bit_and(F.when(fails_rule, F.col("failure_bits"))).alias("implied_bits"),
        )
    )


def _fails_any_rule(mask: Column | int) -> Column:
    return F.col("failure_bits").bitwiseAND(mask) != 0


def _sorted_ngrams(words: Column) -> Column:
    """Return all n-grams as (``phrase``, ``start``) structs, sorted so duplicates are adjacent."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )

    def build_ngram(first_word: Column, start: Column) -> Column:
        next_words = (F.get(words, start + offset) for offset in range(1, WINDOW_WORDS))
        return F.struct(
            F.concat_ws(" ", first_word, *next_words).alias("phrase"),
            start.alias("start"),
        )

    return F.sort_array(F.transform(first_words, build_ngram))


def _count_words_in_repeats(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ngrams, index - 1)
        next_ngram = F.get(ngrams, index + 1)
        return (ngram.phrase == prev_ngram.phrase) | (ngram.phrase == next_ngram.phrase)

    covered_positions = F.transform(
        F.filter(ngrams, is_duplicate),
        lambda ngram: F.array(
            *(ngram.start + offset for offset in range(WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
