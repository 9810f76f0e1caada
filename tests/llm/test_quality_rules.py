import random
from collections import Counter

import pytest

from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import quality_rules as rules


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a",
        "A",
        "b",
        "#|",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(1, 30_000, "ab"),
        "same\n" * 30_000,
    ]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    metrics_df = rules.compute_metrics(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    )
    expected = [(doc_id, *reference_base_counts(text)) for doc_id, text in rows]
    assert to_multiset(metrics_df.select(metrics_df.columns[:6])) == to_multiset(
        expected
    )


def test_each_failed_rule_sets_its_bit_and_filtering_depends_on_policy(spark, tmp_path):
    clean_text = generate_text(1, 60)
    # Apart from the clean baseline, each text deliberately violates exactly one rule.
    texts = {
        "": clean_text,
        "few_words": generate_text(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "many_symbols": clean_text + "#" * 7,
        "repeated_lines": f"menu\n{clean_text}\nmenu",
        "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
        "long_words": clean_text.replace(" ", "abcdefghi "),
        "shouting": clean_text.upper(),
        "few_letters": generate_text(1, 60, "0123456789"),
    }
    ledger = rules.store_ledger(
        make_documents_df(spark, texts.values()), str(tmp_path / "ledger")
    )
    results = rules.apply_policy(ledger).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in results] == [
        (name, not name) for name in texts
    ]
    assert [row.failure_bits for row in results] == [
        0,
        *(rule.mask for rule in rules.RULES),
    ]
    base_rejected_df = rules.apply_policy(ledger, rules.BASE_POLICY).filter("NOT kept")
    assert to_multiset(
        base_rejected_df.select("doc_id", "policy_version")
    ) == to_multiset([(1, 1), (2, 1)])


def test_ablations_match_hand_computed_values(spark):
    rows = [(0b000, 1), (0b001, 10), (0b001, 20), (0b011, 300), (0b110, 4000)]
    ledger = table(spark, "failure_bits long, n_words long", rows)
    assert to_multiset(
        rules.compute_ablations(ledger, [rules.BASE_POLICY])
    ) == to_multiset(
        [
            (1, "few_words", 3, 2, 30, 3, 0b001),
            (1, "repeated_phrases", 2, 1, 4000, 2, 0b010),
        ]
    )


def test_ledger_avoids_shuffle_and_tokenizes_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    plan = get_executed_plan(
        rules.apply_policy(rules.build_ledger(docs)).filter("kept")
    )
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("sort_array") == 1
    )


def test_handles_empty_input_and_rejects_duplicate_rule_bit(spark):
    assert (
        rules.compute_ablations(
            rules.build_ledger(make_documents_df(spark, []))
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        rules.build_ledger(
            make_documents_df(spark, []), [*rules.RULES, rules.Rule(0, "again", "true")]
        )
