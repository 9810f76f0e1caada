import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    table,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.mixing import (
    ANY,
    MixtureConfig,
    compute_leaf_budgets,
    mix_documents,
    select_mixture,
)
from tillroll.llm.shuffled_order import with_exclusive_prefix_sum


def reference_budgets(supply: dict, config: MixtureConfig) -> dict:
    """Allocate by weight, cap at capacity and redistribute the excess, using exact fractions."""

    def get_weight(path):
        return Fraction(
            config.weights.get(path, config.weights.get((ANY, *path[1:]), 1))
        )

    def get_children(path):
        child_paths = {
            leaf[: len(path) + 1] for leaf in supply if leaf[: len(path)] == path
        }
        return {child for child in child_paths if get_weight(child)}

    def get_capacity(path):
        return supply.get(path, 0) * config.max_epochs or sum(
            map(get_capacity, get_children(path))
        )

    def allocate(path, budget):
        if path in supply:
            return {path: budget}
        allocations = dict.fromkeys(get_children(path), Fraction(0))
        while remaining := budget - sum(allocations.values()):
            unsaturated = [
                child
                for child in allocations
                if allocations[child] < get_capacity(child)
            ]
            for child in unsaturated:
                increment = (
                    remaining * get_weight(child) / sum(map(get_weight, unsaturated))
                )
                allocations[child] = min(
                    allocations[child] + increment, get_capacity(child)
                )
        return {
            leaf: n
            for child in allocations
            for leaf, n in allocate(child, allocations[child]).items()
        }

    target_tokens = (
        sum(supply.values()) if config.total_tokens is None else config.total_tokens
    )
    return allocate((), min(target_tokens, get_capacity(())))


def collect_budgets(spark, supply: dict, config: MixtureConfig) -> dict:
    leaves_df = table(spark, "path array<string>, supply long", supply.items())
    return {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(leaves_df, config).collect()
    }


def assert_close(actual: dict, expected: dict):
    assert sum(actual.values()) == sum(expected.values())
    assert all(abs(actual.get(leaf, 0) - n) <= 3 for leaf, n in expected.items())


def test_redistributes_shortfall_to_siblings_before_other_branches(spark):
    supply = {("web", "en", "a"): 10, ("web", "en", "b"): 900, ("web", "de", "a"): 900}
    supply |= {("books", "en", "c"): 20, ("books", "de", "c"): 400}
    config = MixtureConfig(total_tokens=400, max_epochs=1)
    assert collect_budgets(spark, supply, config) == dict(
        zip(supply, [10, 90, 100, 20, 180])
    )
    larger_config = replace(config, total_tokens=1000)
    assert collect_budgets(spark, supply, larger_config) == dict(
        zip(supply, [10, 280, 290, 20, 400])
    )


@pytest.mark.parametrize("total", [0, 7, 20_011, None, 10**12])
def test_budgets_match_reference_allocation(spark, total):
    rng = random.Random(1)
    leaves = [
        (d, lang, s)
        for d in "wxyz"
        for lang in ("en", "de", None)
        for s in ("a", "b", None)
    ]
    supply = {leaf: rng.choice([3, 200, 5000]) for leaf in rng.sample(leaves, 28)}
    weights = {("w",): 5, ("x",): 0, ("y",): 0.3, (ANY, "en"): 3, ("y", "en"): 0.1}
    weights["z", "de", "a"] = 0
    config = MixtureConfig(weights, total_tokens=total, max_epochs=3)
    assert_close(
        collect_budgets(spark, supply, config), reference_budgets(supply, config)
    )


def test_exclusive_prefix_sum_matches_window_sum(spark):
    df = spark.range(3000).select("id", (F.col("id") % 3 > 0).alias("hot"))
    sort_key = F.xxhash64("id")
    amount = F.col("id") % 7
    expected_sum = (
        F.sum(amount).over(Window.partitionBy("hot").orderBy(sort_key)) - amount
    )
    assert to_multiset(
        with_exclusive_prefix_sum(df, "hot", sort_key, ["id"], amount)
    ) == to_multiset(df.select("*", expected_sum))


def test_leaf_samples_full_epochs_then_seeded_prefix(spark):
    docs = make_documents_df(spark, ["ten words " * 5] * 100)
    config = MixtureConfig(total_tokens=2255, max_epochs=4)
    sampled_rows = (
        select_mixture(docs, config).select("doc_id", "epoch", "n_taken").collect()
    )
    expected = {(0, 10): 100, (1, 10): 100, (2, 10): 25, (2, 5): 1}
    assert Counter((row.epoch, row.n_taken) for row in sampled_rows) == expected

    def collect_sampled_keys(**overrides):
        mixture_df = select_mixture(docs.repartition(5), replace(config, **overrides))
        return set(mixture_df.select("doc_id", "epoch").collect())

    sampled_keys = {row[:2] for row in sampled_rows}
    assert sampled_keys < collect_sampled_keys(
        total_tokens=2500
    ) and sampled_keys != collect_sampled_keys(seed=1)


def test_returns_edge_case_rows_unchanged_once_per_epoch(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "en"),
        (1, "w " * 50_000),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, (2, None), (3, " ")])
    )
    mixture_df = mix_documents(docs, MixtureConfig(total_tokens=10**9, max_epochs=2))
    non_blank_df = docs.filter(F.trim("text") != "")
    assert mixture_df.dtypes == docs.dtypes and to_multiset(mixture_df) == to_multiset(
        non_blank_df.union(non_blank_df)
    )


def test_handles_empty_input_and_rejects_negative_weight(spark):
    assert select_mixture(make_documents_df(spark, []), MixtureConfig()).count() == 0
    with pytest.raises(ValueError):
        MixtureConfig({("web",): -1})


def test_query_matches_reference_leaf_budgets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    config = queries.MIXTURE_CONFIG
    supply = Counter()
    sampled_tokens = Counter()
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        leaf = config.domains.get(doc.source, "web"), doc.lang, doc.source
        supply[leaf] += len(split_words(doc.text))
    for row in queries.source_mixture(spark, data_dir).collect():
        sampled_tokens[row.domain, row.lang, row.source] += row.n_taken
    assert_close(sampled_tokens, reference_budgets(supply, config))
