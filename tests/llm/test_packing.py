from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.columns import word_count
from tillroll.llm.packing import fill_batches, find_optimal_buckets, plan_batches
from tillroll.llm.tokens import Vocabulary


def total_padding(histogram, bucket_lengths):
    return sum(
        n * (min(b for b in bucket_lengths if b >= size) - size)
        for size, n in histogram.items()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**6), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    bucket_lengths = find_optimal_buckets(histogram, n_buckets)
    assert len(bucket_lengths) <= n_buckets
    assert total_padding(histogram, bucket_lengths) == min(
        total_padding(histogram, [*c, max_length]) for c in candidates
    )


def test_assigns_each_token_once_within_batch_budget(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        *(generate_text(n, n % 70) for n in range(200)),
    ]
    texts += ["hot " * 9] * 150
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (3, "one"),
        (3, "another text"),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    options = {"max_length": 32, "n_buckets": 4, "batch_tokens": 100}
    plan = plan_batches(docs, word_count("text"), **options).collect()

    token_counts = [(doc_id, len(split_words(text))) for doc_id, text in rows]
    sequences = [
        (doc_id, start, min(32, n - start))
        for doc_id, n in token_counts
        for start in range(0, n, 32)
    ]
    assert to_multiset(
        [(r.doc_id, r.token_start, r.n_tokens) for r in plan]
    ) == to_multiset(sequences)
    histogram = Counter(r.n_tokens for r in plan)
    assert sum(r.n_padding for r in plan) == total_padding(
        histogram, find_optimal_buckets(histogram, 4)
    )

    slots_by_batch = defaultdict(list)
    for row in plan:
        slots_by_batch[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 100
        assert (
            len(slots) == 100 // length or (batch_id + 1, length) not in slots_by_batch
        )

    assert to_multiset(
        plan_batches(docs.repartition(5), word_count("text"), **options)
    ) == to_multiset(plan)
    assert to_multiset(
        plan_batches(docs, word_count("text"), **options, seed=1)
    ) != to_multiset(plan)


def test_filled_batches_preserve_document_tokens(spark):
    vocabulary = Vocabulary(spark)
    whitespace_text = "It's  two,\n three \n\n 'll \x1c <|endoftext|>\u3000 end  "
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            whitespace_text,
            f" {whitespace_text}",
            generate_text(1, 90),
            generate_text(1, 90),
        ],
    )
    expected = dict(docs.select("doc_id", vocabulary.ids("text")).collect())
    plan_df = plan_batches(
        docs, vocabulary.count("text"), 40, n_buckets=3, batch_tokens=120
    )
    batches_df = fill_batches(
        docs, plan_df, vocabulary.ids("text"), pad_id=vocabulary.size
    )
    batches = dict(batches_df.select("batch_id", "input_ids").collect())

    reconstructed = {doc_id: [] for doc_id in expected}
    for row in plan_df.orderBy("token_start").collect():
        token_ids = batches[row.batch_id][row.slot]
        assert token_ids[row.n_tokens :] == [vocabulary.size] * row.n_padding
        reconstructed[row.doc_id] += token_ids[: row.n_tokens]
    assert reconstructed == expected


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert plan_batches(make_documents_df(spark, []), word_count("text")).count() == 0
    with pytest.raises(ValueError):
        plan_batches(
            make_documents_df(spark, []),
            word_count("text"),
            max_length=10,
            batch_tokens=9,
        )


def test_query_packs_all_tokens_with_low_padding_overhead(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    (total_tokens,) = (
        docs.select(F.size(Vocabulary(spark).ids("text")).alias("n"))
        .agg(F.sum("n"))
        .first()
    )
    plan_df = queries.packed_batches(spark, data_dir)
    packed_tokens, padding_tokens = plan_df.agg(
        F.sum("n_tokens"), F.sum("n_padding")
    ).first()
    assert packed_tokens == total_tokens and padding_tokens < 0.06 * total_tokens
