import numpy as np
import pytest

from tests.helpers import to_multiset
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    get_shingles,
    find_similarity_components,
    table,
    with_conflicting_columns,
)
from tillroll.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from tillroll.llm.sketching import SimilarityConfig, compute_sketch


def assert_matches_brute_force(result, texts: dict, threshold_pct: int):
    expected = [
        (doc_id, len(get_shingles(texts[doc_id])), root, doc_id == root)
        for doc_id, root in find_similarity_components(texts, threshold_pct).items()
    ]
    assert to_multiset(
        result.select("doc_id", "n_shingles", "component_id", "kept")
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", [1, 2, 30, 5000])
def test_sketch_fills_all_bins_and_union_is_elementwise_minimum(size):
    a, b = np.random.default_rng(size).integers(2**64, size=(2, size), dtype=np.uint64)
    assert (compute_sketch(a, 128) >> np.uint64(32)).max() < 2 * 128
    assert (
        compute_sketch(np.append(a, b), 128)
        == np.minimum(compute_sketch(a, 128), compute_sketch(b, 128))
    ).all()


@pytest.mark.parametrize("size", [4, 400])
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_independent_hashes(size):
    unions = np.random.default_rng(0).integers(2**64, size=(300, size), dtype=np.uint64)
    pairs = ((union[size // 4 :], union[: -size // 4]) for union in unions)
    estimates = [
        np.mean(compute_sketch(a, 128) == compute_sketch(b, 128)) for a, b in pairs
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.std(estimates) <= 1.1 * np.sqrt(0.25 / 128)


@pytest.mark.parametrize("threshold", [0.2, 0.8, 0.85, 1.0])
def test_lsh_bands_meet_target_miss_rate(threshold):
    config = SimilarityConfig(threshold)
    assert (1 - threshold**config.band_width) ** config.n_bands <= config.miss_rate


def test_handles_edge_case_texts_transitive_matches_and_borderline_pairs(spark):
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    words = generate_text(3, 104).split()
    edit_chain = [base_text, apply_random_edits(base_text, 1, 1)]
    for seed in range(2, 7):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 1))
    # The prefix shares 85 of the full text's 100 shingles, and the suffix shares 84.
    borderline = [" ".join(words), " ".join(words[:89]), " ".join(words[-88:])]
    variants = [
        "ONE",
        "one\n",
        "İéß 😀 ΣΑΣ",
        "a b",
        "b a",
        "w " * 5,
        "w " * 900,
        "w " * 4,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain[::-1],
        *borderline,
        *variants,
        long_text,
        apply_random_edits(long_text, 1, 9),
    ]

    result = near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts)),
        SimilarityConfig(0.85),
    )
    assert_matches_brute_force(result, dict(enumerate(texts)), 85)


def test_skewed_buckets_preserve_all_matches(spark):
    """Use tiny blocks so duplicates and a shared passage exercise every hot-bucket code path."""
    base_text = generate_text(1, 150)
    passage = generate_text(2, 150)
    duplicates = [
        apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(120)
    ] + [base_text] * 40
    overlapping_texts = [
        f"{passage} {generate_text(seed, 22)}" for seed in range(10, 130)
    ]
    texts = (
        duplicates
        + overlapping_texts
        + [apply_random_edits(text, 1, 2) for text in overlapping_texts[:15]]
    )

    result = near_duplicates(make_documents_df(spark, texts), block_shingles=900)
    assert_matches_brute_force(result, dict(enumerate(texts)), 80)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 80)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (None, "no id"),
        (8, None),
        (-9, None),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, (3, "this"), (3, "or that")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [-9, 3, 5, 8]


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents_df(spark, [])).count() == 0
