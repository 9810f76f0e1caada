import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_multiset
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    find_repeated_spans,
    find_repeated_word_spans,
    table,
    with_conflicting_columns,
    without_spans,
)
from tillroll.llm import anchors, bwt, queries
from tillroll.llm.suffix_dedup import SearchConfig, find_repeats, strip_repeats

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=24).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def assert_matches_brute_force(spark, texts, config):
    actual = sorted(
        find_repeats(
            with_conflicting_columns(make_documents_df(spark, texts)), config
        ).collect()
    )
    expected = find_repeated_spans(texts, config.min_bytes)
    assert [list(map(tuple, row.spans)) for row in actual] == expected
    assert [row.kept for row in actual] == list(map(without_spans, texts, expected))


@settings(deadline=None, max_examples=200)
@given(SHARDS, st.integers(1, 30))
def test_bwt_merge_matches_full_sort_order_and_lcp(groups, depth):
    shards = [bwt.build_shard(strings) for strings in groups]
    merge_result = bwt.merge_transforms([shard.transform for shard in shards], depth)

    all_suffixes = []
    for strings, shard in zip(groups, shards):
        suffixes = [
            string[n : n + depth] for string in strings for n in range(len(string) + 1)
        ]
        all_suffixes += [suffixes[position] for position in shard.positions]
    merged = [all_suffixes[index] for index in merge_result.interleave]
    assert merged == sorted(all_suffixes)
    pairs = zip([b"", *merged], merged)
    assert merge_result.common_prefix.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairs
    ]


def test_repeated_intervals():
    starts, sizes = bwt.find_repeated_intervals(np.array([0, 3, 4, 2, 1, 3]), 3)
    assert (starts.tolist(), sizes.tolist()) == ([0, 4], [3, 2])


@settings(deadline=None)
@given(STRINGS, st.integers(1, 8), st.integers(0, 7))
def test_each_window_is_in_one_chunk_and_equal_windows_share_an_anchor(
    data, n_candidates, extra_bytes
):
    window_size = n_candidates + extra_bytes
    window_anchors = [
        (offset, anchor)
        for start, chunk, anchor in anchors.cut(data, window_size, n_candidates)
        for offset in range(start, start + len(chunk) - window_size + 1)
    ]
    assert [offset for offset, _ in window_anchors] == list(
        range(len(data) - window_size + 1)
    )
    distinct_pairs = {
        (data[offset : offset + window_size], anchor)
        for offset, anchor in window_anchors
    }
    assert len(distinct_pairs) == len(dict(distinct_pairs))


def test_edge_case_texts_and_repeats_at_length_threshold(spark):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    c = generate_text(3, 200)
    long_text = generate_text(4, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"1{a[:400]}2", f"3{a[:400]}4", f"5{b[:399]}6", f"7{b[:399]}8"),
        *(c[:300], c[300:600], c[:600]),
        *("z" * 400, "y" * 401, "ab" * 40_000, "é" * 150 + "è" + "é" * 150),
        *(long_text, long_text[32_500:33_100] + long_text[-400:]),
    ]
    assert_matches_brute_force(spark, texts, SearchConfig())


def test_skewed_anchors_are_resplit_without_losing_repeats(spark):
    passage = generate_text(1, 30, "ab")
    base = generate_text(2, 60)
    overlapping_texts = [
        generate_text(n, 9, "ab") + passage + generate_text(-n, 9, "abc")
        for n in range(3, 90)
    ]
    texts = (
        overlapping_texts
        + [apply_random_edits(base, seed, 2) for seed in range(60)]
        + [base] * 30
    )
    assert_matches_brute_force(
        spark, texts, SearchConfig(min_bytes=48, shard_bytes=150, merge_bytes=600)
    )


def test_merge_finds_duplicates_across_shards(spark):
    texts = [generate_text(1, 40), generate_text(1, 40), generate_text(2, 40)]
    assert_matches_brute_force(spark, texts, SearchConfig(min_bytes=48, shard_bytes=1))


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark):
    shared = generate_text(1, 10)
    duplicate_text = generate_text(2, 10)
    rows = [
        (1, f"a{shared}é1"),
        (None, f"b{shared}è2"),
        (1, "same id"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows + [(6, duplicate_text)] * 9000)
    )
    stripped_df = strip_repeats(docs, SearchConfig(min_bytes=20))
    assert stripped_df.dtypes == docs.dtypes
    assert to_multiset(stripped_df.select("doc_id", "text")) == to_multiset(
        [(1, "a1"), (None, "b2"), *rows[2:]]
    )


def test_empty_table(spark):
    assert find_repeats(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected, texts = [], [doc.text for doc in docs]
    for doc, spans, word_spans in zip(
        docs, find_repeated_spans(texts, 400), find_repeated_word_spans(texts, 51)
    ):
        n_bytes = len(doc.text.encode())
        retained = without_spans(doc.text, spans)
        digest = hashlib.sha256(retained).hexdigest()
        offsets = [0, *(offset for span in spans for offset in span), n_bytes]
        parts = (
            doc.text.encode()[start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        )
        text = "".join(part.decode(errors="ignore") for part in parts)
        passage_stats = sum(end - start for start, end in word_spans), len(word_spans)
        expected.append(
            (
                doc.doc_id,
                n_bytes,
                n_bytes - len(retained),
                len(spans),
                digest,
                text,
                *passage_stats,
            )
        )
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )


def test_query_returns_deduplicated_text(spark, tmp_path):
    # Synthetic text. "é" and "è" share a UTF-8 lead byte, so the second repeat ends mid-character.
    at_min = generate_text(1, 200)[:400]
    mid_char = generate_text(2, 200)[:399]
    below_min = generate_text(3, 200)[:399]
    unchanged = [f"5{below_min}6", f"7{below_min}8", generate_text(4, 200), "", None]
    texts = [
        f"1{at_min}2",
        f"3{at_min}4",
        at_min,
        f"a{mid_char}é!",
        f"b{mid_char}è?",
        *unchanged,
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = queries.repeated_passages(spark, str(tmp_path))
    columns = (
        "doc_id n_bytes n_removed n_spans kept_sha256 text n_passage_bytes n_passages"
    )
    assert result_df.columns == columns.split()
    rows = sorted(result_df.collect())
    assert [row.text for row in rows] == [
        "12",
        "34",
        "",
        "a!",
        "b?",
        *unchanged[:-1],
        "",
    ]
    assert [row.n_removed for row in rows] == [400] * 5 + [0] * 5
    assert rows[3].kept_sha256 == hashlib.sha256(b"a\xa9!").hexdigest()


def test_query_reports_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    # Synthetic text. The last passage has the minimum possible length for 51 words.
    words_51 = generate_text(1, 51)
    words_50 = generate_text(2, 50)
    shortest = " ".join(generate_text(3, 51).replace(" ", "")[:51])
    wrapped = words_51.replace(" ", "\r\n", 3)
    texts = [
        f"a {words_51} b",
        f"c {wrapped} d",
        f"e {words_50} f",
        f"g {words_50} h",
        shortest,
    ]
    texts += [f"{shortest} é {words_51}", generate_text(4, 200), None]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    expected_sizes = [len(words_51), len(wrapped), 0, 0, 101, 101 + len(words_51), 0, 0]
    assert [row.n_passage_bytes for row in rows] == expected_sizes
    assert [row.n_passages for row in rows] == [1, 1, 0, 0, 1, 2, 0, 0]
    assert [(row.n_removed, row.text) for row in rows] == [
        (0, text or "") for text in texts
    ]


def test_word_level_search_matches_brute_force_on_edge_cases_and_skewed_anchors(spark):
    passage = generate_text(1, 30, "ab")
    base = generate_text(2, 60, "aé😀\x00\xa0\x1f")
    long_text = generate_text(3, 34_000)
    overlapping_texts = [
        f"{generate_text(n, 9, 'ab')} {passage}\t{generate_text(-n, 9, 'abc')}"
        for n in range(4, 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *(apply_random_edits(base, seed, 2) for seed in range(30)),
        *(base, base, base.replace(" ", "\x0b\x0c ")),
        *("z " * 12, "y " * 13, "a b " * 500, "c  c\n" * 40),
        *(long_text, " ".join(long_text.split()[32_760:32_790])),
    ]
    config = SearchConfig(min_words=12, shard_bytes=150, merge_bytes=600)
    actual = sorted(find_repeats(make_documents_df(spark, texts), config).collect())
    assert [list(map(tuple, row.spans)) for row in actual] == find_repeated_word_spans(
        texts, 12
    )


def test_strip_repeats_at_word_level(spark):
    rows = [
        (1, "a x y z b"),
        (None, "x\ny  z c"),
        (1, "x y zz"),
        (4, None),
        *[(5, "p q r")] * 2,
    ]
    stripped_df = strip_repeats(
        table(spark, DOCUMENT_SCHEMA, rows), SearchConfig(min_words=3)
    )
    assert to_multiset(stripped_df.select("doc_id", "text")) == to_multiset(
        [(1, "a  b"), (None, " c"), *rows[2:4]]
    )
