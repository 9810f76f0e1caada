import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    table,
    with_conflicting_columns,
)
from tillroll.llm import language_id, queries

# Training samples for two synthetic languages.
TRAINING_ROWS = [
    ("aba abba", "ab"),
    ("Baba", "ab"),
    ("Baba", "ab"),
    ("жук 😀 ba", "zh"),
]


def ngrams(text):
    padded = f" {text.lower()} "
    return [padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)]


def reference_posterior(text, n_buckets, smoothing=0.1):
    vocabulary = {gram for sample, _ in TRAINING_ROWS for gram in ngrams(sample)}
    scores = {}
    for language, n_docs in Counter(lang for _, lang in TRAINING_ROWS).items():
        counts = Counter(
            g
            for sample, lang in TRAINING_ROWS
            if lang == language
            for g in ngrams(sample)
        )
        total = counts.total() + smoothing * n_buckets
        likelihoods = (
            (counts[gram] + smoothing) / total
            for gram in ngrams(text)
            if gram in vocabulary
        )
        scores[language] = n_docs * math.prod(likelihoods)
    best_language = max(scores, key=scores.get)
    return best_language, pytest.approx(
        scores[best_language] / sum(scores.values()), abs=1e-4
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(None, *row) for row in rows])
    )


@pytest.mark.parametrize("block", [3, 1000])
def test_scores_match_reference_naive_bayes(spark, block, monkeypatch):
    monkeypatch.setattr(language_id, "_BLOCK_CHARACTERS", block)
    ignored_rows = [(None, "xx"), ("123", "xx"), ("жж", None)]
    model = language_id.train(make_labelled_df(spark, TRAINING_ROWS + ignored_rows))
    texts = ["a", "ж", "кa", "BA ж", "unseen", "у😀"]
    predictions = (
        language_id.predict_language(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("ab", "zh")
    expected = [reference_posterior(text, model.ngrams.n_buckets) for text in texts]
    assert [row[1:] for row in predictions] == expected


def test_handles_edge_case_rows_and_scores_long_text_in_full(spark):
    model = language_id.train(make_labelled_df(spark, TRAINING_ROWS))
    rows_without_letters = [(1, None), (1, None), (None, ""), (2, "12 _ ½ 😀")]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [*rows_without_letters, (3, "aba " * 20_000 + "жук " * 90_000)],
    )
    predictions_df = language_id.predict_language(with_conflicting_columns(docs), model)
    assert to_multiset(predictions_df) == to_multiset(
        [*((doc_id, "und", 0.0) for doc_id, _ in rows_without_letters), (3, "zh", 1.0)]
    )


def test_handles_ties_and_empty_input(spark):
    docs = make_documents_df(spark, ["same"])
    tied_model = language_id.train(
        make_labelled_df(spark, [("same", "b"), ("same", "a")])
    )
    assert language_id.predict_language(docs, tied_model).collect() == [(0, "a", 0.5)]
    assert language_id.predict_language(docs.limit(0), tied_model).count() == 0
    assert language_id.predict_language(
        docs, language_id.train(docs.limit(0))
    ).collect() == [(0, "und", 0)]


def test_rejects_model_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="Too many languages"):
        language_id.train(
            make_labelled_df(spark, TRAINING_ROWS), language_id.NGramHasher(bits=25)
        )


def test_query_is_accurate_on_held_out_rows(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    held_out_rows = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(true_labels)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_ids)
