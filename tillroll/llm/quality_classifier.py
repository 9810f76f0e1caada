"""A quality classifier based on a small, interpretable rule ensemble over text features.

Features and rules are Spark expressions, so scoring is a single pass with no Python UDFs or
shuffle, and it computes only the features that the selected rules use. A score depends only on the
text; a null text is scored like an empty one.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    count_matches,
    non_blank_lines,
    with_columns_evaluated_once,
    words,
)
from tillroll.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tillroll.llm.shuffled_order import top_n_by_hash
from tillroll.llm.steps import steps

MAX_TRAINING_ROWS = 20_000
ACCEPT_THRESHOLD = 0.5


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` on at most ``max_rows`` labelled documents, sampled by hash.

    Labels other than 0 and 1, including null, and labels of unknown documents are ignored.
    Duplicate labels count once. With no labels, the model scores every text 0.5.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    feature_names = sorted(_feature_columns())
    with steps(docs.sparkSession) as store:
        sampled_labels = F.broadcast(
            store(
                top_n_by_hash(
                    store(valid_labels), max_rows, sample_hash, valid_labels.columns
                )
            )
        )
        examples = _with_features(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"), feature_names
        )
        training_data = examples.select("doc_id", "quality", *feature_names)
        sample = (
            training_data.orderBy(sample_hash, *training_data.columns)
            .limit(max_rows)
            .toArrow()
        )
    features = {name: sample[name].to_numpy() for name in feature_names}
    return fit_rule_ensemble(
        features, sample["quality"].to_numpy().astype(np.float64), seed=seed
    )


def score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    Every input row is scored, including duplicates and null ids; other columns are ignored.
    """
    predicted = (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    return _with_score(docs, model).select(
        "row.doc_id", "score", predicted.alias("predicted")
    )


def filter_by_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the full rows of ``docs`` that :func:`score` classifies as high quality."""
    return (
        _with_score(docs, model)
        .filter(F.col("score") >= ACCEPT_THRESHOLD)
        .select("row.*")
    )


def _with_score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    features = _with_features(
        docs.select(F.struct("*").alias("row"), "text"), model.statistics
    )
    return features.withColumn("score", model.probability())


def _with_features(df: DataFrame, feature_names: Collection[str]) -> DataFrame:
    if not feature_names:
        return df
    tokenized = with_columns_evaluated_once(
        df, words=words("text"), lines=non_blank_lines("text")
    )
    features = {
        name: value.cast("double")
        for name, value in _feature_columns().items()
        if name in feature_names
    }
    return with_columns_evaluated_once(tokenized, **features)


def _feature_columns() -> dict[str, Column]:
    n_words = F.size("words")
    n_lines = F.size("lines")
    n_chars = F.length(F.concat_ws("", "words"))
    n_distinct = F.size(F.array_distinct("words"))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    return {
        "n_words": n_words,
        "word_length": safe_divide(n_chars, n_words),
        "line_length": safe_divide(n_words, n_lines),
        "distinct_word_share": safe_divide(n_distinct, n_words),
        # Unlike distinct_word_share, this barely decreases as ordinary prose gets longer.
        "vocabulary_growth": F.log(n_distinct + 2) / F.log(n_words + 2),
        "distinct_line_share": safe_divide(F.size(F.array_distinct("lines")), n_lines),
        "capital_share": safe_divide(count_matches(r"\p{Lu}", "text"), n_chars),
        "digit_share": safe_divide(count_matches(r"\p{N}", "text"), n_chars),
        "symbol_share": safe_divide(
            count_matches(r"[^\p{L}\p{M}\p{N}\s.,]", "text"), n_chars
        ),
        "stops_per_word": safe_divide(count_matches("[.,]", "text"), n_words),
    }
