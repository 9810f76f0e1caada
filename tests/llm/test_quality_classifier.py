import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm import quality_classifier as classifier
from tillroll.llm import queries
from tillroll.llm.columns import held_out
from tillroll.llm.rule_ensemble import fit_rule_ensemble

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic documents and labels, with symbol noise in every other document."""
    texts = [
        generate_text(n, 20 + n).replace(" ", " " if n % 2 else "### ")
        for n in range(80)
    ]
    labels = [
        *((n, n % 2) for n in range(80)),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    return with_conflicting_columns(make_documents_df(spark, texts)), table(
        spark, LABEL_SCHEMA, labels
    )


def test_sparse_ensemble_learns_conjunction_and_compiles_to_matching_expression(spark):
    features = dict(zip("wxyz", np.random.default_rng(0).random((4, 3000))))
    labels = ((features["x"] > 0.3) & (features["y"] <= 0.6)).astype(float)
    model = fit_rule_ensemble(
        {name: v[:2000] for name, v in features.items()}, labels[:2000]
    )

    assert len(model.weights) <= 6 and {"x", "y"} <= model.statistics
    assert "x > 0.3" in str(model) or "x > 0.29" in str(model)
    holdout_df = spark.createDataFrame(
        pa.table({**features, "label": labels}).slice(2000)
    )
    assert (
        holdout_df.filter(F.abs(model.probability() - F.col("label")) > 0.5).count()
        <= 5
    )


def test_edge_case_rows_are_scored_by_text_only(spark, examples):
    model = classifier.train(*examples)
    clean_text = generate_text(99, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text, "de"),
        (20, clean_text, "fr"),
        *[(21, "a### b###")] * 2,
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    scored = classifier.score(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored}

    assert len(scored) == len(rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] == scores[20] > 0.5 > scores[21]
    accepted_df = classifier.filter_by_quality(docs, model)
    assert accepted_df.dtypes == docs.dtypes
    assert to_multiset(accepted_df.select("doc_id")) == to_multiset(
        [row[:1] for row in scored if row.predicted]
    )
    assert not any(
        operator in get_executed_plan(accepted_df)
        for operator in ("Join", "Exchange", "Python")
    )


def test_training_sample_is_bounded_and_independent_of_row_order(examples):
    docs, labels = examples
    assert not classifier.train(docs, labels, max_rows=1).weights
    repartitioned_model = classifier.train(
        docs.repartition(5), labels.repartition(2), max_rows=30
    )
    assert repartitioned_model == classifier.train(docs, labels, max_rows=30)


def test_model_trained_without_labels_accepts_all_documents(spark, examples):
    docs, labels = examples
    model = classifier.train(docs, labels.limit(0))
    assert classifier.score(make_documents_df(spark, ["any"]), model).collect() == [
        (0, 0.5, 1)
    ]
    assert (
        classifier.score(docs.limit(0), classifier.train(docs.limit(0), labels)).count()
        == 0
    )


def test_query_is_accurate_on_holdout_without_label_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_label = F.when(held_out("doc_id"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scores = queries.quality_scores(spark, str(tmp_path))
    assert to_multiset(scores) == to_multiset(
        queries.quality_scores(spark, str(data_dir))
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    accuracy_df = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(is_correct))
    )
    assert [accuracy >= 0.9 for _, accuracy in accuracy_df.collect()] == [True, True]
