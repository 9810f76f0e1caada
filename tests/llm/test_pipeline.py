from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import to_multiset
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm.packing import fill_batches
from tillroll.llm.tokens import Vocabulary


def write_dataset(spark, folder, rows, labels):
    with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(1000, 51)
    # Synthetic corpus with injected low-quality documents, duplicates and a shared passage.
    texts = {n: generate_text(n, 100) for n in range(40)}
    texts |= {n: generate_text(n, 100).replace(" ", "### ") for n in range(40, 60)}
    texts |= {60: texts[0], 61: apply_random_edits(texts[1], 1, 1)}
    unique_parts = {62: f"{generate_text(62, 60)}:", 63: f"; {generate_text(63, 60)}"}
    texts |= {62: unique_parts[62] + passage, 63: passage + unique_parts[63]}
    texts |= {
        64: generate_text(64, 30_000),
        **dict(enumerate(EDGE_CASE_TEXTS[:4], start=70)),
    }
    rows = [
        (n, t, ["en", "de", None][n % 3], ["src1", None][n % 2])
        for n, t in texts.items()
    ]
    write_dataset(
        spark, tmp_path, [*rows, rows[2]], [(n, int(n < 40)) for n in range(20, 55)]
    )

    outputs = {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.orderBy("doc_id").collect()
    doc_ids = {name: [row.doc_id for row in result] for name, result in outputs.items()}

    high_quality_ids = [n for n in texts if not 40 <= n < 60]
    assert doc_ids["quality_classifier"] == sorted([*high_quality_ids, 2])
    assert (
        doc_ids["minhash_dedup"]
        == doc_ids["suffix_dedup"]
        == [n for n in high_quality_ids if n not in (60, 61)]
    )
    assert all(
        row.text == (texts | unique_parts)[row.doc_id]
        for row in outputs["suffix_dedup"]
    )
    assert all(row.n_chars == len(row.text) for row in outputs["mixing"])
    assert set(outputs["mixing"]) < set(outputs["suffix_dedup"])
    assert max(to_multiset(doc_ids["mixing"]).values()) == 2
    assert [
        row.doc_id for row in outputs["packing"] if row.token_start == 0
    ] == doc_ids["mixing"]


def test_fills_batches_from_deduplicated_mixture(spark, tmp_path):
    # Every synthetic text starts with the same passage, which deduplication removes.
    passage = generate_text(1000, 60)
    rows = [
        (n, f"{passage} {generate_text(n, 100)}", "en", ["src1", None][n % 2])
        for n in range(12)
    ]
    write_dataset(spark, tmp_path, rows, [])
    mixture, plan = corpus_pipeline.prepare_corpus(spark, str(tmp_path))

    vocabulary = Vocabulary(spark)
    token_ids = vocabulary.ids("text")
    pad_id = vocabulary.size
    batches = fill_batches(mixture, plan, token_ids, pad_id).collect()
    unpadded = [
        [n for n in row if n != pad_id] for batch in batches for row in batch.input_ids
    ]
    mixture_rows = mixture.select("text", token_ids.alias("ids")).collect()
    assert mixture_rows and not any(passage in row.text for row in mixture_rows)
    assert sorted(unpadded) == sorted(row.ids for row in mixture_rows)


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    write_dataset(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_batches_stay_within_token_budget(spark, data_root):
    plan = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    batches = (
        plan.groupBy("batch_id").agg(F.sum("bucket_length").alias("tokens")).collect()
    )
    assert batches and all(0 < batch.tokens <= 65_536 for batch in batches)
