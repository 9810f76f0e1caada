"""Queries that run the corpus operators on a dataset directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    embedding_dedup,
    language_id,
    minhash_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    url_filter,
    warc,
)
from tillroll.llm.archive import Archive
from tillroll.llm.columns import held_out
from tillroll.llm.rule_ensemble import RuleEnsemble
from tillroll.llm.sketching import SimilarityConfig
from tillroll.llm.tokens import Vocabulary
from tillroll.sources.scratch import create_scratch_folder

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Upsample curated domains and lower-resource languages relative to their share of the corpus.
MIXTURE_CONFIG = mixing.MixtureConfig(
    weights={("web",): 0.6, ("books",): 0.25, ("news",): 0.15, (mixing.ANY, "en"): 3.0},
    domains={f"src{n}": "books" for n in (1, 2, 3)}
    | {f"src{n}": "news" for n in (4, 5, 6, 7)},
    max_epochs=2,
)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have Jaccard similarity of at least 0.85."""
    docs = _read_table(spark, sf_dir, "documents")
    return minhash_dedup.near_duplicates(docs, SimilarityConfig(threshold=0.85)).drop(
        "text_hash"
    )


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every BPE token of the documents to a length-bucketed training batch."""
    docs = _read_table(spark, sf_dir, "documents")
    return packing.plan_batches(docs, Vocabulary(spark).count("text")).drop("text_hash")


def archived_page_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages as WARC records, read them back and return each record's metadata."""
    archive = Archive(spark, create_scratch_folder(spark, "archive").path)
    warc.archive_pages(_read_table(spark, sf_dir, "pages"), archive)
    return warc.read_archived_pages(archive).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and return removal metrics and the remaining text.

    A repeated passage of over fifty words may be too short to be removed. The last two columns
    cover all such passages in the input, whether or not they were removed.
    """
    docs = _read_table(spark, sf_dir, "documents")
    return suffix_dedup.find_repeats(
        docs, mark=suffix_dedup.SearchConfig(min_words=51)
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_bytes("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
        _total_span_bytes("marked").alias("n_passage_bytes"),
        F.size("marked").cast("long").alias("n_passages"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample as many words as the corpus contains, weighted by ``MIXTURE_CONFIG``."""
    return mixing.select_mixture(
        _read_table(spark, sf_dir, "documents"), MIXTURE_CONFIG
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the rule ledger for all documents and apply the prose policy."""
    results = quality_rules.apply_policy(
        _materialize_rule_ledger(spark, sf_dir), quality_rules.PROSE_POLICY
    )
    return results.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        *"kept failure_bits policy_version failed_rules".split(),
    )


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many more documents each policy would keep without each of its rules."""
    return quality_rules.compute_ablations(_materialize_rule_ledger(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and run it on all of them."""
    docs = _read_table(spark, sf_dir, "documents")
    predictions = language_id.predict_language(
        docs, language_id.train(docs.filter(~held_out("doc_id")))
    )
    return predictions.select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score all documents."""
    docs = _read_table(spark, sf_dir, "documents")
    scored = quality_classifier.score(docs, train_quality_model(docs, sf_dir))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9."""
    return embedding_dedup.find_near_duplicates(
        _read_table(spark, sf_dir, "embeddings")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rule_array)).toDF("verdict", "host", "path")
    return url_filter.apply_url_rules(_read_table(spark, sf_dir, "pages"), rules)


def train_quality_model(docs: DataFrame, sf_dir: str) -> RuleEnsemble:
    """Train the quality classifier on ``docs`` using the dataset's labels that are not held out."""
    labels = _read_table(docs.sparkSession, sf_dir, "labels")
    return quality_classifier.train(docs, labels.filter(~held_out("doc_id")))


def _total_span_bytes(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.begin,
    )


def _materialize_rule_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _read_table(spark, sf_dir, "documents")
    return quality_rules.store_ledger(docs, create_scratch_folder(spark, "ledger").path)


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
