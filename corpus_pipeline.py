"""Build training batches from raw documents: filter, deduplicate in two passes, mix and pack.

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns, including extra ones, and all return an empty result for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    minhash_dedup,
    mixing,
    packing,
    quality_classifier,
    suffix_dedup,
)
from tillroll.llm.queries import MIXTURE_CONFIG, train_quality_model
from tillroll.llm.tokens import Vocabulary
from tillroll.sources.scratch import materialize, materialized

# Low enough to detect any repeated passage of more than 50 typical words.
PASSAGE_SEARCH_CONFIG = suffix_dedup.SearchConfig(min_bytes=200)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality classifier, treating null text as empty. Without labels, keep all rows."""
    return quality_classifier.filter_by_quality(docs, train_quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest ID in each group.

    Texts with no words are all kept, duplicate rows are kept once, and null IDs are dropped.
    """
    return minhash_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages and recompute ``n_chars``.

    Documents with no remaining text are dropped. Null and empty input texts pass through unchanged.
    """
    stripped_df = suffix_dedup.strip_repeats(docs, PASSAGE_SEARCH_CONFIG)
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per epoch it is sampled in. Texts with no words are dropped."""
    return mixing.mix_documents(docs, MIXTURE_CONFIG)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a batch. Duplicate rows are packed once per occurrence."""
    return packing.plan_batches(docs, Vocabulary(spark).count("text"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def prepare_corpus(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run all stages on a dataset's documents and return the mixture and its batch plan.

    The plan's token offsets refer to the mixture's stripped texts, so ``packing.fill_batches``
    needs both. Each stage's output is written as Parquet to the shared checkpoint directory. The
    two returned results persist until the application ends; intermediate results are deleted once
    the next stage's output is complete.
    """
    *cleaning_stages, mix_stage, pack_stage = (stage for _, stage in STAGES)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ExitStack() as checkpoint_stack:
        for stage in cleaning_stages:
            with checkpoint_stack.pop_all():
                docs = checkpoint_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        mixture_df = materialize(mix_stage(spark, docs, sf_dir))
    return mixture_df, pack_stage(spark, mixture_df, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a dataset's batch plan. Use :func:`prepare_corpus` to also get the texts to pack."""
    return prepare_corpus(spark, sf_dir)[1]
