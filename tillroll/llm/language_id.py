"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text per partition, then aggregates the counts. The
model is a matrix of log-probabilities, with a row per language and a column per hash bucket, so its
size does not depend on the corpus. It is broadcast, and texts are scored in sparse batches.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import GOLDEN_RATIO_64, segment_offsets, split_batches
from tillroll.llm.columns import encode_utf8

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 2**20

_DOCUMENT_COUNT_BUCKET = -1
_BLOCK_CHARACTERS = 2**15


class NGramBlock(NamedTuple):
    """Hashed n-grams for the texts at indices ``rows``, which begin at column offsets ``starts``.

    ``buckets`` has a row per n-gram length and a column per character. An n-gram that would run past
    the end of its text maps to a trailing padding bucket with zero weight.
    """

    buckets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class NGramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``bits``-bit bucket ids."""

    longest: int = 4
    bits: int = 17

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def of(self, texts: Sequence[str]) -> Iterator[NGramBlock]:
        """Yield the sparse n-gram count matrix of ``texts`` in blocks of bounded size."""
        padded = [f" {text.lower()} " for text in texts]
        offsets = segment_offsets([len(text) for text in padded])
        joined = "".join(padded)
        for start in range(0, len(joined), _BLOCK_CHARACTERS):
            size = min(_BLOCK_CHARACTERS, len(joined) - start)
            chunk = joined[start : start + size + self.longest].ljust(
                size + self.longest
            )
            code_points = (
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64)
                + 1
            )
            rows = np.flatnonzero((offsets[1:] > start) & (offsets[:-1] < start + size))
            buckets = np.empty((self.longest, size), np.int64)
            hashes = np.uint64(0)
            for lookahead, row in enumerate(buckets):
                hashes = (
                    hashes ^ code_points[lookahead : lookahead + size]
                ) * GOLDEN_RATIO_64
                row[:] = hashes >> np.uint64(64 - self.bits)
                overrun = offsets[rows + 1, None] - start - 1 - np.arange(lookahead)
                row[overrun[(overrun >= 0) & (overrun < size)]] = self.n_buckets
            yield NGramBlock(buckets, rows, np.maximum(offsets[rows] - start, 0))


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with one ``log_likelihood`` row for each of the sorted ``languages``."""

    ngrams: NGramHasher
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def posteriors(self, texts: Sequence[str]) -> np.ndarray:
        """Return the posterior probability of each language (rows) for each text (columns)."""
        log_joint = np.repeat(self.log_prior[:, None], len(texts), axis=1)
        for block in self.ngrams.of(texts):
            for totals, weights in zip(log_joint, self.log_likelihood):
                position_scores = weights.take(block.buckets).sum(axis=0)
                totals[block.rows] += np.add.reduceat(
                    position_scores, block.starts, dtype=np.float64
                )
        unnormalized = np.exp(log_joint - log_joint.max(axis=0))
        return unnormalized / unnormalized.sum(axis=0)


def train(
    docs: DataFrame, ngrams: NGramHasher = NGramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. Raise ``ValueError`` if there are so many languages that the model
    would exceed :data:`MAX_MODEL_BYTES`; use fewer hash bits in that case.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", encode_utf8("text").alias("text")
    )
    if (
        labelled.select("lang").distinct().count() * ngrams.n_buckets * 8
        > MAX_MODEL_BYTES
    ):
        raise ValueError(f"Too many languages for {ngrams.n_buckets} buckets each")
    totals = (
        labelled.mapInArrow(partial(_count, ngrams), "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages, rows = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    count_matrix = np.zeros((len(languages), ngrams.n_buckets + 1))
    count_matrix[rows, totals["bucket"].to_numpy()] = totals["n"].to_numpy()

    n_docs = count_matrix[:, _DOCUMENT_COUNT_BUCKET]
    counts = count_matrix[:, :_DOCUMENT_COUNT_BUCKET]
    smoothed = counts + smoothing
    # Zero out buckets unseen in training; smoothing would favour the language with the least data.
    log_likelihood = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    ) * counts.any(axis=0)
    padded_weights = np.pad(log_likelihood, ((0, 0), (0, 1))).astype(np.float32)
    return LanguageModel(
        ngrams, tuple(languages), np.log(n_docs / n_docs.sum()), padded_weights
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and probability ``score``.

    Predictions use only the text. Text that is null or has no letters gets ``und`` with score 0, as
    does all text if the model was trained on no rows. Ties are broken by language name. Every input
    row produces an output row, including duplicates and null ids; other columns are ignored.
    """
    ngrams, languages = model.ngrams, model.languages
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.log_prior, model.log_likelihood)
    )

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(ngrams, languages, *broadcast_weights.value)
        labels = np.array([*languages, UNDETERMINED], object)
        for batch in split_batches(batches, "text"):
            label_idx = np.full(batch.num_rows, -1)
            score = np.zeros(batch.num_rows)
            texts = _texts_with_letters(batch)
            if texts and languages:
                posteriors = local_model.posteriors(list(texts.values()))
                label_idx[list(texts)], score[list(texts)] = posteriors.argmax(
                    0
                ), posteriors.max(0)
            predictions = pa.array(labels[label_idx], pa.string())
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": predictions,
                "score": score,
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _texts_with_letters(batch: pa.RecordBatch) -> dict[int, str]:
    texts = (raw.decode(errors="replace") for raw in batch["text"].to_pylist())
    return {row: text for row, text in enumerate(texts) if any(map(str.isalpha, text))}


def _count(
    ngrams: NGramHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts per language, with document counts in a reserved bucket."""
    counts = defaultdict(lambda: np.zeros(ngrams.n_buckets + 1, np.int64))
    n_docs: Counter[str] = Counter()
    for batch in split_batches(batches, "text"):
        labels = batch["lang"].to_pylist()
        texts_by_language = defaultdict(list)
        for row, text in _texts_with_letters(batch).items():
            texts_by_language[labels[row]].append(text)
        for language, texts in texts_by_language.items():
            for block in ngrams.of(texts):
                np.add.at(counts[language], block.buckets.ravel(), 1)
            n_docs[language] += len(texts)
    for language, row in counts.items():
        nonzero_buckets = np.flatnonzero(row[: ngrams.n_buckets])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets) + 1),
                "bucket": np.append(nonzero_buckets, _DOCUMENT_COUNT_BUCKET),
                "n": np.append(row[nonzero_buckets], n_docs[language]),
            }
        )
