"""Tokenization and token counting with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that this family of vocabularies applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE_AFTER_WORD_PATTERN = re.compile(r" (?<=\S )")
_WORD_CACHE_SIZE = 2**18


class Vocabulary:
    """A BPE vocabulary loaded from a rank file, by default from the ``TOKENIZER_DIR`` directory.

    The ranks are broadcast, so executors do not need the file. Null text has no tokens.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.size = len(ranks)
        self._ranks = spark.sparkContext.broadcast(ranks)

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of ``text``, all less than :attr:`size`."""

        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self._encoding().encode_ordinary
            for batch in batches:
                yield pa.array(map(encode, _decode_texts(batch)), pa.list_(pa.int32()))

        return F.arrow_udf(token_ids, "array<int>")(encode_utf8(text))

    def count(self, text: Column | str) -> Column:
        """Return the token count of ``text``, several times faster than counting :meth:`ids`.

        Tokens never cross the space after a word, so counts can be cached per word.
        """

        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self._encoding().encode_ordinary
            cached_count = lru_cache(_WORD_CACHE_SIZE)(
                lambda word: len(encode(" " + word))
            )
            for batch in batches:
                texts = map(_SPACE_AFTER_WORD_PATTERN.split, _decode_texts(batch))
                counts = (
                    len(encode(first)) + sum(map(cached_count, rest))
                    for first, *rest in texts
                )
                yield pa.array(counts, pa.int64())

        return F.arrow_udf(token_count, "long")(encode_utf8(text))

    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (raw.decode(errors="replace") for raw in texts.to_pylist())
