"""Small synthetic test corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "a\xa0b c\x1fd",
    "İÉß 😀 ΣΑΣ",
    "1 2",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key words lines score kept spans data path host epoch times identity text_hash size"


def table(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, with up to three partitions. Omitted trailing values are null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def make_documents_df(spark, texts) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS.split(), "dotted.name"]}
    )


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(24):x}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_similarity_components(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, int]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return find_components(shingles, edges)


def find_repeated_spans(texts, min_bytes: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by byte n-grams that occur at least twice."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(b[i : i + min_bytes]) for i in range(len(b) - min_bytes + 1)]
        for b in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for doc_spans, doc_windows in zip(spans, windows):
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            merged_start = (
                doc_spans.pop()[0] if doc_spans and doc_spans[-1][1] >= start else start
            )
            doc_spans.append((merged_start, start + min_bytes))
    return spans


def find_repeated_word_spans(texts, min_words: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by word n-grams that occur at least twice."""
    windows = []
    for text in texts:
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        words, bounds = tuple(match[0] for match in matches), enumerate(
            zip(matches, matches[min_words - 1 :])
        )
        windows.append(
            [
                (hash(words[i : i + min_words]), first.start(), last.end())
                for i, (first, last) in bounds
            ]
        )
    counts = Counter(window for doc_windows in windows for window, _, _ in doc_windows)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for doc_spans, doc_windows in zip(spans, windows):
        for start, end in (span for window, *span in doc_windows if counts[window] > 1):
            merged_start = (
                doc_spans.pop()[0] if doc_spans and doc_spans[-1][1] >= start else start
            )
            doc_spans.append((merged_start, end))
    return spans


def without_spans(text: str | None, spans) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)
