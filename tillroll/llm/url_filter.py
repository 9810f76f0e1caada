"""Allow or block URLs by host and path, using Bloom filter cascades instead of joins.

A rule's key is its host followed by its path, such as ``example.net/en/``. Each URL yields a few
candidate keys. One cascade, built against the keys of the whole corpus, identifies exactly which of
them are rules; a second identifies the block rules. Rule evaluation is then a projection: pages are
neither joined nor shuffled, so host skew adds no cost.

A cascade is sent to every task, so it encodes a bounded number of rules. Longer rule lists are
hash-partitioned into passes, each of which carries every page's best match forward to the next.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom_cascade import build_cascade
from tillroll.llm.columns import ascii_lower, empty_if_null, with_columns_evaluated_once
from tillroll.sources.scratch import materialize, materialized

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"
# A cascade of this many rules takes about 6 MB when built against ten trillion keys.
RULES_PER_PASS = 1_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. A rule (:data:`RULE_SCHEMA`) matches its host and all subdomains by
    path prefix. The longest rule takes precedence, with ties broken by the longer host. A rule
    listed with both verdicts blocks, and a page with no matching rule gets ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path and matches no rule.
    Every input row produces an output row, including duplicates and rows without an id; other
    columns are ignored. A null rule path matches every path, and a malformed rule raises
    ``ValueError``. Empty input returns no rows. ``rules_per_pass`` bounds the cascade size and does
    not affect the result.
    """
    normalized_rules = _normalize_rules(rules)
    url = empty_if_null("url")
    n_passes = max(1, math.ceil(normalized_rules.count() / rules_per_pass))
    *earlier_passes, last_pass = (
        normalized_rules.filter(F.pmod(F.hash("key"), n_passes) == i)
        for i in range(n_passes)
    )
    parsed_pages = with_columns_evaluated_once(
        pages.select("page_id", "url"),
        host=ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    ).select("page_id", "host", "path", F.lit(None).alias("best"))

    rule = F.col("best.key")
    is_blocked = F.col("best.blocks")
    verdict = F.when(rule.isNull(), default).when(is_blocked, BLOCK).otherwise(ALLOW)
    return _with_best_rule(
        _apply_rule_passes(parsed_pages, earlier_passes), last_pass
    ).select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def _apply_rule_passes(pages: DataFrame, passes: Sequence[DataFrame]) -> DataFrame:
    """Apply and materialize each pass, so no query plan contains the cascades of two passes."""
    if not passes:
        return pages
    with ExitStack() as stack:
        for rules in passes[:-1]:
            with stack.pop_all():
                pages = stack.enter_context(materialized(_with_best_rule(pages, rules)))
        return materialize(_with_best_rule(pages, passes[-1]))


def _with_best_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's ``best`` rule if ``rules`` has a match with higher precedence."""
    shapes = (
        rules.select(F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    keys = _candidate_keys(sorted(shapes))
    rule_cascade = build_cascade(rules, pages.select(F.explode(keys).alias("key")))
    block_cascade = build_cascade(rules.filter(F.col("verdict") == BLOCK), rules)

    def to_ranked_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            block_cascade.contains(key).alias("blocks"),
        )

    matches = F.transform(
        F.filter(keys, lambda key: rule_cascade.contains(key)), to_ranked_match
    )
    updated = with_columns_evaluated_once(
        pages, winner=F.greatest("best", F.array_max(matches))
    )
    return updated.drop("best").withColumnRenamed("winner", "best")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        empty_if_null("verdict").alias("verdict"),
        ascii_lower(empty_if_null("host")).alias("host"),
        empty_if_null("path").alias("path"),
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
    )
    if invalid := normalized.filter(~is_valid).first():
        raise ValueError(
            f"A rule needs a verdict, a host and a path that starts with /: {invalid}"
        )
    return normalized.withColumn("key", F.concat("host", "path"))


def _candidate_keys(shapes: Sequence[tuple[int, int]]) -> Column:
    """Build lookup keys by truncating a URL to each (host label count, path length) of a rule."""
    keys = (
        F.concat(
            F.substring_index("host", ".", -n_labels),
            F.substring("path", 1, path_length),
        )
        for n_labels, path_length in shapes
    )
    return F.array(*keys).cast("array<string>")
