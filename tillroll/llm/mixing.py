"""Sample a corpus to target mixture weights over a tree of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight; a
child that cannot supply its share is capped at its capacity, and the shortfall is redistributed to
its siblings. Only a shortfall that a whole subtree cannot cover moves to sibling subtrees. Each
leaf then samples its documents in a seeded order, epoch by epoch, until its budget is exhausted.
Everything is a Spark expression, texts are only counted, and no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import word_count
from tillroll.llm.shuffled_order import with_exclusive_prefix_sum
from tillroll.llm.steps import steps
from tillroll.operators.combine import join_aggregate
from tillroll.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")
ANY = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and sampling settings for a mixture.

    ``weights`` maps a tree path, such as ``("web", "de")``, to that node's weight relative to its
    siblings. :data:`ANY` is a wildcard; the path with the fewest wildcards takes precedence.
    Unmatched nodes, such as a null language or source, have weight 1. Weight 0 excludes a subtree.
    ``domains`` maps sources to domains. ``total_tokens`` defaults to the size of the corpus.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min([self.total_tokens or 0, self.max_epochs - 1, *self.weights.values()])
            < 0
        ):
            raise ValueError(
                "Weights and the budget cannot be negative, nor epochs fewer than 1"
            )

    def leaf(self) -> Column:
        """Return a document's tree path: domain, language and source."""
        map_literals = (F.lit(name) for pair in self.domains.items() for name in pair)
        mapped_domain = F.try_element_at(
            F.create_map(*map_literals).cast("map<string,string>"), "source"
        )
        return F.array(
            F.coalesce(mapped_domain, F.lit(self.default_domain)), "lang", "source"
        )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at ``path``, which has ``depth`` elements."""
        weight = F.lit(1.0)
        patterns = (pattern for pattern in self.weights if len(pattern) == depth)
        for pattern in sorted(patterns, key=lambda names: -names.count(ANY)):
            names = (
                path[i] if name == ANY else F.lit(name)
                for i, name in enumerate(pattern)
            )
            weight = F.when(
                path == F.array(*names), float(self.weights[pattern])
            ).otherwise(weight)
        return weight


def select_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row for each time a document is sampled.

    The columns are ``doc_id``, ``domain``, ``lang``, ``source``, ``epoch`` (from 0), ``n_tokens``,
    ``n_taken`` and ``leaf_budget``. ``n_taken`` is less than ``n_tokens`` only for the document
    that exhausts a leaf's budget, so it sums to exactly the budget, or to the corpus capacity if
    that is lower. ``token_count`` is a document's size and defaults to its word count.

    Documents without tokens, such as null and empty texts, are never sampled. A null language or
    source forms its own node. Duplicate rows and rows with a null id are treated as ordinary
    documents, other columns are ignored, and empty input returns an empty mixture.
    """
    level_columns = (F.col("path")[i].alias(level) for i, level in enumerate(LEVELS))
    return _sample_documents(docs, config, token_count).select(
        "doc_id",
        *level_columns,
        "epoch",
        "n_tokens",
        "n_taken",
        F.col("budget").alias("leaf_budget"),
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return full rows of ``docs``, each repeated as often as :func:`select_mixture` samples it."""
    sample_counts = (
        _sample_documents(docs, config, token_count)
        .groupBy("identity")
        .agg(F.count("*").alias("times"))
    )
    keyed_docs = docs.select(
        _row_fingerprint().alias("identity"), F.struct("*").alias("row")
    )
    sampled_docs = keyed_docs.join(sample_counts, "identity").dropDuplicates(
        ["identity"]
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )


def compute_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's ``budget`` to a table of leaves with their ``path`` and token ``supply``.

    The tree may have any number of leaves; a task sees only the children of one node at a time.
    """
    levels = []
    nodes = leaves.withColumn("capacity", F.col("supply") * config.max_epochs)
    for depth in range(len(LEVELS), 0, -1):
        weight = config.weight(F.col("path"), depth)
        level = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth - 1)}
        )
        is_eligible = (F.col("weight") > 0) & (F.col("capacity") > 0)
        levels.append(level.filter(is_eligible))
        nodes = level.groupBy(F.col("parent").alias("path")).agg(
            F.sum("supply").alias("supply"),
            F.sum(F.when(is_eligible, F.col("capacity")).otherwise(0)).alias(
                "capacity"
            ),
        )
    target_tokens = (
        F.col("supply") if config.total_tokens is None else F.lit(config.total_tokens)
    )
    nodes = nodes.withColumn("budget", F.least(target_tokens, "capacity"))
    for level in reversed(levels):
        parents = nodes.select(
            F.col("path").alias("parent"), F.col("budget").alias("family")
        )
        nodes = _allocate_budget(level.join(parents, "parent"))
    return nodes


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget (``family``) by weight into whole tokens, capped at child capacity.

    Children are ordered by capacity-to-weight ratio. A child is saturated (``drained``) if its
    capacity is at most its share of the budget left by earlier siblings. The others split the
    remainder, using cumulative rounding so that no token is lost.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    parent_budget = F.col("family")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = parent_budget - (F.sum(capacity).over(running_window) - capacity)
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    flagged = children.withColumn(
        "drained", capacity * remaining_weight <= remaining_budget * weight
    )

    is_saturated = F.col("drained")
    active_weight = F.when(is_saturated, 0.0).otherwise(weight)
    remainder = parent_budget - F.sum(F.when(is_saturated, capacity).otherwise(0)).over(
        full_window
    )
    running_fraction = F.try_divide(
        F.sum(active_weight).over(running_window),
        F.sum(active_weight).over(full_window),
    )
    running_totals = flagged.withColumn(
        "reached", F.round(remainder * running_fraction).cast("long")
    )

    share = F.col("reached") - F.lag("reached", default=0).over(sibling_window)
    budget = F.when(is_saturated, capacity).otherwise(F.least(share, capacity))
    return running_totals.select("path", "supply", budget.alias("budget"))


def _sample_documents(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    size = (word_count("text") if token_count is None else token_count).cast("long")
    n_tokens = F.col("n_tokens")
    epoch = F.col("epoch")
    last_epoch = F.expr("budget div supply")
    with steps(docs.sparkSession) as store:
        columns = {
            "identity": _row_fingerprint(),
            "path": config.leaf(),
            "n_tokens": size,
        }
        doc_sizes = store(
            docs.select("doc_id", *(c.alias(name) for name, c in columns.items()))
        )
        doc_sizes = doc_sizes.filter(n_tokens > 0)
        leaves = store(doc_sizes.groupBy("path").agg(F.sum(n_tokens).alias("supply")))
        docs_with_budget = store(
            join_aggregate(doc_sizes, compute_leaf_budgets(leaves, config), "path")
        )

        # Full epochs include every document, so only the last epoch's order matters.
        sort_key = F.xxhash64(F.lit(config.seed), last_epoch, "identity")
        ordered = with_exclusive_prefix_sum(
            docs_with_budget, "path", sort_key, ["identity"], n_tokens
        )
        remaining_budget = F.col("budget") - epoch * F.col("supply") - F.col("before")
        return materialize(
            ordered.withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int")))
            )
            .withColumn("n_taken", F.least(n_tokens, remaining_budget))
            .filter(F.col("n_taken") > 0)
        )


def _row_fingerprint() -> Column:
    """Return a hash that distinguishes rows even when their ids are null or duplicated."""
    return F.unhex(
        F.md5(F.to_json(F.struct("doc_id", "lang", "source", F.xxhash64("text"))))
    )
