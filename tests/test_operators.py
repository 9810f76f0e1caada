"""Tests comparing the distributed operators with brute-force implementations on small inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_scanned_columns
from tillroll.operators import combine, itemsets
from tillroll.operators.components import find_connected_components
from tillroll.operators.constraints import validate_rows, stage_and_flag_duplicates
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.sequences import with_trailing_window
from tillroll.session import session_settings
from tillroll.sources.scratch import materialize


@pytest.mark.parametrize(
    ("width", "max_group_rows"), [(3, 10_000), (3, 7), (5, 1), (1, 20)]
)
def test_trailing_window_is_unaffected_by_splitting_skewed_keys(
    spark, width, max_group_rows
):
    rng = random.Random(width)
    keys = ["hot"] * 6 + [None, None, *"abcdefgh"]
    rows = [
        (rng.choice(keys), time, rng.randrange(100))
        for time in rng.sample(range(999), 200)
    ]
    values_by_key, expected = defaultdict(list), []
    for key, time, value in sorted(rows, key=lambda row: row[1]):
        values_by_key[key].append(value)
        expected.append(
            (
                key,
                time,
                value,
                len(values_by_key[key]),
                sum(values_by_key[key][-width:]),
            )
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_trailing_window(
            spark.createDataFrame(rows, "key string, time int, value int"),
            "key",
            ["time"],
            width,
            lambda window: {"recent": F.sum("value").over(window)},
            max_group_rows,
        )
        assert to_multiset(result_df) == to_multiset(expected)


def make_shuffled_chain(length: int) -> list[tuple]:
    nodes = random.Random(length).sample(range(-length, length), length)
    return list(zip(nodes, nodes[1:]))


def make_sparse_graph(node_count: int) -> list[tuple]:
    rng = random.Random(node_count)
    return [
        (rng.randrange(node_count), rng.randrange(node_count))
        for _ in range(node_count * 6 // 10)
    ]


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([], id="none"),
        pytest.param(
            [(1, 1), (2, None), (4, 3), (3, 4), (4, 3)], id="loops and repeats"
        ),
        pytest.param([(1000, node) for node in range(500)], id="hub"),
        pytest.param([(node, node + 1) for node in range(500)], id="ordered chain"),
        pytest.param(make_shuffled_chain(500), id="shuffled chain"),
        pytest.param(make_sparse_graph(1000), id="sparse graph"),
    ],
)
def test_connected_components_match_brute_force(spark, links):
    component_by_node = {node: {node} for edge in links for node in edge}
    for a, b in links:
        if None not in (a, b):
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if min(component) != node
    ]

    assert to_multiset(
        find_connected_components(spark.createDataFrame(links, "a long, b long"))
    ) == to_multiset(expected)


def mine_itemsets(spark, baskets, min_count, shards=None) -> dict:
    baskets_df = spark.createDataFrame(
        list(enumerate(baskets)), "draw long, items array<long>"
    )
    frequent_itemsets = find_frequent_itemsets(
        baskets_df, sum(map(len, baskets)), min_count, shards
    ).collect()
    return {tuple(items): count for items, count in frequent_itemsets}


@pytest.mark.parametrize(
    ("shards", "limit"), [(1, None), (3, None), (16, None), (3, 400)]
)
def test_frequent_itemsets_match_brute_force(spark, shards, limit, monkeypatch):
    if limit:
        monkeypatch.setattr(itemsets, "MAX_BROADCAST_ENTRIES", limit)
    rng = random.Random(shards)
    baskets = [sorted(rng.sample(range(10), rng.randint(0, 7))) for _ in range(300)]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    expected = {subset: count for subset, count in subset_counts.items() if count >= 12}
    assert max(map(len, expected)) >= 4
    assert mine_itemsets(spark, baskets, 12, shards) == expected


def test_frequent_itemsets_handle_very_large_basket(spark):
    baskets = [list(range(3000)), *([item] for item in range(3000)), [7, 2999]]
    itemset_counts = mine_itemsets(spark, baskets, 2)
    assert len(itemset_counts) == 3001
    assert itemset_counts[7, 2999] == 2


@pytest.mark.parametrize("broadcast_limit", [combine.MAX_BROADCAST_BYTES, 0])
def test_validate_rows_assigns_first_matching_outcome(
    spark, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", broadcast_limit)
    input_rows = [
        *[(1, "fine", 10)] * 3,
        *[(2, "one version", 99)] * 2,
        (2, "another", 10),
        *[(3, "orphan", 99)] * 2,
        (4, None, 10),
        (4, "complete", None),
        (5, "single", 10),
        *[(None, "no key", 99)] * 2,
    ]
    input_df = spark.createDataFrame(input_rows, "id int, name string, parent int")
    staged = stage_and_flag_duplicates(input_df, "id", materialize)
    parents = {"parent": spark.createDataFrame([(10,), (10,), (None,)], "key int")}

    assert to_multiset(
        validate_rows(staged, "id", ["name"], parents, materialize).drop("parent")
    ) == to_multiset(
        [
            (1, "fine", "loaded", 1),
            (1, "fine", "copy", 2),
            (2, "one version", "key_conflict", 2),
            (2, "another", "key_conflict", 1),
            (3, "orphan", "orphan", 1),
            (3, "orphan", "copy", 1),
            (4, None, "missing_required", 1),
            (4, "complete", "loaded", 1),
            (5, "single", "loaded", 1),
            (None, "no key", "missing_required", 2),
        ]
    )


def reference_outcomes(input_rows, parent_keys):
    row_counts = Counter(input_rows)
    version_counts = Counter(key for key, name, _ in row_counts if name is not None)
    for row, count in row_counts.items():
        key, name, parent = row
        if key is None or name is None:
            yield *row, "missing_required", count
        elif version_counts[key] > 1:
            yield *row, "key_conflict", count
        else:
            yield *row, (
                "loaded" if parent is None or parent in parent_keys else "orphan"
            ), 1
            if count > 1:
                yield *row, "copy", count - 1


@pytest.mark.parametrize(
    ("row_count", "key_count", "parent_count", "broadcast_limit"),
    [
        pytest.param(300, 250, 8, combine.MAX_BROADCAST_BYTES, id="few faults"),
        pytest.param(300, 250, 8, 2000, id="too many repeated keys"),
        pytest.param(300, 9000, 200, 2000, id="too many unknown parents"),
        pytest.param(0, 1, 1, combine.MAX_BROADCAST_BYTES, id="no rows"),
    ],
)
def test_validate_rows_matches_reference_implementation(
    spark, row_count, key_count, parent_count, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(key_count)
    choices = (
        [None, *range(key_count)],
        [None, "", "a", "a"],
        [None, *range(parent_count)],
    )
    input_rows = [tuple(map(rng.choice, choices)) for _ in range(row_count)]
    input_rows += input_rows[:10] + [(None, *row[1:]) for row in input_rows[:1]]
    input_df = spark.createDataFrame(input_rows, "id int, name string, parent long")

    staged = stage_and_flag_duplicates(input_df, "id", materialize)
    validated_df = validate_rows(
        staged, "id", ["name"], {"parent": spark.range(5)}, materialize
    )
    assert to_multiset(validated_df) == to_multiset(
        reference_outcomes(input_rows, range(5))
    )


def test_finding_rejected_rows_requires_only_one_scan_of_all_columns(spark, written):
    input_rows = [
        *[(1, "twice", 0)] * 2,
        (2, "orphan", 9),
        (3, None, 0),
        (4, "fine", 0),
    ]
    input_df = spark.createDataFrame(input_rows, "id int, name string, parent long")
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    staged = stage_and_flag_duplicates(input_df, "id", materialize_and_record)
    validated_df = validate_rows(
        staged, "id", ["name"], {"parent": spark.range(1)}, materialize_and_record
    )
    rejected_df = validated_df.filter(F.col("outcome") != "loaded")

    assert to_multiset(rejected_df.select("id")) == to_multiset([(1,), (2,), (3,)])
    scans = [
        scan
        for query in (*written, rejected_df)
        for scan in get_scanned_columns(query, materialized_dfs[0])
    ]
    assert sorted(scans) == [["id"], ["id", "name", "parent"], ["parent"]]
