import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import table, with_conflicting_columns
from tillroll.llm.bloom_cascade import build_cascade
from tillroll.llm.queries import URL_RULES
from tillroll.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGE_SCHEMA = "page_id long, url string"

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?y#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("://É.example.com/de/\n#", "É.example.com", "/de/\n", "example.com/de/", "block"),
    ("a?u=x://b.org/fr/://c.net/", "b.org", "/fr/://c.net/", "org/fr/", "allow"),
    (f"x://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
    ("file:///net/", "", "/net/", None, "allow"),
    *((url, "", "", None, "allow") for url in (None, "", "example.net/")),
]


def keys(spark, *bounds):
    return spark.range(*bounds).select(F.col("id").cast("string").alias("key"))


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = keys(spark, 60_000)
    members = keys(spark, 0, 90_000, 9)
    cascade = build_cascade(members, universe.union(keys(spark, 500)))

    assert len(cascade.levels) >= 3
    assert universe.filter(cascade.levels[0].admits(F.col("key"))).count() > 6667
    assert to_multiset(universe.filter(cascade.contains(F.col("key")))) == to_multiset(
        keys(spark, 0, 60_000, 9)
    )
    assert sum(level.n_bits for level in cascade.levels) < 10 * members.count()


def test_cascade_exceeding_max_bytes_raises(spark):
    with pytest.raises(ValueError, match="do not fit"):
        build_cascade(keys(spark, 1000), keys(spark, 2000), max_bytes=100)


def test_url_rules_return_expected_verdicts_without_join(spark):
    pages = [(n or None, case[0]) for n, case in enumerate(CASES)] * 2
    rules = table(spark, RULE_SCHEMA, URL_RULES)
    result_df = apply_url_rules(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, pages)), rules
    )
    assert to_multiset(result_df) == to_multiset(
        [(n or None, *case[1:]) for n, case in enumerate(CASES)] * 2
    )
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Join", "Exchange", "Python")
    )


@pytest.mark.parametrize("rules_per_pass", [5, 2], ids=["one pass", "three passes"])
def test_precedence_of_tied_and_conflicting_rules(spark, rules_per_pass):
    rules = [("block", "io", "/abc"), ("allow", "X.io", "/a"), ("allow", "y.io", None)]
    rules += [("allow", "z.io", "/"), ("block", "z.io", "/")]
    pages = table(
        spark,
        PAGE_SCHEMA,
        enumerate(["s://x.io/abc", "s://y.io", "s://z.io/", "s://w.io/"]),
    )
    result_df = apply_url_rules(
        pages, table(spark, RULE_SCHEMA, rules), "block", rules_per_pass
    )
    expected = [
        ("x.io/a", "allow"),
        ("y.io", "allow"),
        ("z.io/", "block"),
        (None, "block"),
    ]
    assert result_df.orderBy("page_id").select("rule", "verdict").collect() == expected


def test_multi_pass_filtering_matches_brute_force(spark):
    hosts = [
        f"{subdomain}h{n}.io" for n in range(60) for subdomain in ("", "a.", "b.a.")
    ]
    host_paths = [(host, path) for host in hosts for path in ("/", "/x", "/x/y/")]
    rules = [
        (["allow", "block"][n % 2], *host_path)
        for n, host_path in enumerate(host_paths[::7])
    ]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:])
        )
    pages = table(
        spark, PAGE_SCHEMA, enumerate(f"s://{host}{path}" for host, path in host_paths)
    )
    result_df = apply_url_rules(
        pages, table(spark, RULE_SCHEMA, rules), rules_per_pass=40
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_empty_inputs_and_rejects_malformed_rule(spark):
    pages = table(spark, PAGE_SCHEMA, [(1, "s://a.net/")])
    rules = table(spark, RULE_SCHEMA, URL_RULES)
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0)).collect() == [
        (1, "a.net", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="A rule needs"):
        apply_url_rules(pages, table(spark, RULE_SCHEMA, [("block", None, "/")]))
