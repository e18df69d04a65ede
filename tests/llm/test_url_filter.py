"""Test URL filtering against a brute-force check of every rule on every URL. All URLs are synthetic."""

import random
import re

import pytest

from panelspark.llm.jobs import URL_RULES
from panelspark.llm.url_filter import apply_url_rules
from panelspark.operators.bounded import create_literal_df
from tests.llm.corpus import lower_ascii, with_conflicting_columns
from tests.support import collect_sorted_rows


def judged(spark, urls, rules=URL_RULES, **options):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, urls, "page_id bigint, url string"),
        "host",
        "verdict",
        "prefix",
    )
    return apply_url_rules(
        pages_df,
        create_literal_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def reference_verdict(url: str | None, rules) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/\nhttp://a.com/": (
            "É.net",
            "/fr/\nhttp://a.com/",
            "net/fr/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = judged(spark, list(enumerate(cases)))
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]
    assert not re.search(
        "Python|Arrow|NestedLoop",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hash_prefix_collisions_do_not_affect_verdicts(spark, broadcast_bytes):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        path_chars = rng.choices("xé/", k=rng.randint(0, 4))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ] + [("ab", "", "block")]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(300)] + [
        "http://" + "a." * 20_000 + "b/" + "x" * 50_000
    ]
    verdicts_df = judged(
        spark,
        list(enumerate(urls)),
        rules,
        prefix_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_handles_edge_case_rules_and_rows(spark):
    rules = [
        ("ORG", None, "allow"),
        ("org", "", "block"),
        (None, "/", "allow"),
        ("com", "/", "maybe"),
    ]
    urls = [
        (1, "http://a.org"),
        (1, "http://a.org#again"),
        *[(None, "http://a.com/")] * 3,
    ]
    expected = [(None, "a.com", "/", None, "allow")] * 3 + [
        (1, "a.org", "", "org", "block")
    ] * 2

    assert collect_sorted_rows(judged(spark, urls, rules)) == expected
    assert (
        collect_sorted_rows(judged(spark, urls, [], default="block"), "verdict")
        == [("block",)] * 5
    )
    assert judged(spark, []).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_preserves_duplicate_rows_in_skewed_input(spark, broadcast_bytes):
    pages_df = spark.range(3_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 0, id) AS page_id"
    )
    pages_df = pages_df.selectExpr(
        "page_id",
        "if(page_id = 0, 'http://a.net/fr/x', 'http://a.com/' || page_id) AS url",
    )
    rules_df = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(pages_df, rules_df, broadcast_bytes=broadcast_bytes)
    assert collect_sorted_rows(verdicts_df.groupBy("rule").count()) == [
        ("com/", 2_000),
        ("net/fr/", 1_000),
    ]


def test_broadcast_rules_require_single_shuffle(spark):
    pages_df = spark.range(10, numPartitions=2).selectExpr(
        "id % 5 AS page_id", "'http://a.com/' || id AS url"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_literal_df(spark, URL_RULES, "host string, path string, verdict string"),
    )
    assert (
        verdicts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
