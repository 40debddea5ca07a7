import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_clashing_columns_preserved,
    get_query_plan,
    with_clashing_columns,
)
from tests.support import frame, sort_rows, collect_sorted_rows
from twinsift.llm.queries import URL_RULES
from twinsift.llm.url_filter import (
    build_bloom_cascade,
    apply_url_rules,
    create_rules_table,
    with_listed_keys,
)
from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.staging import stage

RULES_SCHEMA = "verdict string, host string, path string"


def brute_force_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    verdict, rule = max(matching_rules)[2:] if matching_rules else ("allow", None)
    return url, host, path, rule, verdict


def test_edge_case_urls_match_brute_force(spark):
    urls = [
        *(
            "http://a.net/",
            "http://a.net",
            "http://net/x",
            "http://planet/x",
            "http://a.net:80/x",
            "http://a.net./",
        ),
        *(
            "HTTP://WWW.Example.NET/en/1",
            "http://example.net/EN/",
            "http://badexample.net/en/",
            "http://É.org/fr/",
        ),
        *(
            "http://example.com/de",
            "http://example.com/de/?q#f",
            "http://example.com?/de/",
            "http://x.org#/fr/",
        ),
        *(
            "://a.net/x\ny",
            "http://a.org/fr/http://b.net/",
            "a.net/",
            "",
            None,
            None,
            "http:///x",
        ),
        "http://" + "sub." * 5000 + "example.com/de/" + "x" * 100_000,
    ]
    verdicts_df = apply_url_rules(
        frame(spark, "url string", [(url,) for url in urls]),
        create_rules_table(spark, URL_RULES),
    )
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        brute_force_verdict(url, URL_RULES) for url in urls
    )


@pytest.mark.parametrize("options", [{"bits_per_key": 4}, {"rules_per_cascade": 150}])
def test_large_rule_set_matches_brute_force(spark, options):
    rng = random.Random(1)

    def generate_host(num_labels):
        return ".".join(rng.choices("abcdefg", k=num_labels))

    def generate_path(length):
        return "/" + "".join(rng.choices("xy/", k=length))

    verdicts = rng.choices(["allow", "block"], k=400)
    rules = [
        (verdict, generate_host(rng.randint(2, 3)), generate_path(rng.randint(0, 3)))
        for verdict in verdicts
    ]
    urls = [
        f"https://{generate_host(rng.randint(1, 4))}{generate_path(rng.randint(0, 5))}"
        for _ in range(2000)
    ]
    verdicts_df = apply_url_rules(
        frame(spark, "url string", [(url,) for url in urls]),
        frame(spark, RULES_SCHEMA, rules),
        **options,
    )
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        brute_force_verdict(url, rules) for url in urls
    )


def test_bloom_cascade_eliminates_single_filter_false_positives(spark):
    all_keys_df = spark.range(20_000).toDF("key")
    listed_keys = stage(spark.range(0, 20_000, 10).toDF("key"))
    assert (
        2000
        < all_keys_df.where(
            build_bloom_predicate(listed_keys, "key", F.col("key"))
        ).count()
        < 2400
    )
    cascade_df = build_bloom_cascade(
        listed_keys, all_keys_df.union(all_keys_df), bits_per_key=4
    )
    assert len(cascade_df.first().levels) >= 3
    members_df = with_listed_keys(
        all_keys_df, "members", F.array("key"), cascade_df
    ).select(F.explode("members"))
    assert collect_sorted_rows(members_df) == collect_sorted_rows(listed_keys.frame)


def test_handles_null_duplicate_and_conflicting_rules(spark):
    rules = [
        ("allow", "A.org", None),
        ("block", None, "/"),
        (None, "b.org", "/"),
        *[("allow", "c.org", "/")] * 2,
    ]
    rules = frame(spark, RULES_SCHEMA, [*rules, ("block", "c.org", "/")])
    pages_df = frame(
        spark, "url string", [("http://a.org",), ("http://b.org/",), ("http://c.org/",)]
    )
    verdicts_df = apply_url_rules(pages_df, rules, default="review").select(
        "host", "rule", "verdict"
    )
    assert collect_sorted_rows(verdicts_df) == [
        ("a.org", "a.org", "allow"),
        ("b.org", None, "review"),
        ("c.org", "c.org/", "block"),
    ]


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = frame(spark, "url string", [("http://a.net/",)])
    assert collect_sorted_rows(
        apply_url_rules(pages_df, create_rules_table(spark, [])).select(
            "rule", "verdict"
        )
    ) == [(None, "allow")]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df.limit(0), create_rules_table(spark, URL_RULES))
        )
        == []
    )


def test_preserves_other_columns_and_avoids_joins_and_python_udfs(spark, capsys):
    pages_df = with_clashing_columns(
        frame(spark, "url string, verdict int", [("http://a.net/", 7)])
    )
    verdicts_df = apply_url_rules(pages_df, create_rules_table(spark, URL_RULES))
    assert_clashing_columns_preserved(verdicts_df)
    assert verdicts_df.first().verdict == "block"
    assert not re.search("Join|Python", get_query_plan(verdicts_df, capsys))
