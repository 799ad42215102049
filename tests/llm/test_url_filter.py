"""Tests for URL rules and the blocklist on hand-picked and random cases. All URLs are synthetic."""

from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit

from ridelake.llm.bloom import BlockedBloomFilter
from ridelake.llm.url_filter import Rule, canonicalize_url, classify_urls
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_physical_plan, rows_of
from tests.tables import create_df

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
]


def create_urls_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", enumerate(urls))
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=x://net/": ("example.net", "", None, "allow"),
        "http://net:80/": ("net:80", "/", None, "allow"),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "https://www.spam.org/fr/1": ("www.spam.org", "/fr/1", "org/fr/", "allow"),
        "https://www.spam.org/de/1/#top": ("www.spam.org", "/de/1/", None, "block"),
        "x://a/" + "b" * 100_000: ("a", "/" + "b" * 100_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = create_urls_df(
        spark, ["http://spam.org/fr/1", "http://spam.org/de/1", None, ""] * 2
    )
    classified_df = classify_urls(create_urls_df(spark, cases), blocklist_df, RULES)
    assert [row[1:5] for row in rows_of(classified_df)] == list(cases.values())


@pytest.mark.parametrize(
    "url, expected",
    [
        ("HTTPS://me@WWW.A.org.:443/P/?utm_source=x&b=2&a=1#top", "a.org/P?a=1&b=2"),
        ("http://a.org:8080/?reference=1", "a.org:8080?reference=1"),
    ],
)
def test_canonicalizes_url(spark, url, expected):
    assert spark.range(1).select(canonicalize_url(lit(url))).first()[0] == expected


def test_exact_join_removes_false_positives_of_undersized_bloom_filter(
    spark, no_broadcast
):
    urls = [f"http://site.org/{n}" for n in range(2000)] + ["http://site.org/0"] * 1000
    classified_df = classify_urls(
        create_urls_df(spark, urls), create_urls_df(spark, urls[:500]), bits_per_url=1
    )
    blocked = rows_of(classified_df.filter("verdict = 'block'"), "page_id")
    assert blocked == [(n,) for n in [*range(500), *range(2000, 3000)]]
    assert classified_df.count() == 3000 and "ShuffledHashJoin" in get_physical_plan(
        classified_df
    )


def test_random_url_variants_match_reference_implementation(spark, rng):
    choices = [
        ["http://", "HTTPS://", "ftp://me@"],
        ["", "www.", "WWW.", "m."],
        ["example.net", "Example.org", "a.com", "b.com"],
        ["", "", ".", ":80", ":443", ":8080"],
        ["", "/", "/en/", "/fr/1", "/fr/1/", "/FR/1", "/de/2//"],
        ["", "?", "?a=1", "?a=1&b=2", "?b=2&utm_source=x&a=1", "?ref=x"],
        ["", "#top"],
    ]
    page_urls, blocklist_urls = (
        ["".join(map(rng.choice, choices)) for _ in range(n)] for n in (3000, 80)
    )

    def get_canonical_key(url):
        parts = urlsplit(url)
        host = parts.hostname.removeprefix("www.")
        site = host.rstrip(".") if parts.port in (None, 80, 443) else (host, parts.port)
        parameters = set(parts.query.split("&")) - {"", "utm_source=x", "ref=x"}
        return site, parts.path.rstrip("/"), frozenset(parameters)

    def get_expected_verdict(url):
        parts = urlsplit(url)
        for rule in sorted(RULES, key=lambda rule: -len(rule.host + rule.path)):
            host_matches = f".{parts.netloc.lower()}".endswith(f".{rule.host}")
            if host_matches and parts.path.startswith(rule.path):
                return rule.verdict
        return "block" if get_canonical_key(url) in blocked_keys else "allow"

    blocked_keys = set(map(get_canonical_key, blocklist_urls))
    classified_df = classify_urls(
        create_urls_df(spark, page_urls),
        create_urls_df(spark, blocklist_urls),
        RULES,
        bits_per_url=2,
    )
    expected = [
        (get_expected_verdict(url), get_canonical_key(url) in blocked_keys)
        for url in page_urls
    ]
    assert [
        row[1:] for row in rows_of(classified_df, "page_id", "verdict", "listed")
    ] == expected


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_urls_df(spark, []), create_urls_df(spark, ["http://a.org"])
        ).count()
        == 0
    )
    assert (
        classify_urls(
            create_urls_df(spark, ["http://a.org"]), create_urls_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark,
):
    keys_df = spark.range(20_000)
    probe_df = spark.range(120_000).selectExpr("int(id) AS id")
    candidates_df, absent_df = BlockedBloomFilter(keys_df).split(probe_df)
    assert absent_df.filter("id < 20000").count() == 0
    assert 20_000 <= candidates_df.count() == 120_000 - absent_df.count() < 20_300
    assert BlockedBloomFilter(keys_df, max_blocks=7).table.count() == 7
