"""Filter URLs using a small set of host and path rules and a blocklist of any size."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from ridelake.llm.bloom import BlockedBloomFilter
from ridelake.operators.joins import SkewAwareJoiner
from ridelake.session import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = rtrim(extract_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for each page.

    The longest matching rule determines the verdict; ties go to the longer host, then to ``block``.
    If no rule matches, a page is blocked when its canonical ``url`` matches a canonical ``url`` in
    the blocklist. A Bloom filter rules out most pages before the shuffle. Only candidate matches go
    through the exact hash join, which removes the false positives.

    A null URL or one without ``://`` has an empty host and path and is never listed. The blocklist
    is deduplicated, but duplicate pages are preserved. Other columns are ignored. Empty input
    returns no rows, and an empty blocklist blocks nothing.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'")
    url = col("url")
    blocked_urls = materialize(
        blocklist.select(canonicalize_url(url).alias("address")).distinct().dropna()
    )
    parsed = materialize(
        pages.select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            canonicalize_url(url).alias("address"),
        )
    )
    candidates, unmatched = BlockedBloomFilter(blocked_urls, bits_per_url).split(parsed)
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined = SkewAwareJoiner(candidates, "address", "page_id").salted_join(
        blocklist_lookup, "left"
    )
    all_pages = joined.unionByName(unmatched, allowMissingColumns=True).fillna(
        {"listed": False}
    )
    return all_pages.withColumn("best", _longest_matching_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "best.rule",
        "coalesce(best.verdict, IF(listed, 'block', 'allow')) AS verdict",
        "listed",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    best_match = when(lit(False), lit(None).cast("struct<rule:string,verdict:string>"))
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    for rule in reversed(sorted_rules):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        best_match = best_match.when(
            matches, struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return best_match
