import re

import pyarrow as pa
import pytest

from bandwright.llm.queries import URL_RULES
from bandwright.llm.url_filter import build_bloom_cascade, apply_url_rules
from tests.llm.corpora import ascii_lower, sorted_rows, table, with_clashing_columns

RULE = "verdict string, host string, path string"
PAGE = "page_id long, url string"
RULES = [
    *URL_RULES,
    URL_RULES[0],
    ("block", "Example.ORG", "/ad"),
    ("allow", "example.org", "/ad"),
    ("allow", "org", "/ad/1234567"),
    ("block", "bare.example.org", None),
    (None, "org", "/"),
    ("block", None, "/"),
]
HOSTS = "example.com WWW.Example.com a.www.example.com notexample.com com example.net example.com:80 É.example.org"
PATHS = (
    "",
    "/",
    "/en",
    "/en/1?a=/es/",
    "/EN/",
    "/es/#x",
    "?/en/",
    "/fr/x://y/",
    "/adverts",
    "/ad/1234567",
    "/en/\n",
)
URLS = [
    f"https://{host}{path}"
    for host in [*HOSTS.split(), "bare.example.org", ""]
    for path in PATHS
]
URLS += [
    None,
    "",
    "example.com/en/",
    URLS[3],
    f"http://{'a.' * 20_000}example.net/es/{'x' * 100_000}",
]


def brute_force(url):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url).groups()
        if "://" in (url or "")
        else ("", "")
    )
    host = ascii_lower(host)
    rules = [
        (verdict, domain.lower(), path_prefix or "")
        for verdict, domain, path_prefix in RULES
        if verdict and domain
    ]
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_verdicts_match_brute_force(spark):
    pages = with_clashing_columns(table(spark, [(None, url) for url in URLS], PAGE))
    verdicts = apply_url_rules(pages, table(spark, RULES, RULE))
    assert sorted_rows(
        verdicts.select("url", "host", "path", "rule", "verdict")
    ) == sorted_rows(map(brute_force, URLS))
    assert "Join" not in verdicts._jdf.queryExecution().executedPlan().toString()


def test_bloom_cascade_is_compact_and_exact_for_known_keys(spark):
    universe = spark.range(60_000).selectExpr(
        "id", "concat('host-', id, '.example.org/') AS key"
    )
    cascade = build_bloom_cascade(
        universe.filter("id % 30 = 0"), universe.union(universe), max_bytes=1 << 20
    )
    is_member = cascade.contains(
        pa.array(f"host-{i}.example.org/" for i in range(60_000))
    )
    assert list(is_member.nonzero()[0]) == list(range(0, 60_000, 30))
    assert (
        len(cascade.levels) > 2
        and sum(level.cells.nbytes for level in cascade.levels) < 2 * 2000
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        apply_url_rules(table(spark, [], PAGE), table(spark, RULES[:1], RULE)).collect()
        == []
    )
    unmatched = apply_url_rules(
        table(spark, [(1, URLS[1])], PAGE), table(spark, [], RULE), default="block"
    )
    assert sorted_rows(unmatched.select("rule", "verdict")) == [(None, "block")]


@pytest.mark.parametrize(
    "rule", [("deny", "com", "/"), ("block", "com", "en"), ("block", "com/en", "/")]
)
def test_invalid_rule_raises_error(spark, rule):
    with pytest.raises(Exception, match="invalid rule"):
        apply_url_rules(table(spark, [], PAGE), table(spark, [rule], RULE))
