import random
import re

import pytest
from pyspark.sql import functions as F

from housefeed.llm import url_filter
from housefeed.llm.url_filter import RULES, Rule

COLUMNS = "page_id long, url string, html string, rule string"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def rule_of(host, path):
    def fits(rule):
        domain, start = rule.prefix.split("/", 1)
        return (host == domain or host.endswith("." + domain)) and path.startswith("/" + start)

    return max((r for r in RULES if fits(r)), key=lambda r: len(r.prefix), default=None)


def test_rules_match_plain_code(spark):
    """Made-up URLs: subdomains, lookalike hosts, missing parts, line breaks and capitals."""
    hosts = ["org", "example.org", "a.EXAMPLE.org", "notexample.org", "x.com", "com", "example.net", "É.com", ""]
    tails = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/fr/", "/en/2", "/fr/a://b", "/de/#t", "?q=1", "#/de/", "/De/", "/fr/\nx"]
    urls = [f"{scheme}{host}{tail}" for scheme in ("http://", "://", "") for host in hosts for tail in tails]
    urls += [None, "", "://", urls[3], urls[3], "http://x.com/" + "a/" * 100_000]
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls)], COLUMNS)).collect()
    assert len(got) == len(urls)
    for row in got:
        host, path = parts(urls[row.page_id])
        rule = rule_of(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.prefix)
        assert row.verdict in ("allow", "block") and (rule is None or row.verdict == ("block" if rule.blocks else "allow"))


def made_up_url(rng):
    blocked = rng.random() < 0.4
    if blocked:
        return f"http://{rng.choice('abc')}-{rng.randrange(10**6)}.{rng.choice(['biz', 'net'])}/{rng.randrange(10**8)}?a=1&b={rng.randrange(99)}", True
    return f"https://{rng.choice(['news', 'blog', 'wiki'])}.{rng.choice(['edu', 'net'])}/{rng.choice(['today', 'garden', 'music'])}/", False


def test_trees_learn_from_labelled_urls(spark):
    """Made-up URLs: unwanted ones have more digits and parameters.  Half of them are held out."""
    rng = random.Random(2)
    urls = [made_up_url(rng) for _ in range(600)]
    labelled = spark.createDataFrame(urls[:300], "url string, blocks boolean")
    pages = spark.createDataFrame([(i, u, None, None) for i, (u, _) in enumerate(urls[300:])], COLUMNS)
    got = {r.page_id: r.verdict == "block" for r in url_filter.judge_urls(pages, [], labelled).collect()}
    assert sum(got[i] == blocked for i, (_, blocked) in enumerate(urls[300:])) > 285


@pytest.mark.parametrize(("rules", "verdict"), [([], "allow"), ([Rule("com/", True)], "block")])
def test_without_two_kinds_of_labels_all_urls_get_the_same(spark, rules, verdict):
    pages = spark.createDataFrame([(1, "http://a.com/", None, None), (2, "http://b.net/", None, None)], COLUMNS)
    assert {r.verdict for r in url_filter.judge_urls(pages, rules).collect()} == {verdict}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_entropy_counts_characters(spark):
    url = F.lit("aabb/é")
    row = spark.range(1).select(url.alias("url"), F.lit("").alias("host"), F.lit("").alias("path"))
    assert round(url_filter.with_features(row).first().entropy, 6) == round(
        2 * (1 / 3) * 1.584962500721156 + 2 * (1 / 6) * 2.584962500721156, 6)
