"""Verdicts on URLs against rules tried one by one."""

import random

import pytest

from remitlake.llm import url_filters
from remitlake.llm.url_filters import RULES, SITE_RULES, judge_urls


def expected(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules
           if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fit)[2:]) if fit else (host, path, None, "allow")


@pytest.mark.parametrize("joined", [False, True])
def test_longest_rule_decides(spark, monkeypatch, joined):
    if joined:
        monkeypatch.setattr(url_filters, "MAX_FILTER_BYTES", 0)
    rng = random.Random(3)
    hosts = ["example.com", "www.example.com", "a.b.net", "net", "x.org", "notexample.com", "WWW.Example.com", "s.info"]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/es/1', '/fr', '/fr/x?q=/en/', '#a/', '?b://c'])}"
            for _ in range(400)]
    urls += [None, "", "no scheme", "://", ":///en/", "http://net/es/" + "x" * 20000, "http://a\nb.com/e\nn"]
    more = [(f"h{i}.info", f"/{'p' * (i % 5)}", "block" if i % 2 else "allow") for i in range(3000)]
    urls += [f"https://h{i}.info/pppp" for i in range(0, 6000, 3)]
    rules = [*SITE_RULES, *more]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)] + [(0, urls[0], "k")], "page_id bigint, url string, key string")
    rows = judge_urls(pages, spark.createDataFrame(rules + [(None, "/", "block"), ("", "", "block")], RULES)).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(urls[r.page_id], rules)


def test_nothing_listed_or_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    none = spark.createDataFrame([], RULES)
    assert [r.verdict for r in judge_urls(pages, none).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), spark.createDataFrame(SITE_RULES, RULES)).count() == 0
