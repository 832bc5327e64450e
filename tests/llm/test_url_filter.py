"""URL verdicts against a direct reading of the rules."""

from __future__ import annotations

from weblake.llm import url_filter as U

URLS = [
    "http://a.example.com/en/1", "https://www.example.com/en/x?y=/en/", "http://EXAMPLE.com/en/", "http://example.com/de/", "http://example.com", "http://com/",
    "http://x.net/es/1", "http://x.net/ES/1", "http://xnet/es/1", "net/es/", None, "", "ftp://u@h.net/fr/#a", "http://a.com?x=http://b.net/es/",
    "http://a.b.c.www.example.com/en/z", "http://notexample.com/en/1", "http://x.org/en/", "://net/fr/", "http://n\net/fr/",
]


def expected(url: str | None):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut], rest[cut:]
        path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(h + p, v) for v, h, p in U.CRAWL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, URLS[0]])], "page_id long, url string, rule string")
    rules = spark.createDataFrame(U.CRAWL_RULES, "verdict string, host string, path string")
    got = {r.page_id: tuple(r)[1:] for r in U.judge_urls(pages, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate([*URLS, URLS[0]])}
    assert U.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in U.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_a_long_list(spark):
    """More listed URLs than the filter has blocks: hits that are not listed never get through."""
    rules = spark.range(200_000).selectExpr("'block' AS verdict", "concat('h', id * 2, '.org') AS host", "'/' AS path")
    pages = spark.range(2_000).selectExpr("id AS page_id", "concat('http://h', id, '.org/x') AS url")
    assert U.judge_urls(pages, rules).where("verdict = 'block'").count() == 1_000
