"""URL parts, rules and decisions that spread over aliases. All pages are made up."""

from __future__ import annotations

from kerbside.llm import urls


def slow_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path


def slow_rule(host, path):
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_corpus_pages_follow_the_rules(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    pages = dict(spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url").collect())
    rows = urls.page_verdicts(spark, source).collect()
    assert len(rows) == len(pages)
    for r in rows:
        parts = slow_parts(pages[r.page_id])
        rule = slow_rule(*parts)
        assert (r.host, r.path, r.rule) == (*parts, rule and rule.host + rule.path)
        assert rule is None or r.verdict == rule.verdict


def test_decisions_spread_over_redirects_and_canonical_links(spark):
    canonical = "<html><LINK href='{}' rel=canonical>"
    refresh = '<meta http-equiv="Refresh" content="0; URL={}">'
    rows = [
        (1, "http://a.org/x#top", canonical.format("https://b.net/es/1")),  # alias of a blocked address
        (2, "http://c.org/y?q=1", refresh.format("http://A.org/x")),  # one more hop away
        (3, "http://d.org/", canonical.format("//e.net/fr/2")),
        (4, "http://e.net/fr/2", refresh.format("https://f.com/")),  # blocked itself, yet its group has an allowed address
        (5, "http://g.org/deep/page", canonical.format("other?a=1&amp;b=2")),
        (6, "https://G.org/deep/other?a=1&b=2", refresh.format("http://b.net/es/1")),
        (7, "http://h.org/", "<p>canonical</p>"), (8, None, canonical.format("http://b.net/es/1")), (9, "nothing", None), (9, "nothing", None),
        (10, "://", ""), (11, "HTTP://WWW.Example.COM/en/1/" + "x" * 50_000, ""), (12, "http://m.example.com/en/", ""),
    ]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, host string")
    got = sorted((r.page_id, r.verdict) for r in urls.filter_urls(pages, urls.RULES, urls.declared_aliases(pages)).collect())
    blocked = {1, 2, 4, 5, 6, 12}
    assert got == sorted((r[0], "block" if r[0] in blocked else "allow") for r in rows)
    assert urls.filter_urls(pages.limit(0), [], urls.declared_aliases(pages.limit(0))).count() == 0
