import re

from canopy.llm.urls import RULES, judge_urls

URLS = [
    "http://www.Example.com/en/1?x", "https://example.com/en/", "https://a.example.com/en", "http://x.com/", "http://x.com", "ftp://a.net/es/1#t",
    "net/es/", None, "", "://", "http://net/fr/x", "http://anet/fr/x", "http://b.net/FR/x", "https://www.example.com/en/a://b.net/fr/", "http://notexample.com/en/\nx",
    "http://a.b.www.example.com/en/q", "http://é.net/fr/é?#", "http://a..net/es/",
]


def plain(url):
    at = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), at[1]), at[2]) if at else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_against_every_rule_on_every_url(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS * 2)}
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(URLS) * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
