"""URL verdicts on addresses made up for the tests."""

from velomart.llm.url_filter import Rule, count_terms, judge_urls


def test_terms_stand_alone():
    assert count_terms("http://casino-win.example.com/") == (1, 1)
    assert count_terms("http://essex.example.com/winner-wins/sexton") == (0, 1)
    assert count_terms("http://free-bets.example.com/free") == (0, 2)
    assert count_terms(None) == (0, 0) and count_terms("") == (0, 0)


def test_rules_and_vocabulary(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "a.net", "/en/"), Rule("allow", "org", "/fr/")]
    rows = [(1, "https://x.A.net/en/casino?q#f", "allow", "a.net/en/", "x.a.net", "/en/casino"),
            (2, "https://a.net/de", "block", "net/", "a.net", "/de"),
            (3, "https://a.net", "allow", None, "a.net", ""),
            (4, "http://aorg/fr/", "allow", None, "aorg", "/fr/"),
            (5, "http://b.org/fr/?x=/", "allow", "org/fr/", "b.org", "/fr/"),
            (6, "http://cheap-PILLS.com/x", "block", None, "cheap-pills.com", "/x"),
            (7, None, "allow", None, "", ""), (8, "casino", "block", None, "", ""), (9, "", "allow", None, "", ""),
            (10, "http://É.com?a://b/c", "allow", None, "É.com", ""), (10, "http://É.com?a://b/c", "allow", None, "É.com", ""),
            (11, "http://a.com/" + "y" * 100000, "allow", None, "a.com", "/" + "y" * 100000)]
    pages = spark.createDataFrame([(i, u, 1, "h") for i, u, *_ in rows], "page_id long, url string, terms int, host string")
    got = sorted((r.page_id, r.verdict, r.rule or "", r.host, r.path) for r in judge_urls(pages, rules).collect())
    assert got == sorted((i, v, r or "", h, p) for i, _, v, r, h, p in rows)
    assert judge_urls(pages.where("page_id < 0")).count() == 0
