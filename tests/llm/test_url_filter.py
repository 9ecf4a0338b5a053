from gristmill.llm import url_filter

# URLs made up for the test.
URLS = {
    "http://Example.com/en/1?x=/fr/": ("example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://a.www.example.com/en/x#/b": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
    "http://x.com": ("x.com", "", None, None),
    "http://x.com?a/b": ("x.com", "", None, None),
    "http://Ünï.org/Ä": ("Ünï.org", "/Ä", None, None),
    "no scheme.com/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    "a://b://c.com/": ("b:", "//c.com/", None, None),
}


def test_hosts_paths_and_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate([*URLS, *URLS])]
    got = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, host string"))
    got = {r.page_id: r for r in got.collect()}
    assert len(got) == len(rows)
    for i, url, _ in rows:
        host, path, rule, verdict = URLS[url]
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_the_model_judges_urls_that_no_rule_fits(spark):
    rows = [(i, f"http://news{i}.com/article/{i}") for i in range(40)]
    rows += [(100 + i, f"http://win-cash{i}.net/fr/xxx-{i}") for i in range(40)]
    rows += [(200, "http://news.org/article/7"), (201, "http://win-cash.org/fr/xxx-7")]
    got = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"))
    got = {r.page_id: r.verdict for r in got.collect()}
    assert (got[200], got[201]) == ("allow", "block")


def test_without_examples_every_url_is_allowed(spark):
    df = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge(df).collect()] == ["allow"]
    assert url_filter.judge(df.limit(0)).count() == 0
