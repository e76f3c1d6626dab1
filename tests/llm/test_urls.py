from fleetlens.llm import urls

RULES = [urls.Rule("org", "/", "allow"), urls.Rule("example.org", "/es/", "block"), urls.Rule("com", "/de/", "block"), urls.Rule("com", "/fr/", "allow")]


def judged(spark, addresses):
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    return {r["page_id"]: r for r in urls.judge_urls(pages, RULES, trees=3).collect()}


def test_host_path_and_longest_rule(spark):
    cases = [
        ("http://A.Example.ORG/es/1?x=/y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en#/es/", "example.org", "/en", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://x.org", "x.org", "", None, None),
        ("https://x.com/DE/", "x.com", "/DE/", None, None),
        ("ftp://x.com?u=http://y.org/", "x.com", "", None, None),
        ("x.org/es/", "", "", None, None),
        ("http://a.com/de/\nhttp://b.org/", "a.com", "/de/\nhttp://b.org/", "com/de/", "block"),
        (None, "", "", None, None),
        ("", "", "", None, None),
    ]
    got = judged(spark, [c[0] for c in cases])
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] in (["allow", "block"] if verdict is None else [verdict])


def test_learns_from_ruled_addresses_and_judges_the_rest(spark):
    # Made-up addresses: blocked ones have long paths full of digits.
    blocked = [f"http://h{i}.com/de/{i * 7919:012d}/{i:09d}" for i in range(150)]
    allowed = [f"http://h{i}.com/fr/page" for i in range(150)]
    got = judged(spark, blocked + allowed + ["http://new.com/it/000000791900/000000001", "http://new.com/it/page"])
    assert got[300]["verdict"] == "block" and got[300]["rule"] is None
    assert got[301]["verdict"] == "allow" and got[301]["rule"] is None


def test_nothing_to_learn_from(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://x.net/"])[0]["verdict"] == "allow"
