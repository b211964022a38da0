"""URL filters against plain string comparison. All addresses are made up for the tests."""

import random

from pyspark.sql import functions as F

from parasol.llm import urls


def plain(url, rules):
    start = (url or "").find("://")
    rest = url[start + 3:] if start >= 0 else ""
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        h, slash, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_of_odd_urls(spark):
    given = ["http://a.example.net/en/1", "https://EXAMPLE.net/de/2?x=/en/", "http://net/", "http://net", "http://subnet/x", None, "",
             "example.net/en/", "x://example.com/de/", "http://aexample.com/de/", "http://b.org/fr/#top", "ftp://É.NET/ü?q", "a://b://c.net/",
             "http://example.com/de/a\nb", "http://x.net" + "/y" * 50_000, "http://a.example.net/en/1", "http://.net/", "http://net?/"]
    df = spark.createDataFrame([(i, u, "r", "h") for i, u in enumerate(given)], "id int, url string, rule string, Host string")
    out = urls.judge(df, urls.RULES)
    assert out.columns == ["id", "url", "rule", "Host", "_host", "path", "_rule", "verdict"]
    for r in out.collect():
        assert (r["_host"], r.path, r["_rule"], r.verdict) == plain(given[r.id], urls.RULES), given[r.id]
    assert urls.judge(df.limit(0), urls.RULES).count() == 0
    assert {r.verdict for r in urls.judge(df, [], default="block").collect()} == {"block"}


def test_cascade_is_exact_over_the_corpus(spark):
    rng = random.Random(3)
    listed = {str(rng.random()) for _ in range(300)}
    others = {str(rng.random()) for _ in range(20_000)}
    frame = lambda keys: spark.createDataFrame([(k,) for k in sorted(keys)], "key string")
    universe = frame(listed | others)
    for count in (20_300, 300):  # a first level that is too small is made good by the later ones
        member = urls.cascade(frame(listed), universe, count)
        assert {r.key for r in universe.where(member(F.col("key"))).collect()} == listed


def test_many_rules_of_different_lengths(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "cc", "d.e"])
    rules = [(f"{word()}.{word()}/{word()}", rng.choice(["allow", "block"])) for _ in range(40)]
    rules = list(dict(rules).items())
    given = [f"http://{word()}.{word()}.{word()}/{word()}{word()}" for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(given)), "id int, url string")
    for r in urls.judge(df, rules).collect():
        want = plain(r.url, rules)
        assert len(r.rule or "") == len(want[2] or "") and (r.rule is None or dict(rules)[r.rule] == r.verdict)
