"""URL filters: rules equal a plain search through all of them, host scores a plain power iteration."""

import random
from collections import Counter, defaultdict

import pytest

from kiln.llm import url_filters
from kiln.llm.url_filters import RULES, Rule

PAGES = "page_id long, url string, html string, host string"


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = lambda text, marks: text[: min([text.find(m) for m in marks if m in text], default=len(text))]
    host = cut(rest, "/?#")
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    return lower, cut(rest[len(host) :], "?#")


def ruled(host, path, rules=RULES):
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: (len(r.name), len(r.host)), default=None)


def test_rules_decide(spark):
    # Urls made up for this test.
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?a#b", "http://example.com/en/", "http://a.example.com/en/y", "http://com/"]
    urls += ["http://x.net/es/1", "http://x.net/es", "http://x.net?/es/", "http://net/fr/#", "ftp://a.org/x://b.com/", "http://notcom/", "http://com", "http://ÉA.com/\n/"]
    df = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls + urls[:5])], PAGES)
    links = url_filters.page_links(df)
    rows = url_filters.judge(df, links).collect()
    assert len(rows) == len(df.collect())
    for row in rows:
        host, path = split((urls + urls[:5])[row.page_id])
        rule = ruled(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        if rule:
            assert row.verdict == rule.verdict
    assert url_filters.judge(df.limit(0), links.limit(0)).count() == 0
    assert {r.verdict for r in url_filters.judge(df, links, rules=()).collect()} == {"allow"}


def test_links_between_hosts(spark):
    html = """<a href="http://B.com/x">b</a> <A class=k HREF='//c.org?q'>c</A> <a href=https://a.com/>self</a> <a href="/d">d</a> <link href="http://e.com">"""
    df = spark.createDataFrame([(1, "http://a.com/1", html, None), (2, None, html, None), (3, "http://a.com/1", None, None)], PAGES)
    assert sorted(tuple(r) for r in url_filters.page_links(df).collect()) == [("a.com", "b.com"), ("a.com", "c.org")]


def spread(seeds, links):
    """Trust follows links, distrust runs against them, until nothing moves; both against full marks everywhere."""
    weights = Counter(links)
    hosts = {*seeds, *(h for pair in links for h in pair)}

    def arrives(own, kind):
        edges = defaultdict(dict)
        for pair, n in weights.items():
            edges[pair[kind]][pair[1 - kind]] = n
        score = dict(own)
        for _ in range(200):
            after = dict(own)
            for giver, takers in edges.items():
                for taker, n in takers.items():
                    after[taker] += url_filters.DAMPING * score[giver] * n / sum(takers.values())
            score = after
        return score

    scores = []
    for kind in (0, 1):
        marked, full = arrives({h: seeds.get(h, (0, 0))[kind] for h in hosts}, kind), arrives(dict.fromkeys(hosts, 1), kind)
        scores.append({h: marked[h] / full[h] for h in hosts})
    return {h: (scores[0][h], scores[1][h]) for h in hosts}


def test_scores_equal_power_iteration(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(url_filters, "SETTLED", 1e-4)
    draw = random.Random(3)
    hosts = [f"h{i}" for i in range(12)]
    seeds = {h: (draw.random(), draw.random()) for h in hosts[:9]}
    links = [tuple(draw.sample(hosts + ["far"], 2)) for _ in range(60)]
    found = url_filters.host_scores(
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
        spark.createDataFrame(links, "source string, target string"),
        str(tmp_path),
    )
    expected = spread(seeds, links)
    found = {r.host: (r.trust, r.distrust) for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all(found[h] == pytest.approx(expected[h], abs=0.01) for h in expected)


def test_distrust_reaches_those_who_link_to_blocked_hosts(spark):
    rules = (Rule("block", "bad.org"), Rule("block", "worse.org"), Rule("allow", "good.org"))
    pages = [(1, "http://bad.org/1"), (2, "http://shady.org/1"), (3, "http://good.org/1"), (4, "http://fine.org/1"), (5, "http://alone.org/1"), (6, "http://worse.org/1")]
    df = spark.createDataFrame([(*p, None, None) for p in pages], PAGES)
    links = spark.createDataFrame([("shady.org", "bad.org"), ("good.org", "fine.org"), ("worse.org", "fine.org")], "source string, target string")
    verdicts = {r.page_id: r.verdict for r in url_filters.judge(df, links, rules).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
