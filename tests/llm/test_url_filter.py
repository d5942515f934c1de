import random
from collections import defaultdict
from math import sqrt

from reelhouse.llm.url_filter import filter_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), ("com/fr/", "allow")]


def verdicts(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.page_id: r for r in filter_urls(pages, RULES, **options).collect()}


def test_rules_take_host_suffix_and_longest_prefix(spark):
    cases = {
        "http://a.example.org/es/5": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "HTTP://EXAMPLE.org/en/12?q=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#x": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
        "ftp://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://org?x://y/z": ("org", "", None, "allow"),
        "http://x.net/a://b.org/c": ("x.net", "/a://b.org/c", None, "allow"),
        "no scheme.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
    }
    got = verdicts(spark, list(cases))
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == list(cases.values())


def test_templates_learn_from_decided_urls(spark):
    """Sections of one host: 'de' pages are blocked by rule, and so is what shares their merged branch."""
    urls = [f"http://shop.com/de/{i}" for i in range(60)] + [f"http://news.com/fr/{i}" for i in range(60)]
    urls += ["http://shop.com/en/7", "http://news.com/en/7"]
    got = verdicts(spark, urls)
    assert got[120].verdict == "block" and got[121].verdict == "allow"
    assert got[120].template == "/en/*"


def test_sections_without_labels_join_the_least_bad_branch(spark):
    """A host with more blocked than allowed pages: its other sections are not blocked for that."""
    urls = [f"http://shop.com/de/{i}" for i in range(60)] + [f"http://shop.com/fr/{i}" for i in range(10)]
    urls += ["http://shop.com/en/7", "http://shop.com/en/a/b/c/d", "http://shop.com/", "http://shop.com/de", "http://other.net/en/7"]
    got = verdicts(spark, urls)
    assert [got[i].verdict for i in (70, 71, 72, 73, 74)] == ["allow", "allow", "allow", "block", "allow"]
    assert got[0].badness > 0.9 and got[70].badness == got[60].badness == 0


def test_sections_are_judged_by_other_hosts(spark):
    """Hosts where a section is blocked speak against it elsewhere, each once; so do deep templates."""
    urls = [f"http://{h}.example.org/es/{i}" for h in "abcd" for i in range(3)] + [f"http://large.org/es/{i}" for i in range(90)]
    urls += ["http://x.net/es/5", "http://x.net/fr/5", "http://x.net/es/a/b/c/d"]
    got = verdicts(spark, urls)
    assert [got[i].verdict for i in (102, 103, 104)] == ["block", "allow", "allow"]
    assert got[104].template == "/es/a/b/c/d"


def brute_force_badness(rows, z=1.96, strength=10.0):
    """``rows`` has host, segments and TRUE, FALSE or None for bad; returns the badness of every template of a host."""
    nodes, templates = defaultdict(lambda: [0, 0]), {(h, s) for h, s, _ in rows}
    totals = defaultdict(lambda: [0, 0])
    for host, segments, bad in rows:
        if bad is not None:
            for key in [(host, segments[:k]) for k in range(1, len(segments) + 1)]:
                nodes[key] = [nodes[key][0] + 1, nodes[key][1] + bad]
            for key in (host, None):
                totals[key] = [totals[key][0] + 1, totals[key][1] + bad]
    branch_of, least_bad = {}, {}
    for host, parent in {(h, node[:-1]) for h, node in nodes}:
        children = sorted((bad / n, node, n, bad) for (h, node), (n, bad) in nodes.items() if h == host and node[:-1] == parent)
        branches = []
        for i, (share, node, n, bad) in enumerate(children):
            if i:
                before, _, m, worse = children[i - 1]
                pooled = (bad + worse + 1) / (n + m + 2)
            if not i or share - before > z * sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)):
                branches.append([0, 0])
            branches[-1][0] += n
            branches[-1][1] += bad
            branch_of[host, node] = branches[-1]
        least_bad[host, parent] = branches[0]
    overall = totals[None][1] / totals[None][0]
    out = {}
    for host, node in templates:
        others = [bad / n for (h, other), (n, bad) in nodes.items() if other == node and h != host]
        elsewhere = (sum(others) + overall) / (len(others) + 1)
        branch = branch_of.get((host, node))
        if branch is None and others:
            out[host, node] = elsewhere if sum(others) else 0.0
            continue
        near = [least_bad[host, node[:k]] for k in range(len(node)) if (host, node[:k]) in least_bad]
        n, bad = branch or (near[-1] if near else (0, 0))
        prior = elsewhere if others else (totals[host][1] + strength * overall) / (totals[host][0] + strength)
        out[host, node] = (bad + strength * prior) / (n + strength) if bad else 0.0
    return out


def test_badness_matches_a_brute_force_tree(spark):
    rng = random.Random(11)
    hosts = ["a.example.org", "b.example.org", "c.org", "d.com", "e.com", "f.com", "g.net", "h.net"]
    urls = [
        f"http://{rng.choice(hosts)}/" + "/".join([rng.choice(["de", "fr", "es", "en"]), *rng.choices(["x", "y", "17"], k=rng.randrange(1, 5))])
        for _ in range(600)
    ]
    got = verdicts(spark, urls)
    rows = []
    for i in range(len(urls)):
        decided = None if got[i].rule is None else got[i].verdict == "block"
        segments = tuple("*" if s == "17" else s for s in got[i].path.split("/")[1:])
        rows.append((got[i].host, segments, decided))
    want = brute_force_badness(rows)
    for i, (host, segments, decided) in enumerate(rows):
        assert abs(got[i].badness - want[host, segments]) < 1e-9, urls[i]
        assert decided is not None or got[i].verdict == ("block" if want[host, segments] > 0.5 else "allow")
    assert {got[i].verdict for i, r in enumerate(rows) if r[2] is None} == {"allow", "block"}


def test_many_children_become_a_wildcard(spark):
    names = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(80)]
    got = verdicts(spark, [f"http://x.net/tag/{n}/list" for n in names] + ["http://x.net/a/b/c/d/e/f"], max_children=20, depth=3)
    assert {got[i].template for i in range(80)} == {"/tag/*/list"}
    assert got[80].template == "/a/b/c/**"


def test_empty_table_and_repeated_rows(spark):
    assert verdicts(spark, []) == {}
    pages = spark.createDataFrame([(None, "http://a.org/x")] * 3, "page_id long, url string")
    assert filter_urls(pages, RULES).count() == 3
