"""URL parts, rules and templates."""

import random

from rebuy.llm.urls import filter_urls, path_templates

RULES = [("com/", "allow"), ("bad.com/x/", "block"), ("www.bad.com/x/", "allow")]


def test_parts_and_rules(spark):
    rows = [("http://WWW.Bad.com/x/1?q#f", "www.bad.com", "/x/1", "www.bad.com/x/", "allow"),
            ("https://a.bad.com/x/2", "a.bad.com", "/x/2", "bad.com/x/", "block"),
            ("https://notbad.com/x/2", "notbad.com", "/x/2", "com/", "allow"),
            ("https://bad.com", "bad.com", "", None, "allow"),
            ("x://h?a://b/c", "h", "", None, "allow"), ("no scheme/path", "", "", None, "allow"),
            (None, "", "", None, "allow"), ("://", "", "", None, "allow"),
            ("http://b.org/" + "s/" * 5000, "b.org", "/" + "s/" * 5000, None, "allow")]
    pages = spark.createDataFrame([(r[0], "clash") for r in rows], "url string, path string")
    found = filter_urls(pages, RULES)
    assert sorted(map(str, [(r.url, r.host, r.path, r.rule, r.verdict) for r in found.collect()])) == sorted(map(str, rows))
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_templates_spread_what_is_known(spark):
    # Known bad pages under /u/*/ads, known good ones under /u/*/blog.
    urls = [f"http://h.org/u/{i}/{kind}" for i in range(60) for kind in ("ads", "blog")]
    rules = [(f"h.org/u/{i}/ads", "block") for i in range(10, 40)] + [(f"h.org/u/{i}/blog", "allow") for i in range(10, 40)]
    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {(r.path.rsplit("/", 1)[1], r.verdict) for r in found} == {("ads", "block"), ("blog", "allow")}
    assert {r.template for r in found} == {"/*/*/ads", "/*/*/blog"}


def test_words_without_known_pages_are_judged_by_their_siblings(spark):
    words = [a + b + "o" for a in "ghijklmnop" for b in "qrstuvwxyz"]
    urls = [f"http://h.org/shop/{w}" for w in words] + [f"http://h.org/help/{w}" for w in words[:20]]
    urls += [f"http://mixed.org/{w}/{i}" for w in ("ads", "blog", "news") for i in range(20)]
    rules = [(f"h.org/shop/{w}", "block") for w in words[::2]] + [("mixed.org/ads/", "block"), ("mixed.org/blog/", "allow")]
    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    # One known branch says nothing of another, nor do branches that differ.
    assert {(r.host, r.path.split("/")[1], r.verdict) for r in found} == {
        ("h.org", "shop", "block"), ("h.org", "help", "allow"),
        ("mixed.org", "ads", "block"), ("mixed.org", "blog", "allow"), ("mixed.org", "news", "allow")}


def test_merged_branches_are_judged_together(spark):
    users = [a + b + "o" for a in "ghijkl" for b in "qrstuvwxyz"]
    deep = "/".join("klmnopqrst")
    urls = [f"http://h.org/{u}/{kind}" for u in users for kind in ("ads", "blog")]
    urls += [f"http://deep.org/{deep}/{kind}/{u}" for u in users for kind in ("ads", "blog")]
    rules = [(f"h.org/{u}/{kind}", says) for u in users[:40] for kind, says in (("ads", "block"), ("blog", "allow"))]
    rules += [(f"deep.org/{deep}/{kind}/{u}", says) for u in users[:40] for kind, says in (("ads", "block"), ("blog", "allow"))]
    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {("ads" in r.path, r.verdict) for r in found} == {(True, "block"), (False, "allow")} and len(found) == len(urls)


def plain_templates(shapes, z=2.0):
    """The same walk over one host's tree by recursion: (segments, bad, good) to template."""
    out = {}

    def walk(rows, level, template):
        for segments, _, _ in rows:
            if len(segments) <= level:
                out[segments] = template or "/"
        rows = [r for r in rows if len(r[0]) > level]
        if len(rows) == 1:
            out[rows[0][0]] = template + "/*" * (len(rows[0][0]) - level)
            return
        counts = {}
        for segments, bad, good in rows:
            b, g = counts.get(segments[level], (0, 0))
            counts[segments[level]] = b + bad, g + good
        all_bad, total = sum(b for b, _ in counts.values()), sum(b + g for b, g in counts.values())
        known = sum(b + g > 0 for b, g in counts.values())
        below = {}
        for name, (bad, good) in counts.items():
            n, rest = bad + good, total - bad - good
            if n and rest:
                p = all_bad / total
                named = abs(bad / n - (all_bad - bad) / rest) > z * (p * (1 - p) * (1 / n + 1 / rest)) ** 0.5
            else:
                named = n == 0 and known == 1
            below.setdefault(name if named else "*", []).extend(r for r in rows if r[0][level] == name)
        for part, some in below.items():
            walk(some, level + 1, f"{template}/{part}")

    walk(shapes, 0, "")
    return out


def test_templates_match_a_plain_walk(spark):
    rng = random.Random(9)
    rows = {}
    for _ in range(400):
        segments = tuple(rng.choice("abc" if i % 2 else "defghij") for i in range(rng.randrange(12)))
        bad = 4 * ("a" in segments) * rng.randrange(3)
        rows[segments] = (segments, bad, rng.randrange(3) * (not bad))
    urls = spark.createDataFrame([("h", list(s), b, g) for s, b, g in rows.values()], "host string, shape array<string>, bad long, good long")
    found = {tuple(r["shape"]): r["template"] for r in path_templates(urls).collect()}
    assert found == plain_templates(list(rows.values()))
