import pytest

from clickscore.llm.licenses import MIN_COVERAGE, TEMPLATES, LicenseFinder, align, scan_licenses
from clickscore.llm.link_trust import host_trust, judge_pages


def test_rules_and_parsing(spark):
    rows = [
        (1, "http://A.Example.ORG/es/x?q#f", "/es/x", "example.org/es/", "block"), (2, "https://example.org/en/12", "/en/12", "example.org/en/1", "block"),
        (3, "x://b.org/", "/", "org/", "allow"), (4, "http://myexample.com/fr/", "/fr/", "com/fr/", "allow"), (5, "no url", "", None, "allow"),
        (6, None, "", None, "allow"), (7, "http://b.org", "", None, "allow"), (8, "http://c.net/a://b/", "/a://b/", None, "allow"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], None) for r in rows], "page_id long, url string, html string")
    found = {r.page_id: r for r in judge_pages(pages).collect()}
    assert [(i, found[i].path, found[i].rule, found[i].verdict) for i in found] == [(r[0], *r[2:]) for r in sorted(rows, key=lambda r: list(found).index(r[0]))]
    assert found[1].host == "a.example.org" and found[8].host == "c.net" and found[6].host == ""
    assert judge_pages(pages.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_goes_back(spark):
    link = lambda *hosts: "".join(f'<a HREF="https://{h}/x">x</a>' for h in hosts)
    pages = spark.createDataFrame([
        (1, "http://good.org/", link("friend.net")), (2, "http://friend.net/", ""), (3, "http://farm.net/", link("bad.com")), (4, "http://bad.com/de/", ""),
    ], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_pages(pages).collect()} == {1: "allow", 2: "allow", 3: "block", 4: "block"}


def test_scores_match_a_plain_iteration(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    seeds = {"a": (1.0, 0.0), "c": (0.5, 1.0), "d": (0.0, 1.0)}
    out = lambda h: sum(s == h for s, _ in links)
    into = lambda h: sum(t == h for _, t in links)
    start = {h: (seeds.get(h, (0, 0))[0] / 1.5, seeds.get(h, (0, 0))[1] / 2) for h in "abcd"}
    now = start
    for _ in range(200):
        now = {h: (
            0.15 * start[h][0] + 0.85 * sum(now[s][0] / out(s) for s, t in links if t == h),
            0.15 * start[h][1] + 0.85 * sum(now[t][1] / into(t) for s, t in links if s == h),
        ) for h in "abcd"}
    found = host_trust(
        spark.createDataFrame(links, "src string, dst string"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"), tolerance=1e-9,
    ).collect()
    assert {r.host: (r.trust, r.distrust) for r in found} == {h: pytest.approx(v) for h, v in now.items()}


def test_alignment_and_notices(docs_of):
    assert align("x a b c y d".split(), "a b q c d".split()) == [(1, 0), (2, 1), (3, 3), (5, 4)]
    notice = "Licensed under the Apache License, Version 2.0."
    docs = docs_of([
        (1, f"Ünder text. {notice} More.\n{notice}", "s"), (2, "Licensed under CC BY-NC 4.0.", "s"), (3, "Apache helicopters, version one", "s"),
        (4, None, "s"), (5, "", None), (6, "LICENSED under\n the apache  licence version 2.0", "s"), (None, notice, "s"),
    ])
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {i: r.license for i, r in found.items()} == {1: "Apache-2.0", 2: "CC-BY-NC-4.0", 3: None, 4: None, 5: None, 6: "Apache-2.0", None: "Apache-2.0"}
    assert (found[1].coverage, found[1].start, found[1].end) == (1.0, 12, 12 + len(notice) - 1)
    assert scan_licenses(docs_of([])).count() == 0


def licenses_in(text):
    return [f[0] for f in LicenseFinder(TEMPLATES, MIN_COVERAGE).find(text)]


def test_notices_with_words_in_between():
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    assert licenses_in(header.format(3)) == ["GPL-3.0"]
    assert licenses_in("Some words before. " * 30 + header.format(3) + " Some words after." * 30) == ["GPL-3.0"]
    assert licenses_in(header.format(2)) == []


def test_words_that_tell_licences_apart():
    assert licenses_in("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0"]
    assert licenses_in("Licensed under CC BY-SA 4.0.") == ["CC-BY-SA-4.0"]
    assert licenses_in("Licensed under CC BY 4.0.") == ["CC-BY-4.0"]
    both = "Images are licensed under CC BY-NC 4.0." + " More words." * 20 + " The text is licensed under CC BY 4.0."
    assert sorted(licenses_in(both)) == ["CC-BY-4.0", "CC-BY-NC-4.0"]
    assert licenses_in("licensed under the GNU General Public License, version 2") == []
    assert licenses_in("licensed under the GNU General Public License, version 3.0") == ["GPL-3.0"]


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}") for i in range(30)], "src string, dst string")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("h30", 0.0, 1.0)], "host string, trust double, distrust double")
    scores = {r.host: r for r in host_trust(links, seeds).collect()}
    assert len(scores) == 31 and scores["h30"].trust > 0 and scores["h0"].distrust > 0
    assert abs(scores["h5"].trust / scores["h0"].trust - 0.85**5) < 1e-9
