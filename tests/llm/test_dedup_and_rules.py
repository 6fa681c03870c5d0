from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from rotaflow.llm.exact_dedup import exact_duplicates
from rotaflow.llm.shards import kd_shards
from rotaflow.llm.url_filter import PAGE_RULES, judge_urls


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_exact_duplicates_match_a_plain_grouping(odd_docs, odd_texts, support):
    groups = defaultdict(list)
    for i, t in odd_texts:
        groups["".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = exact_duplicates(odd_docs, support=support).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)


def test_exact_duplicates_of_no_rows(no_docs):
    assert exact_duplicates(no_docs).count() == 0


def test_shards_are_even_and_gapless(odd_docs, odd_texts):
    rows = kd_shards(odd_docs, 6).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t in odd_texts}
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(6))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 4 * max(r.size for r in rows)


def test_shards_of_one_source_and_of_few_rows(spark, no_docs):
    same = spark.range(3000).selectExpr("id doc_id", "'made up' text", "'en' lang", "'one' source")
    counts = [r["count"] for r in kd_shards(same, 5).groupBy("shard").count().collect()]
    assert len(counts) == 5 and max(counts) - min(counts) <= 3
    assert kd_shards(same.limit(2), 5).count() == 2
    assert kd_shards(no_docs, 5).count() == 0


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, tail = rest[:cut].lower(), rest[cut:]
        path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in PAGE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[3:] if fits else (None, "allow"))


def test_url_rules_match_a_plain_search(spark):
    urls = [None, "", "no scheme.org/", "http://", "http://org", "HTTP://A.Org/x", "http://x.example.org/es/1?q#f", "https://example.org/en/12", "http://example.org/en/2", "http://badexample.org/es/",
            "http://a.com/fr/", "http://a.com/de", "http://a.com/de/x", "http://com/de/", "http://a..org/", "http://u@h.org:80/p", "x://y?://z.org/", "http://a.com#/de/", "http://o.org/a://b.com/de/"] * 2
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' host", "'y' rule")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(rows, rules).collect()} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(rows, rules.where("false")).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert judge_urls(rows.where("false"), rules).count() == 0
