import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rotaflow.llm import jaccard_join, windows
from rotaflow.llm.jaccard_join import may_link, near_duplicates, outline


def plain(texts):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and component[a] != component[b] and 4 * max(len(x), len(y)) <= 5 * min(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in ids}


@pytest.fixture(scope="module")
def edited(odd_texts):
    """Made-up near copies at all distances: a chain of small edits, and versions of one text with random words replaced."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    base = [word() for _ in range(60)]
    chain = []
    for k in range(40):
        base[rng.randrange(60)] = word()
        chain.append((20_000 + k, " ".join(base)))
    versions = [(30_000 + k, " ".join(word() if rng.random() < 0.03 else w for w in base)) for k in range(60)]
    return [*odd_texts, *chain, *versions]


@pytest.mark.parametrize(("region", "group"), [(jaccard_join.REGION, jaccard_join.GROUP), (500, 3)])
def test_components_match_a_plain_join(spark, edited, region, group, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION", region)
    monkeypatch.setattr(jaccard_join, "GROUP", group)
    docs = spark.createDataFrame(edited, "doc_id long, text string").selectExpr("*", "1 n", "'x' region").repartition(3)
    expected = plain(edited)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs).collect()}
    assert got == expected
    assert len({c for _, c in expected.values()}) < len(expected) - 60


def test_no_rows(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_outlines_rule_out_no_link():
    rng = np.random.default_rng(3)
    for size in (1, 5, 60, 64, 65, 300, 1000):
        base = rng.integers(0, 2**63, size, np.uint64)
        for own in (base, base[: -(-size * 4 // 5)], np.concatenate([base, rng.integers(0, 2**63, size // 4, np.uint64)])):
            found = may_link(np.array([len(own), size]), [outline(own), outline(base)], 80)
            assert found[0] == found[1]
    others = [rng.integers(0, 2**63, 200 + k, np.uint64) for k in range(60)]
    assert len(set(may_link(np.array([len(x) for x in others]), [outline(x) for x in others], 80))) == 60


def test_large_groups_are_split(spark, monkeypatch):
    """Made-up pages of one template with 15 % of their own text don't link; versions that all lie apart are joined in parts."""
    monkeypatch.setattr(jaccard_join, "GROUP", 20)
    monkeypatch.setattr(jaccard_join, "REGION", 2000)
    thinned, seen = jaccard_join._thinned, {}

    def watched(docs, sizes, regions, *rest):
        joined, links = thinned(docs, sizes, regions, *rest)
        seen.update(regions=regions, joined=joined)
        return joined, links

    monkeypatch.setattr(jaccard_join, "_thinned", watched)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=8))
    template = [word() for _ in range(200)]
    pages = [(k, " ".join(template[:170] + [word() for _ in range(30)])) for k in range(60)]
    assert len({r.component_id for r in near_duplicates(spark.createDataFrame(pages, "doc_id long, text string")).collect()}) == 60
    assert seen["regions"].isEmpty()

    chain = []
    for k in range(80):
        template[k * 2 : k * 2 + 2] = word(), word()
        chain.append((k, " ".join(template)))
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(spark.createDataFrame(chain, "doc_id long, text string")).collect()}
    assert got == plain(chain)
    assert max(r["count"] for r in seen["joined"].groupBy("part").count().collect()) < 30


def test_texts_outside_regions_stay_where_they_are(spark, edited):
    docs = spark.createDataFrame(edited, "doc_id long, text string")
    regions = docs.where("doc_id >= 20000").selectExpr("doc_id", "20000L region")
    left, _ = jaccard_join._thinned(docs, docs.selectExpr("doc_id", "60L n"), regions, 5, 80)
    assert "LeftSemi" in left._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in regions.collect())


def test_shingles_that_occur_once_are_known(spark):
    """Made-up texts of single words; one passage stands in all of them."""
    rng = random.Random(5)
    texts = [" ".join(["every text has these words", *(f"{rng.getrandbits(60):x}" for _ in range(200))]) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    common = jaccard_join._commonness(docs, 5, 60_000).value
    sets = jaccard_join.shingle_sets(next(windows.texts(iter([pa.RecordBatch.from_pydict({"text": texts})]))), 5)
    values, n = np.unique(np.concatenate(sets), return_counts=True)
    levels = jaccard_join._levels(common, values)
    assert (levels[n > 1] > 0).all() and levels[n == 300] == levels.max()
    assert (levels[n == 1] == 0).mean() > 0.9
