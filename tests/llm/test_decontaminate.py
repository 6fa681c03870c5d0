import re
from hashlib import sha256

from rotaflow.llm.decontaminate import contamination, phrase_matches


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, window=10):
    places = {}
    for item, text in items:
        w = plain_words(text)
        for k in range(max(len(w) - window, 0) + 1 if w else 0):
            places.setdefault(tuple(w[k : k + window]), set()).add(item)
    lengths = {len(p) for p in places}
    out = {}
    for i, t in texts:
        w, hit, found = plain_words(t), set(), set()
        for k in range(len(w)):
            for n in lengths:
                if own := places.get(tuple(w[k : k + n])) if k + n <= len(w) else None:
                    hit |= set(range(k, k + n))
                    found |= own
        out[i] = (len(w), len(hit), len(found), sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit))
    return out


def test_contamination_matches_a_plain_search(spark, odd_docs, odd_texts):
    long = next(t for _, t in odd_texts if t and len(t) > 3000)
    # made-up items: a passage, one word, none, repeats of one word, repeated ids
    items = [(1, long[500:900]), (2, "alpha"), (3, " -- "), (4, None), (5, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu alpha"), (5, "mu ALPHA"), (6, long[800:1200]), (7, "the the the"), (1, long[500:900])]
    tests = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 item", "'x' term")
    got = {r.doc_id: tuple(r)[1:] for r in contamination(odd_docs, tests).collect()}
    assert got == plain(odd_texts, items)
    assert any(r[1] > 20 for r in got.values())


def test_near_matches_ignore_the_order(spark):
    docs = spark.createDataFrame([(1, "x one two four three five six seven eight nine ten y"), (2, "one x x x x two")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "one two three four five six seven eight nine ten")], "item_id long, text string")
    assert phrase_matches(docs, items).count() == 0
    near = phrase_matches(docs, items, near=9).collect()
    assert {(r.doc_id, r.exact) for r in near} == {(1, False)}


def test_contamination_of_empty_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(odd_docs, none).where("not contaminated and n_items = 0").count() == odd_docs.count()
    assert contamination(no_docs, none).count() == 0


def test_a_passage_without_its_rarest_word_is_near(spark):
    """Made-up passage of which one word, the rarest or one that no document has, is changed."""
    passage = "one two three four five six seven eight nine ten"
    rows = [(1, passage.replace("seven", "other")), (2, "seven " + "x " * 30), (3, passage.replace("seven", "a").replace("two", "b")), (4, passage)]
    items = spark.createDataFrame([(9, passage), (8, passage.replace("three", "absent"))], "item_id long, text string")
    got = contamination(spark.createDataFrame(rows, "doc_id long, text string"), items, near=9).collect()
    assert {r.doc_id: (r.n_near_items, r.n_items) for r in got} == {1: (1, 0), 2: (0, 0), 3: (0, 0), 4: (2, 1)}


def test_near_matches_are_those_of_a_plain_search(spark):
    """Made-up texts of few words, so that many windows nearly agree."""
    import random

    rng = random.Random(3)
    word = lambda: rng.choice("a b c d e f g h i j k l m n o p q r s t".split())
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([3, 10, 12, 40, 90])]
    docs = [(i, " ".join(word() for _ in range(60))) for i in range(40)]
    for i in range(40, 120):  # a passage with one or two words changed, or none
        own = items[i % 5][1].split()
        at = rng.randrange(max(len(own) - 9, 1))
        part = own[at : at + 10]
        for _ in range(i % 3):
            part[rng.randrange(len(part))] = "x"
        docs.append((i, " ".join([*(word() for _ in range(i)), *part, *(word() for _ in range(9))])))
    expected = {}
    for i, text in docs:
        w = text.split()
        close = set()
        for k, item in items:
            t = item.split()
            windows = [t[a : a + 10] for a in range(max(len(t) - 9, 1))]
            if any(len(set(x) & set(w[b : b + 10])) >= 9 or x == w[b : b + len(x)] for x in windows for b in range(len(w))):
                close.add(k)
        expected[i] = len(close)
    schema = "long, text string"
    got = contamination(spark.createDataFrame(docs, f"doc_id {schema}"), spark.createDataFrame(items, f"item_id {schema}"), near=9).collect()
    assert {r.doc_id: r.n_near_items for r in got} == expected
    assert 20 < sum(n > 0 for n in expected.values()) < 120
    assert {r.doc_id: tuple(r)[1:6] for r in got} == plain(docs, items)
