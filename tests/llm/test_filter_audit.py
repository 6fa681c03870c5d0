import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rotaflow.llm.filter_audit import count_failures, filter_orders, text_rules
from rotaflow.sources.scratch import new_folder

SCHEMA = "doc_id long, text string, source string, lang string, part string, mask string, n long"
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = sum("A" <= c <= "Z" for c in text)
    return {k for k, v in {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * capitals > 5 * len(text), "D": bool(set(text) & set("#$%&*|"))}.items() if v}


def plain(rows, good, toxic):
    """Every order played through on all documents."""
    first = {}
    for i, t, _ in rows:
        first[t or ""] = min(i, first.get(t or "", i))
    parts = {}
    for i, t, s in rows:
        parts.setdefault(s or "", []).append((i, failures(t or "") | ({"E"} if first[t or ""] < i else set())))
    out = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order):
                gone = [d for d in left if f in d[1]]
                shapley[f] += len(gone)
                left = [d for d in left if f not in d[1]]
                fails = sum(f in d[1] for d in docs)
                out[part, "".join(order), step + 1] = [len(left), len(gone), fails - len(gone), sum(d[1] == {f} for d in docs), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {(*k, *v) for k, v in out.items()}


@pytest.fixture(scope="module")
def rows(odd_texts):
    long = " ".join(f"w{i}" for i in range(80))
    own = [(5000 - i, t, f"src{i % 3}") for i, t in enumerate([long, long + " #", long.upper(), "same " * 90, None, ""] * 5)]
    return [(i, t, f"src{i % 3}" if i % 5 else None) for i, t in odd_texts[-80:]] + own


@pytest.mark.parametrize("batches", [1, 6])
def test_audit_matches_all_orders_played_through(spark, rows, batches, tmp_path):
    for n in range(6):  # later files hold smaller ids of texts that came before
        some = [(*r, "en", "p", "m", 1) for r in sorted(rows, reverse=True)[n::6]]
        spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "documents"))
    labels = spark.createDataFrame([(r[0], int(r[0] % 2), int(r[0] % 7 == 0)) for r in rows if r[0] % 3] * 2, "doc_id long, quality int, toxic int")
    folder = new_folder(spark)
    counters = count_failures(spark, str(tmp_path / "documents"), labels, folder, batches)
    found = filter_orders(counters, "ABCDE").select(COLUMNS).collect()
    good, toxic = {r[0] for r in rows if r[0] % 3 and r[0] % 2}, {r[0] for r in rows if r[0] % 3 and r[0] % 7 == 0}
    assert {tuple(r) for r in found} == plain(rows, good, toxic)
    assert len(found) == 600 * len({r[2] or "" for r in rows})
    more = [(1, t, "src9", "en", "p", "m", 1) for t in {r[1] for r in rows} if t]  # one smaller id for every text
    spark.createDataFrame(more[:1], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "documents"))
    again = filter_orders(count_failures(spark, str(tmp_path / "documents"), labels, folder, batches), "ABCDE").select(COLUMNS)
    assert {tuple(r) for r in again.collect()} == plain([*rows, more[0][:3]], good, toxic)


def test_audit_of_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_orders(count_failures(spark, str(tmp_path / "none"), labels, new_folder(spark)), [*text_rules(F.lit("")), "E"]).count() == 0
