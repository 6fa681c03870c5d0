from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotaflow.llm import hard_negatives
from rotaflow.llm.hard_negatives import hard_negatives as mine

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rows string"


def plain(rows, every, positives=5, negatives=10):
    """All scores, computed one by one."""
    whole = [(i, [floor(256 * x) for x in v], y) for i, v, y in rows if y is not None and v is not None and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for a, v, y in whole:
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), i, z) for i, w, z in whole if i != a)
        for s, p, _ in [x for x in scored if x[2] == y][:positives]:
            band = [(-t, n) for t, n, z in scored if z != y and -30 * s <= -100 * t <= -90 * s]
            out |= {(a, p, r + 1, n, -s, t) for r, (t, n) in enumerate(band[:negatives])}
    return out


def made_up_vectors(n, width, kinds):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(kinds, width))
    rows = [(i, (centres[i % kinds] * (i % 3) / 4 + rng.normal(size=width) / 3).astype(np.float32).tolist(), i % kinds) for i in range(n)]
    return [(i, rows[0][1] if 20 < i < 60 else v, y) for i, v, y in rows]  # many equal vectors


@pytest.mark.parametrize("width", [3, 64, 70])
def test_hard_negatives_match_all_scores(spark, width):
    odd = [(1000, None, 1), (1010, [0.5] * width, None), (1020, [nan] * width, 1), (1030, [inf] * width, 1), (1040, [None] * width, 1), (1050, [], 1), (1060, [0.0] * width, 2), (1070, [0.7], 0)]
    rows = made_up_vectors(300, width, 4) + odd
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(3)
    got = mine(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == plain(rows, 10)
    assert len(got) == len(set(got)) > 100


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    rows = made_up_vectors(200, 8, 3)
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    monkeypatch.setattr(hard_negatives, "ROWS", 7)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    assert {tuple(r) for r in mine(table, F.col("vec_id") % 10 == 0).collect()} == plain(rows, 10)


def test_repeated_ids_and_no_rows(spark):
    rows = made_up_vectors(60, 8, 2)
    table = spark.createDataFrame([(*r, 7, "x") for r in [*rows, *rows[:30], (0, [-1.0] * 8, -5)]], SCHEMA)
    assert {tuple(r) for r in mine(table, F.col("vec_id") % 10 == 0).collect()} == plain(rows, 10)
    assert mine(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert mine(table, F.lit(False)).count() == 0


def test_summaries_bound_every_score():
    rng = np.random.default_rng(1)
    v = rng.integers(-300, 300, (50, 128))
    s = hard_negatives.summaries(v).astype(np.float64)
    scores, half, at = v @ v.T, s.shape[1] // 2, 0
    for length in hard_negatives.SEGMENTS:
        part = slice(at, at := at + 128 // length)
        means, spreads = s[:, :half][:, part], s[:, half:][:, part]
        assert (abs(scores - means @ means.T) <= spreads @ spreads.T * (1 + 1e-5) + 1).all()
