import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from rotaflow.llm import suffix_dedup, windows
from rotaflow.llm.repeats import SLICE, gaps, merged
from rotaflow.llm.substring_dedup import remove_repeated_passages
from rotaflow.llm.suffix_dedup import equal_windows, remove_repeated_bytes


def plain_bytes(texts, window=100):
    seen, out = set(), {}
    for i, t in sorted(texts):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - window + 1):
            if b[k : k + window] in seen:
                gone[k : k + window] = True
            seen.add(b[k : k + window])
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        out[i] = (kept, len(b), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()))
    return out


def plain_passages(texts, window=35):
    places = defaultdict(list)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            places[tuple(w[k : k + window])].append((i, k))
    gone = {(i, k + n) for p in places.values() if len(p) > 1 for i, k in p for n in range(window)}
    return {i: (" ".join(x for k, x in enumerate(w) if (i, k) not in gone), len(w), sum((i, k) in gone for k in range(len(w)))) for i, w in words.items()}


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 1])
def test_repeated_bytes_match_a_plain_search(odd_docs, odd_texts, crowd, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    expected = plain_bytes(odd_texts)
    got = {r.doc_id: (bytes(r.kept), *r[2:]) for r in remove_repeated_bytes(odd_docs).collect()}
    assert got == expected
    assert sum(r[2] > 0 for r in got.values()) > 50


def test_repeated_passages_match_a_plain_search(odd_docs, odd_texts):
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(odd_docs).collect()}
    assert got == plain_passages(odd_texts)
    assert sum(r[2] > 0 for r in got.values()) > 50


def test_no_rows(no_docs):
    assert remove_repeated_bytes(no_docs).count() == remove_repeated_passages(no_docs).count() == 0


def test_classes_of_a_small_collection():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 99, n).astype(np.uint8)) for n in rng.integers(5, 40, 30)]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    classes, by_window = equal_windows(data, bounds, 5), defaultdict(set)
    for t, a in zip(texts, bounds, strict=False):
        for k in range(len(t) - 4):
            by_window[t[k : k + 5]].add(classes[a + k])
    assert all(len(c) == 1 for c in by_window.values())
    assert len(set().union(*by_window.values())) == len(by_window)


def test_segments_hold_each_window_once():
    codes = windows.mix(np.random.default_rng(2).integers(0, 3, 500).astype(np.uint64))
    bounds = np.array([0, 0, 3, 200, 220, 220, 500])
    s = windows.segments(codes, bounds, 20, 6)
    starts = np.concatenate([np.arange(a, a + n) for a, n in zip(s.start, s.count, strict=True)])
    assert list(starts) == [k for a, b in zip(bounds, bounds[1:], strict=False) for k in range(a, b - 19)]
    assert (s.place >= s.start + s.count - 1).all() and (s.place + 6 <= s.start + 20).all()


def test_long_words_of_the_same_letters_have_codes_of_their_own():
    first = "".join("ab"[k.bit_count() & 1] for k in range(1024))  # made up: polynomials modulo 2**64 can't tell these two apart
    second = first.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer(f"{first} {second} {first}".encode(), np.uint8)
    a, b, c = windows.word_codes(data, np.array([0, len(data)]))[0]
    assert a == c != b


def test_rows_that_repeat_an_id_are_further_copies(spark):
    passage = " ".join(f"w{k}" for k in range(40))  # made-up words
    rows = [(1, f"start {passage}"), (1, "short"), (1, f"{'x ' * 90}{passage} end"), (None, passage), (2, "short")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 40, 40), (1, 1, 0), (1, 41, 40), (1, 131, 130), (2, 1, 0)]


def test_sketches_of_tasks_follow_their_keys_and_add_up():
    rng = np.random.default_rng(2)
    tasks = [np.bincount(rng.integers(0, SLICE, n), minlength=SLICE) for n in (0, 1, 40, 3000, SLICE)]
    once, twice = ([gaps(np.packbits(t >= k, bitorder="little")) for t in tasks] for k in (1, 2))
    assert len(once[2]) <= 80
    assert merged(once, twice) == np.packbits(sum(tasks) > 1, bitorder="little").tobytes()
