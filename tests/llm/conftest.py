import os

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


@pytest.fixture(scope="session")
def odd_texts(odd) -> list[tuple[int, str | None]]:
    """Made-up edge cases beside a folder's documents: null, empty, white space, long runs, repeats and characters of all widths."""
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    own = [None, "", " \t\n", "a", "A b", "aaaa" * 300, "x" * 5000, "é😀 \x1c\u00a0\u2003ß" * 50, " ".join(WORDS * 9), "  " + "\n".join(WORDS * 9), "Alpha " + " ".join(WORDS * 12)]
    seen = {r["doc_id"]: r["text"] for r in rows}
    return [*seen.items(), *((10_000 + i, t) for i, t in enumerate(own))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with extra columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, None, "n", 1) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words string, size int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
