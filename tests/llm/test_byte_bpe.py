import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from rotaflow.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens) if t}, special_tokens={})


def test_ids_and_bytes_agree_with_a_plain_tokenizer(odd_docs, odd_texts, vocabulary, reference):
    encoded = byte_bpe.encode_texts(odd_docs.select("doc_id", "text"), vocabulary)
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.token_digests(byte_bpe.decode_ids(encoded, vocabulary)).collect()}
    for i, t in odd_texts:
        ids = reference.encode_ordinary(t or "")
        assert got[i] == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((t or "").encode()).hexdigest())


def test_random_words_and_runs(vocabulary, reference):
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for letters in ("ab", "the and", "aeiou\n ", "éüñ𝒳 ", "\x00\x1c\x85 .!") for _ in range(60)]
    codec = byte_bpe.Codec(vocabulary)
    assert [np.frombuffer(x, "<u4").tolist() for x in codec.encode(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_no_rows(no_docs, vocabulary):
    docs = no_docs.select("doc_id", "text")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary).count() == 0
