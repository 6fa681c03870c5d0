"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks."""

from __future__ import annotations

import base64
import os
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm import windows

#: Splits a text into words before merging; the rank files are made for it.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Words whose tokens a Python process keeps, words merged at once, and the bytes of ids decoded at once.
KNOWN_WORDS, NEW_WORDS, DECODED = 200_000, 20_000, 1 << 20
#: Bytes beyond which a word is long, and the rounds of one query over long words.
LONG, ROUNDS = 64, 40

#: Each round contracts every word's leftmost pair of the lowest rank; a word without one is done.
MERGE = """
WITH RECURSIVE state(word, pos, token, next, round) AS (
    SELECT word, pos, token, pos + 1, 0 FROM words
    UNION ALL (
        WITH best AS (
            SELECT a.word, min({'merged': merged, 'pos': a.pos, 'taken': b.pos, 'next': b.next}) AS pair
            FROM state a JOIN state b ON a.next = b.pos AND a.word = b.word JOIN merges ON a.token = first AND b.token = second GROUP BY a.word
        )
        SELECT word, pos, CASE WHEN pos = pair.pos THEN pair.merged ELSE token END, CASE WHEN pos = pair.pos THEN pair.next ELSE state.next END, round + 1
        FROM state JOIN best USING (word) WHERE pos <> pair.taken
    )
)
SELECT word, pos, token, 0 AS round FROM state JOIN (SELECT word, max(round) AS round FROM state GROUP BY word) USING (word, round) ORDER BY pos
"""
#: The same for long words, with all pairs of the lowest rank in one round, from the left where they overlap.
MERGE_LONG = """
WITH RECURSIVE state(word, pos, token, round) AS (
    SELECT word, pos, token, 0 FROM words
    UNION ALL (
        WITH pairs AS (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS following FROM state),
        ranked AS (SELECT pairs.*, merged, min(merged) OVER (PARTITION BY word) AS best FROM pairs LEFT JOIN merges ON token = first AND following = second),
        numbered AS (SELECT *, coalesce(merged = best, false) AS hit, row_number() OVER (PARTITION BY word ORDER BY pos) AS i FROM ranked WHERE best IS NOT NULL),
        chosen AS (SELECT *, hit AND (i - max(CASE WHEN hit THEN 0 ELSE i END) OVER (PARTITION BY word ORDER BY pos)) % 2 = 1 AS contract FROM numbered),
        placed AS (SELECT *, lag(contract, 1, false) OVER (PARTITION BY word ORDER BY pos) AS taken FROM chosen)
        SELECT word, pos, CASE WHEN contract THEN merged ELSE token END, round + 1 FROM placed WHERE NOT taken AND round < $rounds
    )
)
SELECT word, pos, token, round FROM state QUALIFY round = max(round) OVER (PARTITION BY word) ORDER BY word, pos
"""
DECODE = "SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes FROM ids JOIN vocabulary USING (token) GROUP BY text"


class Vocabulary(NamedTuple):
    """Each token's bytes by id, and all pairs of tokens that make a third; an id is also the rank of its merge."""

    tokens: list[bytes]
    merges: np.ndarray
    digest: str


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = ((ranks.get(t[:k]), ranks.get(t[k:]), rank) for t, rank in ranks.items() for k in range(1, len(t)))
    return Vocabulary(tokens, np.array([p for p in pairs if None not in p], np.int32).reshape(-1, 3), sha256(content).hexdigest())


class Codec:
    """A database in the task's process with the merge table and the vocabulary, and the words it has seen."""

    _open: tuple[str, Codec] | None = None

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "160MB", "temp_directory": tempfile.gettempdir()})
        self.single = np.zeros(256, np.int32)
        for token, text in enumerate(vocabulary.tokens):
            if len(text) == 1:
                self.single[text[0]] = token
        # bytes as the characters of the same numbers, since strings can be aggregated in order
        self._table("vocabulary", token=np.arange(len(vocabulary.tokens), dtype=np.int32), bytes=[t.decode("latin-1") for t in vocabulary.tokens])
        self.merges: np.ndarray | None = vocabulary.merges
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Codec:
        if cls._open is None or cls._open[0] != vocabulary.digest:
            cls._open = (vocabulary.digest, cls(vocabulary))
        return cls._open[1]

    def _table(self, name: str, **columns: object) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def learn(self, words: list[str]) -> None:
        """Merges new words, long ones apart."""
        if self.merges is not None:
            self._table("merges", **dict(zip(("first", "second", "merged"), self.merges.T.copy(), strict=True)))
            self.merges = None
        short, long = ([w for w in words if (len(w.encode()) > LONG) == x] for x in (False, True))
        for at in range(0, len(short), NEW_WORDS):
            self._merge(short[at : at + NEW_WORDS], MERGE, {})
        for word in long:
            self._merge([word], MERGE_LONG, {"rounds": ROUNDS})

    def _merge(self, words: list[str], query: str, given: dict[str, int]) -> None:
        data = [w.encode() for w in words]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(d) for d in data])
        self._table("words", word=word, pos=np.arange(len(word), dtype=np.int32), token=self.single[np.frombuffer(b"".join(data), np.uint8)])
        while True:
            out = self.db.execute(query, given).fetchnumpy()
            done = out["round"] < ROUNDS  # else the next query goes on
            own, tokens = out["word"][done], out["token"][done].astype("<u4")
            cuts = np.flatnonzero(np.diff(own, prepend=-1))
            for k, a, b in zip(own[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(own)], strict=True):
                self.known[words[k]] = tokens[a:b].tobytes()
            if done.all():
                return
            self._table("words", **{c: out[c][~done] for c in ("word", "pos", "token")})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [PATTERN.findall(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:  # words that are still in use move on, the others go with the next change
            self.known, self.older = {}, self.known
        missing = set().union(*split) - self.known.keys()
        self.known |= {w: self.older[w] for w in missing & self.older.keys()}
        if new := list(missing - self.known.keys()):
            self.learn(new)
        return [b"".join([self.known[w] for w in words]) for words in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        out, size = [b""] * len(ids), [len(x) // 4 for x in ids]
        self._table("ids", text=np.repeat(np.arange(len(out), dtype=np.int32), size), pos=np.arange(sum(size), dtype=np.int32), token=np.frombuffer(b"".join(ids), "<i4"))
        for text, data in self.db.execute(DECODE).fetchall():
            out[text] = data.encode("latin-1")
        return out


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the token ids of ``text`` in a binary column ``ids``: little-endian, 32 bits each, no special tokens.

    Each match of the split pattern is merged by itself. The distinct new words of a few megabytes of text are rows of
    (word, position, token) in DuckDB; a recursive query joins neighbours with the merge table and contracts each word's
    leftmost pair of the lowest rank until no word has one.

    Null and empty texts have no ids. A column ``ids`` is replaced, all others are kept; repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(shared.value)
        for t in windows.texts(batches):
            ids = codec.encode([x or "" for x in t.rows.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*t.rows.columns, pa.array(ids, pa.binary())], names=[*t.rows.schema.names, "ids"])

    return docs.mapInArrow(run, docs.withColumn("ids", F.lit(b"")).schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the bytes that ``ids`` stand for in a binary column ``decoded``: an ordered aggregate of the tokens.

    Null and empty ids give no bytes. A column ``decoded`` is replaced, all others are kept.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(shared.value)
        for batch in batches:
            ids, at = [x or b"" for x in batch.column("ids").to_pylist()], 0
            ends = np.cumsum([len(x) for x in ids])
            while at < len(ids):
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + DECODED, "right")))
                part = batch.slice(at, stop - at)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codec.decode(ids[at:stop]), pa.binary())], names=[*part.schema.names, "decoded"])
                at = stop

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(b"")).schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id``, the number of ids, and digests of the ids and of the decoded bytes."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all documents' tokens and of what they decode to; ``tokenizers`` is the folder with the rank file."""
    vocabulary = read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return token_digests(decode_ids(encode_texts(docs, vocabulary).drop("text"), vocabulary))
