"""Language of a text, told by which language's sample text compresses it best."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text compressed at once: beyond it a text would mostly be compared with itself instead of the samples.
PIECE = 4096
LEVEL = 6
UNKNOWN = "und"


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """One document in ``folds``, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn_languages(docs: DataFrame, passages: int = 300, length: int = 500, most_languages: int = 64) -> dict[str, bytes]:
    """Sample text of each language in ``docs`` (``text, lang``): up to ``passages`` different passages of ``length`` characters.

    Every passage is cut from a place in its text that a hash chooses, and a hash deals the passages of a language to
    ``passages`` slots that keep one each. So copies count once, the order of rows doesn't matter, and the driver gets at
    most ``most_languages`` times ``passages`` passages, those of the most frequent languages. Rows without a language or a letter teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select("lang", F.lower("text").alias("text"))
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    room = F.greatest(F.char_length("text") - length, F.lit(0)) + 1
    cut = known.select("lang", F.substring("text", (F.pmod(F.xxhash64("text"), room) + 1).cast("int"), F.lit(length)).alias("passage"))
    order = F.xxhash64(F.lit(1), "passage")
    slots = cut.groupBy("lang", F.pmod(F.xxhash64("passage"), F.lit(passages)).alias("slot")).agg(F.min(F.struct(order.alias("order"), "passage"))["passage"].alias("passage"))
    samples: dict[str, list[str]] = {}
    for row in slots.join(F.broadcast(common.select("lang")), "lang", "left_semi").orderBy("lang", "slot").collect():
        samples.setdefault(row.lang, []).append(row.passage)
    return {lang: "\n".join(texts).encode() for lang, texts in samples.items()}


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def identify_languages(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.02) -> DataFrame:
    """``(doc_id, lang_pred, score, sure)`` for every row of ``docs`` (``doc_id, text``).

    The whole text, lower-cased, is compressed with each language's sample as a raw dictionary; the smallest result names
    the language, the first in alphabetical order of several. ``score`` is the share of bytes saved against the second
    best, from 0 to 1, and ``sure`` says whether it reaches ``margin``. Callers that can do without a label drop the rest.

    Null texts and texts without a letter are ``und`` with score 0; so are all texts if there are no samples. With one
    sample its language is the only answer, with score 0. Rows that share an id are judged one by one; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(dict(sorted(samples.items())))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {lang: _compressor(sample) for lang, sample in shared.value.items()}
        for batch in batches:
            found = [_smallest(text.as_buffer(), compressors) if text.is_valid and compressors else (UNKNOWN, 0.0) for text in batch.column("text")]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(langs, pa.string()),
                "score": pa.array(scores, pa.float64()), "sure": pa.array([s >= margin for s in scores], pa.bool_()),
            })

    lettered = docs.select("doc_id", F.when(has_letters(F.col("text")), F.lower("text")).alias("text"))
    return lettered.mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double, sure boolean")


def _smallest(text: memoryview, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    text = memoryview(text)
    sizes = {lang: sum(len(c.compress(text[i : i + PIECE])) for i in range(0, len(text), PIECE)) for lang, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    second = min((n for lang, n in sizes.items() if lang != best), default=sizes[best])
    return best, 1 - sizes[best] / second


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents, learnt from four in five of those whose language is known."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "sure")
