"""Shards of near-equal bytes from a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rotaflow.sources.scratch import stored

#: Intervals per search step; the driver receives at most this many sums for each open node.
STEPS = 1024
#: Rows of a shard that are numbered together.
BLOCK_ROWS = 50_000


def kd_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Every document's shard, of ``shards`` with near-equal bytes, and its place there.

    A node that still has to give several shards is cut at the weighted median of its widest dimension (for an odd
    number of shards, at the matching quantile), until each leaf has reached the target bytes. Dimensions are scaled
    to their range in the whole table; by default size, source, language and arrival (the id). Rows of one value,
    such as a source with a third of all rows, are ordered by a hash of their id and can be cut anywhere.

    The cut is found from sums over ``STEPS`` intervals, refined until an interval holds next to nothing, so no sort
    and no group of rows ever meets in one task.

    Null texts weigh the 8 bytes that every row has. Null metadata is a value of its own. Repeated rows are placed one
    by one. An empty table gives no rows; shards may stay empty when there are fewer rows than shards.
    """
    dims = dimensions or {
        "size": F.log2("size"),
        "source": F.xxhash64("source").cast("double"),
        "lang": F.xxhash64("lang").cast("double"),
        "arrival": F.col(id_col).cast("double"),
    }
    text = F.coalesce(F.col(text_col), F.lit(""))
    meta = docs.withColumn("size", (F.octet_length(text) + 8).cast("long"))
    rows = stored(meta.select(
        F.col(id_col).alias("doc_id"), "size", F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(*(F.coalesce(c, F.lit(0.0)) for c in dims.values())).alias("at"), F.lit(0).alias("node"),
    ))
    everything = rows.agg(*(f(F.col("at")[i]).alias(f"{n}{i}") for i in range(len(dims)) for n, f in (("lo", F.min), ("hi", F.max)))).first()
    lo, hi = ([everything[f"{n}{i}"] or 0.0 for i in range(len(dims))] for n in ("lo", "hi"))
    scaled = lambda i: (F.col("at")[i] - F.lit(lo[i])) / F.lit((hi[i] - lo[i]) or 1.0)
    leaves = [(0, shards)]  # of each node: its first shard and how many it gives
    while any(n > 1 for _, n in leaves):
        spread = {r.node: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *((F.max(scaled(i)) - F.min(scaled(i))).alias(f"d{i}") for i in range(len(dims)))).collect()}
        widest = [max(range(len(dims)), key=lambda i: spread[k][f"d{i}"]) if k in spread else 0 for k in range(len(leaves))]
        wanted = [spread[k].bytes * (n // 2) / n if k in spread and n > 1 else 0 for k, (_, n) in enumerate(leaves)]
        value = F.array(*(scaled(i) for i in range(len(dims))))[_of_node(widest)]
        # 31 bits of the value, then 31 bits that order rows of one value
        place = F.shiftleft((F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * (2**31 - 1)).cast("long"), 31) + F.xxhash64("doc_id").bitwiseAND(2**31 - 1)
        placed = rows.withColumn("place", place)
        cuts = _cuts(placed, wanted, [n > 1 for _, n in leaves])
        right = (F.col("place") >= _of_node(cuts)).cast("int")
        below = [(first + k * (n // 2), (n - n // 2) if k else n // 2) if n > 1 else (first, n * (1 - k)) for first, n in leaves for k in (0, 1)]
        kept = [k for k, (_, n) in enumerate(below) if n]
        rows = stored(placed.withColumn("node", _of_node([kept.index(k) if k in kept else -1 for k in range(len(below))], F.col("node") * 2 + right)).drop("place"))
        leaves = [below[k] for k in kept]
    return _numbered(rows.select("doc_id", "size", "text_crc32", _of_node([first for first, _ in leaves]).alias("shard")))


def _of_node(values: list[int], node: Column | None = None) -> Column:
    return F.array(*(F.lit(int(v)).cast("long") for v in values))[F.col("node") if node is None else node]


def _cuts(placed: DataFrame, wanted: list[float], open_: list[bool]) -> list[int]:
    """For each open node the place below which ``wanted`` bytes lie; for a closed one, a place above all rows."""
    top = 2**62
    lo, width = [0] * len(wanted), [top] * len(wanted)
    done = [top if not o else None for o in open_]
    while any(d is None for d in done):
        step = [max(1, -(-w // STEPS)) for w in width]
        inside = (F.col("place") >= _of_node(lo)) & (F.col("place") < _of_node([a + w for a, w in zip(lo, width, strict=True)])) & (_of_node([d is None for d in done]) == 1)
        steps = placed.where(inside).withColumns({"start": _of_node(lo), "step": _of_node(step)})
        sums = steps.groupBy("node", F.expr("(place - start) div step").alias("k")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
        for node in (i for i, d in enumerate(done) if d is None):
            got, before = sorted((r.k, r.bytes, r.n) for r in sums if r.node == node), 0
            for at, size, n in got:
                if before + size >= wanted[node]:
                    break
                before += size
            else:
                done[node] = lo[node] + width[node]
                continue
            start = lo[node] + at * step[node]
            wanted[node] -= before
            if n == 1 or step[node] == 1:  # nearest to the wanted bytes: before or after these rows
                done[node] = start if wanted[node] < size / 2 else start + step[node]
            lo[node], width[node] = start, step[node]
    return done


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``, gapless from 0 in each shard: blocks of hashed ids are counted first, then numbered apart."""
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    sizes = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")) - 1
    return rows.join(sizes.select("shard", "block", before.alias("before")), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("before") + number).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = kd_shards(spark.read.parquet(f"{tables}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
