"""Exact near-duplicate join on word shingles in the metric space of the Jaccard distance."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm import windows
from rotaflow.llm.ids import perhaps_in
from rotaflow.llm.repeats import SLICE, gaps, mark, may_repeat, merged, ranges, repeated_keys, whole_keys
from rotaflow.operators.graph import connected_components
from rotaflow.sources.scratch import stored

#: Counters that order shingles by how common they are, and the most cells that tell which occur once.
COUNTERS, MOST_CELLS = 1 << 22, 1 << 27
#: Shingles that a task joins in memory; larger regions are first thinned out over the cluster, then joined in blocks.
REGION = 4_000_000
#: Documents, and shingles in them, of a group that a task compares by outlines.
GROUP, GROUP_SHINGLES = 20_000, 1 << 26
#: Pivots of a region whose distances are kept.
PIVOTS = 8
#: Shingles looked up at once.
LOOKUP = 1 << 19


def shingle_sets(t: windows.Texts, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; A-Z are lower-cased, and a text of fewer words is one shingle."""
    codes, bounds = windows.word_codes(windows.LOWER[t.data], t.bounds)
    hashes = windows.window_hashes(codes, words)
    short = (np.diff(bounds) > 0) & (np.diff(bounds) < words)
    single = iter(windows.range_hashes(codes, bounds[:-1][short], bounds[1:][short])) if short.any() else iter(())
    return [np.array([next(single)]) if s else np.unique(hashes[a : max(a, b - words + 1)]) for a, b, s in zip(bounds[:-1], bounds[1:], short, strict=True)]


def outline(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles fall on each bit; there are at least as many bits as shingles, a power of two."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def may_link(n: np.ndarray, outlines: list[bytes], percent: int) -> np.ndarray:
    """Components of documents with ``n`` shingles each, as the position of one member, where outlines don't rule a link out.

    Two outlines differ in no more bits than their sets do in shingles. The longer one is folded to the length of the other.
    """
    component, length = np.arange(len(n)), np.array([len(x) for x in outlines])
    for size in np.unique(length).tolist():
        at = np.flatnonzero((length >= size) & (n * percent <= 100 * n[length == size].max()))
        at = at[np.argsort(n[at], kind="stable")]
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(outlines[i], np.uint64).reshape(-1, size // 8)) for i in at.tolist()])
        last = np.searchsorted(n[at], n[at] * 100 // percent, "right")
        for k in range(min(int((length == size).sum()), len(at) - 1)):
            left = k + 1 + np.flatnonzero(component[at[k + 1 : last[k]]] != component[at[k]])
            if len(left):
                apart = np.bitwise_count(bits[left] ^ bits[k]).sum(axis=1, dtype=np.int64)
                linked = at[left[apart * (100 + percent) <= (n[at[left]] + n[at[k]]) * (100 - percent)]]
                if len(linked):
                    component[np.isin(component, component[linked])] = component[at[k]]
    return component


def _commonness(docs: DataFrame, words: int, expected: int) -> Broadcast:
    """For ``_levels``: the cells that shingles hit more than once, and how often they hit each of fewer counters, on a logarithmic scale.

    There is a cell or two for each of ``expected`` shingles while ``MOST_CELLS`` allow it. So most shingles that occur once
    are known as such, and documents rarely meet by one that only seems rare.
    """
    cells = min(MOST_CELLS, max(COUNTERS, 1 << expected.bit_length()))
    slices = cells // SLICE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, once, twice = np.zeros(COUNTERS, np.uint32), np.zeros(cells // 8, np.uint8), np.zeros(cells // 8, np.uint8)
        for t in windows.texts(batches):
            shingles = np.concatenate(shingle_sets(t, words))
            np.add.at(counts, _places(shingles, COUNTERS), 1)
            mark(once, twice, _places(shingles, cells))
        if counts.any():
            small = counts.astype(np.min_scalar_type(counts.max())).reshape(slices, -1)
            for k, (a, b, c) in enumerate(zip(once.reshape(slices, -1), twice.reshape(slices, -1), small, strict=True)):
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "once": [gaps(a)], "twice": [gaps(b)], "counts": [zlib.compress(c.tobytes(), 1)]})

    def add(parts: pa.Table) -> pa.Table:
        size = COUNTERS // slices
        sums = np.zeros(size, np.uint64)
        for b in parts.column("counts"):
            own = zlib.decompress(b.as_py())
            sums += np.frombuffer(own, f"u{len(own) // size}")
        again = merged(*(parts.column(c).to_pylist() for c in ("once", "twice")))
        return pa.table({"slice": parts.column("slice")[:1], "again": [again], "level": [np.round(2 * np.log2(sums + np.uint64(1))).astype(np.uint8).tobytes()]})

    again, levels = np.zeros((slices, SLICE // 8), np.uint8), np.zeros((slices, COUNTERS // slices), np.uint8)
    for r in docs.mapInArrow(count, "slice int, once binary, twice binary, counts binary").groupBy("slice").applyInArrow(add, "slice int, again binary, level binary").collect():
        again[r["slice"]], levels[r["slice"]] = (np.frombuffer(r[c], np.uint8) for c in ("again", "level"))
    return docs.sparkSession.sparkContext.broadcast((again.ravel(), levels.ravel()))


def _places(shingles: np.ndarray, size: int) -> np.ndarray:
    return (shingles & np.uint64(size - 1)).astype(np.int64)


def _levels(common: tuple[np.ndarray, np.ndarray], shingles: np.ndarray) -> np.ndarray:
    """How common each shingle is: 0 if it surely occurs once."""
    again, levels = common
    cell = _places(shingles, 8 * len(again))
    return (again[cell >> 3] >> (cell & 7).astype(np.uint8) & 1) * levels[_places(shingles, len(levels))]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each document's smallest neighbour over any chain of links.

    Two documents link when their sets of ``words``-word shingles share at least ``percent`` percent of their union.

    Most texts lie at distance 1 from all others, so pivots among the documents would leave nearly all of them in one
    region. The first pivots are therefore single shingles. In an order from rare to common, two linked sets must share one
    of their first ``(100 - percent)`` percent, so documents are grouped by each such shingle that occurs again. Most of a
    group share a passage and no more. Outlines of one or two bits a shingle give a lower bound of their distance, and
    only documents that may link by it form a region; regions with a document in common are joined. Groups too large to
    compare in a task are split by set size, keep only documents whose rarest shared shingle still allows a link between
    sets of these sizes, and are compared in pairs of blocks.

    Inside a region, documents are pivots: what is linked with a pivot is settled, and by the triangle inequality two others
    can only link when their distances from it differ by no more than the radius. Regions too large for a task are thinned
    out that way over the cluster; what is left of them is joined in pairs of blocks too.

    Documents with equal sets are joined once. Those without words (null, empty or white space) are linked with nothing.
    Ids are integers; repeated rows are copies. An empty table gives no rows, and other columns are ignored.
    """
    docs = windows.in_small_batches(docs.select("doc_id", "text"))
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = _commonness(docs, words, length // 6)

    def first(own: np.ndarray) -> np.ndarray:
        """The rarest shingles, of which a linked set must share one."""
        return own[np.lexsort((own, _levels(common.value, own)))[: len(own) - -(-len(own) * percent // 100) + 1]]

    again = repeated_keys(docs, lambda t: np.concatenate([first(s) for s in shingle_sets(t, words)]), length * (100 - percent) // 600)

    def shared(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the rarest shingles that may occur again, and their places from rare to common."""
        rarest = first(own)
        places = np.flatnonzero(may_repeat(again.value, rarest))
        return rarest[places], places

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in windows.texts(batches):
            sets = shingle_sets(t, words)
            heads, places = zip(*map(shared, sets), strict=True)
            yield pa.RecordBatch.from_pydict({
                "doc_id": t.rows.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                "a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64), "b": np.array([windows.mix(s.copy()).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "heads": _lists(heads), "places": _lists(places), "outline": [outline(s) for s in sets],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = stored(docs.mapInArrow(describe, f"doc_id {kind}, n long, a long, b long, heads array<long>, places array<long>, outline binary"))
    same = ["n", "a", "b"]
    alike = stored(sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("same_id")))
    heads = sets.where("size(heads) > 0").select("doc_id", *same, "heads", "places").join(alike, same).where("doc_id = same_id").select("doc_id", "n", F.inline(F.arrays_zip("heads", "places")).alias("head", "place"))
    heads = stored(heads)
    hashed = F.xxhash64("doc_id")
    groups = heads.groupBy("head").agg(F.count("*").alias("size"), F.sum("n").alias("weight"), F.sum("place").alias("place"), F.bit_xor(hashed).alias("x"), F.sum(F.shiftright(hashed, 32)).alias("y")).where("size > 1")
    groups = groups.groupBy("size", "weight", "x", "y").agg(F.min_by("head", "place").alias("head"))  # the rarest for each set of members
    small = F.expr(f"size <= {GROUP} and weight <= {GROUP_SHINGLES}")
    met = stored(heads.join(groups.select("head", small.alias("small")), "head"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "part", "outline", 1 << 20):
            part, ids, n = (rows.column(c).to_numpy() for c in ("part", "doc_id", "n"))
            outlines = rows.column("outline").to_pylist()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]).tolist()
            found = np.concatenate([a + may_link(n[a:b], outlines[a:b], percent) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            moved = found != np.arange(len(found))
            yield pa.RecordBatch.from_pydict({"doc_id": ids[moved], "pivot": ids[found[moved]]})

    members = met.where("small").select("doc_id", F.col("head").alias("part"))
    members = members.unionByName(_crowded(met.where("not small").drop("small"), percent))
    members = members.join(sets.select("doc_id", "n", "outline"), "doc_id")
    near = members.repartition("part").sortWithinPartitions("part").select("part", "doc_id", "n", "outline").mapInArrow(compare, f"doc_id {kind}, pivot {kind}")
    regions = connected_components(near, [], "doc_id", "pivot")
    regions = stored(regions.select(F.col("node").alias("doc_id"), F.col("component").alias("region")))
    joined, links = _thinned(docs, sets.select("doc_id", "n"), regions, words, percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "part", "text", 1 << 20):
            part, ids = (rows.column(c).to_numpy() for c in ("part", "doc_id"))
            sets = [s for t in windows.texts(iter(rows.to_batches())) for s in shingle_sets(t, words)]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                group = Region([shared(s)[0] for s in sets[a:b]], sets[a:b], percent)
                found = group.components()
                moved = found != np.arange(b - a)
                if moved.any():
                    yield pa.RecordBatch.from_pydict({"doc_id": ids[a:b][moved], "pivot": ids[a:b][found[moved]]})

    local = joined.repartition("part").sortWithinPartitions("part").mapInArrow(link, f"doc_id {kind}, pivot {kind}")
    components = connected_components(links.unionByName(local), [], "doc_id", "pivot").withColumnRenamed("node", "same_id")
    named = sets.select("doc_id", *same).join(alike, same, "left").join(components, "same_id", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "same_id", "doc_id").alias("component_id"))


def _crowded(heads: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, part)`` for large groups: any two documents that may link by the places of their rarest shared shingle meet in a part.

    What two sets share comes no earlier than that shingle in either, so its place limits how large a linked set can be. The
    smaller of the two must allow one of at least its own size, and is dealt to all size classes within its limit.
    """
    heads = heads.withColumn("most", F.expr(f"(n - place) * {100 + percent} div {percent} - n"))
    size_class = lambda n: F.floor(4 * F.log2(n))
    dealt = heads.withColumn("class", F.explode(F.sequence(size_class("n"), size_class(F.greatest("n", "most")))))
    classes = dealt.groupBy("head", "class").agg(F.count("*").alias("size"), F.sum("n").alias("weight"), F.min(F.when(F.col("most") >= F.col("n"), F.col("n"))).alias("least"))
    classes = classes.where("size > 1 and least is not null").select("head", "class", "least", _blocks(F.greatest(F.col("size") / GROUP, F.col("weight") / GROUP_SHINGLES)))
    return _in_blocks(dealt.join(classes, ["head", "class"]).where("most >= least"), "head", "class")


def _blocks(tasks: Column) -> Column:
    """Blocks of which two fit in a task, for rows that would fill so many tasks."""
    return F.when(tasks > 1, F.ceil(2 * tasks)).otherwise(1).cast("long").alias("blocks")


def _in_blocks(rows: DataFrame, *key: str) -> DataFrame:
    """``(doc_id, part)``: any two documents of a key meet in a part, which has two of the key's ``blocks`` or its only one."""
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.col("other")
    pairs = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where((F.col("blocks") == 1) | (own != other))
    return pairs.select("doc_id", F.xxhash64(*key, F.least(own, other), F.greatest(own, other)).alias("part"))


def _lists(xs: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(_bounds(xs), pa.int32()), np.concatenate(xs).view(np.int64))


def _bounds(xs: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(x) for x in xs])])


def _thinned(docs: DataFrame, sizes: DataFrame, regions: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Settles documents of large regions by one pivot at a time; returns what is left to join by ``part``, and the links found.

    Only ids and sizes are kept from round to round. Shingles are stored for the documents of large regions alone.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in windows.texts(batches):
            own = shingle_sets(t, words)
            yield pa.RecordBatch.from_pydict({"doc_id": t.rows.column("doc_id"), "n": pa.array([len(s) for s in own], pa.int64()), "shingles": _lists(own)})

    sets, kind = None, docs.schema["doc_id"].dataType.simpleString()
    links = docs.select("doc_id", F.col("doc_id").alias("pivot")).where("false")
    members = stored(regions.join(sizes.groupBy("doc_id").agg(F.sum("n").alias("n")), "doc_id"))

    def left() -> DataFrame:
        """The members at the time; those of regions that are still large in pairs of blocks."""
        blocks = large.select("region", _blocks(F.col("weight") / REGION))
        dealt = members.select("doc_id", "region").join(blocks, "region", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        parts = stored(_in_blocks(dealt, "region"))
        return perhaps_in(docs, parts).join(parts, "doc_id")

    while True:
        weights = members.groupBy("region").agg(F.sum("n").alias("weight"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("pivot"))
        large = stored(weights.where(F.col("weight") > REGION))
        if large.isEmpty():
            return left(), links
        if sets is None:
            held = stored(members.join(large, "region", "left_semi").select("doc_id"))
            sets = stored(perhaps_in(docs, held).join(held, "doc_id", "left_semi").mapInArrow(shingles, f"doc_id {kind}, n long, shingles array<long>"))
        pivots = stored(sets.join(large, F.col("doc_id") == F.col("pivot")).select("region", "pivot", F.col("shingles").alias("pivot_set"), F.col("n").alias("pivot_n")))
        own = members.join(large, "region", "left_semi").select("doc_id", "region")
        shared = F.size(F.array_intersect("shingles", "pivot_set"))
        near = stored(sets.join(own, "doc_id").join(pivots, "region").withColumn("shared", shared).withColumn("distance", 1 - F.col("shared") / (F.col("n") + F.col("pivot_n") - F.col("shared"))).select("region", "doc_id", "pivot", "distance"))
        linked = F.col("distance") <= 1 - percent / 100 + 1e-12
        outside = near.where(~linked).groupBy("region").agg(F.min("distance").alias("outside"))
        settled = near.join(outside, "region", "left").where((F.col("doc_id") == F.col("pivot")) | linked & F.coalesce(F.col("distance") < F.col("outside") - (1 - percent / 100) - 1e-9, F.lit(True)))
        before = near.count()
        gone = stored(settled.select("doc_id"))
        links = links.unionByName(near.where(linked).select("doc_id", "pivot"))
        members = stored(members.join(gone, "doc_id", "left_anti"))
        if gone.count() * 10 < before:
            return left(), links


class Region:
    """The documents of one region, by the rarest shared shingles and all shingles of each."""

    def __init__(self, rarest: list[np.ndarray], sets: list[np.ndarray], percent: int) -> None:
        self.percent, self.bounds = percent, _bounds(sets)
        self.size, shingles, heads = np.diff(self.bounds), np.concatenate(sets), np.concatenate(rarest)
        values, self.shingles = np.unique(shingles), np.empty(len(shingles), np.int32)
        for at in range(0, len(shingles), LOOKUP):
            self.shingles[at : at + LOOKUP] = np.searchsorted(values, shingles[at : at + LOOKUP])
        self.marked = np.zeros(len(values), bool)
        order = np.argsort(heads, kind="stable")
        members = np.repeat(np.arange(len(self.size)), [len(x) for x in rarest])[order]
        self.groups = np.split(members, np.flatnonzero(np.diff(heads[order])) + 1)
        self.component = np.arange(len(self.size))
        self.tested: dict[int, list[np.ndarray]] = {}

    def components(self) -> np.ndarray:
        """For each document the first one of its component."""
        seen = set()
        for group in sorted(self.groups, key=len, reverse=True):
            if len(group) > 1 and (key := group.tobytes()) not in seen:
                seen.add(key)
                self._join(group)
        first = {int(c): k for k, c in reversed(list(enumerate(self.component)))}
        return np.array([first[int(c)] for c in self.component])

    def _shared(self, pivot: int, others: np.ndarray) -> np.ndarray:
        own = self.shingles[self.bounds[pivot] : self.bounds[pivot + 1]]
        self.marked[own] = True
        shared = []
        for part in np.array_split(others, min(len(others), int(self.size[others].sum()) // LOOKUP + 1)):
            at, bounds = ranges(self.bounds[part], self.size[part])
            shared.append(np.add.reduceat(self.marked[self.shingles[at]], bounds[:-1], dtype=np.int64))
        self.marked[own] = False
        return np.concatenate(shared)

    def _join(self, left: np.ndarray) -> None:
        """Links the documents of a group: each in turn is a pivot for those that may still join its component."""
        radius, distances = 1 - self.percent / 100 + 1e-9, []
        while (self.component[left] != self.component[left[0]]).any():
            pivot, left = int(left[0]), left[1:]
            small, large = np.minimum(self.size[left], self.size[pivot]), np.maximum(self.size[left], self.size[pivot])
            near = (self.component[left] != self.component[pivot]) & (100 * small >= self.percent * large)
            for d in distances:
                near &= np.abs(d[1:] - d[0]) <= radius
            if done := self.tested.get(pivot):
                near &= ~np.isin(left, np.concatenate(done))
            distances = [d[1:] for d in distances]
            measured = np.ones(len(left), bool) if len(distances) < PIVOTS else near
            if not measured.any():
                continue
            others = left[measured]
            shared = self._shared(pivot, others)
            union = self.size[others] + self.size[pivot] - shared
            if len(distances) < PIVOTS:
                distances.append(1 - shared / union)
            linked = others[near[measured] & (100 * shared >= self.percent * union)]
            self.tested.setdefault(pivot, []).append(left[near])
            self.component[np.isin(self.component, self.component[linked])] = self.component[pivot]


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
