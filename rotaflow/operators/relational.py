"""General relational operators: projection helpers, de-duplication, joins and unions.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation. Join
algorithms are left to Catalyst and adaptive query execution, except where a
side is larger than its files suggest (``many_rows``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- projections

def conform_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]], types: Mapping[str, str] | None = None) -> DataFrame:
    """Selects one column per target name: the first alias present (case and spacing ignored).

    Missing targets become typed nulls; the output has exactly ``aliases``' keys in order.
    """
    norm = {" ".join(c.lower().replace("_", " ").split()): c for c in df.columns}
    types = types or {}
    out = []
    for target, names in aliases.items():
        found = None
        for n in [target, *names]:
            k = " ".join(n.lower().replace("_", " ").split())
            if k in norm:
                found = norm[k]
                break
        t = types.get(target, "string")
        col = F.col(f"`{found}`") if found is not None else F.lit(None)
        out.append(col.try_cast(t).alias(target) if found is not None else col.cast(t).alias(target))
    return df.select(*out)


def cast_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Casts to ``schema`` by name; a value that cannot be cast becomes null."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Ordered rules; the first whose condition holds gives the value."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def map_values(col: Column, mapping: Mapping[str, str], keep_unmatched: bool = False, normalize: bool = True) -> Column:
    """Recodes values through a literal map; keys match trimmed and upper-cased when ``normalize``."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k.strip().upper() if normalize else k), F.lit(v)]
    m = F.create_map(*items)
    key = F.upper(F.trim(col)) if normalize else col
    mapped = F.try_element_at(m, key)
    return F.coalesce(mapped, col) if keep_unmatched else mapped


def bucketize(col: Column, edges: Sequence[float], labels: Sequence[str], right_closed: bool = True) -> Column:
    """Labels numeric ranges. ``labels`` has ``len(edges) + 1`` entries, the last for values above."""
    expr = None
    for edge, label in zip(edges, labels):
        cond = col <= edge if right_closed else col < edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(col.isNull(), F.lit(None)).otherwise(expr.otherwise(labels[len(edges)]))


def unpivot_wide(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    return df.unpivot(list(ids), list(columns), name, value)


def pivot_long(df: DataFrame, index: Sequence[str], on: str, value: str, values: Sequence, agg: str = "sum") -> DataFrame:
    """Rows to columns; every expected column exists even when empty."""
    fn = {"sum": F.sum, "max": F.max, "first": lambda c: F.first(c, ignorenulls=True)}[agg]
    return df.groupBy(*index).pivot(on, list(values)).agg(fn(value))


# ------------------------------------------------------------- de-duplication

def distinct_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    return df.drop(*ignore).distinct()


def dedupe_by(df: DataFrame, keys: Sequence[str], priority: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``struct(*priority)`` is greatest.

    Nulls rank lowest. Make ``priority`` total to be deterministic. Implemented
    as ``max_by`` so the shuffle carries one partial aggregate per key and
    partition instead of every row of a hot key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ranked = df.withColumn("__rank_key", F.struct(*priority)).withColumn("__row", F.struct(*[F.col(c) for c in rest]))
    picked = ranked.groupBy(*keys).agg(F.max_by("__row", "__rank_key").alias("__row"))
    return picked.select(*keys, *[F.col("__row").getField(c).alias(c) for c in rest]).select(*df.columns)


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keeps every row of each key's newest (non-null) version."""
    newest = df.filter(F.col(version).isNotNull()).groupBy(*keys).agg(F.max(version).alias("__v"))
    return df.join(newest, on=list(keys), how="inner").filter(F.col(version) == F.col("__v")).drop("__v")


# ---------------------------------------------------------------------- joins

def many_rows(side: DataFrame) -> DataFrame:
    """Marks a side of a join that has rows for every day or half hour, so that the join sorts both sides.

    Spark guesses the size of a side that it hasn't measured from compressed files. Days and half hours repeat their
    texts, so that guess can be a hundredth of their size in memory, and the driver would collect them for a broadcast.
    """
    return side.hint("merge")


def enrich(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    return fact.join(dim, on=list(on), how="left")


def keep_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.join(keys, on=list(on), how="left_semi")


def drop_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.join(keys, on=list(on), how="left_anti")


def flag_matching(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    marks = keys.select(*on).distinct().withColumn(flag, F.lit(1))
    return df.join(marks, on=list(on), how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(0)))


def reconcile(left: DataFrame, right: DataFrame, on: Sequence[str], labels=("both", "left only", "right only"), side_col: str = "side") -> DataFrame:
    """Full outer join with coalesced keys and a marker of which side(s) hold the key."""
    l2 = left.withColumn("__l", F.lit(True))
    r2 = right.withColumn("__r", F.lit(True))
    j = l2.join(r2, on=list(on), how="full")
    side = (
        F.when(F.col("__l") & F.col("__r"), labels[0])
        .when(F.col("__l"), labels[1])
        .otherwise(labels[2])
    )
    return j.withColumn(side_col, side).drop("__l", "__r")


def override_groups(base: DataFrame, patch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replaces all base rows of every key present in ``patch``; new keys are added."""
    kept = base.join(patch.select(*keys).distinct(), on=list(keys), how="left_anti")
    return kept.unionByName(patch, allowMissingColumns=True)


def combine_first(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Cell-by-cell merge: for every column the earliest frame's non-null value wins."""
    tagged = [f.withColumn("__prio", F.lit(i)) for i, f in enumerate(frames)]
    u = tagged[0]
    for t in tagged[1:]:
        u = u.unionByName(t, allowMissingColumns=True)
    cols = [c for c in u.columns if c not in keys and c != "__prio"]
    return u.groupBy(*keys).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("__prio"))).alias(c) for c in cols]
    )


def asof_by_day(
    days: DataFrame,
    changes: DataFrame,
    key: str,
    day: str,
    effective: str,
    tie: Sequence[Column],
    value_cols: Sequence[str],
    span: tuple[date, date],
) -> DataFrame:
    """As-of join at day grain: for each ``(key, day)`` the latest change with ``effective <= day``.

    Changes become validity ranges ``[effective, next effective)`` per key,
    clipped to ``span`` and expanded to days, so the join is an equi-join on
    ``(key, day)`` whose right side is never larger than the day spine.
    Ties on ``effective`` are settled by ``tie`` (greatest wins). Adds
    ``change_date`` and the change's ``value_cols``; days before any change get nulls.
    """
    lo, hi = span
    one = dedupe_by(changes.select(key, effective, *value_cols, *[c for c in changes.columns if c not in (key, effective, *value_cols)]),
                    [key, effective], list(tie))
    w = Window.partitionBy(key).orderBy(effective)
    ranged = one.select(
        key,
        F.col(effective).alias("change_date"),
        *value_cols,
        F.lead(effective).over(w).alias("__next"),
    )
    start = F.greatest(F.col("change_date"), F.lit(lo))
    stop = F.least(F.coalesce(F.date_sub(F.col("__next"), 1), F.lit(hi)), F.lit(hi))
    expanded = ranged.filter(start <= stop).withColumn(day, F.explode(F.sequence(start, stop))).drop("__next")
    return days.join(many_rows(expanded), on=[key, day], how="left")


# --------------------------------------------------------------------- unions

def union_tagged(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    out = None
    for name, f in frames.items():
        t = f.withColumn(tag, F.lit(name))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def union_relaxed(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name with null padding; columns whose types conflict become strings."""
    types: dict[str, set] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType.simpleString())
    conflict = {n for n, ts in types.items() if len(ts) > 1}
    out = None
    for f in frames:
        g = f.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in conflict else F.col(f"`{c}`") for c in f.columns])
        out = g if out is None else out.unionByName(g, allowMissingColumns=True)
    return out


# --------------------------------------------------------------- aggregations

def with_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str], total_label: str = "Total") -> DataFrame:
    """Group sums plus a grand-total row labelled ``total_label`` in the first key."""
    agg = df.rollup(*keys).agg(*[F.sum(m).alias(m) for m in measures], F.grouping_id().alias("__g"))
    full = (1 << len(keys)) - 1
    agg = agg.filter((F.col("__g") == 0) | (F.col("__g") == full))
    first = keys[0]
    return agg.withColumn(first, F.when(F.col("__g") == full, F.lit(total_label)).otherwise(F.col(first).cast("string"))).drop("__g")


def densify(keys: DataFrame, axes: Mapping[str, Column]) -> DataFrame:
    """Expands each key row by every value of each axis (array columns of bounded length).

    Used to build complete grids (LOB x class x slot) so that empty cells appear
    when the data is left-joined onto the result; the grid grows with the number
    of key rows times the fixed axis lengths, never with the data.
    """
    out = keys
    for name, values in axes.items():
        out = out.withColumn(name, F.explode(values))
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()) -> DataFrame:
    """Largest ``k`` rows overall or per group, each with the group's row count before the cut."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_count"))
        return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).join(counts, on=list(by))
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.orderBy(*order).limit(k).withColumn("total_count", total)


def previous_day(df: DataFrame, key: Sequence[str], date: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Values from exactly one calendar day earlier (null across a gap, unlike ``lag``)."""
    prev = df.select(*key, F.date_add(F.col(date), 1).alias(date), *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    return df.join(prev, on=[*key, date], how="left")


def evolve_dataset(df: DataFrame, add: Mapping[str, str] | None = None, drop: Sequence[str] = (), after: str | None = None) -> DataFrame:
    """Drops columns and adds typed null columns, placed after ``after`` (or at the end)."""
    kept = [c for c in df.columns if c not in set(drop)]
    new = [F.lit(None).cast(t).alias(n) for n, t in (add or {}).items()]
    if after and after in kept:
        i = kept.index(after) + 1
        cols = [F.col(f"`{c}`") for c in kept[:i]] + new + [F.col(f"`{c}`") for c in kept[i:]]
    else:
        cols = [F.col(f"`{c}`") for c in kept] + new
    return df.select(*cols)


def audit_and_patch(df: DataFrame, corrections: DataFrame, key: str, column: str, file_col: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Counts, per file, rows whose ``column`` disagrees with a known value, and returns the patched rows.

    ``corrections`` has ``key`` and ``column``. Returns ``(patched, audit)``.
    """
    fix = corrections.select(key, F.col(column).alias("__known"))
    j = df.join(fix, on=key, how="left")
    differs = F.col("__known").isNotNull() & ~F.col(column).eqNullSafe(F.col("__known"))
    audit = j.groupBy(file_col).agg(F.count_if(differs).alias("mismatched_rows"), F.count(F.lit(1)).alias("rows"))
    patched = j.withColumn(column, F.coalesce(F.col("__known"), F.col(column))).drop("__known")
    return patched, audit


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str, value_cols: Sequence[str], block: Column | None = None) -> DataFrame:
    """For each left row, ``value_cols`` of the latest right row at or before ``left_on`` within ``by``.

    The values come from that one row, its nulls included. ``right`` has one row per ``by`` and time. Both sides are
    stacked and the right rows carried forward with the block scan (default block: the calendar day), so no
    key's whole history meets in one task. The left row count is kept.
    """
    from rotaflow.operators.ordered import fill_down

    by = list(by)
    asked = left.select(*by, F.col(left_on).alias("__t"), F.struct(*left.columns).alias("__left"), F.lit(1).alias("__side"))
    known = right.select(*by, F.col(right_on).alias("__t"), F.struct(*value_cols).alias("__right"), F.lit(0).alias("__side"))
    both = asked.unionByName(known, allowMissingColumns=True)
    filled = fill_down(both, by, ["__t", "__side"], ["__right"], F.col("__t").cast("date") if block is None else block)
    return filled.where("__side = 1").select("__left.*", *[F.col("__right").getField(c).alias(c) for c in value_cols])
