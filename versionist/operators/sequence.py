"""Neighbouring rows along each key's ordered sequence, balanced under hot keys.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task.
When one customer holds a large share of a table, that task holds the same share of
the data. :func:`with_neighbours` computes the same values without that limit:

1. Cut the global ``(keys, order)`` sort order into contiguous *slices* of about equal
   size. The cut points come from a hash sample of the sort keys whose size is
   bounded by the slice count; only points inside keys that span several slices (the
   hot keys) are kept. Every row finds its slice through a balanced tree of
   comparisons with the points, so a hot key spans many slices and the slice of a
   row is a pure function of the row.
2. Compute ``lag``/``lead`` inside each ``(slice, key)`` group: one hash shuffle.
3. Only the first (or last) row of a group can have its neighbour in another slice,
   and then only in the nearest non-empty slice before (after) it, within a hot key.
   A table with one row per slice - that slice's last and first row among the hot
   keys' rows - is aggregated (partially, before its tiny shuffle), shifted by one
   slice and broadcast back. Its size is bounded by the number of slices, never by
   the data.

Where no key spans several slices, which includes every input of less than a slice, the
plain form is taken: one window per key after one shuffle.

Rows whose ``dedupe_on`` id repeats an adjacent row's id (exact copies sort next to each
other because the order ends with that id) are dropped before neighbours are taken,
so the same shuffle serves both de-duplication and the neighbour values.

Orders are ascending with NULLs first; the last order column must be unique per key
(apart from exact copies) so that results do not depend on how ties fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, TimestampNTZType, TimestampType

_SLICE = "__slice"
_FIRST = "__first_in_slice"
_LAST = "__last_in_slice"
_PREV_CARRY = "__prev_carry"
_NEXT_CARRY = "__next_carry"
# Marks the slice column of rows that no key needed splitting for.
_UNSPLIT = {"unsplit": True}


def _asc(names: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in names]


def _key_struct(keys: Sequence[str], values: Sequence[str]) -> Column:
    fields = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    fields += [F.col(v).alias(f"v{j}") for j, v in enumerate(values)]
    if not fields:
        fields = [F.lit(True).alias("present")]
    return F.struct(*fields)


def _order_struct(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate([*keys, *order])])


def _same_key(carry: str, keys: Sequence[str]) -> Column:
    conds = [F.col(f"{carry}.k{i}").eqNullSafe(F.col(k)) for i, k in enumerate(keys)]
    return reduce(and_, conds, F.col(carry).isNotNull())


# A slice holds about this many rows; an input with fewer is one slice, which one task can
# hold as a whole. Settable per session.
ROWS_PER_SLICE_CONF = "spark.versionist.sequence.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 1_000_000
# Every row is compared with the logarithm of the slice count in points, all of which lie in
# the query's code. Beyond this many slices, slices grow instead.
MAX_SLICES = 2048
# Overrides the number of slices.
SLICES_CONF = "spark.versionist.sequence.slices"
# Sampled sort keys per slice when choosing cut points.
SAMPLES_PER_SLICE = 32


def slice_count(spark: SparkSession, rows: int, slices: int | None = None) -> int:
    """Number of slices for an input of ``rows`` rows, wherever the rows come from: files, a
    cache or a micro-batch. ``slices`` or the session's setting fixes it."""
    fixed = slices or spark.conf.get(SLICES_CONF, None)
    if fixed:
        return int(fixed)
    return min(MAX_SLICES, -(-rows // int(spark.conf.get(ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE)))))


def _comparable(df: DataFrame, name: str) -> tuple[str, DataType]:
    """SQL text of the column in a form whose literals round-trip exactly (timestamps
    as microseconds, dates as day numbers), and its type."""
    dtype = df.schema[name].dataType
    quoted = "`" + name.replace("`", "``") + "`"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return f"unix_micros(CAST({quoted} AS TIMESTAMP))", LongType()
    if isinstance(dtype, DateType):
        return f"CAST(unix_date({quoted}) AS BIGINT)", LongType()
    return quoted, dtype


def _sql_literal(value: object, dtype: DataType) -> str:
    """A SQL literal of ``dtype``; text goes through hex so that any character is safe."""
    type_name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, str):
        return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"
    if isinstance(value, (bytes, bytearray)):
        return f"X'{bytes(value).hex()}'"
    if isinstance(value, float) and (value != value or value in (float("inf"), float("-inf"))):
        return f"CAST('{value}' AS {type_name})"
    return f"CAST({value} AS {type_name})"


def _cut_points(df: DataFrame, sort_exprs: list[Column], slices: int | None, key_count: int) -> list[tuple]:
    """Cut points splitting the sort order into slices of about equal size.

    The sample keeps the rows whose sort-key hash falls below a threshold chosen from
    the row count, so about ``SAMPLES_PER_SLICE`` rows per slice are kept, spread over all
    tasks; only that sample is sorted and brought to the driver.
    The hash makes the sample the same on every run.

    Only cut points inside a key that spans more than one slice are kept: a smaller key
    never needs splitting, since the shuffle by ``(slice, key)`` spreads such keys
    anyway. The kept points, and so the slice table, grow with the hot keys only.
    """
    names = [f"o{i}" for i in range(len(sort_exprs))]
    keys = df.select(*[e.alias(name) for e, name in zip(sort_exprs, names)])
    total = keys.count()
    n = slice_count(df.sparkSession, total, slices)
    if total <= 1 or n <= 1:
        return []
    share = min(1.0, SAMPLES_PER_SLICE * n / total)
    # xxhash64 is spread evenly over the signed 64-bit range.
    threshold = int(-(2**63) + share * (2**64 - 1))
    sample = keys.where(F.xxhash64(*names) <= F.lit(threshold)) if share < 1.0 else keys
    # Sorted by Spark, so the cut points follow exactly the ordering the search uses.
    rows = [tuple(r) for r in sample.orderBy(*_asc(names)).collect()]
    if len(rows) <= 1:
        return []
    step = len(rows) / n
    points: list[tuple] = []
    for i in range(1, n):
        point = rows[min(int(i * step), len(rows) - 1)]
        if not points or point != points[-1]:
            points.append(point)
    if not key_count:
        return points  # the whole table is one sequence, which every point cuts
    key = [p[:key_count] for p in points]
    return [
        p
        for i, p in enumerate(points)
        if (i > 0 and key[i - 1] == key[i]) or (i + 1 < len(points) and key[i + 1] == key[i])
    ]


def _slicing(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int | None, sample_from: DataFrame | None
) -> tuple[DataFrame, str | None]:
    """The rows with their slice number, and a SQL predicate selecting the rows of the
    keys that hold cut points (``None`` when there are no cut points, so no key needs
    splitting)."""
    names = [*keys, *order]
    comparable = [_comparable(df, c) for c in names]
    source = df if sample_from is None else sample_from
    points = _cut_points(source, [F.expr(_comparable(source, c)[0]) for c in names], n, len(keys))
    if not points:
        return df.withColumn(_SLICE, F.lit(0)), None

    def struct_sql(values) -> str:
        return "named_struct(" + ", ".join(
            f"'o{i}', {_sql_literal(v, t)}" for i, (v, (_, t)) in enumerate(zip(values, comparable))
        ) + ")"

    row = "named_struct(" + ", ".join(f"'o{i}', {sql}" for i, (sql, _) in enumerate(comparable)) + ")"
    literals = [struct_sql(point) for point in points]

    def search(lo: int, hi: int) -> str:
        # Number of cut points at or below the row, known to lie in [lo, hi].
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"CASE WHEN {row} >= {literals[mid]} THEN {search(mid + 1, hi)} ELSE {search(lo, mid)} END"

    hot = "TRUE"
    if keys:
        hot_keys = sorted({p[: len(keys)] for p in points}, key=repr)
        if len(keys) == 1:
            # A plain IN list on the column, which Parquet can use to skip row groups.
            sql, dtype = comparable[0]
            values = [k[0] for k in hot_keys if k[0] is not None]
            terms = [f"{sql} IN (" + ", ".join(_sql_literal(v, dtype) for v in values) + ")"] if values else []
            if len(values) < len(hot_keys):
                terms.append(f"{sql} IS NULL")
            hot = " OR ".join(terms)
        else:
            key_row = "named_struct(" + ", ".join(f"'o{i}', {sql}" for i, (sql, _) in enumerate(comparable[: len(keys)])) + ")"
            hot = f"{key_row} IN (" + ", ".join(struct_sql(k) for k in hot_keys) + ")"
    return df.withColumn(_SLICE, F.expr(search(0, len(points)))), hot


def assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, sample_from: DataFrame | None = None
) -> DataFrame:
    """Adds the slice number of every row among ``n`` slices: the number of cut points
    at or below the row's ``(keys, order)`` sort key, found by a balanced tree of
    comparisons (a nested ``CASE WHEN``, compiled with the rest of the stage).

    ``sample_from`` is a cheaper table with the same key and order columns (for example
    the larger side of the join that produced ``df``) to draw the cut points from."""
    return _slicing(df, keys, order, n, sample_from)[0]


def cut_hot_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int | None = None) -> tuple[DataFrame, str | None]:
    """Cuts the rows of keys that hold much of the table into stretches of the order. Returns the
    rows and the name of the column that numbers the stretches, or ``None`` if no key needs it."""
    sliced, hot = _slicing(df, keys, order, n, None)
    return (df, None) if hot is None else (sliced, _SLICE)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    prev_suffix: str = "_prev",
    next_suffix: str = "_next",
    dedupe_on: str | None = None,
    has_previous: str | None = None,
    has_next: str | None = None,
    slices: int | None = None,
    keep_slice: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Adds each ``previous`` column's value on the key's previous row as
    ``<column><prev_suffix>`` and each ``following`` column's value on the next row as
    ``<column><next_suffix>``; NULL where there is no such row. ``has_previous`` and
    ``has_next`` name optional boolean columns telling a missing neighbour apart from
    a NULL value. ``keys=()`` orders the whole table as one sequence.

    ``keep_slice`` keeps the slice column so that :func:`with_running_totals` can reuse
    the slicing and the partitioning of the result instead of shuffling again.
    ``sample_from`` names a cheaper table to draw the slice cut points from (see
    :func:`assign_slices`).
    """
    keys, order = list(keys), list(order)
    previous, following = list(previous), list(following)
    sliced, hot = _slicing(df, keys, order, slices, sample_from)
    if hot is None:
        out = _neighbours_in_one_slice(df, keys, order, previous, following, prev_suffix, next_suffix, dedupe_on, has_previous, has_next)
        return out.withColumn(_SLICE, F.lit(0).alias(_SLICE, metadata=_UNSPLIT)) if keep_slice else out
    w = Window.partitionBy(_SLICE, *keys).orderBy(*_asc(order))

    rows = sliced
    if dedupe_on is not None:
        repeat = F.coalesce(F.lag(dedupe_on).over(w) == F.col(dedupe_on), F.lit(False))
        rows = rows.withColumn("__repeat", repeat).where(~F.col("__repeat")).drop("__repeat")

    marker = F.lit(1)
    rows = rows.withColumns(
        {
            **{f"__lag_{c}": F.lag(c).over(w) for c in previous},
            **{f"__lead_{c}": F.lead(c).over(w) for c in following},
            _FIRST: F.lag(marker).over(w).isNull(),
            _LAST: F.lead(marker).over(w).isNull(),
        }
    )

    # One row per non-empty slice; bounded by the slice count, so it is broadcast. Slice
    # boundaries lie inside the keys that hold cut points, so only their rows can be a
    # neighbour across slices.
    edges = sliced.where(F.expr(hot)).groupBy(_SLICE).agg(
        F.max_by(_key_struct(keys, previous), _order_struct(keys, order)).alias("__slice_last"),
        F.min_by(_key_struct(keys, following), _order_struct(keys, order)).alias("__slice_first"),
    )
    across = Window.orderBy(_SLICE)
    edges = edges.select(
        _SLICE,
        F.lag("__slice_last").over(across).alias(_PREV_CARRY),
        F.lead("__slice_first").over(across).alias(_NEXT_CARRY),
    )
    rows = rows.join(F.broadcast(edges), _SLICE, "left")

    from_prev_slice = F.col(_FIRST) & _same_key(_PREV_CARRY, keys)
    from_next_slice = F.col(_LAST) & _same_key(_NEXT_CARRY, keys)
    out: dict[str, Column] = {}
    for j, c in enumerate(previous):
        out[f"{c}{prev_suffix}"] = F.when(from_prev_slice, F.col(f"{_PREV_CARRY}.v{j}")).otherwise(F.col(f"__lag_{c}"))
    for j, c in enumerate(following):
        out[f"{c}{next_suffix}"] = F.when(from_next_slice, F.col(f"{_NEXT_CARRY}.v{j}")).otherwise(F.col(f"__lead_{c}"))
    if has_previous:
        out[has_previous] = ~F.col(_FIRST) | F.coalesce(from_prev_slice, F.lit(False))
    if has_next:
        out[has_next] = ~F.col(_LAST) | F.coalesce(from_next_slice, F.lit(False))

    helpers = [_FIRST, _LAST, _PREV_CARRY, _NEXT_CARRY] + ([] if keep_slice else [_SLICE])
    helpers += [f"__lag_{c}" for c in previous] + [f"__lead_{c}" for c in following]
    return rows.withColumns(out).drop(*helpers)


def _neighbours_in_one_slice(df, keys, order, previous, following, prev_suffix, next_suffix, dedupe_on, has_previous, has_next):
    """The plain form for small inputs: one window per key, one shuffle."""
    w = Window.partitionBy(*keys).orderBy(*_asc(order))
    rows = df
    if dedupe_on is not None:
        repeat = F.coalesce(F.lag(dedupe_on).over(w) == F.col(dedupe_on), F.lit(False))
        rows = rows.withColumn("__repeat", repeat).where(~F.col("__repeat")).drop("__repeat")
    marker = F.lit(1)
    out: dict[str, Column] = {f"{c}{prev_suffix}": F.lag(c).over(w) for c in previous}
    out.update({f"{c}{next_suffix}": F.lead(c).over(w) for c in following})
    if has_previous:
        out[has_previous] = F.lag(marker).over(w).isNotNull()
    if has_next:
        out[has_next] = F.lead(marker).over(w).isNotNull()
    return rows.withColumns(out)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
    *,
    slices: int | None = None,
) -> DataFrame:
    """Adds, for each ``name -> expression`` in ``totals``, the running sum of the
    expression over the key's rows in order, current row included."""
    return _with_running(df, keys, order, totals, F.sum, lambda here, before: here + F.coalesce(before, F.lit(0)), slices, None)


def with_last_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    *,
    slices: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Adds, for each ``name -> expression`` in ``values``, the latest non-NULL value of the
    expression among the key's rows so far, current row included; NULL before the first.

    With the rows of two tables in one, this is an as-of join: every row of one table sees
    the other's latest row before it, without comparing pairs. ``sample_from`` is as in
    :func:`assign_slices`."""
    last = lambda value: F.last(value, ignorenulls=True)
    return _with_running(df, keys, order, values, last, lambda here, before: F.coalesce(here, before), slices, sample_from)


def _with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
    over: Callable[[Column], Column],
    join: Callable[[Column, Column], Column],
    slices: int | None,
    sample_from: DataFrame | None,
) -> DataFrame:
    """Adds running aggregates: ``over`` aggregates rows, and aggregates in order; ``join`` puts
    a row's aggregate within its slice together with that of the key's earlier slices.

    Uses the same slices as :func:`with_neighbours` (and reuses them when ``df`` still
    carries the slice column): aggregates are taken inside each ``(slice, key)`` group, and
    the first key of a slice adds the aggregate of its rows in earlier slices. Those
    come from a table with one row per slice (its first and last key and the
    last key's in-slice aggregates), bounded by the slice count.
    """
    keys, order = list(keys), list(order)
    if _SLICE in df.columns:
        sliced, split = df, df.schema[_SLICE].metadata != _UNSPLIT
    else:
        sliced, hot = _slicing(df, keys, order, slices, sample_from)
        split = hot is not None
    if not split:
        df = df.drop(_SLICE)
        running = Window.partitionBy(*keys).orderBy(*_asc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({name: over(expr).over(running) for name, expr in totals.items()})
    sliced = sliced.withColumns({f"__term_{name}": expr for name, expr in totals.items()})
    w = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(*_asc(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = sliced.withColumns({f"__local_{name}": over(F.col(f"__term_{name}")).over(w) for name in totals})

    ordering = _order_struct(keys, order)
    keys_only = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.lit(True).alias("present"))
    last_with_totals = F.struct(
        *[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
        *[F.col(f"__local_{name}").alias(f"t_{name}") for name in totals],
    )
    edges = rows.groupBy(_SLICE).agg(
        F.min_by(keys_only, ordering).alias("__first_key"),
        F.max_by(last_with_totals, ordering).alias("__last"),
    )
    # Rows of one key are contiguous across slices, so the slices ending with a key form
    # one run; the running aggregate over that run is the key's in earlier slices.
    last_key = F.struct(*[F.col(f"__last.k{i}") for i in range(len(keys))]) if keys else F.lit(True)
    by_last_key = Window.partitionBy(last_key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.orderBy(_SLICE)
    edges = edges.select(
        _SLICE,
        "__first_key",
        "__last",
        *[over(F.col(f"__last.t_{name}")).over(by_last_key).alias(f"__cum_{name}") for name in totals],
    )
    prev_last = F.lag("__last").over(across)
    continues = reduce(
        and_,
        [prev_last.getField(f"k{i}").eqNullSafe(F.col(f"__first_key.k{i}")) for i in range(len(keys))],
        prev_last.isNotNull(),
    )
    edges = edges.select(
        _SLICE,
        "__first_key",
        *[
            F.when(continues, F.lag(f"__cum_{name}").over(across)).alias(f"__offset_{name}")
            for name in totals
        ],
    )
    rows = rows.join(F.broadcast(edges), _SLICE, "left")
    is_first_key = reduce(
        and_,
        [F.col(f"__first_key.k{i}").eqNullSafe(F.col(k)) for i, k in enumerate(keys)],
        F.lit(True),
    )
    out = {
        name: join(F.col(f"__local_{name}"), F.when(is_first_key, F.col(f"__offset_{name}")))
        for name in totals
    }
    helpers = [_SLICE, "__first_key"]
    for name in totals:
        helpers += [f"__term_{name}", f"__local_{name}", f"__offset_{name}"]
    return rows.withColumns(out).drop(*helpers)


def dedupe_copies(df: DataFrame) -> DataFrame:
    """One row per id, for rows with an id whose repeats are exact copies of a row. Comparing
    whole rows lets Spark drop copies by hashing, before and after the shuffle.

    Project the needed columns first: the shuffle then carries only those.
    """
    return df.distinct()
