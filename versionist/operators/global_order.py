"""Previous rows in one order over a whole table, whatever its size.

A window without a partition key sorts the whole table in one task. Here the table is cut into
ranges of the order, and the previous row is found as in a parallel prefix scan:

1. Rows are dealt out by ranges and sorted there, in one shuffle. Each range finds the row
   before every row of its own, except its first, and is written to the shared folder with its
   number. The written ranges stay as they are if an executor is lost.
2. Each range hands its last row on to the next range that has rows. Only the first and last row
   of every range take part in that.

The number of ranges grows with the table, so a range stays as large as one task can sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from versionist.operators.sequence import DEFAULT_ROWS_PER_SLICE, ROWS_PER_SLICE_CONF, SLICES_CONF
from versionist.session import run_folder

_RANGE, _FIRST, _LAST = "__range", "__first_of_range", "__last_of_range"


def _shifted(column: pa.Array, before: pa.Array | None) -> pa.Array:
    """The column moved down by one row, with the last value of the batch before on top."""
    return pa.concat_arrays([pa.nulls(1, column.type) if before is None else before, column.slice(0, len(column) - 1)])


def _scan_range(previous: list[str], dedupe_on: str | None, names: list[str]):
    """Adds the previous values within a range of sorted rows, batch by batch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before, held = TaskContext.get().partitionId(), None, None

        def placed(batch: pa.RecordBatch, shifted: list[pa.Array], first: bool, last: bool) -> pa.RecordBatch:
            n = batch.num_rows
            flags = [pa.array([first] + [False] * (n - 1)), pa.array([False] * (n - 1) + [last])]
            return pa.record_batch([*batch.columns, *shifted, pa.array([number] * n, type=pa.int32()), *flags], names=names)

        for batch in batches:
            if dedupe_on and batch.num_rows:
                ids = batch.column(batch.schema.get_field_index(dedupe_on))
                last_id = None if before is None else before[dedupe_on]
                batch = batch.filter(pc.invert(pc.fill_null(pc.equal(ids, _shifted(ids, last_id)), False)))
            if not batch.num_rows:
                continue
            columns = {c: batch.column(batch.schema.get_field_index(c)) for c in {*previous, *([dedupe_on] if dedupe_on else [])}}
            shifted = [_shifted(columns[c], None if before is None else before[c]) for c in previous]
            if held:
                yield placed(*held, last=False)
            held = (batch, shifted, before is None)
            before = {c: column.slice(len(column) - 1) for c, column in columns.items()}
        if held:
            yield placed(*held, last=True)

    return rows


def with_previous_row(
    df: DataFrame,
    order: Sequence[str],
    previous: Sequence[str],
    *,
    suffix: str = "_prev",
    dedupe_on: str | None = None,
    has_previous: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Adds each ``previous`` column's value on the row before as ``<column><suffix>``, in the
    order of the whole table (ascending, NULLs first); NULL on the first row, which
    ``has_previous`` tells apart.

    Rows that repeat the ``dedupe_on`` id of the row before are dropped first; the order should
    end with that id. ``ranges``, or the session's number of slices, fixes the number of ranges;
    else each has about as many rows as a slice. A table of one range takes a plain window.
    """
    spark, previous, order = df.sparkSession, list(previous), list(order)
    fixed = ranges or spark.conf.get(SLICES_CONF, None)
    per_range = int(spark.conf.get(ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE)))
    ranges = int(fixed) if fixed else -(-df.count() // per_range)
    ascending = [F.col(c).asc_nulls_first() for c in order]
    shifted = {c: f"{c}{suffix}" for c in previous}
    if ranges <= 1:
        window = Window.orderBy(*ascending)
        if dedupe_on:
            repeats = F.coalesce(F.lag(dedupe_on).over(window) == F.col(dedupe_on), F.lit(False))
            df = df.withColumn("__repeats", repeats).where("NOT __repeats").drop("__repeats")
        extra = {has_previous: F.lag(F.lit(1)).over(window).isNotNull()} if has_previous else {}
        return df.withColumns({name: F.lag(c).over(window) for c, name in shifted.items()} | extra)

    schema = StructType(
        [
            *df.schema.fields, *[StructField(name, df.schema[c].dataType) for c, name in shifted.items()],
            StructField(_RANGE, IntegerType()), StructField(_FIRST, BooleanType()), StructField(_LAST, BooleanType()),
        ]
    )
    folder = run_folder(spark, "global_order")
    sorted_rows = df.repartitionByRange(ranges, *ascending).sortWithinPartitions(*ascending)
    sorted_rows.mapInArrow(_scan_range(previous, dedupe_on, schema.names), schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)

    # One row per range that has rows; each sees the last row of the range before it.
    handed = F.lag(F.struct(*previous, F.lit(True).alias("__is_row"))).over(Window.orderBy(_RANGE))
    handed_on = stored.where(_LAST).select(F.col(_RANGE).alias("__next"), handed.alias("__handed"))
    firsts = stored.where(_FIRST).join(handed_on, F.col(_RANGE) == F.col("__next"))
    firsts = firsts.withColumns({name: F.col("__handed")[c] for c, name in shifted.items()})
    inner = stored.where(~F.col(_FIRST))
    if has_previous:
        firsts = firsts.withColumn(has_previous, F.col("__handed").isNotNull())
        inner = inner.withColumn(has_previous, F.lit(True))
    kept = [*df.columns, *shifted.values(), *([has_previous] if has_previous else [])]
    return inner.select(*kept).unionAll(firsts.select(*kept))
