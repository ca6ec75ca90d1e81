"""User logic over the rows of each key, read in pieces.

Logic that needs a key's own rows in order, not just sums of them, gets them here as an
iterator of Arrow batches, so that a key with very many rows needs no more memory than a batch.
The rows of such a key are also cut into stretches of its order, which different tasks read.
What the logic notes down about each stretch is small and is brought together per key.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from versionist.operators.sequence import cut_hot_keys

NOTES_AT_ONCE = 4096
# What logic makes of one stretch of a key's rows.
ReadRows = Callable[[object, Iterator[pa.RecordBatch]], object]


def ship_with_task(fn: Callable) -> None:
    """Logic defined in this package travels with the task (by value), so Python
    workers need not have the package installed to run it."""
    module = getattr(fn, "__module__", "") or ""
    if module.split(".")[0] == __name__.split(".")[0] and module in sys.modules:
        cloudpickle.register_pickle_by_value(sys.modules[module])


def _distinct_rows(batches: Iterator[pa.RecordBatch], id_column: str | None) -> Iterator[pa.RecordBatch]:
    """The batches of sorted rows without those that repeat the id of the row before."""
    before = None
    for batch in batches:
        if id_column and batch.num_rows:
            ids = batch.column(id_column)
            earlier = pa.concat_arrays([pa.nulls(1, ids.type) if before is None else before, ids.slice(0, len(ids) - 1)])
            before = ids.slice(len(ids) - 1)
            batch = batch.filter(pc.invert(pc.fill_null(pc.equal(ids, earlier), False)))
        if batch.num_rows:
            yield batch


def _pieces(batches: Iterator[pa.RecordBatch], groups: Sequence[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cuts batches of sorted rows where a ``groups`` column changes; each piece with its values."""
    for batch in batches:
        codes = [batch.column(c).dictionary_encode(null_encoding="encode").indices.to_numpy() for c in groups]
        starts = np.flatnonzero(np.append(batch.num_rows > 0, np.any([np.diff(c) != 0 for c in codes], axis=0)))
        values = zip(*[batch.column(c).take(pa.array(starts)).to_pylist() for c in groups])
        for start, end, value in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], values):
            yield value, batch.slice(start, end - start)


def read_key_rows(df: DataFrame, key: str, order: Sequence[str], read: ReadRows, *, dedupe_on: str | None = None, stretches: int | None = None) -> DataFrame:
    """Runs ``read(key value, batches)`` over the rows of every key, NULL included.

    ``batches`` holds the rows of one stretch in the given order (NULLs first), without rows that
    repeat the ``dedupe_on`` id, with which the order should end. Most keys have one stretch; a
    key that holds much of the table has several, each read by itself. ``stretches=1`` never
    cuts a key.

    Returns a row per stretch: the key, ``stretch`` (ascending in the order), ``note`` (the
    pickled return value) and ``error``, the text of an exception that ``read`` raised.
    """
    ship_with_task(read)
    placed, number = (df, None) if stretches == 1 else cut_hot_keys(df, [key], order, stretches)
    groups = [key] if number is None else [key, number]
    placed = placed.repartition(*groups).sortWithinPartitions(*groups, *[F.col(c).asc_nulls_first() for c in order])
    schema = StructType([StructField(key, df.schema[key].dataType), StructField("stretch", IntegerType()), StructField("note", BinaryType()), StructField("error", StringType())])
    types = [to_arrow_type(field.dataType) for field in schema]

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        # Keys lie one after another, so a task reads them from one stream of batches.
        for value, pieces in groupby(_pieces(batches, groups), key=itemgetter(0)):
            rows = (piece.drop_columns([number]) if number else piece for _, piece in pieces)
            note = error = None
            try:
                note = pickle.dumps(read(value[0], _distinct_rows(rows, dedupe_on)))
            except Exception as exception:
                error = f"{type(exception).__name__}: {exception}"
            done.append((value[0], value[1] if number else 0, note, error))
            if len(done) == NOTES_AT_ONCE:
                yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*done), types)], names=schema.names)
                done = []
        if done:
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*done), types)], names=schema.names)

    return placed.mapInArrow(noted, schema)
