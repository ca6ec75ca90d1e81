"""Best-fit packing of tokenized documents that keeps few sequences open."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from versionist.llm.tokens import TextEncoder, rows_within, text_bytes, tokenizer_json
from versionist.session import run_folder
from versionist.sources.tables import table_path

# Sequences that a task keeps open.
OPEN_SEQUENCES = 64
# Text bytes tokenized at once.
TEXT_BYTES = 1 << 22
# Pieces from unfinished sequences that one task packs again.
REPACKED_PIECES = 1_000_000
# Numbers of repacked sequences start here, beyond those of any first pass.
_REPACKED = 1 << 61
_ROWS = 4096


class OpenSequences:
    """At most ``limit`` open sequences, found by their free space.

    Bit ``f`` of a bitset says whether a sequence with ``f`` free tokens is open, so the best
    fit for a piece is the lowest set bit from the piece's length on. Where a piece fits
    nowhere and no further sequence may open, the fullest one closes.
    """

    def __init__(self, capacity: int, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.free, self.open = 0, 0
        self.by_space: list[list[list]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> list:
        sequence = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.free ^= 1 << space
        return sequence

    def place(self, piece: object, length: int) -> Iterator[list]:
        """Puts a piece of up to ``capacity`` tokens in its place; yields the sequences that
        this closes, each as a list of its pieces."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, []
            if self.open == self.limit and length < self.capacity:
                yield self._take((self.free & -self.free).bit_length() - 1)
        sequence.append(piece)
        left = space - length
        if not left:
            yield sequence
            return
        self.by_space[left].append(sequence)
        self.free |= 1 << left
        self.open += 1

    def rest(self) -> Iterator[list]:
        """Closes what is still open, the fullest first."""
        while self.free:
            yield self._take((self.free & -self.free).bit_length() - 1)


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: only the first may be shorter than ``capacity``."""
    first = length % capacity or capacity
    yield 0, min(first, length)
    for start in range(first, length, capacity):
        yield start, capacity


def pack_best_fit(
    docs: DataFrame,
    definition: str,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    capacity: int = 2048,
    end_id: int = 0,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenizes every document and packs it into as few sequences of at most ``capacity`` tokens
    as best fit finds. Only documents longer than a sequence are cut.

    Returns a row per piece: the ``keep`` columns of its document, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length``, ``input_ids`` (little-endian unsigned 32-bit
    ids), ``sequence_id`` and ``offset`` therein. NULL and empty texts are documents of only the
    end token; repeated rows are packed each.

    Every task packs the documents in the order in which it reads them and holds no more than
    its open sequences. What is open at its end is packed again together with that of other
    tasks, so the number of tasks hardly adds sequences. The pieces are written to the
    shared folder in between, which fixes them if an executor is lost.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(definition)
    kept = [StructField(f"keep{i}", docs.schema[c].dataType) for i, c in enumerate(keep)]
    placed = [
        StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("input_ids", BinaryType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType()),
    ]
    rows = docs.select(*[F.col(c).alias(f.name) for c, f in zip(keep, kept)], F.col(text).alias("packed_text"))

    def numbered(closed: Iterator[tuple[list, bool]], first: int, names: list[str], types: list) -> Iterator[pa.RecordBatch]:
        """Sequences as rows: each piece gets its sequence's number and its offset there."""
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = [pa.array(values, type=t) for values, t in zip(zip(*held), types)]
            held.clear()
            return pa.record_batch(columns, names=names)

        for number, (pieces, unfinished) in enumerate(closed, first):
            offset = 0
            for piece in pieces:
                held.append((*piece, number, offset, unfinished)[: len(names)])
                offset += len(piece[-1]) // 4
            if len(held) >= _ROWS:
                yield batch()
        if held:
            yield batch()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences, types = TextEncoder(shipped.value), OpenSequences(capacity, open_sequences), []

        def closed() -> Iterator[tuple[list, bool]]:
            for batch in batches:
                types[:] = types or [*batch.schema.types[:-1], pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
                texts, row = batch.column(batch.num_columns - 1), 0
                while row < len(texts):
                    count = rows_within(texts, row, TEXT_BYTES)
                    found, sizes = encoder.encode(text_bytes(texts.slice(row, count)))
                    ids = np.insert(found, np.cumsum(sizes), end_id).astype("<u4")
                    values = zip(*[c.slice(row, count).to_pylist() for c in batch.columns[:-1]]) if kept else [()] * count
                    first = 0
                    for value, size in zip(values, (sizes + 1).tolist()):
                        for number, (start, length) in enumerate(cut(size, capacity)):
                            raw = ids[first + start : first + start + length].tobytes()
                            for sequence in sequences.place((*value, number, start, length, raw), length):
                                yield sequence, False
                        first += size
                    row += count
            for sequence in sequences.rest():
                yield sequence, True

        names = [f.name for f in [*kept, *placed]] + ["unfinished"]
        yield from numbered(closed(), TaskContext.get().partitionId() << 36, names, types)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, types = OpenSequences(capacity, open_sequences), []

        def closed() -> Iterator[tuple[list, bool]]:
            for batch in batches:
                types[:] = types or batch.schema.types
                for piece in zip(*[c.to_pylist() for c in batch.columns[:-2]]):
                    for sequence in sequences.place(piece, len(piece[-1]) // 4):
                        yield sequence, False
            for sequence in sequences.rest():
                yield sequence, False

        yield from numbered(closed(), _REPACKED + (TaskContext.get().partitionId() << 36), [f.name for f in [*kept, *placed]], types)

    folder = run_folder(spark, "best_fit")
    schema = StructType([*kept, *placed])
    rows.mapInArrow(pack, StructType([*schema.fields, StructField("unfinished", BooleanType())])).write.partitionBy("unfinished").parquet(folder)
    stored = spark.read.schema(StructType([*schema.fields, StructField("unfinished", BooleanType())])).parquet(folder)
    unfinished = stored.where("unfinished").drop("unfinished")
    tasks = 1 + unfinished.count() // REPACKED_PIECES
    packed = stored.where("NOT unfinished").drop("unfinished").unionAll(unfinished.coalesce(tasks).mapInArrow(pack_again, schema))
    return packed.select(*[F.col(f.name).alias(c) for f, c in zip(kept, keep)], *[f.name for f in placed])


def best_fit_pieces(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of
    its ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_best_fit(docs, tokenizer_json(tokenizer_path, "byte_bpe_50k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "sequence_id", "offset"
    )
