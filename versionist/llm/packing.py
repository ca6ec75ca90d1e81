"""Packing of tokenized documents into training sequences of even attention cost."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from versionist.llm.tokens import TextEncoder, rows_within, text_bytes, tokenizer_json
from versionist.sources.tables import table_path

# Tokens that one task packs together: the working memory of a task stays near 50 MB.
POOL_TOKENS = 1 << 21
# Weight of the quadratic (attention) part of a document's cost beside its length.
QUADRATIC = 1 / 4096


def sequence_sizes(total: int, capacity: int) -> np.ndarray:
    """Sizes of the sequences that hold ``total`` tokens exactly: full ones, then powers of
    two for the rest, so that nothing needs padding."""
    rest = total % capacity
    return np.array([capacity] * (total // capacity) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1], dtype=np.int64)


def assign(lengths: np.ndarray, capacity: int, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Places documents, the costliest first, in the cheapest sequence with room for them.

    A piece of ``n`` tokens costs ``n + quadratic * n**2``. A document that fits nowhere as a
    whole fills the cheapest sequence that has any room and goes on in the next one.
    Returns pieces as (document, start, length, sequence, offset).
    """
    sizes = sequence_sizes(int(lengths.sum()), capacity)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    pieces = []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            fits = room >= left
            at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            take = min(left, int(room[at]))
            pieces.append((doc, start, take, at, int(sizes[at] - room[at])))
            room[at] -= take
            cost[at] += take + quadratic * take * take
            start, left = start + take, left - take
    return pieces


def pack_documents(
    docs: DataFrame,
    definition: str,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    capacity: int = 4096,
    end_id: int = 2,
    quadratic: float = QUADRATIC,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenizes every document and packs it into sequences of at most ``capacity`` tokens.

    Returns a row per piece: the ``keep`` columns of its document, ``start`` (the document's
    tokens before it), ``length``, ``input_ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens`` (with the closing ``end_id``), ``sequence_id`` and ``offset`` therein.

    Tasks pack what they read, ``pool_tokens`` at a time, so no text or id is shuffled and
    memory does not grow with the data. Sequence numbers hold the task's partition. NULL
    and empty texts are documents of only the end token; repeated rows are packed each.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(definition)
    kept = [docs.schema[c] for c in keep]
    schema = StructType(
        [*kept, *[StructField(c, LongType()) for c in ("start", "length")], StructField("input_ids", BinaryType()), *[StructField(c, LongType()) for c in ("doc_tokens", "sequence_id", "offset")]]
    )
    rows = docs.select(*[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)], F.col(text).alias("packed_text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shipped.value)
        next_sequence = TaskContext.get().partitionId() << 36
        ids, lengths, columns, held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, held
            tokens, sizes = np.concatenate(ids), np.concatenate(lengths)
            pieces = np.array(assign(sizes, capacity, quadratic), dtype=np.int64).reshape(-1, 5)
            doc, start, length, sequence, offset = pieces.T
            first = (np.cumsum(sizes) - sizes)[doc] + start
            raw = tokens.astype("<u4")
            source = pa.Table.from_batches(columns).take(pa.array(doc))
            yield from pa.table(
                [
                    *source.columns,
                    pa.array(start),
                    pa.array(length),
                    pa.array([raw[a:b].tobytes() for a, b in zip(first.tolist(), (first + length).tolist())], type=pa.binary()),
                    pa.array(sizes[doc]),
                    pa.array(next_sequence + sequence),
                    pa.array(offset),
                ],
                names=schema.names,
            ).to_batches(max_chunksize=4096)
            next_sequence += int(sequence.max()) + 1
            ids.clear(), lengths.clear(), columns.clear()
            held = 0

        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            row = 0
            while row < len(texts):
                # Bytes bound the tokens, so a slice never holds much more than a pool.
                end = row + rows_within(texts, row, 2 * pool_tokens)
                found, sizes = encoder.encode(text_bytes(texts.slice(row, end - row)))
                ends = np.cumsum(sizes)
                ids.append(np.insert(found, ends, end_id))
                lengths.append(sizes + 1)
                columns.append(batch.slice(row, end - row).select(range(batch.num_columns - 1)))
                held += len(ids[-1])
                row = end
                if held >= pool_tokens:
                    yield from flush()
        if held:
            yield from flush()

    return rows.mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum
    of its ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, tokenizer_json(tokenizer_path)).select(
        "doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
