"""A columnar file format for token ids: byte planes of fixed-size blocks, compressed.

Neighbouring ids share their high bytes far more often than their low ones. Each block of
ids is therefore transposed into one plane per byte, and every plane is compressed on its
own with zstandard. A folder holds

* ``chunks``: Parquet rows of whole documents in id order, each with the compressed planes
  of its blocks, the ids and lengths of its documents and the tokens before it in its
  segment (the file's partition);
* ``index``: one small row per chunk with the range of documents it holds, so that a
  reader opens only the chunks it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.llm.tokens import TextEncoder, text_bytes, tokenizer_json
from versionist.session import run_folder
from versionist.sources.tables import table_path

BLOCK_IDS = 1 << 14
# A chunk closes at the first document end after this many ids.
CHUNK_IDS = 1 << 18
# Texts tokenized at once.
SLICE_ROWS = 256

CHUNK_SCHEMA = (
    "segment int, chunk int, tokens_before long, n_tokens long, block_ids int,"
    " doc_ids array<{id_type}>, lengths array<long>, planes array<binary>"
)


def to_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS, level: int = 3) -> list[bytes]:
    """Compressed byte planes of the ids, four per block, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=level).compress
    planes = []
    for start in range(0, len(ids), block_ids):
        block = ids[start : start + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [pack(np.ascontiguousarray(block[:, byte]).tobytes()) for byte in range(4)]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), 4):
        columns = [np.frombuffer(unpack(p), dtype=np.uint8) for p in planes[at : at + 4]]
        blocks.append(np.stack(columns, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def write_token_files(
    docs: DataFrame, definition: str, path: str, *, id_column: str = "doc_id", text: str = "text", end_id: int = 1
) -> None:
    """Tokenizes the documents in ascending id order and writes them as a new folder.

    Rows are dealt out by ranges of the id; rows that share an id are ordered by their
    text and may lie in several ranges, so one frequent id does not end up in one task.
    NULL ids come first; NULL and empty texts hold just the end token.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    order = ["id", "tie", "row"]
    placed = (
        rows.withColumns({"tie": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shipped.value)
        segment, chunk, before = TaskContext.get().partitionId(), 0, 0
        ids, lengths, doc_ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            row = {
                "segment": segment, "chunk": chunk, "tokens_before": before, "n_tokens": held, "block_ids": BLOCK_IDS,
                "doc_ids": doc_ids, "lengths": lengths, "planes": to_planes(np.concatenate(ids)),
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(part.column(0).type), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.record_batch([pa.array([v], type=t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found, sizes = encoder.encode(text_bytes(part.column(1)))
                ends = np.cumsum(sizes)
                found = np.insert(found, ends, end_id)
                ids.append(found)
                lengths += (sizes + 1).tolist()
                doc_ids += part.column(0).to_pylist()
                held += len(found)
                if held >= CHUNK_IDS:
                    yield close()
                    chunk, before, held = chunk + 1, before + held, 0
                    ids, lengths, doc_ids = [], [], []
        if held:
            yield close()

    chunks = placed.mapInArrow(encode, CHUNK_SCHEMA.format(id_type=rows.schema["id"].dataType.simpleString()))
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")
    index = spark.read.parquet(f"{path}/chunks").select(
        "segment", "chunk", "tokens_before", "n_tokens", F.size("doc_ids").alias("n_docs"),
        F.get("doc_ids", F.lit(0)).alias("first_id"), F.element_at("doc_ids", -1).alias("last_id"),
    )
    index.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: ``id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``input_ids`` (little-endian unsigned 32-bit ids)."""
    segments = spark.read.parquet(f"{path}/index").groupBy("segment").agg(F.sum("n_tokens").alias("total"))
    earlier = segments.selectExpr("segment", "coalesce(sum(total) OVER (ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment_start")
    chunks = spark.read.parquet(f"{path}/chunks").select("segment", "tokens_before", "doc_ids", "lengths", "planes")
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, before, lengths, planes = (batch.column(i)[row].as_py() for i in (0, 1, 3, 4))
                ids = from_planes(planes)
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pa.record_batch(
                    [
                        batch.column(2)[row].values,
                        pa.array(start + before + begins),
                        pa.array(lengths, type=pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())], type=pa.binary()),
                    ],
                    names=["id", "start", "n_tokens", "input_ids"],
                )

    # One row per written partition, so the broadcast is bounded by the partition count.
    placed = chunks.join(F.broadcast(earlier), "segment").select("segment_start", "tokens_before", "doc_ids", "lengths", "planes")
    return placed.mapInArrow(decode, f"id {id_type}, start long, n_tokens long, input_ids binary")


def document_token_ranges(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads back where each one's ids lie, with a
    checksum of them."""
    path = run_folder(spark, "token_files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_json(tokenizer_path), path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("input_ids").alias("ids_crc32")
    )
