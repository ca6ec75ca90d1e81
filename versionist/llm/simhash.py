"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.llm.words import Words, text_blocks
from versionist.operators.components import connected_components
from versionist.session import run_folder
from versionist.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text of a block: bit ``i`` is set if bit ``i`` is set in more
    than half the XXH64 hashes of the text's lower-cased word shingles."""
    words = Words(data, offsets, lower=True)
    # The words of all texts with one space after each, so that a shingle is one slice.
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    begins = ends - sizes
    joined = np.full(int(ends[-1]) if len(ends) else 0, 0x20, dtype=np.uint8)
    gap = np.ones(len(joined), dtype=bool)
    gap[ends - 1] = False
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    joined[gap] = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)] if len(data) else 0
    text = joined.tobytes()
    # A text with fewer words than a shingle has one shingle of all its words.
    shingles = np.where(words.counts == 0, 0, np.maximum(1, words.counts - shingle_words + 1))
    done = np.cumsum(shingles)
    first = np.repeat(words.first[:-1] - done + shingles, shingles) + np.arange(int(done[-1]))
    last = np.minimum(first + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(text[s:e], HASH_SEED) for s, e in zip(begins[first].tolist(), (ends[last] - 1).tolist())])
    raw = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    out = np.zeros((len(shingles), 64), dtype=bool)
    for i, (end, count) in enumerate(zip(done.tolist(), shingles.tolist())):
        if count:
            out[i] = 2 * np.unpackbits(raw[end - count : end], axis=1).sum(axis=0, dtype=np.int64) > count
    return np.packbits(out, axis=1).reshape(-1).view(">u8").astype(np.int64, casting="unsafe")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, output: str = "fingerprint") -> DataFrame:
    """Adds the documents' fingerprints as 64-bit numbers; texts without words get zero. Only
    the texts go to the Python workers, whatever other columns there are."""

    @F.arrow_udf("long")
    def found(texts: pa.Array) -> pa.Array:
        blocks = text_blocks(texts)
        return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *(fingerprints(data, offsets, shingle_words) for _, data, offsets in blocks)]))

    return docs.withColumn(output, found(text))


def _half(fingerprint: Column, half: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 32 * half).bitwiseAND(0xFFFFFFFF)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints that differ in at most ``max_distance``
    (up to 3) bits. ``prints`` has the distinct fingerprints in the column ``fingerprint``.

    Two such fingerprints differ by at most one bit in their upper or in their lower half.
    Each half is looked up as it is, and with each of its set bits cleared; of two halves one
    bit apart, the one with that bit set finds the other. Whole distances are then checked.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("halves one bit apart find distances up to 3 only")
    value = F.col("fingerprint")
    halves = F.explode(F.array(*[F.struct(F.lit(h).alias("half"), _half(value, h).alias("key")) for h in (0, 1)])).alias("at")
    table = prints.select(value.alias("b"), halves).select("b", "at.half", "at.key")
    bits = F.array(*[F.lit(1 << i).cast("long") for i in range(32)])
    near = F.concat(
        F.array(F.col("key")),
        F.transform(F.filter(bits, lambda bit: F.col("key").bitwiseAND(bit) != 0), lambda bit: F.col("key").bitwiseXOR(bit)),
    )
    probes = table.select(F.col("b").alias("a"), "half", F.explode(near).alias("key"))
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance) & (F.col("a") != F.col("b"))
    return probes.join(table, ["half", "key"]).where(close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    *,
    keep: Sequence[str] = ("doc_id",),
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """A row per document: its ``keep`` columns, ``fingerprint``, ``component_id`` (the
    smallest id reachable over links between near fingerprints) and ``is_first`` (true for
    one row per component, of that smallest id).

    Documents with equal fingerprints, whatever their number, count as one in the search, so
    large groups of copies cost no more than single documents. Texts that are NULL or have
    no word share the fingerprint zero. Rows without an id belong to components as others do
    but name one only if none of its rows has an id. The ``keep`` columns are written once,
    to the shared folder.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    with_fingerprint(rows, shingle_words=shingle_words).drop("text").withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    # The smallest id of each fingerprint, ids before NULL.
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    prints = rows.groupBy("fingerprint").agg(first)
    linked = connected_components(fingerprint_links(prints.select("fingerprint")), "a", "b")
    placed = prints.join(linked, prints.fingerprint == linked.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"
    )
    heads = placed.groupBy("component").agg(F.min("first").alias("head"))
    return (
        rows.join(placed.join(heads, "component").select("fingerprint", "head"), "fingerprint")
        .select("kept.*", "fingerprint", F.col("head.id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("is_first"))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and near-duplicate component."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicate_groups(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
