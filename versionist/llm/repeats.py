"""Removal of long passages that already stand in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.llm.words import Words, rolling, text_blocks
from versionist.session import run_folder
from versionist.sources.tables import table_path

WINDOW_WORDS = 50
# Words of the short runs that stand for the windows around them.
ANCHOR_WORDS = 8
# Stands for all windows of a text that equals an earlier one.
WHOLE_TEXT = -1


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def windows_and_anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of every window, and the window's anchor: the smallest hash among
    its runs of ``anchor`` words. Equal windows have equal anchors, and neighbouring windows
    mostly share theirs."""
    hashes = words.hashes()
    at, full = words.windows(window, hashes)
    if not len(at):
        return at, full.view(np.int64), full.view(np.int64)
    every = np.arange(len(words) - anchor + 1)
    anchors = _running_minimum(rolling(hashes, every, every + anchor), window - anchor + 1)
    return at, full.view(np.int64), anchors[at].view(np.int64)


def _anchor_rows(window: int, anchor: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                words = Words(data, offsets)
                at, _, anchors = windows_and_anchors(words, window, anchor)
                text = words.text[at]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                source = pa.array(row + text[new])
                yield pa.record_batch([batch.column(0).take(source), batch.column(1).take(source), pa.array(anchors[new])], names=["id", "version", "anchor"])

    return rows


def _window_rows(window: int, anchor: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column(3)
            batch = batch.filter(shared.is_valid())
            for row, data, offsets in text_blocks(batch.column(2)):
                words = Words(data, offsets)
                at, hashes, anchors = windows_and_anchors(words, window, anchor)
                text = words.text[at]
                listed = batch.column(3).slice(row, len(offsets) - 1)
                wanted = np.zeros(len(at), dtype=bool)
                edges = np.searchsorted(text, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    part = slice(edges[i], edges[i + 1])
                    wanted[part] = np.isin(anchors[part], listed[i].values.to_numpy(zero_copy_only=False))
                source = pa.array(row + text[wanted])
                yield pa.record_batch(
                    [batch.column(0).take(source), batch.column(1).take(source), pa.array((at - words.first[text])[wanted].astype(np.int32)), pa.array(hashes[wanted])],
                    names=["id", "version", "at", "window"],
                )

    return rows


def _intervals(starts: np.ndarray, window: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Merges windows that overlap or touch into maximal intervals of words."""
    starts = np.sort(starts).astype(np.int64)
    if starts[0] == WHOLE_TEXT:
        starts = np.arange(max(0, n_words - window + 1))
    if not len(starts):
        return starts, starts
    breaks = np.flatnonzero(np.diff(starts) > window)
    return starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])] + window


def _cut_rows(window: int, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words = Words(data, offsets)
                part = batch.slice(row, len(offsets) - 1)
                kept, spans = part.column(1).to_pylist(), []
                for i, starts in enumerate(part.column(2)):
                    if not starts.is_valid:
                        spans.append([])
                        continue
                    begins, ends = _intervals(starts.values.to_numpy(zero_copy_only=False), window, int(words.counts[i]))
                    spans.append([{"start": b, "end": e} for b, e in zip(begins.tolist(), ends.tolist())])
                    kept[i] = _without(words, data, offsets, i, begins, ends)
                yield pa.record_batch(
                    [part.column(0), pa.array(kept, type=pa.string()), pa.array(words.counts), pa.array(spans, type=pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=names,
                )

    return rows


def _without(words: Words, data: np.ndarray, offsets: np.ndarray, text: int, begins: np.ndarray, ends: np.ndarray) -> str:
    """The text without the words of the intervals and the white space after each of them."""
    first, stop = int(words.first[text]), int(offsets[text + 1])
    pieces, at = [], int(offsets[text])
    for begin, end in zip((begins + first).tolist(), (ends + first).tolist()):
        pieces.append(data[at : words.starts[begin]].tobytes())
        at = int(words.starts[end]) if end < words.first[text + 1] else stop
    return b"".join([*pieces, data[at:stop].tobytes()]).decode("utf-8")


def remove_repeated_passages(
    docs: DataFrame, *, keep: Sequence[str] = ("doc_id",), id_column: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Cuts every word covered by a window of ``window`` words that also starts in a document
    with a smaller id, so that a passage stays only where it stands first.

    Returns the ``keep`` columns, ``text`` (NULL stays NULL; untouched texts stay as they
    are), ``n_words`` (before the cut) and ``removed``: the maximal intervals of words cut.

    Windows are compared by Rabin-Karp hashes, counted in Spark. Only windows that may repeat
    are counted: each window contains an anchor, a short run of words chosen by content, and
    one whose anchor stands in a single text has no equal in another. Texts that are equal as a
    whole need no windows. Rows without an id keep their text, and remove nothing from others.
    Rows that share an id don't shorten each other, but each is compared with the documents
    before them.

    What repeats is written to the shared folder before it is joined, so that adaptive
    execution can split the rows of a very frequent passage among tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    anchor = min(ANCHOR_WORDS, window)
    folder = run_folder(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = rows.where("id IS NOT NULL").select("id", "version", F.octet_length("text").alias("size"))
    equal = texts.groupBy("version", "size").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    copies = texts.join(stored(equal, "equal_texts"), ["version", "size"]).where("id > low").select("id", "version", F.lit(WHOLE_TEXT).alias("at"))

    anchors = stored(rows.where("id IS NOT NULL").mapInArrow(_anchor_rows(window, anchor), f"id {id_type}, version long, anchor long"), "anchors")
    several = anchors.groupBy("anchor").agg(F.min("version").alias("a"), F.max("version").alias("b")).where("a != b").select("anchor")
    shared = anchors.join(stored(several, "shared_anchors"), "anchor").groupBy("id", "version").agg(F.collect_set("anchor").alias("anchors"))
    candidates = rows.join(shared, ["id", "version"], "left").mapInArrow(_window_rows(window, anchor), f"id {id_type}, version long, at int, window long")
    windows = stored(candidates, "windows")
    repeated = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("window", "low")
    later = windows.join(stored(repeated, "repeated_windows"), "window").where("id > low").select("id", "version", "at")
    starts = later.unionByName(copies).groupBy("id", "version").agg(F.collect_set("at").alias("starts"))

    kept = docs.select(F.struct(*keep).alias("kept"), F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    cut = kept.join(starts, ["id", "version"], "left").select("kept", "text", "starts")
    kept_type = cut.schema["kept"].dataType.simpleString()
    return cut.mapInArrow(
        _cut_rows(window, ["kept", "text", "n_words", "removed"]),
        f"kept {kept_type}, text string, n_words long, removed array<struct<start: bigint, end: bigint>>",
    ).select("kept.*", "text", "n_words", "removed")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses as repeated, and a digest of what is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]).alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )
