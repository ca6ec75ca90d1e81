"""Finds documents that hold the items of a benchmark, also reordered or slightly changed.

Documents and items are compared by greedy string tiling: runs of words that both share are
marked longest first, each word at most once, until no shared run of the shortest length is
left. An item whose words are mostly marked stands in the document, in whatever order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from versionist.llm.words import ALPHANUMERIC, Words, rolling, text_blocks
from versionist.sources.tables import table_path

# Shortest shared run of words, and the share of an item's words that runs must cover.
MIN_RUN = 5
MIN_COVERED = 0.6
# Benchmark text held by a task at once; a larger benchmark is compared in several parts.
PART_BYTES = 16 << 20
# Seeds of items, over all texts of a block, looked at together.
SEEDS_AT_ONCE = 1 << 22


def tile(runs: list[tuple[int, int, int]], shortest: int) -> int:
    """Words of an item covered by greedy tiling, given all maximal shared runs as (start in
    the document, start in the item, length)."""
    waiting = [(-length, doc, item) for doc, item, length in runs]
    heapq.heapify(waiting)
    doc_marked: set[int] = set()
    item_marked: set[int] = set()
    while waiting:
        size, doc, item = heapq.heappop(waiting)
        free = [doc + i not in doc_marked and item + i not in item_marked for i in range(-size)]
        if all(free):
            doc_marked.update(range(doc, doc - size))
            item_marked.update(range(item, item - size))
            continue
        # What earlier tiles left of this run goes back to wait for its turn.
        start = None
        for i, open_ in enumerate([*free, False]):
            if open_ and start is None:
                start = i
            elif not open_ and start is not None:
                if i - start >= shortest:
                    heapq.heappush(waiting, (start - i, doc + start, item + start))
                start = None
    return len(item_marked)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every range, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class BenchmarkIndex:
    """The runs of words of benchmark items, to look up those of documents."""

    def __init__(self, ids: list[int], texts: list[str | None], shortest: int):
        self.ids, self.shortest = ids, shortest
        seeds, items, places, sizes, wholes, whole_items = [], [], [], [], [], []
        for row, data, offsets in text_blocks(pc.utf8_lower(pa.array(texts, type=pa.string()))):
            words = Words(data, offsets, ALPHANUMERIC, characters=True)
            at, hashes = words.windows(shortest)
            seeds.append(hashes)
            items.append(row + words.text[at])
            places.append(at - words.first[words.text[at]])
            sizes.append(words.counts)
            of, hashes = self._short(words)
            wholes.append(hashes)
            whole_items.append(row + of)
        seeds = np.concatenate(seeds) if seeds else np.zeros(0, dtype=np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.items = np.concatenate(items)[order] if items else order
        self.places = np.concatenate(places)[order] if places else order
        self.sizes = np.concatenate(sizes) if sizes else order
        wholes = np.concatenate(wholes) if wholes else seeds
        order = np.argsort(wholes, kind="stable")
        self.wholes = wholes[order]
        self.whole_items = np.concatenate(whole_items)[order] if whole_items else order

    def _short(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The texts with too few words for a seed, and the hash of all words of each."""
        of = np.flatnonzero((words.counts > 0) & (words.counts < self.shortest))
        return of, rolling(words.hashes(), words.first[of], words.first[of + 1])

    def search_lines(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """For each lower-cased text of a block, the items too short for a seed that make up one of
        its lines or the whole of it."""
        found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        if not len(self.wholes):
            return found
        lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == ord("\n")) + 1]))
        seen = set()
        for edges in (offsets, lines):
            of, hashes = self._short(Words(data, edges, ALPHANUMERIC, characters=True))
            low, high = np.searchsorted(self.wholes, hashes), np.searchsorted(self.wholes, hashes, side="right")
            texts = np.searchsorted(offsets, edges[of], side="right") - 1
            items = self.whole_items[_ranges(low, high - low)]
            seen.update(zip(np.repeat(texts, high - low).tolist(), items.tolist()))
        for text, item in sorted(seen):
            found[text].append({"item_id": self.ids[item], "covered": 1.0})
        return found

    def _promising(self, seeds: np.ndarray, each: np.ndarray, min_covered: float) -> tuple[np.ndarray, np.ndarray]:
        """The index entries of seeds that texts hold, without those of items of which the text
        holds too few seeds to cover them. A phrase that many items begin with is so not
        followed up everywhere it stands."""
        entry = _ranges(seeds % len(self.seeds), each)
        seeds = np.repeat(seeds, each)
        text, item, place = seeds // len(self.seeds), self.items[entry], self.places[entry]
        order = np.lexsort((place, item, text))
        text, item, place = text[order], item[order], place[order]
        new = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))
        covers = np.where(new, self.shortest, np.minimum(self.shortest, np.diff(place, prepend=0)))
        starts = np.flatnonzero(new)
        enough = np.add.reduceat(covers, starts) >= min_covered * self.sizes[item[starts]]
        kept = np.sort(order[np.repeat(enough, np.diff(np.append(starts, len(order))))])
        return seeds[kept], entry[kept]

    def search(self, data: np.ndarray, offsets: np.ndarray, min_covered: float) -> list[list[dict]]:
        """For each lower-cased text of a block, the items found in it with their covered share."""
        found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        words = Words(data, offsets, ALPHANUMERIC, characters=True)
        at, hashes = words.windows(self.shortest)
        low = np.searchsorted(self.seeds, hashes)
        hit = low < len(self.seeds)
        hit[hit] = self.seeds[low[hit]] == hashes[hit]
        at, low = at[hit], low[hit]
        if not len(at):
            return found
        seed_of = words.text[at] * len(self.seeds) + low
        seeds = np.unique(seed_of)
        each = np.searchsorted(self.seeds, self.seeds[seeds % len(self.seeds)], side="right") - seeds % len(self.seeds)
        if each.sum() > SEEDS_AT_ONCE and len(found) > 1:
            half = len(found) // 2
            cut = offsets[half]
            return self.search(data[:cut], offsets[: half + 1], min_covered) + self.search(data[cut:], offsets[half:] - cut, min_covered)
        seeds, entries = self._promising(seeds, each, min_covered)
        first = np.searchsorted(seeds, seed_of)
        each = np.searchsorted(seeds, seed_of, side="right") - first
        entry = entries[_ranges(first, each)]
        if not len(entry):
            return found
        doc, item, place = np.repeat(at, each), self.items[entry], self.places[entry]
        # Seeds that follow each other in both texts lie on one diagonal and form one run.
        diagonal, text = doc - place, words.text[doc]
        order = np.lexsort((doc, diagonal, item, text))
        doc, item, place, diagonal, text = (a[order] for a in (doc, item, place, diagonal, text))
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1] + 1) | (diagonal[1:] != diagonal[:-1]) | (item[1:] != item[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(doc))) + self.shortest - 1
        pairs = np.flatnonzero(np.append(True, (np.diff(text[starts]) != 0) | (np.diff(item[starts]) != 0)))
        for a, b in zip(pairs.tolist(), [*pairs[1:].tolist(), len(starts)]):
            of, size = int(item[starts[a]]), int(self.sizes[item[starts[a]]])
            if lengths[a:b].sum() < min_covered * size:
                continue
            runs = list(zip(doc[starts[a:b]].tolist(), place[starts[a:b]].tolist(), lengths[a:b].tolist()))
            share = tile(runs, self.shortest) / size
            if share >= min_covered:
                found[int(text[starts[a]])].append({"item_id": self.ids[of], "covered": share})
        return found


def with_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    output: str = "benchmark_items",
    shortest: int = MIN_RUN,
    min_covered: float = MIN_COVERED,
    part_bytes: int = PART_BYTES,
    short_items: bool = True,
) -> DataFrame:
    """Adds the items of ``benchmark`` (``item_id``, ``text``) that stand in each document, with
    the share of their words found. Case and punctuation don't matter. In scripts without spaces,
    such as Chinese, Japanese and Thai, every character counts as a word.

    Items of fewer than ``shortest`` words, such as "yes", say too little to be found anywhere:
    they count where they make up a whole line or text, or with ``short_items=False`` nowhere.
    A column already named ``output`` is replaced. Every part of the
    benchmark, dealt by a hash of its items, goes to all tasks; its size is bounded by
    ``part_bytes``, and a larger benchmark makes more parts, which documents pass one after
    another in the same stage. NULL and empty texts hold nothing.
    """
    spark, docs = docs.sparkSession, docs.drop(output)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + 2 * total // part_bytes if total > part_bytes else 1
    found = StructField(output, ArrayType(StructType([StructField("item_id", LongType()), StructField("covered", DoubleType())])))
    schema = StructType([*docs.schema.fields, found])
    arrow_type = pa.list_(pa.struct([("item_id", pa.int64()), ("covered", pa.float64())]))

    def search(shipped, first: bool):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(*shipped.value, shortest)
            for batch in batches:
                kept = batch.columns if first else batch.columns[:-1]
                column = pc.utf8_lower(batch.column(batch.schema.get_field_index(text)))
                hits = []
                for _, data, offsets in text_blocks(column):
                    lines = index.search_lines(data, offsets) if short_items else [[]] * (len(offsets) - 1)
                    hits += [a + b for a, b in zip(index.search(data, offsets, min_covered), lines)]
                if not first:
                    hits = [a + b for a, b in zip(batch.column(batch.num_columns - 1).to_pylist(), hits)]
                yield pa.record_batch([*kept, pa.array(hits, type=arrow_type)], names=schema.names)

        return rows

    out = docs
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shipped = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))
        out = out.mapInArrow(search(shipped, part == 0), schema)
    return out


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row per document and benchmark item that stands in it, with the share found."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return with_benchmark_items(docs, items).select("doc_id", F.inline("benchmark_items"))
