"""Near duplicates, repeated passages and benchmark items against brute-force versions."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from samples import SCHEMA, documents, key, words

from versionist.llm import decontamination
from versionist.llm.decontamination import BenchmarkIndex, tile, with_benchmark_items
from versionist.llm.repeats import remove_repeated_passages
from versionist.llm.simhash import fingerprints, near_duplicate_groups
from versionist.llm.words import rolling, text_blocks
from versionist.operators.components import connected_components


def _fingerprint(text):
    w = [x.encode().lower() for x in words(text)]
    shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = documents()
    prints = [_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), keep=["doc_id", "kept"]).collect()
    assert sorted((key(r.doc_id), r.fingerprint % 2**64, key(r.component_id)) for r in found) == sorted(
        (key(r[0]), p, key(smallest[g])) for r, p, g in zip(rows, prints, group)
    )
    firsts = [r.component_id for r in found if r.is_first]
    assert len(firsts) == len(set(group)) and all(r.doc_id == r.component_id for r in found if r.is_first)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
    assert len(found) == 71


@pytest.mark.parametrize("window", [50, 3])
def test_repeated_passages_match_brute_force(spark, window):
    rows = documents()
    first: dict = {}
    for doc, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - window + 1 if doc is not None else 0):
            run = tuple(w[i : i + window])
            first[run] = min(doc, first.get(run, doc))
    expected = []
    for doc, text, *_ in rows:
        w, gone = words(text), set()
        for i in range(len(w) - window + 1 if doc is not None else 0):
            if first[tuple(w[i : i + window])] < doc:
                gone.update(range(i, i + window))
        expected.append((key(doc), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), keep=["doc_id", "row"], window=window).collect()
    assert sorted((key(r.doc_id), r.n_words, sum(s.end - s.start for s in r.removed), " ".join(words(r.text))) for r in found) == sorted(expected)
    assert sum(r.text is None for r in found) == sum(r[1] is None for r in rows)


def test_benchmark_items_are_found_reordered_and_in_parts(spark):
    items = [(1, "a b c d e f g h i j k l m n o p"), (2, "x y"), (3, None), (4, "Été à la mer, sous un grand ciel"), (1, "a b c d e f g h i j k l m n o p")]
    docs = [
        (1, "zz I J K L M n o p; zz a b c d e f g h zz", "k", 1), (2, "a b c d e f g h", "k", 1), (3, None, None, None), (4, "", "k", 1),
        (5, "x y ÉTÉ À LA MER!! SOUS UN GRAND CIEL", "k", 1), (5, "a b c d e q g h i j k l m n o p", "k", 2),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 30):
        found = with_benchmark_items(spark.createDataFrame(docs, SCHEMA), benchmark, part_bytes=part_bytes)
        assert found.columns == ["doc_id", "text", "kept", "row", "benchmark_items"]
        assert [sorted(i.item_id for i in r.benchmark_items) for r in found.collect()] == [[1], [], [], [], [4], [1]]
    nothing = with_benchmark_items(spark.createDataFrame(docs, SCHEMA), benchmark.limit(0))
    assert nothing.where(F.size("benchmark_items") > 0).count() == 0


def test_short_items_are_found_as_whole_lines_only(spark):
    items = [(1, "Yes."), (2, "forty two"), (3, "yes"), (4, "!!"), (5, "a b c d e f")]
    texts = ["yes", "Oh yes", "Answer:\n YES! \nforty-two\n", "forty\ntwo", "", None, "yes\na b c d e f", "\n"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, benchmark_items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    held = lambda **options: [sorted(i.item_id for i in r.benchmark_items) for r in with_benchmark_items(docs, benchmark, **options).collect()]
    assert held() == [[1, 3], [], [1, 2, 3], [2], [], [], [1, 3, 5], []]
    assert held(part_bytes=4) == held()
    assert held(short_items=False) == [[]] * 6 + [[5], []]


def test_text_ids(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [("b", f"{passage} end"), ("a", f"start {passage}"), ("c", "short"), (None, passage)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: len(words(r.text)) for r in found} == {"a": 61, "b": 1, "c": 1, None: 60}


def test_benchmark_items_are_found_in_scripts_without_spaces(spark):
    items = [(1, "水在标准大气压下的沸点是多少度"), (2, "日本で一番高い山は何ですか"), (3, "เมืองหลวงของประเทศไทย"), (4, "𠀀𠀁𠀂𠀃𠀄𠀅")]
    docs = [
        (1, "请问水在标准大气压下的沸点是多少度？答案是一百度。", "k", 1), (2, "では、日本で一番高い山は何ですか。abc", "k", 1),
        (3, "xเมืองหลวงของประเทศไทยคือ", "k", 1), (4, "水的沸点", "k", 1), (5, "a𠀀𠀁𠀂𠀃𠀄𠀅", "k", 1), (6, "𠀀", "k", 1),
    ]
    found = with_benchmark_items(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [[i.item_id for i in r.benchmark_items] for r in found] == [[1], [2], [3], [], [4], []]


def _shared_runs(doc, item, shortest):
    """All maximal runs of words that two word lists share, found by comparing every place."""
    for i in range(len(doc)):
        for j in range(len(item)):
            if i and j and doc[i - 1] == item[j - 1]:
                continue
            n = 0
            while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                n += 1
            if n >= shortest:
                yield i, j, n


@pytest.mark.parametrize("seeds_at_once", [1, 1 << 22])
def test_items_with_a_common_opening_match_every_place_compared(monkeypatch, seeds_at_once):
    monkeypatch.setattr(decontamination, "SEEDS_AT_ONCE", seeds_at_once)
    rnd = random.Random(3)
    some = lambda n: [rnd.choice("abcdefgh") * rnd.choice((1, 2)) for _ in range(n)]
    opening = "which of the following is".split()
    items = [opening + some(rnd.randint(0, 12)) for _ in range(40)]
    docs = [[]]
    for _ in range(30):
        doc = opening * rnd.randint(0, 2) + some(10)
        for item in rnd.sample(items, 2):
            cut = rnd.randint(0, len(item))
            doc += item[cut:] + some(3) + item[:cut]
        docs.append(doc)
    expected = []
    for doc in docs:
        shares = [tile(list(_shared_runs(doc, item, 4)), 4) / len(item) for item in items]
        expected.append({i: share for i, share in enumerate(shares) if share >= 0.6})
    index = BenchmarkIndex(list(range(40)), [" ".join(item) for item in items], 4)
    found = [hit for _, data, offsets in text_blocks(pa.array([" ".join(d) for d in docs])) for hit in index.search(data, offsets, 0.6)]
    assert [{h["item_id"]: h["covered"] for h in hits} for hits in found] == expected
    assert any(expected) and not all(expected)


def test_tiles_mark_each_word_once():
    # The longer run goes first; of the other only the free rest of five words counts.
    assert tile([(0, 0, 10), (20, 5, 10)], 5) == 15
    assert tile([(0, 0, 10), (20, 7, 6)], 5) == 10


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0


def test_workers_need_little_memory_and_keep_less():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(500)) for i in range(1500)])
    long = np.ones(1 << 22, dtype=np.uint64)
    tracemalloc.start()
    try:
        assert sum(len(fingerprints(data, offsets, 3)) for _, data, offsets in text_blocks(texts)) == 1500
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
        assert rolling(long, np.array([0, 5]), np.array([9, 14])).tolist() == [rolling(long[:9], np.array([0]), np.array([9]))[0]] * 2
        assert tracemalloc.get_traced_memory()[0] < 24 << 20
    finally:
        tracemalloc.stop()
