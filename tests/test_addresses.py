"""Near texts and linked customers against brute force."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from versionist.operators.near_texts import near_texts
from versionist.plans.address_visibility import address_moves
from versionist.plans.addresses import address_moves_between_places, address_spelling_pairs, customer_groups, moves_between_places
from versionist.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def near_pairs(texts: set[str], max_edits: int) -> list[tuple]:
    groups, pairs = defaultdict(list), []
    for text in texts:
        groups[digits(text)].append(text)
    for group in groups.values():
        for a, b in combinations(sorted(group), 2):
            if abs(len(a) - len(b)) <= max_edits and (n := edits(a, b)) <= max_edits:
                pairs.append((a, b, n))
    return sorted(pairs)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_no_near_text_is_missed(spark, max_edits):
    rng = random.Random(max_edits)
    texts = {"".join(rng.choice("abé😀1") for _ in range(rng.randint(0, 11))) for _ in range(600)}
    rows = [(text,) for text in [*texts, *list(texts)[:50], None]]
    found = near_texts(spark.createDataFrame(rows, "name string"), "name", max_edits, F.regexp_replace("text", "[^0-9]", ""))
    assert sorted(map(tuple, found.collect())) == near_pairs(texts, max_edits)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_spelling_pairs_are_those_of_all_addresses_compared(spark, data_root, folder):
    tables, texts = os.path.join(data_root, folder), set()
    for name in ("customer_address", "party_address"):
        texts |= {r.address.lower().strip(" ") for r in read_table(spark, tables, name).select("address").dropna().collect()}
    found = sorted(map(tuple, address_spelling_pairs(spark, tables).collect()))
    assert found == near_pairs(texts - {""}, 2) and found


def test_a_new_spelling_is_no_move(spark):
    spellings = [("1 High St", " 1 high st "), ("1 high st", "1 hihg st"), ("1 high st", "2 high st"), ("1 high st", "1 low road"), (None, "1 high st"), ("1 high st", None)]
    kept = moves_between_places(spark.createDataFrame(spellings, "from_address string, to_address string"))
    assert list(map(tuple, kept.collect())) == spellings[2:]


def test_moves_between_places_are_those_with_another_address(spark, data_root):
    tables = os.path.join(data_root, "odd")

    def respelled(move):
        if move.from_address is None or move.to_address is None:
            return False
        a, b = (text.lower().strip(" ") for text in (move.from_address, move.to_address))
        return bool(a and b) and digits(a) == digits(b) and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2

    every = address_moves(spark, tables).collect()
    kept = sorted((tuple(m) for m in every if not respelled(m)), key=repr)
    assert sorted(map(tuple, address_moves_between_places(spark, tables).collect()), key=repr) == kept
    assert kept


def test_customers_are_linked_over_several_details(spark):
    chain = [(i + j, ("email", "phone")[i % 2], f"link {i}") for i in range(1, 41) for j in (0, 1)]
    crowd = [(i, "address", "1 long road") for i in range(100, 400)]
    alone = [(900, "email", "1 long road"), (901, "address", None), (902, "address", None), (None, "address", "1 long road"), (903, "phone", "9"), (903, "phone", "9")]
    rows = chain + crowd + alone
    parents = {c: c for c, _, _ in rows if c is not None}

    def root(c):
        while parents[c] != c:
            c = parents[c]
        return c

    first = {}
    for c, *detail in rows:
        if c is not None and detail[1] is not None:
            a, b = sorted((root(c), root(first.setdefault(tuple(detail), c))))
            parents[b] = a
    groups = defaultdict(list)
    for c in parents:
        groups[root(c)].append(c)
    expected = sorted((c, g, len(members)) for g, members in groups.items() if len(members) > 1 for c in members)
    table = spark.createDataFrame(rows, "customer_id long, kind string, value string")
    assert sorted(map(tuple, customer_groups(table).collect())) == expected
    assert max(n for _, _, n in expected) == 300
    assert customer_groups(table.limit(0)).isEmpty()
