"""Periodic runs against all periods compared at all places."""

from __future__ import annotations

import random

import numpy as np
import pytest
from samples import SCHEMA, documents, key, words

from versionist.llm.periodic_runs import collapse_repetitions, find_runs, lyndon_groups, repetition_report, repetitive_stretches


def all_runs(w: list, min_length: int, min_exponent: float) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(w) // 2 + 1):
        i = 0
        while i < len(w) - period:
            j = i
            while j < len(w) - period and w[j] == w[j + period]:
                j += 1
            if j - i >= period and j - i + period >= max(min_length, min_exponent * period):
                found.setdefault((i, j - i + period), period)  # the smallest period comes first
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _sequences():
    rng = random.Random(1)
    for _ in range(1500):
        w = [rng.randrange(rng.choice([1, 2, 2, 3, 4])) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.6:
            part = w[: rng.randint(1, 6)]
            w = w + part * rng.randint(2, 6) + part[: rng.randint(0, len(part))] + w[:5]
        yield w


def test_runs_of_short_sequences_match_all_places_compared():
    for w in _sequences():
        for least, exponent in ((1, 3), (6, 4)):
            expected = all_runs(w, least, exponent)
            values = np.array(w, dtype=np.uint64)
            assert find_runs(values, least, exponent) == expected
            stretches = zip(*repetitive_stretches(values, np.zeros(len(w), dtype=np.int64), least, exponent))
            found = [(int(a) + s, n, p) for a, b in stretches for s, n, p in find_runs(values[a:b], least, exponent)]
            assert sorted(found, key=lambda run: (run[0], run[2])) == expected


def test_longest_lyndon_words_match_their_definition():
    for w in list(_sequences())[:300]:
        lengths, groups = lyndon_groups(w)
        smaller = [next((j for j in range(i + 1, len(w)) if w[j:] < w[i:]), len(w)) for i in range(len(w))]
        assert lengths == [j - i for i, j in enumerate(smaller)]
        factors = [tuple(w[i : i + n]) for i, n in enumerate(lengths)]
        assert len({*zip(factors, groups)}) == len({*factors}) == len({*groups})
        assert [f for _, f in sorted(zip(groups, factors))] == sorted(factors)


def test_only_the_first_period_of_a_run_is_kept(spark):
    rows = documents() + [
        (90, "x " * 5, "k", 1), (91, " x" * 6, "k", 1), (92, "a\tb  a b a\nb a b a c", "k", 1), (93, "é ü " * 40 + "end", None, 1), (93, "same " * 50_000, None, 2),
        (94, "a b c a b c a b c a b " + "b " * 9 + "z", None, 3),
    ]
    found = collapse_repetitions(spark.createDataFrame(rows, SCHEMA), keep=["doc_id", "row", "kept"]).collect()
    assert [(r.doc_id, r.row, r.kept) for r in found] == [(r[0], r[3], r[2]) for r in rows]
    for row, r in zip(rows, found):
        w = words(row[1])
        expected = all_runs(w, 6, 4) if len(w) < 1000 else ([(0, len(w), 1)] if w[0] == w[1] else [])
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert [tuple(x) for x in r.runs] == expected and r.n_words == len(w)
        assert words(r.text) == [x for i, x in enumerate(w) if i not in gone]
        assert gone or r.text == row[1]
    assert next(r.text for r in found if r.doc_id == 92) == "a\tb  c"


def test_empty_tables_and_unsupported_exponents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collapse_repetitions(empty).count() == 0 and repetition_report(empty).count() == 0
    with pytest.raises(ValueError):
        collapse_repetitions(empty, min_exponent=2)


def test_report_of_texts_without_words(spark):
    found = repetition_report(spark.createDataFrame([(1, None, None, None), (2, " ", None, None)], SCHEMA)).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found] == [(0, None, None, None, None)] * 2
    assert len({r.runs_sha256 for r in found} | {r.collapsed_sha256 for r in found}) == 1 and key(found[0].runs_sha256) != -1
