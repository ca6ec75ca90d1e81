"""Spelling variants against all pairs of words compared."""

from __future__ import annotations

import random
from collections import Counter

from versionist.llm.spelling import count_words, near_words, spelling_forms, spelling_report


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected_forms(counts: dict[str, int]) -> list[tuple]:
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [x for x in counts if one_edit_apart(w, x)]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w] or "", root, n, len(near[w]), counts.get(form[w], 0)))
    return sorted(rows)


def _rows(df) -> list[tuple]:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def _vocabulary() -> dict[str, int]:
    rng = random.Random(4)
    found = {}
    for _ in range(120):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(5, 9)))
        found[word] = rng.choice([3, 5, 10, 80])
        for _ in range(rng.randint(0, 4)):
            at, kind = rng.randrange(len(word) + 1), rng.choice(["insert", "delete", "replace"])
            word = word[:at] + ("" if kind == "delete" else rng.choice("abcé÷")) + word[at + (kind != "insert") :]
            if len(word) >= 5:
                found[word] = rng.choice([3, 3, 6, 12, 24, 200])
    return found


def test_forms_match_all_pairs_compared(spark):
    counts = _vocabulary()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = {(r.a, r.b) for r in near_words(words).collect()}
    assert {tuple(sorted(p)) for p in pairs} == {(a, b) for a in counts for b in counts if a < b and one_edit_apart(a, b)}
    assert len(pairs) == near_words(words).count()
    assert _rows(spelling_forms(words)) == expected_forms(counts)


def test_a_chain_of_forms_leads_to_its_root(spark):
    chain = {"a" * (5 + i): 3 * 2**i for i in range(20)}
    found = spelling_forms(spark.createDataFrame(list(chain.items()), "word string, n long"))
    assert {r.root for r in found.collect()} == {"a" * 24} and _rows(found) == expected_forms(chain)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Lettre lettre LETTRE-lettré", "Été été Étéée étéée étéée Étéée", None, "", "lettre " * 3, "abcd " * 9, "naïve÷x naïve÷x1naïve÷x"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"lettre": 6, "naïve÷x": 3}
    assert {r.word: r.n for r in count_words(docs, min_count=2).collect()} == {"lettre": 6, "naïve÷x": 3, "Étéée": 2, "étéée": 2}
    assert spelling_report(docs.limit(0)).count() == 0


def test_one_very_frequent_spelling_has_many_variants(spark):
    word = "internationally"
    variants = Counter({word[:i] + c + word[i + 1 :]: 3 for i in range(len(word)) for c in "qxz"}) + Counter({word: 1000})
    found = spelling_forms(spark.createDataFrame(list(variants.items()), "word string, n long")).collect()
    assert {r.root for r in found} == {word} and next(r.n_near for r in found if r.word == word) == 45
