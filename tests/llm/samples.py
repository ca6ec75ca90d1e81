"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, kept string, row long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(seed: int = 3) -> list[tuple]:
    """Random texts with copies, shared passages, NULLs, repeated ids and a very long text.
    The columns ``kept`` and ``row`` carry names that operators might use themselves."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = text(70)
    texts = [text(rng.randint(1, 150)) for _ in range(40)]
    texts += [f"{text(20)}\n{passage}\t {text(9)}" for _ in range(5)]
    texts += [texts[0], texts[3].upper(), texts[41], texts[41] + " more", None, "", " \n\t", "one two", "é É x", text(6000)]
    rows = [(i, t, "same", 1) for i, t in enumerate(texts)]
    return [*rows, rows[42], (7, passage, None, None), (None, passage, "x", 2), (None, None, None, None)]


def key(value):
    return -1 if value is None else value
