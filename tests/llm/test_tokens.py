"""Token counts, packing and token files against the tokenizers library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from samples import SCHEMA, documents, key

from versionist.llm.packing import assign, pack_documents, sequence_sizes
from versionist.llm.token_counts import TokenCounter, with_token_count
from versionist.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from versionist.llm.tokens import TextEncoder, load_tokenizer, tokenizer_json
from versionist.session import run_folder


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_json()


def _texts() -> list[str]:
    """Random texts made up of letters, marks, odd characters and special strings."""
    rng = random.Random(5)
    texts = ["", " ", "<|startoftext|> a<|endoftext|>b <|STARTOFTEXT|>", "ΟΔΟΣ İstanbul é", "a\xa0b　c 12345 don't I'LL", "x" * 3000, "՘a \x1c\x85"]
    texts += ["".join(rng.choice("abcdeehhtin gsr'.,é!s") for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x300, 0x600), rng.randrange(0x3000, 0x3100)])) for _ in range(12)) for _ in range(300)]
    return texts + [r[1] for r in documents() if r[1]]


def _ids(definition: str, text: str | None) -> list[int]:
    return load_tokenizer(definition).encode(text or "", add_special_tokens=False).ids


def test_counts_and_ids_equal_the_library(definition):
    texts = _texts()
    expected = [_ids(definition, t) for t in texts]
    counter, encoder = TokenCounter(definition), TextEncoder(definition)
    assert [counter.text(t.encode()) for t in texts] == [len(e) for e in expected]
    # However a text is cut into chunks, their maps compose to the same count.
    assert [counter.text(t.encode(), chunk_bytes=7) for t in texts] == [len(e) for e in expected]
    ids, lengths = encoder.encode([t.encode() for t in texts])
    assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_letters_are_encoded_once_whatever_follows_them(name):
    definition = tokenizer_json(name=name)
    encoder = TextEncoder(definition)
    ids, _ = encoder.encode([b" sail, sail. sail) sail5 sail's"])
    assert ids.tolist() == _ids(definition, " sail, sail. sail) sail5 sail's")
    assert len(encoder.codes) == 6
    # Special strings stay whole, and so do marks that join the letter before them.
    texts = [f"x{chr(c)}y {chr(c)}, {chr(c)}\u0301. a{chr(c)}" for c in range(1, 0x250)]
    texts += ["a<|endoftext|>b.", "a<|endof", "text|>.b", "<|ENDOFTEXT|>a's", "<|endoftext|>A,<|startoftext|>", "we'll'sb.'s!'s", "=\u0338a=\u0338", "a.\u0301b"]
    ids, lengths = encoder.encode([t.encode() for t in texts])
    expected = [_ids(definition, t) for t in texts]
    assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_token_count_column(spark, definition):
    rows = documents()
    found = with_token_count(spark.createDataFrame(rows, SCHEMA), definition).collect()
    assert [r.n_tokens for r in found] == [len(_ids(definition, r[1])) for r in rows]


def test_packing_places_every_token_once(spark, definition):
    rows = documents()
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), definition, keep=["doc_id", "kept"], capacity=256, pool_tokens=3000).collect()
    sequences: dict = {}
    for p in pieces:
        assert len(p.input_ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts[:-1]]).tolist()
        total = sum(n for _, n in parts)
        assert total <= 256 and total & (total - 1) == 0
    whole = sorted((key(p.doc_id), np.frombuffer(p.input_ids, "<u4").tolist()) for p in pieces if p.length == p.doc_tokens)
    expected = [(key(r[0]), [*_ids(definition, r[1]), 2]) for r in rows]
    assert all(w in expected for w in whole)
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in expected)
    assert pack_documents(spark.createDataFrame([], SCHEMA), definition).count() == 0


def test_costly_documents_are_spread():
    pieces = assign(np.array([60, 10, 60, 10, 10, 50]), 100)
    where = {doc: sequence for doc, _, _, sequence, _ in pieces}
    assert where[0] != where[2] and sum(n for _, _, n, _, _ in pieces) == 200
    assert sequence_sizes(300, 128).tolist() == [128, 128, 32, 8, 4]


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 5000, dtype=np.uint64).astype(np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        assert (from_planes(to_planes(part, block_ids=64)) == part).all()


def test_token_files_hold_documents_in_order(spark, definition):
    rows = documents()
    path = run_folder(spark, "test_token_files")
    write_token_files(spark.createDataFrame(rows, SCHEMA), definition, path)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [key(r.id) for r in found] == sorted(key(r[0]) for r in rows)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found[:-1]]).tolist()
    assert sorted((key(r.id), np.frombuffer(r.input_ids, "<u4").tolist()) for r in found) == sorted((key(r[0]), [*_ids(definition, r[1]), 1]) for r in rows)
