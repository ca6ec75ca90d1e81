"""Best-fit packing against the tokenizers library and a plain search for the best fit."""

from __future__ import annotations

import random

import numpy as np
import pytest
from samples import SCHEMA, documents, key

from versionist.llm import tokens
from versionist.llm.best_fit import OpenSequences, best_fit_pieces, cut, pack_best_fit
from versionist.llm.tokens import TextEncoder, load_tokenizer, tokenizer_json


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_json(name="byte_bpe_50k.json")


def _expected(definition: str, rows: list[tuple]) -> list[tuple]:
    ids = lambda text: load_tokenizer(definition).encode(text or "", add_special_tokens=False).ids
    return sorted((key(r[0]), [*ids(r[1]), 0]) for r in rows)


def _documents_of(pieces) -> list[tuple]:
    """Checks that sequences have no gap and puts the documents together again."""
    sequences, parts = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        parts.setdefault((key(p.doc_id), p.row), []).append((p.start, p.piece, np.frombuffer(p.input_ids, "<u4").tolist()))
        assert len(p.input_ids) == 4 * p.length
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0] + [n for _, n in placed[:-1]]).tolist()
    found = []
    for (doc, _), cuts in parts.items():
        cuts.sort()
        assert [n for _, n, _ in cuts] == list(range(len(cuts)))
        assert [s for s, _, _ in cuts] == np.cumsum([0] + [len(ids) for _, _, ids in cuts[:-1]]).tolist()
        found.append((doc, [i for _, _, ids in cuts for i in ids]))
    return sorted(found)


@pytest.mark.parametrize("partitions", [1, 7])
def test_every_document_is_packed_whole(spark, definition, partitions):
    rows = [(*r[:3], i) for i, r in enumerate(documents())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    pieces = pack_best_fit(docs, definition, keep=["doc_id", "row"], capacity=256).collect()
    expected = _expected(definition, rows)
    assert _documents_of(pieces) == expected
    lengths = {}
    for p in pieces:
        lengths.setdefault(p.row, []).append(p.length)
        assert p.length == 256 or p.piece == 0
    assert all(len(x) == -(-sum(x) // 256) for x in lengths.values())
    # Hardly more sequences than the tokens need, however many tasks there are.
    needed = -(-sum(len(ids) for _, ids in expected) // 256)
    assert len({p.sequence_id for p in pieces}) <= 1.04 * needed + 1


def test_empty_table_and_clashing_names(spark, definition):
    assert pack_best_fit(spark.createDataFrame([], SCHEMA), definition).count() == 0
    rows = [(1, "a b", "x", 1), (1, "a b", "x", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "unfinished long, packed_text string, keep0 string, length long")
    found = pack_best_fit(docs, definition, text="packed_text", keep=["unfinished", "keep0"]).collect()
    assert sorted((key(r.unfinished), r.keep0 or "", r.length) for r in found) == [(-1, "", 1), (1, "x", 3), (1, "x", 3)]


def test_pieces_go_where_they_fit_best():
    rng = random.Random(2)
    sequences, plain, closed = OpenSequences(50, 4), [], []
    for number in range(2000):
        length = rng.choice([1, 2, 7, 19, 30, 50, rng.randint(1, 50)])
        closed += [sorted(s) for s in sequences.place(number, length)]
        fits = [s for s in plain if s[0] >= length]
        if not fits:
            if len(plain) == 4 and length < 50:
                plain.remove(min(plain, key=lambda s: s[0]))
            fits = [[50]]
            plain += fits
        best = min(fits, key=lambda s: s[0])
        best[0] -= length
        plain = [s for s in plain if s[0]]
        assert sorted(s[0] for s in plain) == sorted(f for f, held in enumerate(sequences.by_space) for _ in held)
    rest = list(sequences.rest())
    assert sorted(n for s in closed + rest for n in s) == list(range(2000)) and len(rest) <= 4 and not sequences.free


def test_only_a_first_piece_is_short():
    assert [list(cut(n, 10)) for n in (1, 10, 11, 30)] == [[(0, 1)], [(0, 10)], [(0, 1), (1, 10)], [(0, 10), (10, 10), (20, 10)]]


def test_ids_of_spaced_words_equal_the_library(definition):
    rng = random.Random(7)
    texts = ["", " ", "<|endoftext|> a<|endoftext|>b", "a\xa0\xa0 b　\n c\x85\n\nd", "x " * 300, "a\x1c \x1fb", "don't  I'll \n\n x", "水 在　 标准"]
    texts += ["".join(rng.choice("ab  \n\t\xa0　.,'s1é \x1c") for _ in range(rng.randrange(40))) for _ in range(3000)]
    ids, lengths = TextEncoder(definition).encode([t.encode() for t in texts])
    expected = [load_tokenizer(definition).encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_spaced_words_share_results_of_the_library(monkeypatch, definition):
    monkeypatch.setattr(tokens, "WORDS_AT_ONCE", 7)
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab \n\u3000\xa0é.") for _ in range(rng.randrange(60))) for _ in range(200)] + ["<|endoftext|>é <|endoftext|>", "", "a\u2003 \u2003 b"]
    encoder = TextEncoder(definition)
    expected = encoder._ids(texts)
    with monkeypatch.context() as patch:
        patch.setattr(encoder, "_ids", lambda words: pytest.fail("a result for every word"))
        ids, lengths = encoder.encode([t.encode() for t in texts])
    assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]
    # Bytes made up for the test that are no UTF-8: they become U+FFFD, whose length differs.
    ids, lengths = encoder.encode([b"a \xff\xfeb c", b" d"])
    assert ids.tolist() == [i for e in encoder._ids(["a \ufffd\ufffdb c", " d"]) for i in e] and len(lengths) == 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_are_bounded_in_bytes(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1 << 20)
    encoder, rng = TextEncoder(tokenizer_json(name=name)), random.Random(1)
    for _ in range(40):
        text = "".join(rng.choice("abcdefgh") for _ in range(100_000)).encode()
        ids, _ = encoder.encode([text])
        assert encoder.held < (1 << 20) + 600_000 and len(encoder.codes) < 20
        assert sum(map(len, encoder.codes)) < 1_500_000


def test_registered_query_on_odd_rows(spark, data_root, definition):
    import zlib

    folder = f"{data_root}/odd"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = best_fit_pieces(spark, folder).collect()
    expected = []
    for doc, ids in _expected(definition, rows):
        raw = np.array(ids, dtype="<u4")
        expected += [(doc, n, s, length, zlib.crc32(raw[s : s + length].tobytes())) for n, (s, length) in enumerate(cut(len(raw), 2048))]
    assert sorted((key(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
