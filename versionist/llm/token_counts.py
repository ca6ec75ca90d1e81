"""Token counts of texts by a transducer compiled from a tokenizer's merge rules.

Counting needs no token ids. A byte-pair tokenizer is compiled, as texts call for it, into a
deterministic transducer over bytes: a state holds every vocabulary entry that may still be
under way, and a transition says by how many tokens the text so far has grown. Long texts are
cut into chunks; what a chunk adds to any text before it is a map, and such maps compose in any
grouping. They meet at word borders: a stretch without ASCII white space is joined again and
counted in one pass.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from versionist.llm.tokens import byte_symbols, load_tokenizer, text_bytes, tokenizer_json
from versionist.sources.tables import table_path

CHUNK_BYTES = 1 << 16
# What a worker remembers of words (in bytes, with what an entry takes beside its word) and of
# transitions before it starts afresh.
REMEMBERED_BYTES = 100 << 20
ENTRY_BYTES = 150
REMEMBERED_STEPS = 1_000_000

_ROOT = 0
_NONE = -1


class MergeTransducer:
    """Counts the tokens of single words under byte-pair merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.merged = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.children: dict[int, int] = {}
        self.inner, self.final = [_NONE], [_NONE]
        sound = set()
        for symbol in byte_of:
            for end in {"", suffix}:
                if symbol + end in vocabulary:
                    sound.add(vocabulary[symbol + end])
                    self._enter(symbol + end, vocabulary[symbol + end], suffix, byte_of)
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.parts.setdefault(whole, (rank, left, right))
            # An entry that the merges never leave standing for its own text is unreachable.
            if left in sound and right in sound and self._stay_apart(left, right, rank):
                sound.add(whole)
                self._enter(a + b, whole, suffix, byte_of)
        self._apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _enter(self, text: str, token: int, suffix: str, byte_of: dict[str, int]) -> None:
        ends_word = bool(suffix) and text.endswith(suffix)
        node = _ROOT
        for symbol in text[: -len(suffix)] if ends_word else text:
            key = node << 8 | byte_of[symbol]
            if key not in self.children:
                self.children[key] = len(self.inner)
                self.inner.append(_NONE)
                self.final.append(_NONE)
            node = self.children[key]
        if ends_word or not suffix:
            self.final[node] = token
        if not ends_word:
            self.inner[node] = token

    def _stay_apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether merges below rank ``limit`` keep the boundary between two tokens.

        Follows the merges backwards: before the later of the two tokens was made, its part
        stood at the boundary, and must not have merged across it any earlier.
        """
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < limit:
                return False
            left_rank, _, left_part = self.parts.get(left, (_NONE, 0, 0))
            right_rank, right_part, _ = self.parts.get(right, (_NONE, 0, 0))
            if left_rank == right_rank == _NONE:
                return True
            if left_rank > right_rank:
                left, limit = left_part, left_rank
            else:
                # Of equal merges the leftmost goes first, so one across comes before this.
                right, limit = right_part, right_rank + 1

    def _forget(self) -> None:
        # A state's entries: trie node, the token before it, and tokens up to there less those so far.
        self.states = [((_ROOT, _NONE, 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self._apart.clear()

    def _step(self, state: int, byte: int, last: bool) -> tuple[int, int]:
        tokens = self.final if last else self.inner
        under_way, found, grown = [], _NONE, 0
        for node, before, offset in self.states[state]:
            child = self.children.get(node << 8 | byte)
            if child is None:
                continue
            under_way.append((child, before, offset))
            token = tokens[child]
            if token == _NONE or found != _NONE:
                continue
            pair = (before, token)
            apart = before == _NONE or self._apart.get(pair)
            if apart is None:
                apart = self._apart[pair] = self._stay_apart(before, token)
            if apart:
                found, grown = token, offset + 1
        if last:
            return 0, grown
        entries = (*((n, b, o - grown) for n, b, o in under_way), (_ROOT, found, 0))
        number = self.numbers.setdefault(entries, len(self.states))
        if number == len(self.states):
            self.states.append(entries)
        return number, grown

    def count(self, word: bytes) -> int:
        """The number of tokens of one word."""
        if len(self.steps) > REMEMBERED_STEPS:
            self._forget()
        steps, state, total, end = self.steps, 0, 0, len(word) - 1
        for i, byte in enumerate(word):
            key = state << 9 | (i == end) << 8 | byte
            step = steps.get(key)
            if step is None:
                step = steps[key] = self._step(state, byte, i == end)
            state = step[0]
            total += step[1]
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds to a text: the end of a word begun before it, the tokens of its whole
    words, and the start of a word that goes on after it. ``tokens`` is ``None`` if no white
    space parts the two; ``head`` then has the whole chunk."""

    head: bytes
    tokens: int | None
    tail: bytes


class TokenCounter:
    """Counts the tokens of texts as the library would, for byte-level merge tokenizers that
    drop white space."""

    def __init__(self, definition: str):
        self.definition = definition
        parsed = json.loads(definition)
        model, splitter = parsed["model"], (parsed["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if model["type"] != "BPE" or splitter.get("behavior") != "Removed" or not splitter.get("invert"):
            raise ValueError("only byte-pair tokenizers that keep the matches of a pattern are supported")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.transducer = MergeTransducer(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.pattern = regex.compile(splitter["pattern"]["Regex"])
        steps = {n["type"] for n in (parsed["normalizer"] or {}).get("normalizers", [])}
        self.composes, self.lowers = "NFC" in steps, "Lowercase" in steps
        specials = [t["content"] for t in parsed["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.words: dict[bytes, int] = {}
        self.held = 0

    def word(self, word: bytes) -> int:
        """Tokens of a stretch of text without ASCII white space."""
        found = self.words.get(word)
        if found is None:
            if self.held > REMEMBERED_BYTES:
                self.words.clear()
                self.held = 0
            self.held += len(word) + ENTRY_BYTES
            text = word.decode("utf-8", "replace")
            if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in text):
                # Characters that Python's Unicode tables don't know are left to the library.
                found = len(load_tokenizer(self.definition).encode(text, add_special_tokens=False).ids)
            else:
                found = len(self.special.findall(text)) + sum(map(self._plain, self.special.split(text)))
            self.words[word] = found
        return found

    def _plain(self, text: str) -> int:
        if self.composes and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lowers:
            text = text.replace("Σ", "σ").lower()  # the library knows no final sigma
        return sum(self.transducer.count(part.encode()) for part in self.pattern.findall(text))

    def chunk(self, data: bytes) -> ChunkMap:
        words = data.split()
        if len(words) == 1 and len(words[0]) == len(data) or not data:
            return ChunkMap(data, None, b"")
        head = words.pop(0) if words and not data[:1].isspace() else b""
        tail = words.pop() if words and not data[-1:].isspace() else b""
        known, count = self.words.get, self.word
        return ChunkMap(head, sum([n if (n := known(w)) is not None else count(w) for w in words]), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks one after the other."""
        if a.tokens is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.word(a.tail + b.head) + b.tokens, b.tail)

    def text(self, data: bytes, chunk_bytes: int = CHUNK_BYTES) -> int:
        """Tokens of a whole text: its chunks' maps are composed pair by pair."""
        maps = [self.chunk(data[i : i + chunk_bytes]) for i in range(0, len(data), chunk_bytes)] or [ChunkMap(b"", None, b"")]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return (self.word(whole.head) if whole.head else 0) + (whole.tokens or 0) + (self.word(whole.tail) if whole.tail else 0)


def with_token_count(docs: DataFrame, definition: str, *, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each text, without special tokens around it. Special
    strings inside a text count as the library counts them; NULL and empty texts have none. A
    column already named ``output`` is replaced."""
    docs = docs.drop(output)
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    schema = StructType([*docs.schema.fields, StructField(output, LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shipped.value)
        for batch in batches:
            texts = text_bytes(batch.column(batch.schema.get_field_index(text)))
            yield pa.record_batch([*batch.columns, pa.array([counter.text(t) for t in texts], type=pa.int64())], names=schema.names)

    return docs.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return with_token_count(docs, tokenizer_json(tokenizer_path)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
