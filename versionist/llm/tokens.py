"""Token ids of whole texts by a ``tokenizers`` vocabulary, inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import filterfalse

import numpy as np

# Splitting pattern under which a run of letters, and one of punctuation, is encoded by itself.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A word of Latin letters, with a space before it or not. The splitting patterns keep it whole, and
# normalizing only lowers its case, which leaves its length in UTF-8 as it is.
LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xc4[\x80-\xaf\xb1-\xbf]|[\xc5-\xc7][\x80-\xbf])++")

# Memory that a worker spends on words and their ids before it starts afresh, and what an entry
# takes beside its word and ids.
REMEMBERED_BYTES = 200 << 20
ENTRY_BYTES = 150

# Words that the library encodes in one call, which costs less than a call or a result for each.
WORDS_AT_ONCE = 1000

# White space in ASCII, as a table of bytes, and beyond it, as the numbers that its UTF-8 bytes spell.
_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

# ASCII letters, and what is neither letter nor white space in ASCII.
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MARK = (np.arange(256) < 0x80) & ~_LETTER & ~_SPACE


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition in ``path``, or in the file ``name`` of the folder ``TOKENIZER_DIR``.

    The driver reads it and ships the text with the tasks, so workers need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself where it is
    printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def word_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Marks where words start that ASCII white space parts, in the UTF-8 bytes of texts that lie
    between ``edges``."""
    space = _SPACE[data]
    opens = np.zeros(len(data), dtype=bool)
    opens[1:] = space[:-1]
    opens[edges[edges < len(data)]] = True
    return opens & ~space


def spaced_word_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """As ``word_starts``, for words that begin with the white space before them. A stretch of
    white space is never split."""
    space = _SPACE[data]
    opens = np.zeros(len(data), dtype=bool)
    opens[1:] = space[1:] & ~space[:-1]
    # ASCII white space after other white space continues it.
    at = np.flatnonzero(opens[1:] & (data[:-1] >= 0x80)) + 1
    before = data[at - 3].astype(np.int64) << 16 | data[at - 2].astype(np.int64) << 8 | data[at - 1]
    opens[at[np.isin(before, _WIDE_SPACES) | np.isin(before & 0xFFFF, _WIDE_SPACES)]] = False
    opens[edges[edges < len(data)]] = True
    return opens


def letter_run_ends(data: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Marks where an ASCII letter is followed by an ASCII mark or digit, except inside the strings
    ``whole``."""
    ends = np.zeros(len(data), dtype=bool)
    ends[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
    raw = data.tobytes()
    for text in whole:
        at = raw.find(text)
        while at >= 0:
            ends[at : at + len(text)] = False
            at = raw.find(text, at + 1)
    return ends


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer of a definition, built once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes texts to the ids that the library gives for them, without added tokens.

    Where a tokenizer drops white space, words between ASCII white space never influence
    each other, so each distinct word is encoded once and its ids are reused; where it
    also lower-cases, words that differ in ASCII case share an entry. Byte-level tokenizers
    keep white space, but end a token before it; there each word is encoded with the white
    space before it. Where the splitting pattern ends a token after a run of letters,
    punctuation and digits after it are words of their own, so that it is encoded once whatever
    follows it. Other tokenizers encode every text as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.by_word = not self._ids([" \t\n a"])[0][1:] and not self._ids([" \t\n\r\f\v"])[0]
        upper, lower = self._ids([string.ascii_uppercase, string.ascii_lowercase])
        self.folds_case = upper == lower
        parsed = json.loads(definition)
        steps = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.runs = self.by_word and self.folds_case and steps[0].get("pattern") == {"Regex": LETTER_RUNS} and steps[-1]["type"] == "ByteLevel"
        splitter = parsed["pre_tokenizer"] or {}
        self.by_spaced_word = (
            not self.by_word
            and parsed["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
            and not any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in parsed["added_tokens"])
        )
        added = self.tokenizer.get_added_tokens_decoder()
        self.specials = [t.content.encode() for t in added.values()]
        self.by_run = (self.runs or self.by_spaced_word) and not any(
            t["normalized"] or t["single_word"] or LATIN_WORD.fullmatch(t["content"].encode()) for t in parsed["added_tokens"]
        )
        if self.by_run or self.by_spaced_word:
            # How many bytes of a text each token stands for: a symbol of the vocabulary is a byte.
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
            suffix = parsed["model"].get("end_of_word_suffix") or ""
            self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
            for token, number in vocabulary.items():
                self.token_bytes[number] = len(token.encode() if number in added else token.removesuffix(suffix))
        if self.by_run:
            from tokenizers import Tokenizer
            from tokenizers.pre_tokenizers import CharDelimiterSplit

            # Takes words in the symbols of the vocabulary, one a line.
            self.symbols = {**dict(enumerate(byte_symbols())), ord("\n"): "\n"}
            self.of_symbols = Tokenizer(self.tokenizer.model)
            self.of_symbols.pre_tokenizer = CharDelimiterSplit("\n")
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _flat_ids(self, words: list[bytes], latin: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and the number of ids of each word."""
        if not latin and not self.by_spaced_word:
            return self._flattened(self._ids([w.decode("utf-8", "replace") for w in words]))
        find = self._latin_ids if latin else self._ids_at_once
        parts = [find(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([lengths for _, lengths in parts])

    @staticmethod
    def _flattened(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(lengths.sum())), lengths

    def _latin_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_flat_ids``, for words of Latin letters. They go straight to the tokenizer's model,
        which spares them normalizing and splitting."""
        lines = b"\n".join(words)
        if self.folds_case:
            lines = lines.decode().lower().encode()
        return self._parted(self.of_symbols, lines.decode("latin-1").translate(self.symbols), words)

    def _ids_at_once(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_flat_ids``, from one result of the library for all words."""
        return self._parted(self.tokenizer, [w.decode("utf-8", "replace") for w in words], words)

    def _parted(self, tokenizer, text: str | list[str], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text made of the words. The bytes that the tokens stand for tell where each
        word ends."""
        found = tokenizer.encode_batch_fast([text], is_pretokenized=isinstance(text, list), add_special_tokens=False)
        ids = np.array(found[0].ids, dtype=np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        done = np.cumsum(self.token_bytes[ids])
        if len(done) and done[-1] == ends[-1]:
            last = np.searchsorted(done, ends)
            if np.array_equal(done[last], ends):
                return ids, np.diff(last + 1, prepend=0)
        # Bytes that are no UTF-8, or that the vocabulary lacks.
        return self._flattened(self._ids([w.decode("utf-8", "replace") for w in words]))

    def _forget(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.held = 0
        self.flat = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        new = [w for w in words if w not in self.codes]
        if new and self.held > REMEMBERED_BYTES:
            self._forget()
            new = words
        latin = list(filter(LATIN_WORD.fullmatch, new)) if self.by_run else []
        if latin:
            self._remember(latin, *self._flat_ids(latin, True))
        if len(latin) < len(new):
            others = list(filterfalse(LATIN_WORD.fullmatch, new)) if latin else new
            self._remember(others, *self._flat_ids(others, False))

    def _remember(self, new: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        start = int(self.ends[-1])
        stop = start + len(ids)
        if stop > len(self.flat):
            self.flat = np.concatenate([self.flat[:start], np.zeros(2 * stop - start, dtype=np.uint32)])
        self.flat[start:stop] = ids
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        self.ends = np.concatenate([self.ends, start + np.cumsum(lengths)])
        self.held += sum(map(len, new)) + ENTRY_BYTES * len(new) + self.flat.itemsize * (stop - start)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        if not self.by_word and not self.by_spaced_word:
            return self._flattened(self._ids([t.decode("utf-8", "replace") for t in texts]))
        if self.folds_case:
            # Special strings count only in their exact case, so such texts keep their case.
            texts = [t if any(s in t for s in self.specials) or self._hides_special(t) else t.lower() for t in texts]
        return self._encode_words(texts)

    def _encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``. Arrow finds the distinct words of all texts, and only those are looked up."""
        import pyarrow as pa

        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))])
        opens = (word_starts if self.by_word else spaced_word_starts)(data, edges)
        if self.by_run:
            opens |= letter_run_ends(data, self.specials)
        starts = np.flatnonzero(opens)
        counts = np.diff(np.searchsorted(starts, edges))
        if self.by_word:
            kept = ~_SPACE[data]
            data, starts = data[kept], np.flatnonzero(opens[kept])
        offsets = np.append(starts, len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        codes = np.fromiter(map(self.codes.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        return self._ids_of(codes[words.indices.to_numpy()], counts)

    def _ids_of(self, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts of so many words each, given by the codes of all words."""
        starts = self.ends[codes]
        lengths = self.ends[codes + 1] - starts
        done = np.cumsum(lengths)
        ids = self.flat[np.repeat(starts - done + lengths, lengths) + np.arange(int(done[-1]) if len(done) else 0)]
        total = np.concatenate([[0], done])
        edges = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[edges[1:]] - total[edges[:-1]]

    def _hides_special(self, text: bytes) -> bool:
        """Whether lower-casing would turn ordinary text into a special string."""
        return b"<|" in text and any(s in text.lower() for s in self.specials)


def text_bytes(column) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; NULL is empty text."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()).to_pylist()]


def rows_within(texts, row: int, limit: int) -> int:
    """How many texts of an Arrow column from ``row`` on have at most ``limit`` bytes together,
    but one at least."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(texts.slice(row)), 0).to_numpy(zero_copy_only=False)
    return max(1, int(np.searchsorted(np.cumsum(sizes, dtype=np.int64), limit, side="right")))
