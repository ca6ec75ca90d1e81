"""Words of Arrow text batches as numpy arrays, with rolling hashes of word windows.

Tasks get their rows as Arrow batches. Splitting and hashing every word of a batch at
once keeps the work per byte small, however long or short the single texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at once. The arrays of one block take about 60 times as much, and Spark keeps
# a worker with the memory that it once took, for the tasks of later jobs.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# Words between ASCII white space; and runs of ASCII letters, digits and non-ASCII characters.
NOT_SPACE = ~byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
ALPHANUMERIC = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))

# Scripts written without spaces, by the first two UTF-8 bytes of their characters.
_UNSPACED = np.zeros(1 << 16, dtype=bool)
for _first, _last in (
    (0xE0B8, 0xE0BF),  # Thai, Lao, Tibetan
    (0xE180, 0xE181),  # Burmese
    (0xE19E, 0xE19F),  # Khmer
    (0xE1A5, 0xE1AD),  # Tai Le, New Tai Lue, Tai Tham, Balinese
    (0xE380, 0xE384),  # Kana, Bopomofo and their punctuation
    (0xE387, 0xE387),  # more Katakana
    (0xE390, 0xE9BF),  # Chinese characters
    (0xEAA6, 0xEAA7),  # Javanese
    (0xEFA4, 0xEFAB),  # compatibility forms of Chinese characters
    (0xEFBD, 0xEFBE),  # half-width Katakana
    (0xF0A0, 0xF0B3),  # rare Chinese characters
):
    _UNSPACED[_first : _last + 1] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64. Those that a block
    needs are kept; more, for a text longer than a block, are not."""
    up, down = _block_powers() if n <= BLOCK_BYTES + 1 else _new_powers(n)
    return up[:n], down[:n]


def _new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(BLOCK_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of the 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the runs ``values[start:end]``, from one pass of prefix sums."""
    up, down = _powers(len(values) + 1)
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a text column into blocks of whole texts of about ``max_bytes`` in all.

    Yields the first row, the UTF-8 bytes of the block and the byte offset at which each
    text starts (one more than there are texts). NULL counts as empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a block of texts: byte ranges, the text each belongs to, and hashes.

    ``first[i]`` is the index of text ``i``'s first word (one more entry than texts). With
    ``characters``, each character of a script without spaces is a word of its own."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE, lower: bool = False, characters: bool = False):
        self.data = _LOWER[data] if lower else data
        inside = is_word[self.data]
        # A word starts where its first byte follows a gap or the start of a text.
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        if characters:
            at = np.flatnonzero(self.data[:-1] >= 0xE0)
            at = at[_UNSPACED[self.data[at].astype(np.int64) << 8 | self.data[at + 1]]]
            after = at + np.where(self.data[at] >= 0xF0, 4, 3)
            opens[at] = closes[after - 1] = True
            before, after = at[at > 0] - 1, after[after < len(data)]
            closes[before] |= inside[before]
            opens[after] |= inside[after]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(offsets) - 1), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return rolling(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of ``size`` words within one text."""
        at = np.arange(max(0, len(self) - size + 1))
        at = at[self.text[at] == self.text[at + size - 1]] if len(at) else at
        return at, rolling(self.hashes() if hashes is None else hashes, at, at + size)
