"""Finds license notices in texts: short phrases, statements that name a license, and spans of
known license texts.

The license texts are cut into sections and compiled into one suffix automaton over their words.
Reading a text word by word, the automaton gives the longest run ending there that stands in any
section; long runs that follow each other in a section's own order are chained, and the share of
the section that a chain covers decides on a label. Notices are so found with words changed,
added or missing, and parts of a license by themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib.resources import files
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from versionist.llm.words import ALPHANUMERIC, Words, rolling, text_blocks
from versionist.sources.tables import table_path

# Phrases that name a license by themselves, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of licenses, by label. A name counts where one of the openings stands right before it.
# MIT and ISC alone also name institutions ("under the MIT program"), so they ask for more.
NAMES = {
    "mit": ("mit license", "mit x11 license", "expat license", "under mit", "identifier mit"),
    "apache-2": ("apache license 2", "apache license v2", "apache license version 2", "apache software license version 2", "apache 2", "asl 2"),
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd", "new bsd license", "simplified bsd license", "modified bsd license", "revised bsd license"),
    "gpl": ("gnu general public license", "general public license", "gnu gpl", "gnu gplv2", "gnu gplv3", "gpl", "gplv2", "gplv3"),
    "lgpl": ("gnu lesser general public license", "lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl", "lgplv2", "lgplv3"),
    "agpl": ("gnu affero general public license", "affero general public license", "gnu agpl", "gnu agplv3", "agpl", "agplv3"),
    "mpl-2": ("mozilla public license 2", "mozilla public license v 2", "mozilla public license v2", "mozilla public license version 2", "mpl 2", "mpl v2"),
    "isc": ("isc license", "under isc", "identifier isc"),
    "cc-by": ("cc by", "creative commons attribution", "creative commons by"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike", "creative commons by sa"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs", "creative commons attribution no derivatives", "creative commons by nd"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial", "creative commons by nc"),
}
OPENINGS = (
    "licensed under", "released under", "distributed under", "available under", "published under", "provided under", "covered by",
    "under the", "under a", "under version 2 of", "under version 3 of", "under the terms of", "under terms of",
    "under the terms and conditions of", "under the terms of version 2 of", "under the terms of version 3 of", "subject to the terms of",
    "licensed", "released", "spdx license", "spdx license identifier",
)

# Whole license texts with the notices that refer to them, by label; paragraphs stand apart.
NOTICES = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(files("versionist.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
}

# Fewest words of a section; shorter paragraphs are joined to the next.
SECTION_WORDS = 20
# Shortest run of a section's words that counts, and the share of a section that makes a label.
MIN_RUN = 4
MIN_COVERED = 0.5
# Words that may stand in a text between two chained runs.
MAX_GAP = 20


def _tokens(text: str) -> tuple[np.ndarray, Words]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words = Words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True)
    return words.hashes(), words


def _sections(text: str) -> list[np.ndarray]:
    """The words of a license text's sections: paragraphs, short ones together with the next."""
    found, waiting = [], np.zeros(0, dtype=np.uint64)
    for paragraph in re.split(r"\n\s*\n", text):
        waiting = np.concatenate([waiting, _tokens(paragraph)[0]])
        if len(waiting) >= SECTION_WORDS:
            found.append(waiting)
            waiting = waiting[:0]
    if len(waiting):
        found.append(np.concatenate([found.pop(), waiting]) if found else waiting)
    return found


def _places(phrase: np.ndarray, hashes: np.ndarray, words: Words, among: np.ndarray | None = None) -> np.ndarray:
    """The first words of the places where ``phrase`` stands in one text, or those ``among`` some."""
    found = np.arange(len(hashes)) if among is None else among
    found = found[found <= len(hashes) - len(phrase)]
    for i, word in enumerate(phrase):
        found = found[hashes[found + i] == word]
    return found[words.text[found] == words.text[found + len(phrase) - 1]]


def _chained(earlier: list[tuple[int, int, int, int]], section_end: int, size: int, text_end: int) -> tuple[int, int, int, int]:
    """The chain of most words that ends with a run of ``size`` words, alone or after one of the
    ``earlier`` chains. Both in the section and in the text a chain goes forward, and no word
    of either counts twice."""
    best = (size, section_end, text_end - size, text_end)
    for total, section_before, begin, text_before in earlier:
        gained = min(size, section_end - section_before, text_end - text_before)
        if gained > 0 and total + gained > best[0]:
            best = (total + gained, section_end, begin, text_end)
    return best


class SuffixAutomaton:
    """All runs of the words of several sequences; states know where their runs end."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word, ends)
                ends[last].append((number, at + 1))
        # A run also ends wherever a longer one that it closes does.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                ends[self.link[state]] += ends[state]
        self.ends = [sorted(set(e)) for e in ends]

    def _new(self, length: int, link: int, following: dict[int, int], ends: list) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        ends.append([])
        return len(self.link) - 1

    def _split(self, state: int, word: int, ends: list) -> int:
        """The state for the run of ``state`` and ``word`` alone, where it shared one with longer runs."""
        whole = self.next[state][word]
        if self.length[whole] == self.length[state] + 1:
            return whole
        part = self._new(self.length[state] + 1, self.link[whole], dict(self.next[whole]), ends)
        self.link[whole] = part
        while state >= 0 and self.next[state].get(word) == whole:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int, ends: list) -> int:
        if word in self.next[last]:
            return self._split(last, word, ends)
        new = self._new(self.length[last] + 1, 0, {}, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word, ends) if last >= 0 else 0
        return new

    def runs(self, words: list[int], shortest: int) -> Iterator[tuple[int, int, int]]:
        """The matching runs that no longer one contains: end in ``words``, length, state."""
        state = size = 0
        for at, word in enumerate(words):
            before = (at, size, state)
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            grown = word in self.next[state]
            state, size = (self.next[state][word], size + 1) if grown else (0, 0)
            if before[1] >= shortest and size <= before[1]:
                yield before
        if size >= shortest:
            yield len(words), size, state


class LicenseScanner:
    """Labels, places and scores of license notices in blocks of texts."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES):
        self.phrases = [(_tokens(phrase)[0], label) for phrase, label in phrases.items()]
        self.openings = [_tokens(opening + article)[0] for opening in OPENINGS for article in ("", " the", " a", " an")]
        names = [(_tokens(name)[0], label) for label, known in NAMES.items() for name in known]
        names += [(_tokens(name.replace("license", "licence"))[0], label) for label, known in NAMES.items() for name in known if "license" in name]
        self.names = sorted(names, key=lambda name: len(name[0]))
        # Wording that several licenses share word for word tells none of them.
        owners: dict[bytes, set[str]] = {}
        for label, notice in notices.items():
            for section in _sections(notice):
                owners.setdefault(section.tobytes(), set()).add(label)
        own = [(np.frombuffer(section, dtype=np.uint64), min(labels)) for section, labels in owners.items() if len(labels) == 1]
        self.labels = [label for _, label in own]
        self.sizes = [len(section) for section, _ in own]
        self.known = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[section for section, _ in own]]))
        self.seeds = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[self._windows(section) for section, _ in own]]))
        self.automaton = SuffixAutomaton([np.searchsorted(self.known, section).tolist() for section, _ in own])

    @staticmethod
    def _windows(section: np.ndarray) -> np.ndarray:
        at = np.arange(max(0, len(section) - MIN_RUN + 1))
        return rolling(section, at, at + MIN_RUN)

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """For each text: words, places of phrases, first and last such place, labels, score."""
        words = Words(data, offsets, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        places: dict[int, list[tuple[int, str]]] = {}
        for phrase, label in self.phrases:
            for at in _places(phrase, hashes, words).tolist():
                places.setdefault(int(words.text[at]), []).append((at - int(words.first[words.text[at]]), label))
        stated = self._stated(words, hashes)
        covered = self._covered(words, hashes)
        for text, count in enumerate(words.counts.tolist()):
            base = places.get(text, [])
            spans, share = covered.get(text, ([], 0.0))
            # License texts name other licenses too; within their sections that states nothing.
            named = {label for at, label in stated.get(text, []) if not any(begin <= at < end for begin, end, _ in spans)}
            likely = {label for _, _, label in spans}
            base_labels = {label for _, label in base}
            starts = [at for at, _ in base]
            yield (
                count, len(base), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base_labels)), ",".join(sorted(base_labels | named | likely)), 1.0 if base or named else share,
            )

    def _stated(self, words: Words, hashes: np.ndarray) -> dict[int, list[tuple[int, str]]]:
        """The places and labels of licenses that a text names after an opening, by text."""
        firsts = {opening[0] for opening in self.openings}
        starts = {first: np.flatnonzero(hashes == first) for first in firsts}
        after = [_places(opening, hashes, words, starts[opening[0]]) + len(opening) for opening in self.openings]
        after = np.unique(np.concatenate(after))
        after = after[after < len(hashes)]
        after = after[words.text[after] == words.text[after - 1]]
        # The longest name at a place is the one meant.
        named = {at: label for name, label in self.names for at in _places(name, hashes, words, after).tolist()}
        found: dict[int, list[tuple[int, str]]] = {}
        for at, label in named.items():
            found.setdefault(int(words.text[at]), []).append((at, label))
        return found

    def _covered(self, words: Words, hashes: np.ndarray) -> dict[int, tuple[list[tuple[int, int, str]], float]]:
        """Begin, end and label of the sections that chains of runs cover enough of, and the
        largest share covered of any section, by text."""
        # Only where the shortest runs of sections stand can a longer one; most texts have none.
        at, windows = words.windows(MIN_RUN, hashes)
        near = np.searchsorted(self.seeds, windows)
        near[near == len(self.seeds)] = 0
        at = at[self.seeds[near] == windows] if len(self.seeds) else at[:0]
        # By text and section: share, words covered, begin and end in the text.
        best: dict[int, dict[int, tuple[float, int, int, int]]] = {}
        # By text and section, chains that may go on: words covered, end in the section, begin and end in the text.
        chains: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {}
        for stretch in np.split(at, np.flatnonzero(np.diff(at) != 1) + 1) if len(at) else []:
            a, text = int(stretch[0]), int(words.text[stretch[0]])
            number = np.searchsorted(self.known, hashes[a : int(stretch[-1]) + MIN_RUN]).tolist()
            for end, size, state in self.automaton.runs(number, MIN_RUN):
                for section, places in groupby(self.automaton.ends[state], key=itemgetter(0)):
                    earlier = [chain for chain in chains.get((text, section), ()) if a + end - size - chain[3] <= MAX_GAP]
                    longer = [_chained(earlier, section_end, size, a + end) for _, section_end in places]
                    chains[text, section] = earlier + longer
                    total, _, begin, _ = max(longer, key=itemgetter(0))
                    found = best.setdefault(text, {})
                    if section not in found or total > found[section][1]:
                        found[section] = (total / self.sizes[section], total, begin, a + end)
        return {text: (self._likely(found), max(share for share, *_ in found.values())) for text, found in best.items()}

    def _likely(self, found: dict[int, tuple[float, int, int, int]]) -> list[tuple[int, int, str]]:
        """Begin, end and label of sections that are covered enough. Licenses borrow wording from each other:
        of sections found at the same place, the one that explains most words counts."""
        taken: list[tuple[int, int, str]] = []
        enough = [(total, share, begin, end, self.labels[section]) for section, (share, total, begin, end) in found.items() if share >= MIN_COVERED]
        for _, _, begin, end, label in sorted(enough, reverse=True):
            if all(end <= b or begin >= e or label == other for b, e, other in taken):
                taken.append((begin, end, label))
        return taken


def with_licenses(docs: DataFrame, *, text: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Adds to each document ``n_words``, the number of phrase places (``n_base``), the first
    and last of them (``first_word``, ``last_word``, else NULL), the labels of phrases alone
    (``base_labels``) and of phrases, statements and notices (``labels``), and ``score``: 1 where a
    phrase or a statement stands, else the largest share of a notice's section found. NULL and empty texts have no words. Columns
    that already have one of these names are replaced."""
    types = {"n_words": LongType(), "n_base": LongType(), "first_word": LongType(), "last_word": LongType(), "base_labels": StringType(), "labels": StringType(), "score": DoubleType()}
    docs = docs.drop(*types)
    schema = StructType([*docs.schema.fields, *[StructField(name, kind) for name, kind in types.items()]])
    arrow = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    phrases, notices = dict(phrases), dict(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, notices)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(batch.schema.get_field_index(text))):
                found = zip(*scanner.scan(data, offsets))
                yield pa.record_batch([*batch.slice(row, len(offsets) - 1).columns, *[pa.array(v, type=t) for v, t in zip(found, arrow)]], names=schema.names)

    return docs.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases, labels and a score for every document."""
    return with_licenses(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")).drop("text")
