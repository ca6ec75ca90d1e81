"""Passages that repeat themselves back to back, found as periodic runs of words.

A run is a stretch of words with period ``p``, at least twice as long as ``p``, that can't be
made longer. Every run has a root: a rotation of its period that is a Lyndon word (smaller than
each of its own ends) and the longest such word at its place, under the order of the
alphabet or under the reverse order. So the longest Lyndon words at all places, under both orders,
name all runs. They are what the grouping phase of Baier's suffix sorting finds on its way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionist.llm.words import Words, text_blocks

MIN_WORDS = 6
MIN_EXPONENT = 4


def lyndon_groups(ranks: Sequence[int]) -> tuple[list[int], list[int]]:
    """For every place of a sequence, the length of the longest Lyndon word that starts there, and
    a number that equal Lyndon words share.

    Suffixes start out in groups by their first symbol. The highest group is finished first: the
    nearest suffix to the left that is in a lower group takes the group's word as the
    continuation of its own, and moves up just above its old group. A group is named by the number
    of suffixes below it.
    """
    n = len(ranks)
    order = sorted(range(1, n + 1), key=lambda i: ranks[i - 1])
    # Places count from 1, so that 0 and n + 1 stand before and after the sequence.
    group, size, members, begin = [0] * (n + 2), [0] * n, [[]] * n, [0] * n
    start = 0
    while start < n:
        end, symbol = start, ranks[order[start] - 1]
        while end < n and ranks[order[end] - 1] == symbol:
            group[order[end]] = start
            end += 1
        size[start], members[start], begin[end - 1] = end - start, order[start:end], start
        start = end
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))
    lengths = [0] * (n + 2)
    top = n
    while top:
        top = current = begin[top - 1]
        # Finished suffixes leave the list of places, so a neighbour there is in no higher group.
        pointed: dict[int, int] = {}
        for i in sorted([i for i in members[current] if group[i] == current]):
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            lengths[i] = after - i
            if before:
                pointed[before] = pointed.get(before, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for i, times in pointed.items():
            # A neighbour of the same group has left the list by now.
            moving.setdefault((times, group[i]), []).append(i)
        for (_, old), moved in sorted(moving.items(), reverse=True) if len(moving) > 1 else moving.items():
            rest = size[old] - len(moved)
            new, last = old + rest, old + size[old] - 1
            size[old] = rest
            if rest:
                begin[new - 1] = old
            size[new], members[new], begin[last] = len(moved), moved, new
            for i in moved:
                group[i] = new
    return lengths[1:-1], group[1:-1]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two sequences share from their start on."""
    length, done, step = min(len(a), len(b)), 0, 16
    while done < length:
        differ = np.flatnonzero(a[done : min(done + step, length)] != b[done : min(done + step, length)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return length


def find_runs(symbols: np.ndarray, min_length: int = MIN_WORDS, min_exponent: float = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), by start and period. A run of three
    periods or more holds its root twice in a row, so only such roots are extended."""
    ranks = np.unique(symbols, return_inverse=True)[1]
    found = set()
    for order in (ranks, ranks.max(initial=0) - ranks):
        lengths, groups = map(np.array, lyndon_groups(order.tolist()))
        at = np.arange(len(ranks))
        after, before = at + lengths, at - lengths
        again = (after < len(ranks)) & (groups == groups[np.minimum(after, len(ranks) - 1)])
        continued = (before >= 0) & (groups == groups[np.maximum(before, 0)])
        for i in np.flatnonzero(again & ~continued).tolist():
            period = int(lengths[i])
            start = i - _common(ranks[:i][::-1], ranks[: i + period][::-1])
            length = i - start + period + _common(ranks[i:], ranks[i + period :])
            if length >= max(min_length, min_exponent * period):
                found.add((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _segments(flags: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of true flags within one text."""
    edges = np.flatnonzero((flags[1:] != flags[:-1]) | (text[1:] != text[:-1])) + 1
    starts = np.concatenate([[0], edges])
    ends = np.concatenate([edges, [len(flags)]])
    return starts[flags[starts]], ends[flags[starts]]


def repetitive_stretches(hashes: np.ndarray, text: np.ndarray, min_length: int, min_exponent: float) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches of words that hold every run.

    Each word of a run stands again within one period, so a run of period ``p`` lies in a stretch
    of ``min_exponent * p`` such words. Periods are taken together by powers of two. Most texts
    have no such stretch at all.
    """
    if not len(hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.lexsort((hashes, text))
    gaps = np.where((hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]]), np.diff(order), len(hashes))
    nearest = np.full(len(hashes), len(hashes))
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    period, longest = 1, int(np.bincount(text).max())
    while (least := max(min_length, min_exponent * (period // 2 + 1))) <= longest:
        starts, ends = _segments(nearest <= period, text)
        long = ends - starts >= least
        np.add.at(inside, starts[long], 1)
        np.add.at(inside, ends[long], -1)
        period *= 2
    return _segments(np.cumsum(inside[:-1]) > 0, text)


def _runs_of_texts(min_length: int, min_exponent: float, names: list[str]):
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words = Words(data, offsets)
                hashes = words.hashes()
                part = batch.slice(row, len(offsets) - 1)
                runs: list[list[dict]] = [[] for _ in range(len(part))]
                for start, end in zip(*repetitive_stretches(hashes, words.text, min_length, min_exponent)):
                    text = int(words.text[start])
                    for at, length, period in find_runs(hashes[start:end], min_length, min_exponent):
                        runs[text].append({"start": int(start - words.first[text]) + at, "length": length, "period": period})
                texts = part.column(1)
                if changed := [i for i, found in enumerate(runs) if found]:
                    texts = texts.to_pylist()
                    for i in changed:
                        texts[i] = _collapsed(words, data, offsets, i, runs[i])
                yield pa.record_batch([part.column(0), pa.array(texts, type=pa.string()), pa.array(words.counts.astype(np.int64)), pa.array(runs, type=run_type)], names=names)

    return rows


def _collapsed(words: Words, data: np.ndarray, offsets: np.ndarray, text: int, runs: list[dict]) -> str:
    """The text without the words that a run repeats and the white space after each of them."""
    first, last = int(words.first[text]), int(words.first[text + 1])
    change = np.zeros(last - first + 1, dtype=np.int64)
    for run in runs:
        change[run["start"] + run["period"]] += 1
        change[run["start"] + run["length"]] -= 1
    kept = np.cumsum(change[:-1]) == 0
    edges = np.flatnonzero(np.diff(kept)) + 1
    begins = np.concatenate([[0], edges])
    bytes_at = np.concatenate([[offsets[text]], words.starts[first + begins[1:]], [offsets[text + 1]]])
    return b"".join(data[a:b].tobytes() for a, b, keep in zip(bytes_at[:-1], bytes_at[1:], kept[begins]) if keep).decode("utf-8")


def collapse_repetitions(
    docs: DataFrame, *, keep: Sequence[str] = ("doc_id",), text: str = "text", min_length: int = MIN_WORDS, min_exponent: float = MIN_EXPONENT
) -> DataFrame:
    """Finds every run of at least ``min_length`` words and ``min_exponent`` periods, and keeps only
    its first period.

    Returns the ``keep`` columns, ``text`` without the repetitions (texts without any stay as they
    are, NULL stays NULL), ``n_words`` (before the cut) and ``runs``: start, length and period in
    words, by start and period. Runs may overlap; a word goes if any of them repeats it. Texts are
    taken one by one, so nothing is shuffled, and repeated rows or ids don't matter.
    """
    if min_exponent < 3:
        raise ValueError("runs of fewer than three periods are not supported")
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    kept_type = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(
        _runs_of_texts(min_length, min_exponent, ["kept", "text", "n_words", "runs"]),
        f"kept {kept_type}, text string, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>",
    ).select("kept.*", "text", "n_words", "runs")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the words
    that are left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    found = collapse_repetitions(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.longest")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.longest DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
    )
