"""Pairs of texts that differ by a few edits, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _chunk(length: Column, number: int, chunks: int, shift: int) -> Column:
    """A hash of chunk ``number`` of a text of ``length`` characters, as it stands in ``text`` if it
    moved by ``shift``."""
    start, end = (F.floor(length * i / chunks).cast("int") for i in (number, number + 1))
    return F.xxhash64(length, F.lit(number), F.substring("text", start + shift + 1, end - start))


def near_texts(texts: DataFrame, text: str, max_edits: int, alike: Column) -> DataFrame:
    """Every pair of different texts of a column that become each other by at most ``max_edits``
    inserted, deleted or replaced characters (code points), once, as ``text_a`` (the first by code
    point), ``text_b`` and ``distance``. Both must have the same value of ``alike``, an expression
    over the column ``text`` that is never NULL. A NULL text is near nothing; one that repeats
    counts once.

    The shorter text of a pair is cut into one chunk more than there are edits. Some chunk then
    stays whole with as many edits before it as there are chunks before it, so it moved by no more
    than that, and the longer text holds it there. Texts meet on such a chunk and on ``alike``, and
    the edits are counted in the join itself, so that only near pairs leave it. The more ``alike``
    tells texts apart, the fewer are compared.
    """
    texts = texts.select(F.col(text).alias("text")).where("text IS NOT NULL").withColumns({"alike": alike, "length": F.char_length("text")}).distinct()
    length, chunks = F.col("length"), max_edits + 1
    whole = [_chunk(length, i, chunks, 0) for i in range(chunks)]
    places = [
        _chunk(length - longer, i, chunks, shift)
        for longer in range(chunks)
        for i in range(chunks)
        for shift in range(-i, i + 1)
        if abs(longer - shift) <= max_edits - i
    ]
    short = texts.select(F.col("text").alias("short"), F.col("length").alias("short_length"), F.col("alike").alias("short_alike"), F.explode(F.array(*whole)).alias("short_chunk"))
    long = texts.select(F.col("text").alias("long"), F.col("length").alias("long_length"), F.col("alike").alias("long_alike"), F.explode(F.array_distinct(F.array(*places))).alias("long_chunk"))
    once = (F.col("short_length") < F.col("long_length")) | ((F.col("short_length") == F.col("long_length")) & (F.col("short") < F.col("long")))
    distance = F.levenshtein("short", "long", max_edits)
    meet = (F.col("short_chunk") == F.col("long_chunk")) & (F.col("short_alike") == F.col("long_alike"))
    return (
        short.join(long, meet & once & (distance >= 0))
        .select(F.least("short", "long").alias("text_a"), F.greatest("short", "long").alias("text_b"), distance.alias("distance"))
        .distinct()
    )
