"""Words of a corpus and the more frequent spellings that they are variants of."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionist.operators.components import checkpointed

# Runs of Latin letters.
WORD = r"[A-Za-zÀ-ÿ]+"
MIN_CHARACTERS = 5
MIN_COUNT = 3
# A spelling is a variant of another that occurs at least this many times as often.
FORM_RATIO = 2


def count_words(docs: DataFrame, *, text: str = "text", min_characters: int = MIN_CHARACTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(``word``, ``n``) for every word with enough characters and occurrences in all texts. ASCII
    letters count in lower case. NULL texts hold no words."""
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    # Words are counted as they stand first: that leaves far fewer of them to lower-case.
    counted = words.where(F.char_length("word") >= min_characters).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _gram(number: int, chunked_length: Column, shift: int) -> Column:
    """Where chunk ``number`` of a word of ``chunked_length`` characters stands in ``word`` if it
    moved by ``shift``."""
    half = F.floor(chunked_length / 2).cast("int")
    first = chunked_length - half
    start, size = (F.lit(0), first) if number == 0 else (first, half)
    return F.struct(
        chunked_length.alias("length"), F.lit(number).alias("number"), F.substring("word", start + shift + 1, size).alias("gram")
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced character, as
    (``a``, ``a_n``, ``b``, ``b_n``), each pair once.

    One word is cut into two disjoint chunks. One edit leaves at least one of them whole, at its
    place or moved by one, so the other word has it among its grams there. Words are joined on
    length, chunk and text, and the candidates are compared in the join itself. Chunks are half a
    word long, so longer words, of which there are more, share them less often.
    """
    length = F.char_length("word")
    chunks = words.select("word", "n", F.explode(F.array(*[_gram(k, length, 0) for k in (0, 1)])).alias("key"))
    # The other word has the same length (nothing moves) or one character more.
    same = [_gram(k, length, 0) for k in (0, 1)]
    longer = [_gram(k, length - 1, shift) for k in (0, 1) for shift in (0, 1)]
    grams = words.select("word", "n", F.explode(F.array(*same, *longer)).alias("key"))
    near = F.levenshtein("c.word", "g.word", 1) == 1
    once = (F.char_length("c.word") < F.char_length("g.word")) | (F.col("c.word") < F.col("g.word"))
    return (
        chunks.alias("c")
        .join(grams.alias("g"), (F.col("c.key") == F.col("g.key")) & once & near)
        .select(F.col("c.word").alias("a"), F.col("c.n").alias("a_n"), F.col("g.word").alias("b"), F.col("g.n").alias("b_n"))
        .distinct()
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where each word's chain of forms ends. Every round doubles the part of
    a chain that is behind a word. Forms grow more frequent by a factor, so chains are short."""
    reached = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = further.drop("moved")
        if further.where("moved").isEmpty():
            return reached


def spelling_forms(words: DataFrame) -> DataFrame:
    """Groups the spellings of counted ``words`` (``word``, ``n``; each word once).

    Returns ``word``, ``form`` (its most frequent near word, if that is at least twice as frequent;
    of equal ones the first by code point), ``root`` (where the chain of forms ends), ``n``,
    ``n_near`` (near words) and ``form_n``. Every near word counts, however many there are.
    """
    words = checkpointed(words)
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionAll(pairs.select("b", "a", "a_n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = checkpointed(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(docs: DataFrame) -> DataFrame:
    """The frequent words of all documents with the spellings they are variants of."""
    return spelling_forms(count_words(docs))
