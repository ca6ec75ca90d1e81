"""Document quality by rules that vote, weighed by weak supervision.

No single rule is right about every document, and nobody has labelled which are. Each rule
votes for or against a document or abstains; expectation-maximisation over the counts of
vote patterns estimates how often each rule is right; and a document's probability of being
good follows from all its votes together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.session import run_folder
from versionist.sources.tables import table_path

SPACES = r"[\x20\x09-\x0D]+"
# A word of letters, with their vowel marks, or digits, and the signs that may surround it.
PLAIN_WORD = r"^[¿¡«“„\"'(]?[\p{L}\p{M}\p{N}'’-]+[.,;:!?)\"'»”“…،؛؟।॥։።၊။]{0,2}$"
REPEAT_WORDS = 5

# Common short words of English, German, French and Spanish.
# They are missed in texts of Latin letters only.
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "der", "die", "das", "und", "von", "le", "la", "les", "de", "et", "que", "el", "los", "en", "y"]

# Each rule: its name, when it votes for a document, when against. Else it abstains. Signs of
# noise say nothing in a text's favour when they are missing. A share is NULL, and so no
# vote, where the text has nothing to take it of.
RULES = [
    ("repeated runs", "FALSE", "repeat_share > 0.2"),
    ("repeated lines", "FALSE", "dup_line_share > 0.3"),
    ("small vocabulary", "FALSE", "n_words >= 10 AND distinct_share < 0.15"),
    ("symbols", "FALSE", "symbol_share > 0.1"),
    ("capitals", "FALSE", "capital_share > 0.4"),
    ("word length", "FALSE", "mean_word NOT BETWEEN 2.5 AND 12"),
    ("plain words", "plain_share > 0.8", "plain_share < 0.6"),
    ("common words", "common_share > 0.04", "n_words > 40 AND common_share = 0 AND latin_share > 0.5"),
]

RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "votes", "probability", "base_failed", "passes"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, even where a lambda inside reads
    it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_run_words(words: Column) -> Column:
    """Words that lie in a run of five words found at least twice in the array."""

    def starts(pairs: Column) -> Column:
        """Where the runs start whose hash a neighbour in hash order shares."""
        equal = lambda pair, other: F.coalesce(F.get(pairs, other)["hash"] == pair["hash"], F.lit(False))
        repeated = F.filter(pairs, lambda pair, i: equal(pair, i - 1) | equal(pair, i + 1))
        return F.sort_array(F.transform(repeated, lambda pair: pair["at"]))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.aggregate(
            _with(pairs, starts),
            F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda done, at: F.struct((done["total"] + at + REPEAT_WORDS - F.greatest(done["end"], at)).alias("total"), (at + REPEAT_WORDS).alias("end")),
            lambda done: done["total"],
        )

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - REPEAT_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WORDS)))
    # Most texts repeat nothing, which a hash set shows without sorting.
    counted = _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) >= REPEAT_WORDS, counted).otherwise(0)


def _without(text: Column, pattern: str) -> Column:
    return F.octet_length(F.regexp_replace(text, pattern, ""))


def text_statistics(text: Column) -> Column:
    """Counts that the rules read, as one struct; NULL counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.octet_length(text) - _without(text, r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
            _with(lines, lambda rows: F.struct(F.size(rows).cast("long").alias("n_lines"), (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"))).alias("lines"),
            _repeated_run_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).alias("n_distinct"),
            (F.octet_length(text) - _without(text, "[A-Za-z]+")).alias("n_latin"),
            (F.octet_length(text) - _without(text, "[A-Z]+")).alias("n_capitals"),
            F.size(F.filter(words, lambda word: word.rlike(PLAIN_WORD))).alias("n_plain"),
            F.size(F.filter(words, lambda word: word.isin(COMMON_WORDS))).alias("n_common"),
        )

    return _with(F.filter(F.split(text, SPACES), lambda word: word != ""), of_words)


def rule_votes(docs: DataFrame, keep: Sequence[str], text: str) -> DataFrame:
    """The ``kept`` columns with the text's statistics and its ``votes``: 1, -1 or 0 each."""
    counts = docs.select(F.struct(*keep).alias("kept"), text_statistics(F.col(text)).alias("s")).select("kept", "s.*", "s.lines.*").drop("lines")
    shares = counts.selectExpr(
        "*",
        "n_repeat_words / nullif(n_words, 0) AS repeat_share",
        "n_symbols / nullif(n_words, 0) AS symbol_share",
        "n_dup_lines / nullif(n_lines, 0) AS dup_line_share",
        "word_chars / nullif(n_words, 0) AS mean_word",
        "n_capitals / nullif(word_chars, 0) AS capital_share",
        "n_latin / nullif(word_chars, 0) AS latin_share",
        "n_distinct / nullif(n_words, 0) AS distinct_share",
        "n_plain / nullif(n_words, 0) AS plain_share",
        "n_common / nullif(n_words, 0) AS common_share",
    )
    votes = ", ".join(f"CASE WHEN {good} THEN 1 WHEN {bad} THEN -1 ELSE 0 END" for _, good, bad in RULES)
    return shares.selectExpr("kept", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", f"array({votes}) AS votes")


def estimate_rules(patterns: list[tuple[Sequence[int], int]], rounds: int = 100, prior_votes: float = 20.0) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over (votes, number of documents) pairs.

    Returns the log-odds of a good document before any vote, and for each rule what each of
    its votes adds to them. ``prior_votes`` imagined votes per rule and class, four in five of
    them right, start the estimate and keep it defined on tiny tables.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    belief = {True: {1: 0.6, 0: 0.25, -1: 0.15}, False: {1: 0.15, 0: 0.25, -1: 0.6}}
    prior = 0.0
    weights = [{v: log(belief[True][v] / belief[False][v]) for v in (1, 0, -1)} for _ in range(n_rules)]
    for _ in range(rounds):
        seen = [{c: {v: prior_votes * belief[c][v] for v in (1, 0, -1)} for c in (True, False)} for _ in range(n_rules)]
        total = {True: prior_votes, False: prior_votes}
        for votes, count in patterns:
            good = 1 / (1 + exp(-max(-500.0, min(500.0, prior + sum(w[v] for w, v in zip(weights, votes))))))
            for c, share in ((True, good * count), (False, (1 - good) * count)):
                total[c] += share
                for rule, v in zip(seen, votes):
                    rule[c][v] += share
        prior = log(total[True] / total[False])
        weights = [{v: log(rule[True][v] / total[True]) - log(rule[False][v] / total[False]) for v in (1, 0, -1)} for rule in seen]
    return prior, weights


def judge_quality(docs: DataFrame, *, keep: Sequence[str] = ("doc_id",), text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The ``keep`` columns of every document with its text statistics, ``votes``,
    ``probability`` of being good, ``base_failed`` and ``passes``.

    A text fails outright if it has under 10 words or if repeated runs cover over a fifth of
    them; others pass from a probability of ``threshold`` on. NULL and empty texts have no
    words and fail. The rated rows are written once to the shared folder. What reaches the
    driver is one count per vote pattern, of which there are at most three to the power of
    the number of rules. A ``keep`` column named like one of the results is replaced by it.
    """
    keep = [c for c in keep if c not in RESULTS]
    folder = run_folder(docs.sparkSession, "quality_rules")
    rule_votes(docs, keep, text).write.parquet(folder)
    rated = docs.sparkSession.read.parquet(folder)
    prior, weights = estimate_rules([(row.votes, row["count"]) for row in rated.groupBy("votes").count().collect()])
    terms = [f"CASE votes[{i}] WHEN 1 THEN {w[1]!r}D WHEN -1 THEN {w[-1]!r}D ELSE {w[0]!r}D END" for i, w in enumerate(weights)]
    odds = " + ".join([f"{prior!r}D", *terms])
    return (
        rated.selectExpr("*", f"1 / (1 + exp(-({odds}))) AS probability", "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed")
        .selectExpr("kept.*", "* EXCEPT (kept)", f"NOT base_failed AND probability >= {threshold} AS passes")
    )


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return judge_quality(docs).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "passes AS kept", "probability"
    )
