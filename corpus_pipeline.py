"""Cleans a corpus for language-model training and packs it into sequences.

``run`` reads ``documents`` (and ``benchmark``) from a folder of tables, applies the stages in
order and returns the packed pieces. Every stage's result is written to the shared folder of
the session and read again. A run in the folder of one that failed goes on where that stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.llm.decontamination import with_benchmark_items
from versionist.llm.packing import pack_documents
from versionist.llm.quality_rules import judge_quality
from versionist.llm.repeats import remove_repeated_passages
from versionist.llm.simhash import near_duplicate_groups
from versionist.llm.tokens import tokenizer_json
from versionist.session import run_folder
from versionist.sources.ledger_store import BatchFolders
from versionist.sources.tables import table_path


def _wrapped(docs: DataFrame) -> DataFrame:
    """The documents as one column ``doc``, so that no column of theirs clashes with an
    operator's, beside their id and text."""
    return docs.select(F.struct("*").alias("doc"), "doc_id", "text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the weighed quality rules reject."""
    return judge_quality(_wrapped(docs), keep=["doc"]).where("passes").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    return near_duplicate_groups(_wrapped(docs), keep=["doc"]).where("is_first").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that stand in an earlier document. A count of
    characters follows the text; a document that loses every word stays, with empty text."""
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeated_passages(docs.select(F.struct(*others).alias("doc"), "doc_id", "text"), keep=["doc"])
    columns = {c: F.col("doc")[c] for c in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark. Items of under five words are passed
    over: a document with a line "yes" is no leak."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = with_benchmark_items(_wrapped(docs).drop("doc_id"), benchmark, short_items=False)
    return found.where(F.size("benchmark_items") == 0).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``. Stages that an earlier run over the
    same tables finished in ``folder`` are taken from there."""
    finished = BatchFolders(spark, folder or run_folder(spark, "corpus"))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        if finished.path_of(number) is None:
            finished.write(stage(spark, docs, tables_dir), number)
        docs = spark.read.parquet(finished.path_of(number))
    return docs
