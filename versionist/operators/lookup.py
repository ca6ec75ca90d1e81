"""Decoding by lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_from_lookup(df: DataFrame, lookup: DataFrame, code: str, lookup_code: str, lookup_label: str, output: str) -> DataFrame:
    """Adds ``output``: the lookup's label for an exactly matching code, else the code
    itself (NULL stays NULL). Lookup codes must be unique. Spark broadcasts the lookup where
    its size in bytes allows that, and shuffles otherwise."""
    labels = lookup.select(F.col(lookup_code).alias("__code"), F.col(lookup_label).alias("__label"))
    joined = df.join(labels, F.col(code) == F.col("__code"), "left")
    return joined.withColumn(output, F.coalesce(F.col("__label"), F.col(code))).drop("__code", "__label")
