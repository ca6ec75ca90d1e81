"""Contiguous shards of near-equal byte size, by global prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionist.session import run_folder
from versionist.sources.tables import table_path


def balanced_shards(rows: DataFrame, size: str, order: Sequence[str], shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard).

    All rows form one sequence in the given order, cut where the running sum of ``size``
    passes equal shares of the total. Rows are dealt out by ranges of the order; only each
    range's row count and total are summed across ranges, so no task sees all rows. Rows
    that tie in the order may lie in several ranges. A shard misses its equal share by at
    most one row's size. NULL sizes count as zero; an empty table stays empty.

    Pass only the columns that the result needs: every row is written once, to the shared
    folder, so that its range stays the same in all later steps.
    """
    spark = rows.sparkSession
    keys = [*order, "__row"]
    folder = run_folder(spark, "balanced_shards")
    (
        rows.withColumn("__row", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .withColumn("__range", F.spark_partition_id())
        .write.parquet(folder)
    )
    placed = spark.read.parquet(folder).withColumn("__size", F.coalesce(F.col(size), F.lit(0)))
    upto_previous = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per range: as many as there are shuffle partitions.
    ranges = placed.groupBy("__range").agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows")).select(
        "__range",
        F.coalesce(F.sum("bytes").over(upto_previous), F.lit(0)).alias("__bytes_before"),
        F.coalesce(F.sum("rows").over(upto_previous), F.lit(0)).alias("__rows_before"),
        F.sum("bytes").over(everything).alias("__total"),
    )
    within = Window.partitionBy("__range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A row belongs to the shard in which its middle byte lies.
    middle = 2 * (F.col("__bytes_before") + F.sum("__size").over(within)) - F.col("__size")
    numbered = placed.join(F.broadcast(ranges), "__range").select(
        *rows.columns,
        F.least(F.lit(shards - 1), F.coalesce(F.floor(middle * shards / F.nullif(2 * F.col("__total"), F.lit(0))), F.lit(0))).cast("int").alias("shard"),
        (F.col("__rows_before") + F.count("*").over(within) - 1).alias("__place"),
    )
    firsts = numbered.groupBy("shard").agg(F.min("__place").alias("__first"))
    return numbered.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("__place") - F.col("__first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, for shards of near-equal bytes in document order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return balanced_shards(sizes, "size", ["doc_id", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
