"""Address histories built from effective-dated intervals (``customer_address``).

Each customer's versions are ordered by parsed start date (NULL first), then by the
source row id. Rows that repeat a row id are copies and count once.

Nested results (one array per customer) are built by one aggregation: ``collect_set``
of the version structs removes copies on the map side, ``sort_array`` orders them and
higher-order functions derive next starts and filters inside each array, so the plan
has a single shuffle. Flat results (one row per version) use
:func:`versionist.operators.sequence.with_neighbours`, which stays balanced when one
customer owns a large share of the rows.

End-date convention: ``change_end_date`` here is the *stored* end, inclusive, and the
open end of an active row is the sentinel date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionist.functions.dates import OPEN_END, parse_iso_date
from versionist.operators.history import filter_successor_or_last, latest_flag
from versionist.operators.latest import latest_per_key
from versionist.operators.preview import preview
from versionist.operators.sequence import with_neighbours
from versionist.sources.tables import read_table

ORDER = ["address_start_date", "address_row_id"]


def parsed_intervals(raw: DataFrame) -> DataFrame:
    """Address intervals with both dates parsed from strict ISO text (else NULL)."""
    return raw.select(
        "address_row_id",
        "customer_id",
        "address",
        parse_iso_date("address_start_date").alias("address_start_date"),
        parse_iso_date("address_end_date").alias("address_end_date"),
        "address_type",
    )


def _sorted_versions(intervals: DataFrame, keys: list[str]) -> DataFrame:
    entry = F.struct(
        F.col("address_start_date").alias("start"),
        F.col("address_row_id").alias("id"),
        F.col("address").alias("address"),
        F.col("address_end_date").alias("end"),
    )
    return intervals.groupBy(*keys).agg(F.sort_array(F.collect_set(entry)).alias("versions"))


def _next_start(versions: Column, i: Column, sentinel: dt.date | None) -> Column:
    nxt = F.try_element_at(versions, i + 2).getField("start")
    if sentinel is None:
        return nxt
    return F.when(i + 1 < F.size(versions), nxt).otherwise(F.lit(sentinel))


def _entry(v: Column) -> Column:
    return F.struct(
        v["address"].alias("address"),
        v["start"].alias("address_start_date"),
        v["end"].alias("change_end_date"),
    )


def full_history(intervals: DataFrame) -> DataFrame:
    """Every version of each customer, in order, as one array with the stored ends."""
    grouped = _sorted_versions(intervals, ["customer_id"])
    return grouped.select("customer_id", F.transform("versions", _entry).alias("address_history"))


def closed_history(intervals: DataFrame, sentinel: dt.date = OPEN_END, keep_active: bool = False) -> DataFrame:
    """History without rows whose end equals the next start (the last row's next start
    being the sentinel), so the active row goes too unless ``keep_active``. Rows with a
    missing end are dropped; customers with nothing left are absent."""
    grouped = _sorted_versions(intervals, ["customer_id"])
    with_next = F.transform(
        "versions",
        lambda v, i: F.struct(v.alias("v"), _next_start(F.col("versions"), i, sentinel).alias("next")),
    )

    def kept(x: Column) -> Column:
        end, nxt = x["v"]["end"], x["next"]
        differs = end.isNotNull() & nxt.isNotNull() & (end != nxt)
        if keep_active:
            differs = differs | ((end == F.lit(sentinel)) & (nxt == F.lit(sentinel)))
        return differs

    history = F.transform(F.filter(with_next, kept), lambda x: _entry(x["v"]))
    return (
        grouped.select("customer_id", history.alias("address_history"))
        .where(F.size("address_history") > 0)
    )


def segmented_history(intervals: DataFrame, sentinel: dt.date = OPEN_END, keep_active: bool = False) -> DataFrame:
    """Closed history per (customer, address type) timeline, also dropping versions
    superseded by a successor that starts the same day, each entry carrying the
    latest-record flag ('Y' when end and filled next start are both the sentinel)."""
    grouped = _sorted_versions(intervals, ["customer_id", "address_type"])

    def annotate(v: Column, i: Column) -> Column:
        nxt = _next_start(F.col("versions"), i, sentinel)
        flag = latest_flag(v["end"], nxt, sentinel)
        return F.struct(v.alias("v"), nxt.alias("next"), flag.alias("flag"))

    def kept(x: Column) -> Column:
        start, end, nxt = x["v"]["start"], x["v"]["end"], x["next"]
        fresh = start.isNotNull() & nxt.isNotNull() & (start != nxt)
        closed = end.isNotNull() & (end != nxt)
        if keep_active:
            closed = closed | (x["flag"] == "Y")
        return fresh & closed

    def entry(x: Column) -> Column:
        return F.struct(
            x["v"]["address"].alias("address"),
            x["v"]["start"].alias("address_start_date"),
            x["v"]["end"].alias("change_end_date"),
            x["flag"].alias("Latest_record_indicator"),
        )

    history = F.transform(F.filter(F.transform("versions", annotate), kept), entry)
    return (
        grouped.select("customer_id", "address_type", history.alias("address_history"))
        .where(F.size("address_history") > 0)
    )


def next_starts(intervals: DataFrame) -> DataFrame:
    """Each version with the parsed start of the customer's next version (NULL on the last)."""
    out = with_neighbours(
        intervals, ["customer_id"], ORDER, following=["address_start_date"], dedupe_on="address_row_id"
    )
    return out.select(
        "address_row_id",
        "customer_id",
        "address",
        "address_type",
        "address_start_date",
        "address_end_date",
        F.col("address_start_date_next").alias("next_address_start_date"),
    )


def successor_or_last(intervals: DataFrame) -> DataFrame:
    """Versions whose successor has a parsed start, and each customer's last version, with
    the next start (NULL on the last)."""
    kept = filter_successor_or_last(intervals, ["customer_id"], ORDER, "address_start_date", dedupe_on="address_row_id")
    return kept.select(
        "address_row_id",
        "customer_id",
        "address",
        "address_type",
        "address_start_date",
        "address_end_date",
        F.col("address_start_date_next").alias("next_address_start_date"),
    )


def segment_flags(intervals: DataFrame, sentinel: dt.date = OPEN_END) -> DataFrame:
    """Per version: the next start within its address-type timeline (sentinel on the
    last) and the latest-record flag. No row is filtered."""
    out = with_neighbours(
        intervals,
        ["customer_id", "address_type"],
        ORDER,
        following=["address_start_date"],
        dedupe_on="address_row_id",
        has_next="__has_next",
    )
    nxt = F.when(F.col("__has_next"), F.col("address_start_date_next")).otherwise(F.lit(sentinel))
    return out.select(
        "address_row_id",
        "customer_id",
        "address_type",
        "address_start_date",
        "address_end_date",
        nxt.alias("next_address_start_date"),
        latest_flag("address_end_date", nxt, sentinel).alias("Latest_record_indicator"),
    )


def interval_relations(intervals: DataFrame) -> DataFrame:
    """How each interval meets the customer's next one: 'contiguous' (next starts the
    day after the end), 'touching' (on the end day), 'gap', 'overlap', or NULL when a
    date is missing. Last versions have no row."""
    out = with_neighbours(
        intervals,
        ["customer_id"],
        ORDER,
        following=["address_start_date"],
        dedupe_on="address_row_id",
        has_next="__has_next",
    ).where("__has_next")
    end, nxt = F.col("address_end_date"), F.col("address_start_date_next")
    relation = (
        F.when(end.isNull() | nxt.isNull(), F.lit(None).cast("string"))
        .when(nxt == F.date_add(end, 1), "contiguous")
        .when(nxt == end, "touching")
        .when(nxt > F.date_add(end, 1), "gap")
        .otherwise("overlap")
    )
    return out.select(
        "address_row_id",
        "customer_id",
        "address_end_date",
        nxt.alias("next_address_start_date"),
        relation.alias("relation"),
    )


def latest_version(intervals: DataFrame) -> DataFrame:
    """Each customer's last version by parsed start (NULL first), then row id."""
    return latest_per_key(
        intervals,
        ["customer_id"],
        ORDER,
        ["address_row_id", "address", "address_start_date", "address_end_date", "address_type"],
    )


def collapsed_spans(intervals: DataFrame) -> DataFrame:
    """Consecutive versions with equal address text (two NULLs equal) merged into spans,
    numbered from 1 per customer, with the span's first start, last stored end and
    number of versions."""
    from versionist.operators.sequence import with_running_totals

    marked = with_neighbours(
        intervals,
        ["customer_id"],
        ORDER,
        previous=["address"],
        dedupe_on="address_row_id",
        has_previous="__has_prev",
        keep_slice=True,
    )
    starts = ~F.col("__has_prev") | ~F.col("address").eqNullSafe(F.col("address_prev"))
    marked = marked.withColumn("__span_start", starts.cast("long"))
    numbered = with_running_totals(marked, ["customer_id"], ORDER, {"span_no": F.col("__span_start")})
    order = F.struct(*[F.col(c) for c in ORDER])
    return numbered.groupBy("customer_id", F.col("span_no").cast("int").alias("span_no")).agg(
        F.min_by("address", order).alias("address"),
        F.min_by("address_start_date", order).alias("span_start"),
        F.max_by("address_end_date", order).alias("span_end"),
        F.count(F.lit(1)).alias("versions"),
    )


# --- Jobs over the tables ---------------------------------------------------------


def _intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_intervals(read_table(spark, tables_dir, "customer_address"))


def address_history_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_history(_intervals(spark, tables_dir))


def address_history_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_history(_intervals(spark, tables_dir))


def address_history_closed_with_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_history(_intervals(spark, tables_dir), keep_active=True)


def address_history_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmented_history(_intervals(spark, tables_dir))


def address_history_by_type_with_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmented_history(_intervals(spark, tables_dir), keep_active=True)


def address_next_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_starts(_intervals(spark, tables_dir))


def address_segment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_flags(_intervals(spark, tables_dir))


def address_interval_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_relations(_intervals(spark, tables_dir))


def latest_address_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_version(_intervals(spark, tables_dir))


def address_history_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapsed_spans(_intervals(spark, tables_dir))


def address_history_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty customers with their histories; only theirs are built."""
    intervals = _intervals(spark, tables_dir)
    # Twenty rows by definition, so they are sent to every task.
    first = F.broadcast(preview(intervals.select(F.col("customer_id").alias("__first")).distinct(), ["__first"]))
    return full_history(intervals.join(first, F.col("customer_id").eqNullSafe(F.col("__first")), "left_semi"))


def address_successor_or_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions with a dated successor, and every customer's last one."""
    return successor_or_last(_intervals(spark, tables_dir))


# --- Expected results as DuckDB SQL, for tests of the jobs above --------------------------------------

_PARSED_INTERVALS_SQL = """
WITH parsed AS (
  SELECT DISTINCT address_row_id, customer_id, address,
    CASE WHEN regexp_full_match(address_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(address_start_date, '%Y-%m-%d') AS DATE) END AS address_start_date,
    CASE WHEN regexp_full_match(address_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(address_end_date, '%Y-%m-%d') AS DATE) END AS address_end_date,
    address_type
  FROM customer_address)"""

ADDRESS_HISTORY_FULL_SQL = _PARSED_INTERVALS_SQL + """
SELECT customer_id,
       list(struct_pack(address := address, address_start_date := address_start_date,
                        change_end_date := address_end_date)
            ORDER BY address_start_date NULLS FIRST, address_row_id) AS address_history
FROM parsed GROUP BY customer_id"""

_CLOSED_SQL = _PARSED_INTERVALS_SQL + """,
nexts AS (
  SELECT *, COALESCE(LEAD(address_start_date) OVER w,
                     CASE WHEN LEAD(address_row_id) OVER w IS NULL THEN DATE '2059-12-31' END) AS next_start
  FROM parsed
  WINDOW w AS (PARTITION BY customer_id ORDER BY address_start_date NULLS FIRST, address_row_id))
SELECT customer_id,
       list(struct_pack(address := address, address_start_date := address_start_date,
                        change_end_date := address_end_date)
            ORDER BY address_start_date NULLS FIRST, address_row_id) AS address_history
FROM nexts
WHERE address_end_date IS NOT NULL AND next_start IS NOT NULL AND ({keep})
GROUP BY customer_id"""

ADDRESS_HISTORY_CLOSED_SQL = _CLOSED_SQL.replace("{keep}", "address_end_date <> next_start")

ADDRESS_HISTORY_CLOSED_WITH_ACTIVE_SQL = _CLOSED_SQL.replace(
    "{keep}",
    "address_end_date <> next_start OR (address_end_date = DATE '2059-12-31' AND next_start = DATE '2059-12-31')"
)

_BY_TYPE_SQL = _PARSED_INTERVALS_SQL + """,
nexts AS (
  SELECT *, COALESCE(LEAD(address_start_date) OVER w,
                     CASE WHEN LEAD(address_row_id) OVER w IS NULL THEN DATE '2059-12-31' END) AS next_start
  FROM parsed
  WINDOW w AS (PARTITION BY customer_id, address_type ORDER BY address_start_date NULLS FIRST, address_row_id)),
flagged AS (
  SELECT *, CASE WHEN address_end_date = DATE '2059-12-31' AND next_start = DATE '2059-12-31'
                 THEN 'Y' ELSE 'N' END AS flag
  FROM nexts)
SELECT customer_id, address_type,
       list(struct_pack(address := address, address_start_date := address_start_date,
                        change_end_date := address_end_date, Latest_record_indicator := flag)
            ORDER BY address_start_date NULLS FIRST, address_row_id) AS address_history
FROM flagged
WHERE address_start_date IS NOT NULL AND next_start IS NOT NULL AND address_start_date <> next_start
  AND ({keep})
GROUP BY customer_id, address_type"""

ADDRESS_HISTORY_BY_TYPE_SQL = _BY_TYPE_SQL.replace(
    "{keep}", "address_end_date IS NOT NULL AND address_end_date <> next_start"
)

ADDRESS_HISTORY_BY_TYPE_WITH_ACTIVE_SQL = _BY_TYPE_SQL.replace(
    "{keep}", "flag = 'Y' OR (address_end_date IS NOT NULL AND address_end_date <> next_start)"
)

ADDRESS_NEXT_START_SQL = _PARSED_INTERVALS_SQL + """
SELECT address_row_id, customer_id, address, address_type, address_start_date, address_end_date,
       LEAD(address_start_date) OVER (PARTITION BY customer_id
                                      ORDER BY address_start_date NULLS FIRST, address_row_id)
         AS next_address_start_date
FROM parsed"""

ADDRESS_SUCCESSOR_OR_LAST_SQL = _PARSED_INTERVALS_SQL + """,
placed AS (
  SELECT *, LEAD(address_start_date) OVER w AS next_address_start_date, LEAD(address_row_id) OVER w AS next_row
  FROM parsed
  WINDOW w AS (PARTITION BY customer_id ORDER BY address_start_date NULLS FIRST, address_row_id))
SELECT address_row_id, customer_id, address, address_type, address_start_date, address_end_date, next_address_start_date
FROM placed WHERE next_row IS NULL OR next_address_start_date IS NOT NULL"""

ADDRESS_SEGMENT_FLAGS_SQL = _PARSED_INTERVALS_SQL + """,
nexts AS (
  SELECT *, CASE WHEN LEAD(address_row_id) OVER w IS NULL THEN DATE '2059-12-31'
                 ELSE LEAD(address_start_date) OVER w END AS next_address_start_date
  FROM parsed
  WINDOW w AS (PARTITION BY customer_id, address_type ORDER BY address_start_date NULLS FIRST, address_row_id))
SELECT address_row_id, customer_id, address_type, address_start_date, address_end_date, next_address_start_date,
       CASE WHEN address_end_date = DATE '2059-12-31' AND next_address_start_date = DATE '2059-12-31'
            THEN 'Y' ELSE 'N' END AS Latest_record_indicator
FROM nexts"""

ADDRESS_INTERVAL_RELATIONS_SQL = _PARSED_INTERVALS_SQL + """,
nexts AS (
  SELECT *, LEAD(address_start_date) OVER w AS nxt, LEAD(address_row_id) OVER w AS nxt_id
  FROM parsed
  WINDOW w AS (PARTITION BY customer_id ORDER BY address_start_date NULLS FIRST, address_row_id))
SELECT address_row_id, customer_id, address_end_date, nxt AS next_address_start_date,
       CASE WHEN address_end_date IS NULL OR nxt IS NULL THEN NULL
            WHEN nxt = address_end_date + 1 THEN 'contiguous'
            WHEN nxt = address_end_date THEN 'touching'
            WHEN nxt > address_end_date + 1 THEN 'gap'
            ELSE 'overlap' END AS relation
FROM nexts WHERE nxt_id IS NOT NULL"""

LATEST_ADDRESS_VERSION_SQL = _PARSED_INTERVALS_SQL + """
SELECT customer_id, address_row_id, address, address_start_date, address_end_date, address_type
FROM parsed
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id
                           ORDER BY address_start_date DESC NULLS LAST, address_row_id DESC) = 1"""

ADDRESS_HISTORY_COLLAPSED_SQL = _PARSED_INTERVALS_SQL + """,
marked AS (
  SELECT *, CASE WHEN ROW_NUMBER() OVER w = 1 OR address IS DISTINCT FROM LAG(address) OVER w
                 THEN 1 ELSE 0 END AS new_span
  FROM parsed
  WINDOW w AS (PARTITION BY customer_id ORDER BY address_start_date NULLS FIRST, address_row_id)),
numbered AS (
  SELECT *, SUM(new_span) OVER (PARTITION BY customer_id
                                ORDER BY address_start_date NULLS FIRST, address_row_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
  FROM marked)
SELECT customer_id, CAST(span_no AS INTEGER) AS span_no,
       first(address ORDER BY address_start_date NULLS FIRST, address_row_id) AS address,
       first(address_start_date ORDER BY address_start_date NULLS FIRST, address_row_id) AS span_start,
       last(address_end_date ORDER BY address_start_date NULLS FIRST, address_row_id) AS span_end,
       CAST(COUNT(*) AS BIGINT) AS versions
FROM numbered GROUP BY customer_id, span_no"""

ADDRESS_HISTORY_PREVIEW_SQL = """
SELECT * FROM (""" + ADDRESS_HISTORY_FULL_SQL + """
) ORDER BY customer_id LIMIT 20"""
