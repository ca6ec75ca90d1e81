"""Physical plans: pushdown and pruning reach the scan, joins keep their equi keys,
hot keys are spread, exports do not shuffle, and Python runs only where asked."""

from __future__ import annotations

import pytest

from versionist.operators.sequence import SLICES_CONF
from versionist.plans import address_history as ah
from versionist.plans import address_visibility as av
from versionist.plans import attribute_changes as ac
from versionist.plans import export as ex
from versionist.plans import ledger as lg
from versionist.plans.lookups import enrich_from_reference
from versionist.sources.csv_lookup import read_reference_csv, write_lookup_csv
from versionist.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cut_off_join_is_an_equi_join(spark, tables):
    party, versions = read_table(spark, tables, "party"), read_table(spark, tables, "party_address")
    plan = _plan(av.visible_versions(party, versions))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_one_customer_filter_reaches_the_scan(spark, tables):
    plan = _plan(ac.attribute_changes_one_customer(spark, tables))
    assert "EqualTo(customer_id,3000000015)" in plan


def test_export_reads_one_column_and_does_not_shuffle(spark, tables):
    messages = ex.avro_messages(read_table(spark, tables, "party"), ex.CUSTOMER_TOPIC, ex.CUSTOMER_ID_FIELDS)
    plan = _plan(messages)
    assert "Exchange" not in plan
    assert "ReadSchema: struct<party_number:bigint>" in plan


def test_neighbour_window_is_partitioned_by_slice_and_key(spark, tables):
    spark.conf.set(SLICES_CONF, "64")
    try:
        plan = _plan(ac.attribute_previous_values(spark, tables))
    finally:
        spark.conf.unset(SLICES_CONF)
    assert "hashpartitioning(__slice" in plan
    # the only single-partition step is over the per-slice edge table
    assert plan.count("SinglePartition") <= 1


def test_small_inputs_take_one_plain_window(spark, tables):
    plan = _plan(ac.attribute_previous_values(spark, tables))
    assert "__slice" not in plan
    assert "hashpartitioning(customer_id" in plan


def test_spans_reuse_the_slicing_of_their_neighbours(spark, tables):
    # the busiest customer holds about 1% of the intervals: enough slices to split it
    spark.conf.set(SLICES_CONF, "512")
    try:
        plan = _plan(ah.address_history_collapsed(spark, tables))
    finally:
        spark.conf.unset(SLICES_CONF)
    lines = plan.splitlines()
    # the running count sits on the neighbour output without a new shuffle in between
    running = next(i for i, line in enumerate(lines) if "AS __local_span_no" in line)
    below = lines[running + 1 :]
    next_shuffle = next(i for i, line in enumerate(below) if "Exchange hashpartitioning" in line)
    assert any("lag(address" in line for line in below[:next_shuffle])
    # one shuffle of the rows feeds the result, one more feeds the per-slice totals
    assert sum("Exchange hashpartitioning(__slice" in line and "customer_id" in line for line in lines) <= 2


@pytest.mark.parametrize(
    "job",
    [ah.address_history_full, ah.address_next_start, av.address_history_until_update, ac.attribute_changes, ac.column_change_frequency],
)
def test_no_python_in_the_plan(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan


def test_custom_ledger_logic_runs_once_per_key_summary(spark, tables):
    ledger = read_table(spark, tables, "ledger_state")
    changes = read_table(spark, tables, "customer_changes")
    plan = _plan(lg.process_entities(ledger, changes, lg.contact_change_summary(), lg.contact_change_logic))
    assert "MapInPandas" in plan
    # summaries are aggregated (partially) before the Python step
    assert "partial_count" in plan


@pytest.mark.parametrize("job", [av.address_change_count, av.address_move_count, av.tracked_address_histories, av.address_history_list_count])
def test_nothing_is_built_for_untracked_customers(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    # What the job builds per customer stands above the join with the tracked ones.
    built = min(plan.find(step) for step in ("collect_set(", "min(change_begin_date", "lag(address") if step in plan)
    assert built < plan.rfind("Join LeftSemi")


def test_a_large_csv_file_is_shared_by_tasks(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("id", "'first' AS first_name", "'last' AS last_name").coalesce(1)
    write_lookup_csv(rows, f"{tmp_path}/names")
    party = spark.createDataFrame([(1,), (2,)], "party_number long")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        tasks = [read_reference_csv(spark, f"{tmp_path}/names", "id long, first_name string, last_name string", line_breaks=b).rdd.getNumPartitions() for b in (True, False)]
        found = enrich_from_reference(spark, party, f"{tmp_path}/names", line_breaks=False).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks[0] == 1 and tasks[1] > 2
    assert [r.full_name for r in found] == ["first last"] * 2


def test_time_cut_off_reaches_the_scan(spark, tables):
    plan = _plan(ac.attribute_state_as_of(spark, tables))
    assert "LessThanOrEqual(timestamp_column" in plan


def test_change_counts_read_only_the_needed_columns(spark, tables):
    from versionist.plans import change_log as cl

    plan = _plan(cl.change_type_counts_job(spark, tables))
    assert "ReadSchema: struct<change_id:bigint,customer_id:string,change_type:string>" in plan


def test_contact_type_filter_reaches_the_scan(spark, tables):
    from versionist.plans import change_log as cl

    plan = _plan(cl.latest_contact_values(spark, tables))
    assert "In(change_type, [email,phone])" in plan


def test_without_hot_keys_the_plain_window_is_used(spark, tables):
    spark.conf.set(SLICES_CONF, "4")
    try:
        plan = _plan(ah.address_next_start(spark, tables))
    finally:
        spark.conf.unset(SLICES_CONF)
    assert "__slice" not in plan
