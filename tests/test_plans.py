"""Physical plans: built-in expressions only, partial aggregation before shuffles,
filters reaching the scan."""

import datetime as dt

from loadgrid import jobs
from loadgrid.plans.history import work_load_as_of
from loadgrid.sources.task_tables import read_task_lists


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_work_load_runs_in_the_jvm_and_shuffles_partial_sums(spark, data_root):
    plan = plan_text(jobs.work_load(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # the exchange on (field, week) is fed by a partial aggregate, not by raw week rows
    lines = plan.splitlines()
    idx = [i for i, l in enumerate(lines) if "Exchange hashpartitioning(field" in l]
    assert idx, plan
    below = lines[idx[0] + 1]
    assert "partial_sum" in below, plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(jobs.work_capacity(spark, f"{data_root}/sf0.001"))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[-1]
        # neither the task name nor its status is read for the weekly capacity
        assert "status:struct" not in schema and "id:string,name:string" not in schema


def test_as_of_filter_reaches_the_scan(spark, data_root):
    lists = read_task_lists(spark, f"{data_root}/sf0.001")
    df = work_load_as_of(spark, lists, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    scans = [l for l in plan_text(df).splitlines() if "FileScan parquet" in l]
    assert scans and all("fetched_at" in l.split("PushedFilters:")[1].split("]")[0] for l in scans)


def test_positions_use_no_single_partition_window(spark, data_root):
    positions = jobs.phase_order_by_rank(spark, f"{data_root}/sf0.001")
    plan = plan_text(positions)
    # the sorted rows were written by several tasks, and only their counts meet in one
    assert len(positions.inputFiles()) > 1
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_drift_reads_each_list_once(spark, data_root):
    plan = plan_text(jobs.plan_drift(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan parquet") == 2
