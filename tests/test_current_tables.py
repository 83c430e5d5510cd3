"""Planning from kept tables equals planning from the history."""

import uuid

from loadgrid.plans.current_tables import current_versions, keep_current_tables, run_from_tables
from loadgrid.plans.history import current_task_versions
from loadgrid.plans.run import PlanningRun
from loadgrid.sources.task_tables import read_task_lists


def test_kept_tables_give_the_same_plan_without_a_shuffle(spark, data_root, scratch):
    lists, prefix = read_task_lists(spark, f"{data_root}/odd"), f"kept_{uuid.uuid4().hex}"
    for part in ("a", "b"):  # a second time replaces the tables
        keep_current_tables(spark, lists, prefix, f"{scratch}/{part}", buckets=5)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept, fresh = run_from_tables(spark, prefix), PlanningRun(spark, lists)
        joined = kept.load_phases
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        for name in ("projects", "contracts", "phases", "work_load", "work_capacity"):
            a, b = getattr(kept, name), getattr(fresh, name)
            assert a.columns == b.columns and sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert sorted(current_versions(spark, prefix).collect()) == sorted(current_task_versions(lists).collect())
