"""Week shares dealt out for sums per project; all rows are made up."""

from loadgrid.plans.reports import concurrent_phases, weekly_load_by_project
from loadgrid.plans.run import PlanningRun
from loadgrid.sources.reports import unmatched_rows
from tests.fixtures import golden_lists


def test_sums_per_project_keep_small_partitions(spark):
    run = PlanningRun(spark, golden_lists(spark))
    assert run.phase_week_shares.count() > 0
    assert unmatched_rows(run.shares_by_project, run.phase_week_shares) == 0
    fewest = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    for sums in (weekly_load_by_project, concurrent_phases):
        assert sums(run.shares_by_project).rdd.getNumPartitions() == fewest
