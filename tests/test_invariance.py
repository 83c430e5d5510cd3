"""Results do not depend on the session time zone or on partitioning."""

from loadgrid.plans.run import PlanningRun
from tests.fixtures import golden_lists


def test_series_independent_of_time_zone_and_partitions(spark):
    base = sorted(PlanningRun(spark, golden_lists(spark)).load_vs_capacity.collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for tz, parts in (("America/Los_Angeles", "3"), ("Asia/Tokyo", "17")):
            spark.conf.set("spark.sql.session.timeZone", tz)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            lists = golden_lists(spark)
            lists = lists.map(lambda _, df: df.repartition(int(parts)))
            assert sorted(PlanningRun(spark, lists).load_vs_capacity.collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
