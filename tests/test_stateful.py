"""Task store, published refresh, saved responses and streaming series on invented rows."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loadgrid import schemas
from loadgrid.plans.refresh import planning_refresh, read_published
from loadgrid.plans.run import PlanningRun
from loadgrid.plans.series import in_period
from loadgrid.plans.upsert import TaskStore, upsert_lists
from loadgrid.streaming import sinks
from loadgrid.streaming import rejections as stream_rejections
from tests.fixtures import contract, golden_rows, lists_from_rows, ms, phase, project

UTC = dt.timezone.utc


def history_rows():
    """Invented phase versions over three months, with a late row and copies."""
    jan, feb, mar = (dt.datetime(2024, m, 5, tzinfo=UTC) for m in (1, 2, 3))
    rows = [
        phase("a", ["P1"], ms(2024, 1, 1), ms(2024, 1, 21), 10, updated="100", fetched=jan),
        phase("a", ["P1"], ms(2024, 1, 1), ms(2024, 1, 21), 10, updated="100", fetched=jan + dt.timedelta(hours=1)),
        phase("a", ["P1"], ms(2024, 1, 1), ms(2024, 1, 28), 20, updated="300", fetched=feb),
        phase("a", ["P1"], ms(2024, 1, 1), ms(2024, 1, 14), 99, updated="200", fetched=mar),  # late
        phase("b", ["P1"], ms(2024, 1, 8), ms(2024, 1, 14), 5, updated="50", fetched=jan),
        phase("b", ["P2"], ms(2024, 1, 8), ms(2024, 1, 14), None, updated="60", fetched=mar),
        phase("c", ["P2"], ms(2024, 2, 5), ms(2024, 2, 18), 8, updated="70", fetched=feb),
    ]
    projects = [project("P1", "One", 0, 0, "high"), project("P2", "Two", 0, 1, "low")]
    contracts = [
        contract("k", 0, ms(2024, 1, 1), ms(2024, 1, 14), "40", updated="1", fetched=jan),
        contract("k", 0, ms(2024, 1, 1), ms(2024, 1, 28), "20", updated="2", fetched=feb),
    ]
    return projects, rows, contracts


def test_store_equals_current_versions_and_is_rerunnable(spark, scratch):
    lists = lists_from_rows(spark, *history_rows())
    got = upsert_lists(spark, lists, f"{scratch}/store")
    want = {("phases", "a", 300), ("phases", "b", 60), ("phases", "c", 70),
            ("projects", "P1", 1), ("projects", "P2", 1), ("contracts", "k", 2)}
    assert {tuple(r) for r in got.collect()} == want
    # a second run finds every batch applied and changes nothing
    again = upsert_lists(spark, lists, f"{scratch}/store")
    assert {tuple(r) for r in again.collect()} == want


def test_store_resumes_and_reapplies_idempotently(spark, scratch):
    _, rows, _ = history_rows()
    df = spark.createDataFrame(rows, schemas.PHASE_TASK)
    store = TaskStore(spark, f"{scratch}/phases", schemas.PHASE_TASK)
    # stop after the first month, then resume
    store.run(df.where(F.col("fetched_at") < F.lit(dt.datetime(2024, 2, 1, tzinfo=UTC))))
    assert [n.split("_")[1] for n in store.applied()] == ["2024-01"]
    last = store.run(df)
    assert [n.split("_")[1] for n in store.applied()] == ["2024-01", "2024-02", "2024-03"]
    final = {(r.id, r.version_ms) for r in store.read(last).collect()}
    assert final == {("a", 300), ("b", 60), ("c", 70)}
    # applying March again on top of the final store changes nothing
    march = df.where(F.col("fetched_at") >= F.lit(dt.datetime(2024, 3, 1, tzinfo=UTC)))
    shuffled = march.orderBy(F.rand(5))
    store.apply("2024-03-again", shuffled)
    assert {(r.id, r.version_ms) for r in store.read("2024-03-again").collect()} == final


def test_store_takes_rows_that_arrive_in_applied_months(spark, scratch):
    _, rows, _ = history_rows()
    january, december = dt.datetime(2024, 1, 9, tzinfo=UTC), dt.datetime(2023, 12, 9, tzinfo=UTC)
    store = TaskStore(spark, f"{scratch}/phases", schemas.PHASE_TASK)
    store.run(spark.createDataFrame(rows, schemas.PHASE_TASK))
    late = [
        phase("a", ["P1"], None, None, 1, updated="400", fetched=january),
        phase("d", ["P1"], None, None, 1, updated="5", fetched=january),
        phase("e", ["P1"], None, None, 1, updated="6", fetched=december),
        phase("b", ["P1"], None, None, 1, updated="40", fetched=december),
    ]
    last = store.run(spark.createDataFrame([*rows, *late], schemas.PHASE_TASK))
    assert {(r.id, r.version_ms) for r in store.read(last).collect()} == {("a", 400), ("b", 60), ("c", 70), ("d", 5), ("e", 6)}
    assert store.run(spark.createDataFrame([*rows, *late], schemas.PHASE_TASK)) == last


@pytest.mark.parametrize("writes", [1, 4, 10])
def test_stopped_refresh_leaves_the_published_run_whole(spark, scratch, monkeypatch, writes):
    from loadgrid.plans import refresh

    projects, phases, contracts = golden_rows()
    out = f"{scratch}/planning"
    planning_refresh(spark, lists_from_rows(spark, projects, phases, contracts), out, "golden")
    before = {name: sorted(read_published(spark, out, name).collect(), key=str) for name in refresh.OUTPUTS}
    left = [writes]

    def stopping(write):
        def stops(*args):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            return write(*args)

        return stops

    # The last write is that of the pointer.
    for step in ("write_output", "point_to"):
        monkeypatch.setattr(refresh, step, stopping(getattr(refresh, step)))
    with pytest.raises(RuntimeError, match="stopped"):
        planning_refresh(spark, lists_from_rows(spark, projects[:1], phases[:2], contracts), out, "golden")
    assert before == {name: sorted(read_published(spark, out, name).collect(), key=str) for name in refresh.OUTPUTS}


def test_refresh_publishes_and_reruns(spark, scratch):
    lists = lists_from_rows(spark, *golden_rows())
    out = f"{scratch}/planning"
    first = sorted(planning_refresh(spark, lists, out, "golden").collect())
    second = sorted(planning_refresh(spark, lists, out, "golden").collect())
    assert first == second
    run = PlanningRun(spark, lists)
    assert sorted(in_period(run.load_vs_capacity, run.config.period).collect()) == first
    assert read_published(spark, out, "work_load").count() == 317
    assert read_published(spark, out, "phases").count() == 8
    assert read_published(spark, out, "rejected_tasks").count() == 0


def _write_months(spark, rows, schema, folder):
    df = spark.createDataFrame(rows, schema)
    months = sorted({r["fetched_at"].strftime("%Y-%m") for r in rows})
    for m in months:
        part = df.where(F.date_format("fetched_at", "yyyy-MM") == m)
        part.coalesce(1).write.parquet(os.path.join(folder, f"month={m}"))
        time.sleep(0.05)
    return os.path.join(folder, "month=*", "*.parquet")


def test_missing_store_reads_empty(spark, scratch):
    store = TaskStore(spark, f"{scratch}/none", schemas.PHASE_TASK)
    assert store.applied() == []
    assert store.read(None).count() == 0
    assert store.read("2024-01").count() == 0
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/none/versions").count()


def test_a_batch_that_is_tried_again_counts_once(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id string, n int")
    schema = rows("a").schema
    assert sinks.read_log(spark, f"{scratch}/log", schema).count() == 0
    for ids, batch in ((("a", "b"), 0), (("c", "a"), 12), (("c", "a"), 12)):
        sinks.append_batch(rows(*ids), f"{scratch}/log", batch)
    found = sinks.latest(sinks.read_log(spark, f"{scratch}/log", schema), ["id"])
    assert sorted(map(tuple, found.collect())) == [("a", 1), ("b", 1), ("c", 0)]


def test_stopped_store_batch_is_applied_again(spark, scratch, monkeypatch):
    from loadgrid.plans import upsert

    lists = lists_from_rows(spark, *history_rows())
    whole = sorted(upsert_lists(spark, lists, f"{scratch}/whole").collect())
    left, point = [1], upsert.point_to

    def stops(*args):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        point(*args)

    monkeypatch.setattr(upsert, "point_to", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert_lists(spark, lists, f"{scratch}/store")
    monkeypatch.setattr(upsert, "point_to", point)
    assert sorted(upsert_lists(spark, lists, f"{scratch}/store").collect()) == whole


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "month=*", "*.parquet"))


def test_a_project_that_stays_valid_leaves_its_phases_alone(spark):
    # Invented records: P1 only gets another valid priority, P2 loses its own, P3 arrives after its phase.
    record = lambda batch, name, i, priority=None, project=None: (name, i, batch, [], priority, None, None, None, project, batch)
    log = spark.createDataFrame(
        [record(0, "projects", "P1", "high"), record(0, "projects", "P2", "high"), record(0, "phases", "a", project="P1"),
         record(0, "phases", "b", project="P2"), record(0, "phases", "c", project="P3"),
         record(1, "projects", "P1", "low"), record(1, "projects", "P2", "soon"), record(1, "projects", "P3")],
        T.StructType([*stream_rejections.RECORD.fields, T.StructField("batch", T.LongType())]),
    )
    got = {(r.list, r.id): r.reasons for r in stream_rejections.affected_reasons(log, 1).collect()}
    assert got == {("projects", "P1"): [], ("projects", "P2"): [], ("projects", "P3"): [],
                   ("phases", "b"): ["bad_priority"], ("phases", "c"): ["bad_priority"]}
