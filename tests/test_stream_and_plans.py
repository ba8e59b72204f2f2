"""The audit stream against the batch audit, with restarts, and checks on physical plans."""

from __future__ import annotations

import datetime as dt

import pytest
import support as S
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from estatepulse.plans import arrivals, kpi, mart, validation
from estatepulse.sources.audit_store import AUDIT_SCHEMA, AuditStore
from estatepulse.streaming import arrival_audit as stream


def run_audit(spark, landing, schema, read_inventory, root):
    write_batch = stream.audit_batch_writer(read_inventory, f"{root}/audit")
    stream.start_audit_stream(stream.notice_stream(spark, f"{landing}/*", schema), write_batch, f"{root}/ckpt").awaitTermination()


def sorted_rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_stream_stopped_in_mid_batch_equals_batch(spark, tmp_path, monkeypatch, data):
    folder = S.data_dir(data)
    notices = arrivals.notices(spark, folder)
    slices = notices.repartitionByRange(3, "received_at", "delivery_id").withColumn("_slice", F.spark_partition_id())
    staged, landing = str(tmp_path / "staged"), str(tmp_path / "landing")
    slices.write.partitionBy("_slice").parquet(staged)
    store_state = AuditStore._store_state
    for i in sorted(r._slice for r in spark.read.parquet(staged).select("_slice").distinct().collect()):
        spark.read.parquet(f"{staged}/_slice={i}").write.parquet(f"{landing}/slice={i}")

        def stop(self, state):
            raise RuntimeError("stopped before the batch's state is stored")

        args = spark, landing, notices.schema, lambda session: arrivals.inventory(session, folder), str(tmp_path)
        before = sorted_rows(stream.read_audit_table(spark, f"{tmp_path}/audit"))
        monkeypatch.setattr(AuditStore, "_store_state", stop)
        with pytest.raises(StreamingQueryException):
            run_audit(*args)
        assert sorted_rows(stream.read_audit_table(spark, f"{tmp_path}/audit")) == before
        monkeypatch.setattr(AuditStore, "_store_state", store_state)
        run_audit(*args)
    got = stream.read_audit_table(spark, f"{tmp_path}/audit")
    assert sorted_rows(got) == sorted_rows(arrivals.arrival_audit(spark, folder), got.columns)

    counted = stream.files_audited(spark, f"{tmp_path}/audit")
    assert counted.count() == notices.count()
    accepted = arrivals.arrival_classify(spark, folder).filter("status = 'accepted'").count()
    assert counted.agg(F.sum("files_audited")).first()[0] == accepted
    totals = counted.groupBy("batch_id").agg(F.sum("files_audited").alias("n"), F.max("batch_files_audited").alias("total"))
    assert totals.filter("n != total").isEmpty()


def test_stream_sees_objects_stored_after_its_start(spark, tmp_path):
    """Notices and objects here are made up for the test."""
    record = ("aws:s3", "ObjectCreated:Put", (("raw-extracts",), ("raw/late.csv", None, "e1")))
    schema = (
        "delivery_id long, received_at timestamp, Records array<struct<eventSource string, eventName string, "
        "s3 struct<bucket struct<name string>, object struct<key string, versionId string, eTag string>>>>"
    )
    stored = "bucket string, object_key string, version_id string, etag string, size_bytes long, content_type string, is_latest boolean, last_modified timestamp"
    landing, inventory = str(tmp_path / "landing"), str(tmp_path / "inventory")
    now = dt.datetime(2026, 3, 1)
    frames = [spark.createDataFrame([(n, now, [record])], schema) for n in (1, 2)]
    spark.createDataFrame([], stored).write.parquet(inventory)
    args = spark, landing, frames[0].schema, lambda session: session.read.schema(stored).parquet(inventory), str(tmp_path)
    frames[0].write.parquet(f"{landing}/a")
    run_audit(*args)
    assert stream.read_audit_table(spark, f"{tmp_path}/audit").isEmpty()
    row = ("raw-extracts", "raw/late.csv", None, "e1", 5, "text/csv", True, now)
    spark.createDataFrame([row], stored).write.mode("append").parquet(inventory)
    frames[1].write.parquet(f"{landing}/b")
    run_audit(*args)
    assert stream.read_audit_table(spark, f"{tmp_path}/audit").count() == 1
    counted = stream.files_audited(spark, f"{tmp_path}/audit").select("delivery_id", "files_audited")
    assert sorted_rows(counted) == [(1, 0), (2, 1)]


def test_audit_store_replaces_rows_in_place(spark, tmp_path):
    store = AuditStore(spark, str(tmp_path / "audit"), n_buckets=4)
    row = lambda key, size: (key, "b", f"raw/{key}.csv", size, "text/csv", None, "e", "accepted")
    none = spark.createDataFrame([], "delivery_id long, files_audited long")
    batch = lambda *rows: spark.createDataFrame(rows, AUDIT_SCHEMA)
    store.store_batch(0, batch(*[row(f"k{i}", 1) for i in range(20)]), none)
    first = store.state()
    store.store_batch(1, batch(row("k3", 1)), none)
    assert store.state().written_by == first.written_by
    store.store_batch(2, batch(row("k3", 2), row("new", 1)), none)
    assert 1 <= sum(batch_id == 2 for batch_id in store.state().written_by.values()) <= 2
    store.store_batch(2, batch(row("k3", 9)), none)
    sizes = {r.audit_key: r.size_bytes for r in store.read().collect()}
    assert sizes == {f"k{i}": 1 for i in range(20)} | {"k3": 2, "new": 1}
    assert store.read().count() == 21


def physical_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [validation.table_summary, validation.quarantine_split, kpi.kpi_table, mart.occupancy_rank, arrivals.arrival_audit],
)
def test_plans_stay_on_the_jvm_without_cross_joins(spark, query):
    plan = physical_plan(query(spark, S.data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, tmp_path):
    from estatepulse.operators.mart import monthly_energy
    from estatepulse.sources import curated

    path = str(tmp_path / "curated")
    curated.write_curated(kpi.kpi_table(spark, S.data_dir("sf0.001")), path)
    plan = physical_plan(monthly_energy(curated.read_curated(spark, path)))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "energy_kwh" in schema and "occupied_units" not in schema and "property_id" not in schema

    audit_plan = physical_plan(arrivals.arrival_filter(spark, S.data_dir("sf0.001")))
    schema = [line for line in audit_plan.splitlines() if "arrival_notices" in line][0]
    assert "received_at" not in schema
