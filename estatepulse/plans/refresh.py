"""Whole-run jobs: the full refresh from raw extracts to reports, and the incremental KPI refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.operators import checks
from estatepulse.operators import kpis as K
from estatepulse.operators import mart as M
from estatepulse.operators.quality import validate
from estatepulse.plans import kpi, mart
from estatepulse.plans.ingest import ingest
from estatepulse.plans.validation import require_all_rows_written
from estatepulse.schema import DEFAULT_PERIOD, Period
from estatepulse.session import new_run_folder, new_run_id, written_tables
from estatepulse.sources import curated
from estatepulse.sources.mart_store import MartStore
from estatepulse.sources.staging import read_staging, write_validation_outputs


def full_refresh(spark: SparkSession, data_dir: str, output_root: str | None = None,
                 period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Raw extracts → quality → KPIs → mart → reconciliation → report files, in one application.

    Stages hand over through written tables (staging, curated, mart), which cuts
    lineage between them. Returns the rows written per report file.
    """
    root = output_root or new_run_folder(spark, "refresh")
    raw, _manifest = ingest(spark, data_dir, f"{root}/manifest")
    run = validate(raw, new_run_id(), period, materialize=written_tables(spark, "ledgers"))
    write_validation_outputs(run, f"{root}/quality")
    require_all_rows_written(run.raw, f"{root}/quality")
    staged = kpi.Accepted(
        **{name: read_staging(spark, f"{root}/quality", name) for name in kpi.KPI_TABLES}
    )
    kpis = kpi.run_kpi_job(staged, f"{root}/curated/property_month_kpis", period)
    store = MartStore(spark, f"{root}/mart")
    loaded = mart.run_load(spark, mart.current_mart(store, data_dir), staged.properties, kpis, store)
    reconciliation = M.reconcile_rows(kpis, loaded.facts, period)
    # Mart keys of properties absent from this run stay in the mart; every curated
    # row must be in the mart and agree, except intensity derived from rounded amounts.
    intensity_only = F.col("differing_columns") == F.array(F.lit("energy_intensity_kwh_sqm"))
    unexplained = reconciliation.filter(F.col("in_curated") & ~F.col("matches") & ~(F.col("in_mart") & intensity_only))
    checks.require_empty(unexplained, "curated and mart rows disagree")
    return mart.export_reports(spark, loaded, f"{root}/reports", period)


# --- incremental refresh --------------------------------------------------------------


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows present on one side only, each once; both sides are shuffled once."""
    sides = before.withColumn("_side", F.lit(0)).unionByName(after.withColumn("_side", F.lit(1)))
    seen = sides.groupBy(before.columns).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
    return seen.filter("_first = _last").select(before.columns)


def touched_property_months(before: kpi.Accepted, after: kpi.Accepted, period: Period) -> DataFrame:
    """(property_id, month) pairs of the period whose KPI inputs differ between two accepted sets."""
    months = K.period_months(period)
    unit_property = (
        before.units.select("unit_id", "property_id").unionByName(after.units.select("unit_id", "property_id")).distinct()
    )
    whole_property = (
        changed_rows(before.properties, after.properties).select("property_id")
        .unionByName(changed_rows(before.units, after.units).select("property_id"))
        .select("property_id", F.explode(months).alias("month"))
    )
    leases = K.lease_months(changed_rows(before.leases, after.leases), period).select("unit_id", "month")
    orders = changed_rows(before.work_orders, after.work_orders).select(
        "unit_id", F.trunc("opened_date", "month").alias("month")
    )
    readings = changed_rows(before.meter_readings, after.meter_readings).select(
        "unit_id", F.trunc("reading_month", "month").alias("month")
    )
    by_unit = leases.unionByName(orders).unionByName(readings).join(unit_property, "unit_id").select(
        "property_id", "month"
    )
    in_period = F.col("month").between(F.lit(period.first_month), F.lit(period.last_month))
    return whole_property.unionByName(by_unit).filter(in_period).distinct()


def restrict(acc: kpi.Accepted, properties: DataFrame) -> kpi.Accepted:
    """Accepted rows belonging to the given properties only."""
    units = acc.units.join(properties, "property_id", "left_semi")
    unit_ids = units.select("unit_id")
    return kpi.Accepted(
        acc.properties.join(properties, "property_id", "left_semi"),
        units,
        acc.leases.join(unit_ids, "unit_id", "left_semi"),
        acc.work_orders.join(unit_ids, "unit_id", "left_semi"),
        acc.meter_readings.join(unit_ids, "unit_id", "left_semi"),
    )


def incremental_refresh(before: kpi.Accepted, after: kpi.Accepted, curated_path: str,
                        period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Recomputes only touched property-months, rewrites only their month folders.

    KPIs of a property depend on that property's rows alone, so the touched
    properties' rows are filtered out of the accepted tables and recomputed; rows
    of untouched keys are kept from the stored table.
    """
    spark = after.properties.sparkSession
    scratch = written_tables(spark, "incremental")
    touched = scratch(touched_property_months(before, after, period), "touched")
    stored = curated.read_curated(spark, curated_path)
    affected = touched.select("property_id").distinct()
    fresh = kpi.compute_kpis(restrict(after, affected), period).join(touched, ["property_id", "month"], "left_semi")
    months = touched.select("month").distinct()
    rewritten = (
        stored.join(months, "month", "left_semi")
        .join(touched, ["property_id", "month"], "left_anti")
        .unionByName(fresh)
    )
    # Stored before the month folders are replaced, since it reads some of them.
    rewritten = scratch(rewritten, "rewritten")
    emptied = months.intersect(stored.select("month")).subtract(rewritten.select("month"))
    # Listed before the stored table changes; dynamic overwriting leaves months without new rows alone.
    emptied = scratch(emptied, "emptied")
    curated.overwrite_months(rewritten, curated_path)
    curated.empty_months(emptied, curated_path)
    return curated.read_curated(spark, curated_path)


def incremental_kpi_refresh_from(spark: SparkSession, earlier: dict[str, DataFrame],
                                 combined: dict[str, DataFrame], period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Runs the earlier batch fully, then refreshes incrementally with the combined batches."""
    before = kpi.accepted_from(spark, earlier, period=period)
    after = kpi.accepted_from(spark, combined, period=period)
    path = new_run_folder(spark, "curated") + "/property_month_kpis"
    curated.write_curated(kpi.compute_kpis(before, period), path)
    return incremental_refresh(before, after, path, period)


def union_batches(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: reduce(lambda a, b: a.unionByName(b), [earlier[name], later[name]]) for name in earlier}
