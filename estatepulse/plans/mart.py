"""Mart jobs: merge this run's KPIs into the existing mart, check it, publish it, report on it.

The folder passed as ``data_dir`` holds the raw extracts and the mart state an
earlier load left (``mart_properties`` and ``mart_facts``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.operators import mart as M
from estatepulse.plans import kpi
from estatepulse.schema import DEFAULT_PERIOD, Period
from estatepulse.session import new_run_folder, written_tables
from estatepulse.sources.mart_store import MartStore

BACKFILL_SPAN = Period(dt.date(2025, 12, 1), dt.date(2026, 7, 31))


@dataclass
class Mart:
    dim_property: DataFrame
    dim_month: DataFrame
    facts: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"dim_property": self.dim_property, "dim_month": self.dim_month, "fact_property_month": self.facts}


def existing_mart(spark: SparkSession, data_dir: str) -> Mart:
    """The mart as an earlier load left it; its month dimension is the months of its facts."""
    props = spark.read.parquet(f"{data_dir}/mart_properties.parquet").select("property_id", "property_name", "city")
    facts = spark.read.parquet(f"{data_dir}/mart_facts.parquet").select(*M.FACT_COLUMNS)
    return Mart(props, facts.select("month").distinct(), facts)


def current_mart(store: MartStore, data_dir: str) -> Mart:
    """The mart that the next load starts from: the one published last, else the one in ``data_dir``."""
    version = store.current_version()
    if version is None:
        return existing_mart(store.spark, data_dir)
    return Mart(*(store.read(name, version) for name in ("dim_property", "dim_month", "fact_property_month")))


def merge(target: Mart, accepted_properties: DataFrame, kpis: DataFrame) -> Mart:
    """Properties first, then months, then facts; keys absent from this run stay."""
    stage = M.conform_fact(kpis)
    return Mart(
        M.upsert_dim_property(target.dim_property, accepted_properties),
        M.insert_new_months(target.dim_month, stage.select("month").distinct()),
        M.upsert_fact(target.facts, stage),
    )


def merged_mart(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> Mart:
    """The merged mart as a lazy plan (no writes, no checks)."""
    acc = kpi.accepted(spark, data_dir, period=period)
    return merge(existing_mart(spark, data_dir), acc.properties, kpi.compute_kpis(acc, period))


def stored_inputs(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD):
    """Accepted rows and this run's KPI rows, each computed once and written to the shared folder."""
    acc = kpi.accepted(spark, data_dir, period=period)
    kpis = written_tables(spark, "kpis")(kpi.compute_kpis(acc, period), "property_month_kpis")
    return acc, kpis


def staged_mart(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> Mart:
    """This run's merged mart written as an unpublished version and read back."""
    acc, kpis = stored_inputs(spark, data_dir, period)
    store = MartStore(spark, new_run_folder(spark, "mart"))
    version = store.stage(merge(existing_mart(spark, data_dir), acc.properties, kpis).as_dict())
    return Mart(*(store.read(name, version) for name in ("dim_property", "dim_month", "fact_property_month")))


def published_mart(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> Mart:
    """Runs the mart load (merge, check, publish) and returns the published tables.

    Reports read the published mart, as they would after a scheduled load.
    """
    acc, kpis = stored_inputs(spark, data_dir, period)
    store = MartStore(spark, new_run_folder(spark, "mart"))
    return run_load(spark, existing_mart(spark, data_dir), acc.properties, kpis, store)


def run_load(spark: SparkSession, target: Mart, accepted_properties: DataFrame, kpis: DataFrame,
             store: MartStore) -> Mart:
    """Merges, writes a new version, checks every constraint on it and only then publishes it."""
    M.require_unique_stage(M.conform_fact(kpis))
    merged = merge(target, accepted_properties, kpis)
    version = store.stage(merged.as_dict())
    written = Mart(*(store.read(name, version) for name in ("dim_property", "dim_month", "fact_property_month")))
    broken = (
        M.check_mart_constraints(written.dim_property, written.dim_month, written.facts)
        .filter(F.col("violations") > 0)
        .collect()
    )
    if broken:
        raise M.MergeRefused(f"mart constraints violated, nothing published: {[r.asDict() for r in broken]}")
    store.publish(version)
    return written


# --- registered queries -----------------------------------------------------------------


def load_mart(spark: SparkSession, data_dir: str, mart_root: str | None = None,
              period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The mart load job; returns the published fact table.

    Loads into one ``mart_root`` build on each other: each starts from what the last one published.
    """
    store = MartStore(spark, mart_root or new_run_folder(spark, "mart"))
    acc = kpi.accepted(spark, data_dir, period=period)
    kpis = kpi.run_kpi_job(acc, new_run_folder(spark, "curated") + "/property_month_kpis", period)
    return run_load(spark, current_mart(store, data_dir), acc.properties, kpis, store).facts


def mart_backfill(spark: SparkSession, data_dir: str, span: Period = BACKFILL_SPAN, mart_root: str | None = None) -> DataFrame:
    """Loads the mart month by month, oldest first, each load on top of the one published before it.

    The extracts are validated once for the whole span. A month's load reads only the
    orders and readings of that month, so its cost doesn't grow with the span. A load
    that breaks a constraint ends the job; the months before it stay published.
    """
    store = MartStore(spark, mart_root or new_run_folder(spark, "mart"))
    acc = kpi.accepted(spark, data_dir, period=span)
    for month in span.months():
        of_month = replace(
            acc,
            work_orders=acc.work_orders.filter(F.col("opened_date").between(F.lit(month.start), F.lit(month.end))),
            meter_readings=acc.meter_readings.filter(F.col("reading_month").between(F.lit(month.start), F.lit(month.end))),
        )
        kpis = written_tables(spark, "kpis")(kpi.compute_kpis(of_month, month), "property_month_kpis")
        run_load(spark, current_mart(store, data_dir), acc.properties, kpis, store)
    return current_mart(store, data_dir).facts


def conform_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.conform_fact(kpi.kpi_table(spark, data_dir))


def upsert_dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = kpi.accepted(spark, data_dir, ["properties"])
    return M.upsert_dim_property(existing_mart(spark, data_dir).dim_property, acc.properties)


def insert_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.insert_new_months(existing_mart(spark, data_dir).dim_month, kpi.dim_month(spark, data_dir))


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = M.conform_fact(stored_inputs(spark, data_dir)[1])
    M.require_unique_stage(stage)
    return M.upsert_fact(existing_mart(spark, data_dir).facts, stage)


def check_mart_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = staged_mart(spark, data_dir)
    return M.check_mart_constraints(merged.dim_property, merged.dim_month, merged.facts)


def portfolio_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.portfolio_dashboard(published_mart(spark, data_dir).facts)


def occupancy_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    published = published_mart(spark, data_dir)
    return M.occupancy_rank(published.facts, published.dim_property)


def rent_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    published = published_mart(spark, data_dir)
    return M.rent_by_city(published.facts, published.dim_property)


def sla_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sla_by_property(published_mart(spark, data_dir).facts)


def energy_above_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.energy_above_portfolio(published_mart(spark, data_dir).facts)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dashboard_report(published_mart(spark, data_dir).facts)


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What this run's load adds to the mart or restates there."""
    return M.restatements(existing_mart(spark, data_dir).facts, published_mart(spark, data_dir).facts)


def property_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.property_trends(published_mart(spark, data_dir).facts)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, kpis = stored_inputs(spark, data_dir)
    merged = merge(existing_mart(spark, data_dir), acc.properties, kpis)
    return M.reconcile_rows(kpis, merged.facts)


def reconcile_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, kpis = stored_inputs(spark, data_dir)
    merged = merge(existing_mart(spark, data_dir), acc.properties, kpis)
    return M.reconcile_monthly_energy(kpis, merged.facts)


REPORTS = (
    "occupancy_rank",
    "rent_by_city",
    "sla_by_property",
    "energy_above_portfolio",
    "dashboard_report",
    "check_mart_constraints",
)


def build_reports(mart: Mart, period: Period = DEFAULT_PERIOD) -> dict[str, DataFrame]:
    return {
        "occupancy_rank": M.occupancy_rank(mart.facts, mart.dim_property, period),
        "rent_by_city": M.rent_by_city(mart.facts, mart.dim_property, period),
        "sla_by_property": M.sla_by_property(mart.facts, period),
        "energy_above_portfolio": M.energy_above_portfolio(mart.facts, period),
        "dashboard_report": M.dashboard_report(mart.facts, period),
        "check_mart_constraints": M.check_mart_constraints(mart.dim_property, mart.dim_month, mart.facts).orderBy(
            "table_name", "constraint_type"
        ),
    }


def export_reports(spark: SparkSession, mart: Mart, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Writes each report as one headed CSV in report order; returns data rows per written file."""
    from functools import reduce

    from estatepulse.sources.reports import read_report, write_report

    written = []
    for name, report in build_reports(mart, period).items():
        path = f"{folder}/{name}"
        write_report(report, path)
        written.append(
            read_report(spark, path).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("report_name"), "row_count"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), written)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "reports")
    return export_reports(spark, published_mart(spark, data_dir), folder)
