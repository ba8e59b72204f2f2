"""KPI jobs: accepted source rows → checked, month-partitioned curated table.

The public ``(spark, data_dir)`` functions validate the raw extracts of
``data_dir`` and return one stage of the KPI computation, or run the whole job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.operators import checks
from estatepulse.operators import kpis as K
from estatepulse.operators.quality import accepted_tables, validate_partial
from estatepulse.plans.validation import raw_extracts
from estatepulse.schema import DEFAULT_PERIOD, Period
from estatepulse.session import new_run_folder, written_tables
from estatepulse.sources import curated
from estatepulse.sources.extracts import load_extracts

KPI_TABLES = ["properties", "units", "leases", "work_orders", "meter_readings"]


@dataclass
class Accepted:
    properties: DataFrame
    units: DataFrame
    leases: DataFrame
    work_orders: DataFrame
    meter_readings: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in KPI_TABLES}


def accepted(spark: SparkSession, data_dir: str, tables=None, period: Period = DEFAULT_PERIOD) -> Accepted:
    """Accepted rows of ``tables`` (and their parents), validated and stored once.

    The KPI stages start from storage instead of repeating the validation for every use of a table.
    """
    return accepted_from(spark, raw_extracts(spark, data_dir), tables, period)


def accepted_from(spark: SparkSession, raw: dict[str, DataFrame], tables=None, period: Period = DEFAULT_PERIOD) -> Accepted:
    """Like ``accepted``, for raw tables at hand."""
    found = accepted_tables(raw, tables or KPI_TABLES, written_tables(spark, "accepted"), period)
    return Accepted(**{name: found.get(name) for name in KPI_TABLES})


def compute_kpis(acc: Accepted, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return K.property_month_kpis(
        acc.properties, acc.units, acc.leases, acc.work_orders, acc.meter_readings, period
    )


def run_kpi_job(acc: Accepted, curated_path: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Checks the accepted tables, computes and checks the KPIs, then replaces the curated table.

    The rows are stored apart until they pass, so a failed check leaves the
    earlier table as it was.
    """
    spark = acc.properties.sparkSession
    checks.require_unique_ids(acc.as_dict())
    checks.require_empty(K.snapshot_overlaps(acc.units, acc.leases, period), "two leases cover one unit-month")
    kpis = written_tables(spark, "kpis")(compute_kpis(acc, period), "property_month_kpis")
    checks.require_passed(checks.check_kpi_output(kpis, acc.properties, period), "KPI output check")
    curated.write_curated(kpis, curated_path)
    return curated.read_curated(spark, curated_path)


# --- registered stages ------------------------------------------------------------


def property_month_kpis(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD,
                        curated_path: str | None = None) -> DataFrame:
    """The KPI job: validate, check, compute, write by month; returns the stored table."""
    path = curated_path or new_run_folder(spark, "curated") + "/property_month_kpis"
    return run_kpi_job(accepted(spark, data_dir, period=period), path, period)


def kpi_table(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The KPI rows as a lazy plan, without checks or writes."""
    return compute_kpis(accepted(spark, data_dir, period=period), period)


def entity_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir, ["properties", "units"])
    return K.entity_month_spine(acc.properties, acc.units)


def lease_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir, ["leases"])
    return K.lease_snapshot(acc.units, acc.leases)


def attach_property_month(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir, ["work_orders", "meter_readings"])
    return K.attach_property_month(acc.units, acc.work_orders, acc.meter_readings)


def occupancy_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir, ["leases"])
    return K.occupancy_rent(K.lease_snapshot(acc.units, acc.leases))


def maintenance_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir, ["work_orders"])
    return K.maintenance_sla(acc.units, acc.work_orders)


def energy_by_property_month(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir, ["meter_readings"])
    return K.energy_by_property_month(acc.units, acc.meter_readings)


def property_area(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir, ["units"])
    return K.property_area(acc.units)


def join_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir)
    return K.join_kpis(
        acc.properties,
        K.occupancy_rent(K.lease_snapshot(acc.units, acc.leases)),
        K.maintenance_sla(acc.units, acc.work_orders),
        K.energy_by_property_month(acc.units, acc.meter_readings),
        K.property_area(acc.units),
    )


def kpi_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_table(spark, data_dir).select(
        "property_id", "month", "occupancy_rate", "sla_compliance_rate", "energy_intensity_kwh_sqm"
    )


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months of this run's KPI rows; every accepted property has one row per period month."""
    run = validate_partial(raw_extracts(spark, data_dir, ["properties"]), ["properties"])
    return K.with_period_months(run.accepted("properties"), DEFAULT_PERIOD).select("month").distinct()


def missing_readings(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Accepted units and period months that no accepted reading covers."""
    raw = raw_extracts(spark, data_dir, ["properties", "units", "meter_readings"])
    run = validate_partial(raw, ["meter_readings"], period=period, materialize=written_tables(spark, "ledgers"))
    return K.missing_readings(run.accepted("units"), run.readings_by_unit_month(), period)


def maintenance_backlog(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Work orders that came in, were closed and were waiting at each month's end."""
    acc = accepted(spark, data_dir, ["work_orders"], period)
    return K.maintenance_backlog(acc.properties, acc.units, acc.work_orders, period)


def vacancy_periods(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """When each active unit stood empty, also between month ends."""
    acc = accepted(spark, data_dir, ["leases"], period)
    return K.vacancy_periods(acc.units, acc.leases, period)


def check_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-months of active accepted units covered by two or more candidate leases.

    Candidates are raw leases of such units whose start parses and whose end is
    blank or parses, before any other lease rule.
    """
    from estatepulse.functions.parsing import parse_date
    from estatepulse.functions.text import strip_text

    acc = accepted(spark, data_dir, ["units"])
    raw = load_extracts(spark, data_dir, "parquet", ["leases"])["leases"]
    end_text = strip_text("end_date")
    candidates = raw.select(
        strip_text("unit_id").alias("unit_id"),
        strip_text("lease_id").alias("lease_id"),
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        end_text.alias("_end_text"),
    ).filter(F.col("start_date").isNotNull() & ((F.col("_end_text") == "") | F.col("end_date").isNotNull()))
    return K.snapshot_overlaps(acc.units, candidates.withColumn("monthly_rent_usd", F.lit(0.0)))


def check_kpi_output(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = accepted(spark, data_dir)
    return checks.check_kpi_output(compute_kpis(acc), acc.properties)


# --- curated dataset --------------------------------------------------------------


def partitioned_kpi_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the KPI rows twice by month and returns what the folder holds."""
    path = new_run_folder(spark, "curated") + "/property_month_kpis"
    kpis = written_tables(spark, "kpis")(kpi_table(spark, data_dir), "property_month_kpis")
    curated.write_curated(kpis, path)
    curated.write_curated(kpis, path)
    return curated.read_curated(spark, path)


def curated_scan(spark: SparkSession, data_dir: str, first_month: dt.date | None = None,
                 last_month: dt.date | None = None) -> DataFrame:
    path = new_run_folder(spark, "curated") + "/property_month_kpis"
    curated.write_curated(kpi_table(spark, data_dir), path)
    return curated.read_curated(spark, path, first_month, last_month).select(
        "property_id", "month", "total_units", "occupied_units", "earned_monthly_rent_usd", "energy_kwh",
        "occupancy_rate",
    )


def catalog_register(spark: SparkSession, data_dir: str, table: str = "property_month_kpis") -> DataFrame:
    """Registers the curated dataset as a month-partitioned table; rows per registered month."""
    path = new_run_folder(spark, "curated") + "/property_month_kpis"
    curated.write_curated(kpi_table(spark, data_dir), path)
    curated.register_catalog_table(spark, table, path)
    curated.register_catalog_table(spark, table, path)
    return spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


# --- reports on the curated table -------------------------------------------------


def top_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    from estatepulse.operators.mart import top_occupancy as top

    return top(kpi_table(spark, data_dir))


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    from estatepulse.operators.mart import monthly_energy as energy

    return energy(kpi_table(spark, data_dir))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and kWh per month of the curated dataset as read back from its month folders."""
    from estatepulse.operators.mart import monthly_coverage as coverage

    path = new_run_folder(spark, "curated") + "/property_month_kpis"
    curated.write_curated(kpi_table(spark, data_dir), path)
    return coverage(curated.read_curated(spark, path))
