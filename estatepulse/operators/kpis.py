"""Monthly property KPIs from accepted (typed) source rows.

Every fact source is aggregated to (property, month) on its own before the
sources meet, so no source can multiply another. Month grids and lease
coverage are built with ``explode(sequence(...))`` over the reporting months,
whose number is fixed by the period, so there is no cross join and no range
join: a lease becomes the period months whose last day it covers, and the
snapshot is an equi-join on (unit, month).

Amounts are added exactly (``functions.exact_sum``), so the same rows give the same
digits however they are partitioned. Orders and readings are summed per (unit, month) first, which bounds the rows of
even the busiest unit by the number of months before they are joined to units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatepulse.functions.exact_sum import scale_of, total, whole_of
from estatepulse.functions.sla import is_sla_compliant
from estatepulse.schema import DEFAULT_PERIOD, Period

OPEN_END = dt.date(9999, 12, 31)

COUNT_COLUMNS = (
    "total_units",
    "occupied_units",
    "resolved_orders",
    "sla_eligible_orders",
    "sla_compliant_orders",
    "sla_noncompliant_orders",
    "missing_response_orders",
    "open_orders",
)
KPI_COLUMNS = (
    "property_id",
    "month",
    "total_units",
    "occupied_units",
    "earned_monthly_rent_usd",
    "resolved_orders",
    "sla_eligible_orders",
    "sla_compliant_orders",
    "sla_noncompliant_orders",
    "missing_response_orders",
    "open_orders",
    "energy_kwh",
    "floor_area_sqm",
    "occupancy_rate",
    "sla_compliance_rate",
    "energy_intensity_kwh_sqm",
)


def period_months(period: Period) -> Column:
    """Array of the first days of the period months."""
    return F.sequence(F.lit(period.first_month), F.lit(period.last_month), F.expr("INTERVAL 1 MONTH"))


def month_calendar(spark: SparkSession, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per reporting month: ``month`` (first day) and ``month_end`` (last day)."""
    return (
        spark.range(1)
        .select(F.explode(period_months(period)).alias("month"))
        .withColumn("month_end", F.last_day("month"))
    )


def with_period_months(df: DataFrame, period: Period) -> DataFrame:
    """Repeats each row once per period month, adding ``month`` and ``month_end``."""
    return df.withColumn("month", F.explode(period_months(period))).withColumn("month_end", F.last_day("month"))


def entity_month_spine(properties: DataFrame, units: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Active units by month (grain 'unit') and accepted properties by month (grain 'property')."""
    unit_grid = with_period_months(
        units.filter(F.col("active") == 1).select(
            F.lit("unit").alias("grain"), F.col("unit_id").alias("entity_id"), "property_id"
        ),
        period,
    )
    property_grid = with_period_months(
        properties.select(
            F.lit("property").alias("grain"), F.col("property_id").alias("entity_id"), "property_id"
        ),
        period,
    )
    return unit_grid.unionByName(property_grid)


def covered_month_ends(start: Column, end: Column, period: Period) -> Column:
    """Period months whose last day lies in ``[start, end]``; NULL end is open."""
    stop = F.coalesce(end, F.lit(OPEN_END))
    last_full = F.when(F.last_day(stop) == stop, F.trunc(stop, "month")).otherwise(
        F.add_months(F.trunc(stop, "month"), -1)
    )
    lo = F.greatest(F.trunc(start, "month"), F.lit(period.first_month))
    hi = F.least(last_full, F.lit(period.last_month))
    return F.when(
        lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def lease_months(leases: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """(unit_id, month, lease_id, monthly_rent_usd) for every period month a lease is in force at month end."""
    return leases.select(
        "unit_id",
        "lease_id",
        "monthly_rent_usd",
        F.explode(covered_month_ends(F.col("start_date"), F.col("end_date"), period)).alias("month"),
    )


def snapshot_overlaps(units: DataFrame, leases: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Active units covered by two or more of ``leases`` at a period month end."""
    active = units.filter(F.col("active") == 1).select("unit_id").distinct()
    covered = lease_months(leases, period).join(active, "unit_id", "left_semi")
    return (
        covered.groupBy("unit_id", "month")
        .agg(F.count(F.lit(1)).alias("lease_count"))
        .filter(F.col("lease_count") > 1)
    )


def lease_snapshot(units: DataFrame, leases: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per active unit and period month, the lease in force on the month's last day.

    Vacant units get ``occupied`` 0, NULL ``lease_id`` and rent 0. Accepted leases do
    not overlap, so at most one lease matches a unit-month.
    """
    grid = with_period_months(units.filter(F.col("active") == 1).select("unit_id", "property_id"), period)
    found = lease_months(leases, period)
    return grid.join(found, ["unit_id", "month"], "left").select(
        "unit_id",
        "property_id",
        "month",
        "lease_id",
        F.col("lease_id").isNotNull().cast("int").alias("occupied"),
        F.coalesce(F.col("monthly_rent_usd"), F.lit(0.0)).alias("monthly_rent_usd"),
    )


def occupancy_rent(snapshot: DataFrame) -> DataFrame:
    """Active units, occupied units and earned rent per property and month."""
    by_scale = snapshot.groupBy("property_id", "month", scale_of("monthly_rent_usd").alias("scale")).agg(
        F.count(F.lit(1)).alias("units"), F.sum("occupied").alias("occupied"), F.sum(whole_of("monthly_rent_usd")).alias("whole")
    )
    return by_scale.groupBy("property_id", "month").agg(
        F.sum("units").cast("long").alias("total_units"),
        F.sum("occupied").cast("long").alias("occupied_units"),
        total("scale", "whole").alias("earned_monthly_rent_usd"),
    )


def attach_property_month(units: DataFrame, work_orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Accepted orders and readings with their unit's property and their calendar month."""
    unit_property = units.select("unit_id", "property_id")
    orders = work_orders.select(
        F.lit("work_orders").alias("source"),
        F.col("work_order_id").alias("record_id"),
        "unit_id",
        F.trunc("opened_date", "month").alias("month"),
    )
    meters = readings.select(
        F.lit("meter_readings").alias("source"),
        F.col("reading_id").alias("record_id"),
        "unit_id",
        F.trunc("reading_month", "month").alias("month"),
    )
    return (
        orders.unionByName(meters)
        .join(unit_property, "unit_id", "left")
        .select("source", "record_id", "unit_id", "property_id", "month")
    )


def _to_property(per_unit: DataFrame, units: DataFrame) -> DataFrame:
    return per_unit.join(units.select("unit_id", "property_id"), "unit_id")


def maintenance_sla(units: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Order counts per property and month opened; SLA recomputed from priority."""
    resolved = F.col("status") == "RESOLVED"
    resp = F.col("response_hours")
    compliant = is_sla_compliant(F.col("status"), F.col("priority"), resp)
    per_unit = work_orders.groupBy("unit_id", F.trunc("opened_date", "month").alias("month")).agg(
        F.count_if(resolved).alias("resolved_orders"),
        F.count_if(compliant).alias("sla_compliant_orders"),
        F.count_if(resolved & resp.isNull()).alias("missing_response_orders"),
        F.count_if(F.col("status") == "OPEN").alias("open_orders"),
    )
    per_property = _to_property(per_unit, units).groupBy("property_id", "month").agg(
        F.sum("resolved_orders").cast("long").alias("resolved_orders"),
        F.sum("sla_compliant_orders").cast("long").alias("sla_compliant_orders"),
        F.sum("missing_response_orders").cast("long").alias("missing_response_orders"),
        F.sum("open_orders").cast("long").alias("open_orders"),
    )
    return per_property.select(
        "property_id",
        "month",
        "resolved_orders",
        F.col("resolved_orders").alias("sla_eligible_orders"),
        "sla_compliant_orders",
        (F.col("resolved_orders") - F.col("sla_compliant_orders")).alias("sla_noncompliant_orders"),
        "missing_response_orders",
        "open_orders",
    )


def energy_by_property_month(units: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum of accepted kWh per property and calendar month."""
    month, scale = F.trunc("reading_month", "month").alias("month"), scale_of("energy_kwh").alias("scale")
    per_unit = readings.groupBy("unit_id", month, scale).agg(F.sum(whole_of("energy_kwh")).alias("whole"))
    per_property = _to_property(per_unit, units).groupBy("property_id", "month", "scale").agg(F.sum("whole").alias("whole"))
    return per_property.groupBy("property_id", "month").agg(total("scale", "whole").alias("energy_kwh"))


def property_area(units: DataFrame) -> DataFrame:
    """Floor area of all accepted units per property, inactive ones included."""
    by_scale = units.groupBy("property_id", scale_of("floor_area_sqm").alias("scale")).agg(F.sum(whole_of("floor_area_sqm")).alias("whole"))
    return by_scale.groupBy("property_id").agg(total("scale", "whole").alias("floor_area_sqm"))


def ratio(num: str, den: str) -> Column:
    """num / den as DOUBLE, NULL unless den > 0."""
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))


def kpi_rates(joined: DataFrame) -> DataFrame:
    return joined.select(
        "*",
        ratio("occupied_units", "total_units").alias("occupancy_rate"),
        ratio("sla_compliant_orders", "sla_eligible_orders").alias("sla_compliance_rate"),
        ratio("energy_kwh", "floor_area_sqm").alias("energy_intensity_kwh_sqm"),
    )


def join_kpis(
    properties: DataFrame,
    occupancy: DataFrame,
    maintenance: DataFrame,
    energy: DataFrame,
    area: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Aggregates joined onto the property-month grid; absent measures become 0 (area stays NULL)."""
    grid = with_period_months(properties.select("property_id"), period).drop("month_end")
    joined = (
        grid.join(occupancy, ["property_id", "month"], "left")
        .join(maintenance, ["property_id", "month"], "left")
        .join(energy, ["property_id", "month"], "left")
        .join(area, "property_id", "left")
    )
    zero_long = {c: 0 for c in COUNT_COLUMNS}
    zero_double = {"earned_monthly_rent_usd": 0.0, "energy_kwh": 0.0}
    return joined.fillna(zero_long).fillna(zero_double).select(*[c for c in KPI_COLUMNS[:13]])


def property_month_kpis(
    properties: DataFrame,
    units: DataFrame,
    leases: DataFrame,
    work_orders: DataFrame,
    readings: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """The 16-column KPI table, one row per accepted property and period month."""
    snapshot = lease_snapshot(units, leases, period)
    joined = join_kpis(
        properties,
        occupancy_rent(snapshot),
        maintenance_sla(units, work_orders),
        energy_by_property_month(units, readings),
        property_area(units),
        period,
    )
    return kpi_rates(joined).select(*KPI_COLUMNS)


def missing_readings(units: DataFrame, delivered: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Unit-months without an accepted reading, with the readings rejected for them and their codes.

    The KPIs count such a month as zero energy. No rejected readings means that none was delivered.
    """
    grid = with_period_months(units.select("property_id", "unit_id"), period)
    return grid.join(delivered, ["unit_id", "month"], "left").filter(~F.coalesce("has_accepted", F.lit(False))).select(
        "property_id",
        "unit_id",
        "month",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("rejected_readings"),
        F.coalesce("reason_codes", F.array().cast("array<string>")).alias("reason_codes"),
    )


def maintenance_backlog(properties: DataFrame, units: DataFrame, work_orders: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Orders opened, closed and still waiting at month end, per accepted property and period month.

    Orders are summed by unit and month before they meet their units, so a property with very many costs no more.
    """
    opened, closed = F.col("opened_date"), F.col("closed_date")
    waiting = covered_month_ends(opened, F.date_sub(closed, 1), period)
    none = F.lit(0).cast("long")

    def counted(month: Column, kind: str) -> DataFrame:
        columns = [(F.count(F.lit(1)) if c == kind else F.max(none)).alias(c) for c in ("opened_orders", "closed_orders", "backlog_orders")]
        oldest = F.min(opened) if kind == "backlog_orders" else F.max(F.lit(None).cast("date"))
        return work_orders.withColumn("month", month).groupBy("unit_id", "month").agg(*columns, oldest.alias("oldest_opened_date"))

    by_unit = (
        counted(F.trunc(opened, "month"), "opened_orders")
        .unionByName(counted(F.trunc(closed, "month"), "closed_orders"))
        .unionByName(counted(F.explode(waiting), "backlog_orders"))
    )
    sums = [F.sum(c).alias(c) for c in ("opened_orders", "closed_orders", "backlog_orders")]
    by_property = by_unit.join(units.select("unit_id", "property_id"), "unit_id").groupBy("property_id", "month").agg(
        *sums, F.min("oldest_opened_date").alias("oldest_opened_date")
    )
    grid = with_period_months(properties.select("property_id"), period).drop("month_end")
    return grid.join(by_property, ["property_id", "month"], "left").fillna(0, ["opened_orders", "closed_orders", "backlog_orders"])


def vacancy_periods(units: DataFrame, leases: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every unbroken run of days of the period on which an active unit wasn't let, and its rent before.

    Accepted leases of a unit don't overlap, so the days between one and the next are vacant,
    and a unit has no more leases than the calendar has days.
    """
    active = units.filter(F.col("active") == 1).select("property_id", "unit_id")
    let = leases.select("unit_id", "start_date", "end_date", "monthly_rent_usd", F.date_add("end_date", 1).alias("free_from"))
    # The time before a unit's first lease; it sorts first.
    before = active.select("unit_id", F.lit(period.start).alias("free_from"))
    runs = let.unionByName(before, allowMissingColumns=True).withColumn(
        "next_start", F.lead("start_date").over(Window.partitionBy("unit_id").orderBy(F.asc_nulls_first("start_date")))
    )
    free = runs.filter(F.col("free_from").isNotNull()).select(
        "unit_id",
        F.greatest("free_from", F.lit(period.start)).alias("vacant_from"),
        F.least(F.date_sub("next_start", 1), F.lit(period.end)).alias("vacant_to"),
        F.col("monthly_rent_usd").alias("last_monthly_rent_usd"),
    )
    return active.join(free.filter("vacant_from <= vacant_to"), "unit_id").select(
        "property_id",
        "unit_id",
        "vacant_from",
        "vacant_to",
        (F.date_diff("vacant_to", "vacant_from") + 1).alias("vacant_days"),
        "last_monthly_rent_usd",
    )
