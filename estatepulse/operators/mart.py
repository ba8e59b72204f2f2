"""The reporting mart: conformed facts, keyed merges, constraint checks and reports.

Plain Parquet tables have no MERGE, CHECK constraints or generated columns, so
each is a DataFrame operation here: a merge is an anti-join plus union on the
key, constraints are counted violations, and rates are derived on write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatepulse.schema import DEFAULT_PERIOD, Period

FACT_KEY = ["property_id", "month"]
FACT_COUNTS = (
    "total_units",
    "occupied_units",
    "resolved_orders",
    "sla_eligible_orders",
    "sla_compliant_orders",
    "sla_noncompliant_orders",
    "missing_response_orders",
    "open_orders",
)
FACT_AMOUNTS = ("earned_monthly_rent_usd", "energy_kwh", "floor_area_sqm")
FACT_RATES = ("occupancy_rate", "sla_compliance_rate", "energy_intensity_kwh_sqm")
FACT_COLUMNS = (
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
AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"


class MergeRefused(RuntimeError):
    """An update would break a key or a mart constraint."""


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL unless den > 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def with_fact_rates(df: DataFrame) -> DataFrame:
    """Derives the three rates from the stored counts and rounded amounts."""
    return df.select(
        *[c for c in FACT_COLUMNS if c not in FACT_RATES],
        guarded_ratio(F.col("occupied_units"), F.col("total_units")).alias("occupancy_rate"),
        guarded_ratio(F.col("sla_compliant_orders"), F.col("sla_eligible_orders")).alias("sla_compliance_rate"),
        guarded_ratio(F.col("energy_kwh"), F.col("floor_area_sqm")).alias("energy_intensity_kwh_sqm"),
    )


def conform_fact(kpis: DataFrame) -> DataFrame:
    """KPI rows shaped as mart facts: INT counts, amounts rounded half up to cents."""
    shaped = kpis.select(
        "property_id",
        "month",
        *[F.col(c).cast("int").alias(c) for c in FACT_COUNTS],
        *[F.col(c).cast(AMOUNT).alias(c) for c in FACT_AMOUNTS],
    )
    return with_fact_rates(shaped)


def upsert_by_key(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``updates`` replace target rows with the same key; other target rows stay."""
    kept = target.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_dim_property(target: DataFrame, updates: DataFrame) -> DataFrame:
    """New properties are added; known ones take the update's name and city."""
    return upsert_by_key(
        target.select("property_id", "property_name", "city"),
        updates.select("property_id", "property_name", "city"),
        ["property_id"],
    )


def insert_new_months(target: DataFrame, months: DataFrame) -> DataFrame:
    """Adds months not yet present; known months are left alone."""
    target = target.select("month")
    return target.unionByName(months.select("month").distinct().join(target, "month", "left_anti"))


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def upsert_fact(target: DataFrame, stage: DataFrame) -> DataFrame:
    """Stage rows replace target rows of the same (property_id, month); nothing is deleted."""
    return upsert_by_key(target.select(*FACT_COLUMNS), stage.select(*FACT_COLUMNS), FACT_KEY)


def require_unique_stage(stage: DataFrame) -> None:
    dupes = repeated_keys(stage, FACT_KEY).limit(5).collect()
    if dupes:
        raise MergeRefused(f"stage repeats keys: {[tuple(r)[:2] for r in dupes]}")


# --- constraints ------------------------------------------------------------------


def _violations(df: DataFrame, table: str, ctype: str, checks: list[Column]) -> DataFrame:
    """Counts rows failing each check (NULL results pass, as in SQL CHECK)."""
    sums = [F.count_if(~F.coalesce(c, F.lit(True))) for c in checks]
    total = reduce(lambda a, b: a + b, sums)
    return df.agg(total.cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(ctype).alias("constraint_type"),
        F.lit(len(checks)).cast("long").alias("constraint_count"),
        "violations",
    )


def _not_null(cols: list[str]) -> list[Column]:
    return [F.col(c).isNotNull() for c in cols]


def _key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Rows sharing a key value with another row (NULL keys are counted too)."""
    shared = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return shared.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("PRIMARY KEY").alias("constraint_type"),
        F.lit(1).cast("long").alias("constraint_count"),
        "violations",
    )


def check_mart_constraints(dim_property: DataFrame, dim_month: DataFrame, facts: DataFrame) -> DataFrame:
    """Violations of the mart's keys, references, not-null and value checks, by table and type."""
    prop_checks = _not_null(["property_id", "property_name", "city"]) + [
        F.col("property_id") != "",
        F.col("property_name") != "",
        F.col("city") != "",
    ]
    month_checks = _not_null(["month"]) + [F.dayofmonth("month") == 1]
    fact_not_null = [c for c in FACT_COLUMNS if c not in FACT_RATES and c != "floor_area_sqm"]
    fact_checks = _not_null(fact_not_null) + [
        F.col("total_units") >= 0,
        (F.col("occupied_units") >= 0) & (F.col("occupied_units") <= F.col("total_units")),
        F.col("earned_monthly_rent_usd") >= 0,
        F.col("resolved_orders") >= 0,
        F.col("sla_eligible_orders") == F.col("resolved_orders"),
        (F.col("sla_compliant_orders") >= 0) & (F.col("sla_compliant_orders") <= F.col("sla_eligible_orders")),
        F.col("sla_noncompliant_orders") == F.col("resolved_orders") - F.col("sla_compliant_orders"),
        (F.col("missing_response_orders") >= 0)
        & (F.col("missing_response_orders") <= F.col("sla_noncompliant_orders")),
        F.col("open_orders") >= 0,
        F.col("energy_kwh") >= 0,
        F.col("floor_area_sqm") >= 0,
    ]
    orphans_property = facts.join(dim_property.select("property_id"), "property_id", "left_anti")
    orphans_month = facts.join(dim_month.select("month"), "month", "left_anti")
    fk = (
        orphans_property.select(F.lit(1).alias("o"))
        .unionByName(orphans_month.select(F.lit(1).alias("o")))
        .agg(F.count(F.lit(1)).cast("long").alias("violations"))
        .select(
            F.lit("fact_property_month").alias("table_name"),
            F.lit("FOREIGN KEY").alias("constraint_type"),
            F.lit(2).cast("long").alias("constraint_count"),
            "violations",
        )
    )
    parts = [
        _key_violations(dim_property, "dim_property", ["property_id"]),
        _violations(dim_property, "dim_property", "CHECK", prop_checks),
        _key_violations(dim_month, "dim_month", ["month"]),
        _violations(dim_month, "dim_month", "CHECK", month_checks),
        _key_violations(facts, "fact_property_month", FACT_KEY),
        fk,
        _violations(facts, "fact_property_month", "CHECK", fact_checks),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- reports ------------------------------------------------------------------------


def portfolio_dashboard(facts: DataFrame) -> DataFrame:
    """Per month: portfolio totals and three ratios of sums."""
    sums = facts.groupBy("month").agg(
        F.sum("total_units").cast("long").alias("total_units"),
        F.sum("occupied_units").cast("long").alias("occupied_units"),
        F.sum("earned_monthly_rent_usd").cast(TOTAL).alias("earned_monthly_rent_usd"),
        F.sum("sla_eligible_orders").cast("long").alias("sla_eligible_orders"),
        F.sum("sla_compliant_orders").cast("long").alias("sla_compliant_orders"),
        F.sum("open_orders").cast("long").alias("open_orders"),
        F.sum("energy_kwh").cast(TOTAL).alias("energy_kwh"),
        F.sum("floor_area_sqm").cast(TOTAL).alias("floor_area_sqm"),
    )
    return sums.select(
        "month",
        "total_units",
        "occupied_units",
        guarded_ratio(F.col("occupied_units"), F.col("total_units")).alias("occupancy_rate"),
        "earned_monthly_rent_usd",
        "sla_eligible_orders",
        "sla_compliant_orders",
        "open_orders",
        guarded_ratio(F.col("sla_compliant_orders"), F.col("sla_eligible_orders")).alias("sla_compliance_rate"),
        "energy_kwh",
        "floor_area_sqm",
        guarded_ratio(F.col("energy_kwh"), F.col("floor_area_sqm")).alias("energy_intensity_kwh_sqm"),
    )


def in_period(df: DataFrame, period: Period) -> DataFrame:
    return df.filter(F.col("month").between(F.lit(period.first_month), F.lit(period.last_month)))


def occupancy_rank(facts: DataFrame, dim_property: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Properties ranked (dense, highest first, NULL last) by the mean of monthly occupancy rates.

    The rank is computed without gathering all properties in one task (see
    ``with_dense_rank_desc``).
    """
    per_property = (
        in_period(facts, period)
        .join(dim_property.select("property_id", "property_name"), "property_id")
        .groupBy("property_id", "property_name")
        .agg(
            F.avg("occupancy_rate").alias("average_monthly_occupancy"),
            F.sum("occupied_units").cast("long").alias("occupied_unit_months"),
            F.sum("total_units").cast("long").alias("available_unit_months"),
            F.count("occupancy_rate").cast("long").alias("months_with_defined_rate"),
        )
    )
    ranked = with_dense_rank_desc(per_property, F.round(F.col("average_monthly_occupancy"), 12), "occupancy_rank")
    return ranked.select(
        "property_id",
        "property_name",
        "occupancy_rank",
        "average_monthly_occupancy",
        "occupied_unit_months",
        "available_unit_months",
        "months_with_defined_rate",
    ).orderBy("occupancy_rank", "property_id")


def with_dense_rank_desc(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Adds a dense rank of ``key``, highest first, NULL last (all NULLs share one rank).

    A window without partitioning would move every row to one task. Instead the
    distinct key values are range-partitioned and sorted across the cluster; each
    partition counts its values, a running sum of those per-partition counts (one
    row per partition) gives each partition's offset, and a value's rank is its
    partition offset plus its position inside the partition.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_rank_key", key)
    values = keyed.select("_rank_key").distinct()
    parts = max(1, spark.sparkContext.defaultParallelism)
    ordered = values.repartitionByRange(parts, F.col("_rank_key").desc_nulls_last()).sortWithinPartitions(
        F.col("_rank_key").desc_nulls_last()
    )
    positioned = ordered.select(
        "_rank_key",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos"),
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    ranks = positioned.join(F.broadcast(offsets), "_part").select(
        "_rank_key", (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(name)
    )
    return keyed.join(ranks, keyed["_rank_key"].eqNullSafe(ranks["_rank_key"])).drop("_rank_key")


def rent_by_city(facts: DataFrame, dim_property: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return (
        in_period(facts, period)
        .join(dim_property.select("property_id", "city"), "property_id")
        .groupBy("month", "city")
        .agg(F.sum("earned_monthly_rent_usd").cast(TOTAL).alias("earned_monthly_rent_usd"))
        .orderBy("month", "city")
    )


def sla_by_property(facts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    sums = (
        in_period(facts, period)
        .groupBy("property_id")
        .agg(
            F.sum("resolved_orders").cast("long").alias("resolved_orders"),
            F.sum("sla_eligible_orders").cast("long").alias("eligible_resolved_orders"),
            F.sum("sla_compliant_orders").cast("long").alias("compliant_orders"),
            F.sum("sla_noncompliant_orders").cast("long").alias("noncompliant_orders"),
            F.sum("open_orders").cast("long").alias("excluded_unresolved_orders"),
            F.sum("missing_response_orders").cast("long").alias("included_missing_response_orders"),
        )
    )
    return sums.select(
        "*",
        F.lit(0).cast("int").alias("excluded_missing_response_orders"),
        guarded_ratio(F.col("compliant_orders"), F.col("eligible_resolved_orders")).alias("sla_compliance_rate"),
    ).orderBy("property_id")


def energy_above_portfolio(facts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Property-months whose intensity is above that month's area-weighted portfolio intensity.

    The dashboard has one row per month, so broadcasting it is bounded by the
    number of months, not by the data.
    """
    scoped = in_period(facts, period)
    portfolio = portfolio_dashboard(scoped).select(
        "month", F.col("energy_intensity_kwh_sqm").alias("portfolio_energy_intensity")
    )
    return (
        scoped.join(F.broadcast(portfolio), "month")
        .filter(F.col("energy_intensity_kwh_sqm") > F.col("portfolio_energy_intensity"))
        .select("property_id", "month", "energy_kwh", "energy_intensity_kwh_sqm", "portfolio_energy_intensity")
        .orderBy("month", "property_id")
    )


def dashboard_report(facts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return in_period(portfolio_dashboard(facts), period).orderBy("month")


def monthly_energy(kpis: DataFrame) -> DataFrame:
    """Portfolio kWh per month from curated rows, summed exactly and rounded half up."""
    return (
        kpis.groupBy("month")
        .agg(F.round(F.sum(F.col("energy_kwh").cast("decimal(38,6)")), 2).cast("decimal(38,2)").alias("total_energy_kwh"))
        .orderBy("month")
    )


def monthly_coverage(kpis: DataFrame) -> DataFrame:
    return (
        kpis.groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("property_count"),
            F.round(F.sum(F.col("energy_kwh").cast("decimal(38,6)")), 2).cast("decimal(38,2)").alias("total_energy_kwh"),
        )
        .orderBy("month")
    )


def top_occupancy(kpis: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` property-months with the highest defined occupancy (a top-k report)."""
    return (
        kpis.filter(F.col("occupancy_rate").isNotNull())
        .orderBy(F.col("occupancy_rate").desc(), "property_id", "month")
        .limit(k)
        .select("property_id", "month", "total_units", "occupied_units", "occupancy_rate")
    )


# --- reconciliation -------------------------------------------------------------------

RECONCILED = (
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


def numbers_match(a: Column, b: Column) -> Column:
    """Tolerant equality: |a-b| <= max(1e-7, 1e-9 * max(|a|, |b|)); NULL matches only NULL."""
    a, b = a.cast("double"), b.cast("double")
    tol = F.greatest(F.lit(1e-7), F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(F.abs(a - b) <= tol)


def reconcile_rows(kpis: DataFrame, facts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Column-by-column comparison of curated rows and mart rows of the same key."""
    left = kpis.select(*FACT_KEY, *[F.col(c).alias(f"c_{c}") for c in RECONCILED], F.lit(True).alias("in_curated"))
    right = in_period(facts, period).select(
        *FACT_KEY, *[F.col(c).alias(f"m_{c}") for c in RECONCILED], F.lit(True).alias("in_mart")
    )
    both = left.join(right, FACT_KEY, "full_outer")
    present = F.coalesce(F.col("in_curated"), F.lit(False)) & F.coalesce(F.col("in_mart"), F.lit(False))
    differing = F.array_compact(
        F.array(*[F.when(~numbers_match(F.col(f"c_{c}"), F.col(f"m_{c}")), F.lit(c)) for c in sorted(RECONCILED)])
    )
    return both.select(
        *FACT_KEY,
        F.coalesce(F.col("in_curated"), F.lit(False)).alias("in_curated"),
        F.coalesce(F.col("in_mart"), F.lit(False)).alias("in_mart"),
        F.when(present, differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
        (present & (F.size(differing) == 0)).alias("matches"),
    )


def monthly_total(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("month").agg(
        F.round(F.sum(F.col("energy_kwh").cast("decimal(38,6)")), 2).cast("decimal(38,2)").alias(name)
    )


def reconcile_monthly_energy(kpis: DataFrame, facts: DataFrame) -> DataFrame:
    curated = monthly_total(kpis, "curated_energy_kwh")
    mart = monthly_total(facts, "mart_energy_kwh")
    both = curated.join(mart, "month", "full_outer")
    diff = (F.col("curated_energy_kwh") - F.col("mart_energy_kwh")).cast("decimal(38,2)")
    return both.select(
        "month",
        "curated_energy_kwh",
        "mart_energy_kwh",
        diff.alias("difference_kwh"),
        F.coalesce(F.col("curated_energy_kwh") == F.col("mart_energy_kwh"), F.lit(False)).alias("matches"),
    ).orderBy("month")


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures that a load added or changed: one row per property, month and measure that differs.

    Rates follow from the other measures and are left out.
    """
    measures = [c for c in FACT_COLUMNS if c in FACT_COUNTS + FACT_AMOUNTS]
    old = before.select(*FACT_KEY, F.struct(*measures).alias("old"))
    both = after.select(*FACT_KEY, F.struct(*measures).alias("new")).join(old, FACT_KEY, "left")
    figures = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"old.{m}").cast(AMOUNT).alias("old_value"),
                F.col(f"new.{m}").cast(AMOUNT).alias("new_value"),
            )
            for m in measures
        ]
    )
    change = F.when(F.col("old").isNull(), "added").otherwise("restated").alias("change")
    listed = both.select(*FACT_KEY, change, F.explode(figures).alias("figure"))
    return listed.filter(~F.col("figure.old_value").eqNullSafe(F.col("figure.new_value"))).select(
        *FACT_KEY, "figure.measure", "change", "figure.old_value", "figure.new_value"
    )


def property_trends(facts: DataFrame) -> DataFrame:
    """Change of occupancy, SLA compliance, rent and energy against the calendar month before.

    A change is NULL where that month or one of the two values is missing. The window
    holds one property's months, which the calendar bounds.
    """
    by_month = Window.partitionBy("property_id").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)

    def change(column: str, kind: str) -> Column:
        value = F.col(column).cast(kind)
        return F.when(follows, value - F.lag(value).over(by_month)).alias(f"{column}_change")

    return facts.select(
        *FACT_KEY,
        change("occupancy_rate", "double"),
        change("sla_compliance_rate", "double"),
        change("earned_monthly_rent_usd", AMOUNT),
        change("energy_kwh", AMOUNT),
    )
