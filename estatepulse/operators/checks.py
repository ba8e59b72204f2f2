"""Assertions that return their findings as DataFrames.

Each check is a lazy DataFrame of violations or a one-row verdict; the
``require_*`` wrappers run it and raise, so only a handful of counts ever reach
the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatepulse.functions.text import strip_text
from estatepulse.schema import DEFAULT_PERIOD, SOURCE_BY_NAME, Period


class CheckFailed(RuntimeError):
    """A data check found violations."""


def check_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Blank and repeated trimmed identifiers per table, with how many rows hold them."""
    out = None
    for name, df in tables.items():
        id_col = SOURCE_BY_NAME[name].id_column
        found = (
            df.groupBy(strip_text(F.col(id_col)).alias("id_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter((F.col("id_value") == "") | (F.col("row_count") > 1))
            .select(
                F.lit(name).alias("table_name"),
                "id_value",
                "row_count",
                F.when(F.col("id_value") == "", F.lit("missing")).otherwise(F.lit("repeated")).alias("fault"),
            )
        )
        out = found if out is None else out.unionByName(found)
    return out


def require_unique_ids(tables: dict[str, DataFrame]) -> None:
    bad = check_ids(tables).limit(20).collect()
    if bad:
        listing = ", ".join(f"{r.table_name}:{r.id_value!r}({r.fault})" for r in bad)
        raise CheckFailed(f"blank or repeated identifiers: {listing}")


def require_empty(df: DataFrame, what: str) -> None:
    sample = df.limit(5).collect()
    if sample:
        raise CheckFailed(f"{what}: {[r.asDict() for r in sample]}")


def _bad_rate(c: str):
    return F.count_if(F.col("_kpi") & F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1)))


def check_kpi_output(kpis: DataFrame, properties: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One-row verdict on the KPI table's size, key uniqueness and rate ranges.

    KPI rows and accepted properties are stacked into one frame so a single
    aggregate yields every figure.
    """
    months = period.month_count()
    rows = kpis.select(
        F.lit(True).alias("_kpi"), "property_id", "month", "occupancy_rate", "sla_compliance_rate"
    ).unionByName(
        properties.select(
            F.lit(False).alias("_kpi"),
            "property_id",
            F.lit(None).cast("date").alias("month"),
            F.lit(None).cast("double").alias("occupancy_rate"),
            F.lit(None).cast("double").alias("sla_compliance_rate"),
        )
    )
    stats = rows.agg(
        F.count_if("_kpi").cast("long").alias("row_count"),
        (F.count_if(~F.col("_kpi")) * F.lit(months)).cast("long").alias("expected_rows"),
        F.count_distinct(F.when(F.col("_kpi"), F.struct("property_id", "month"))).cast("long").alias("distinct_keys"),
        _bad_rate("occupancy_rate").cast("long").alias("bad_occupancy_rates"),
        _bad_rate("sla_compliance_rate").cast("long").alias("bad_sla_rates"),
    )
    verdict = (
        (F.col("row_count") == F.col("expected_rows"))
        & (F.col("distinct_keys") == F.col("expected_rows"))
        & (F.col("bad_occupancy_rates") == 0)
        & (F.col("bad_sla_rates") == 0)
    )
    return stats.select("*", verdict.alias("passed"))


def require_passed(verdict: DataFrame, what: str) -> None:
    row = verdict.collect()[0]
    if not row["passed"]:
        raise CheckFailed(f"{what} failed: {row.asDict()}")
