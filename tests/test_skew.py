"""Results stay exact when one group of copies and one unit hold a large share of the rows.

The skewed tables are built for the test from the small data set: one work order
is repeated until its copies are about a third of the table, and extra orders and
overlapping leases are piled onto one unit.
"""

from __future__ import annotations

import pytest
import support as S
from pyspark.sql import functions as F

from estatepulse.plans import kpi, kpi_sql, validation, validation_sql
from estatepulse.schema import SOURCES


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    source = S.data_dir("sf0.001")
    folder = str(tmp_path_factory.mktemp("skewed"))
    for table in S.PROJECT_TABLES:
        df = spark.read.parquet(f"{source}/{table}.parquet")
        if table == "work_orders":
            total = df.count()
            one = df.orderBy("work_order_id").limit(1)
            copies = one.withColumn("_n", F.explode(F.array_repeat(F.lit(0), total // 2))).select(*df.columns)
            hot_unit = (
                df.filter(F.col("unit_id").isNotNull())
                .limit(200)
                .withColumn("work_order_id", F.concat(F.lit("HOT-"), F.col("work_order_id")))
                .withColumn("unit_id", F.lit("U000000000"))
            )
            df = df.unionByName(copies).unionByName(hot_unit)
        if table == "leases":
            hot = (
                df.limit(50)
                .withColumn("lease_id", F.concat(F.lit("HOT-"), F.col("lease_id")))
                .withColumn("unit_id", F.lit("U000000000"))
            )
            df = df.unionByName(hot)
        df.coalesce(2).write.parquet(f"{folder}/{table}.parquet")
    return folder


CASES = {
    "summary": (validation.table_summary, validation_sql.VALIDATE_SOURCES_SQL),
    "rule_counts": (validation.rule_counts, validation_sql.RULE_COUNTS_SQL),
    "quarantine": (
        lambda spark, d: validation.quarantine_split(spark, d).drop("run_id"),
        validation_sql.QUARANTINE_CODES_SQL,
    ),
    "kpis": (kpi.kpi_table, kpi_sql.PROPERTY_MONTH_KPIS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_inputs_match_reference(spark, skewed, name):
    query, sql = CASES[name]
    df = query(spark, skewed)
    got = S.normalized_rows(S.spark_rows(df))
    want = S.normalized_rows(S.duck_rows(S.duck(skewed), sql, df.columns))
    assert got == want, S.diff(got, want)


def test_copy_group_is_a_third_of_orders(spark, skewed):
    counts = {r.table_name: r for r in validation.table_summary(spark, skewed).collect()}
    orders = counts["work_orders"]
    assert orders.exact_duplicates * 3 >= orders.input_rows - 250
    assert set(counts) == {s.name for s in SOURCES}
