"""Mart merges, constraint checks, versioned publishing and the curated table."""

from __future__ import annotations

import datetime as dt

import pytest
import support as S

from estatepulse.operators import mart as M
from estatepulse.plans import kpi
from estatepulse.plans import mart as mart_plan
from estatepulse.sources import curated
from estatepulse.sources.mart_store import MartStore

D = dt.date


@pytest.fixture(scope="module")
def small(spark):
    folder = S.data_dir("sf0.001")
    acc = kpi.accepted(spark, folder)
    kpis = kpi.compute_kpis(acc).cache()
    return {"folder": folder, "acc": acc, "kpis": kpis, "target": mart_plan.existing_mart(spark, folder)}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upserts_are_idempotent(small):
    target, acc, kpis = small["target"], small["acc"], small["kpis"]
    once = mart_plan.merge(target, acc.properties, kpis)
    twice = mart_plan.merge(once, acc.properties, kpis)
    assert rows(once.facts) == rows(twice.facts)
    assert rows(once.dim_property) == rows(twice.dim_property)
    assert rows(once.dim_month) == rows(twice.dim_month)


def test_merge_keeps_keys_missing_from_this_run(small):
    target, acc, kpis = small["target"], small["acc"], small["kpis"]
    merged = mart_plan.merge(target, acc.properties, kpis)
    old_keys = {(r.property_id, r.month) for r in target.facts.select("property_id", "month").collect()}
    new_keys = {(r.property_id, r.month) for r in merged.facts.select("property_id", "month").collect()}
    assert old_keys <= new_keys


def test_stage_with_repeated_key_is_refused(small):
    stage = M.conform_fact(small["kpis"])
    with pytest.raises(M.MergeRefused):
        M.require_unique_stage(stage.unionByName(stage.limit(1)))


def test_conform_rounds_half_up_and_recomputes_intensity(spark):
    row = [("P1", D(2026, 1, 1), 2, 1, 100.005, 0, 0, 0, 0, 0, 0, 10.005, 3.333, 0.5, None, 3.0)]
    kpis = spark.createDataFrame(row, ", ".join(f"{c} {t}" for c, t in zip(M.FACT_COLUMNS, [
        "string", "date", "bigint", "bigint", "double", "bigint", "bigint", "bigint", "bigint", "bigint",
        "bigint", "double", "double", "double", "double", "double"])))
    fact = M.conform_fact(kpis).collect()[0]
    assert str(fact.earned_monthly_rent_usd) == "100.01"
    assert str(fact.energy_kwh) == "10.01" and str(fact.floor_area_sqm) == "3.33"
    assert fact.energy_intensity_kwh_sqm == pytest.approx(10.01 / 3.33)


def test_constraints_clean_on_merged_mart(small):
    merged = mart_plan.merge(small["target"], small["acc"].properties, small["kpis"])
    found = {(r.table_name, r.constraint_type): (r.constraint_count, r.violations)
             for r in M.check_mart_constraints(merged.dim_property, merged.dim_month, merged.facts).collect()}
    assert sum(count for count, _ in found.values()) == 36
    assert all(v == 0 for _, v in found.values())


def test_bad_load_publishes_nothing(spark, small, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    target, acc, kpis = small["target"], small["acc"], small["kpis"]
    first = mart_plan.run_load(spark, target, acc.properties, kpis, store)
    version = store.current_version()
    bad = kpis.withColumn("occupied_units", kpis.total_units + 1)
    with pytest.raises(M.MergeRefused):
        mart_plan.run_load(spark, first, acc.properties, bad, store)
    assert store.current_version() == version
    assert rows(store.read("fact_property_month")) == rows(first.facts)


def test_curated_rewrite_replaces_and_prunes(spark, small, tmp_path):
    path = str(tmp_path / "curated")
    kpis = small["kpis"]
    curated.write_curated(kpis.filter("month < DATE'2026-03-01'"), path)
    curated.write_curated(kpis, path)
    back = curated.read_curated(spark, path)
    assert rows(back) == rows(kpis)
    ranged = curated.read_curated(spark, path, D(2026, 2, 1), D(2026, 3, 1))
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert rows(ranged) == rows(kpis.filter("month BETWEEN DATE'2026-02-01' AND DATE'2026-03-01'"))


def test_catalog_registration_is_repeatable(spark, small, tmp_path):
    path = str(tmp_path / "curated")
    curated.write_curated(small["kpis"], path)
    curated.register_catalog_table(spark, "kpis_test", path)
    curated.register_catalog_table(spark, "kpis_test", path)
    assert rows(spark.table("kpis_test").select(*small["kpis"].columns)) == rows(small["kpis"])


def test_reconciliation_matches_every_curated_row(spark, small):
    merged = mart_plan.merge(small["target"], small["acc"].properties, small["kpis"])
    found = M.reconcile_rows(small["kpis"], merged.facts).collect()
    curated_rows = [r for r in found if r.in_curated]
    assert curated_rows and all(r.in_mart and r.matches and r.differing_columns == [] for r in curated_rows)
    assert all(not r.matches and r.differing_columns == [] for r in found if not r.in_curated)


def test_tolerance_rule(spark):
    df = spark.createDataFrame([(1.0, 1.0 + 5e-8), (1e9, 1e9 + 0.5), (1.0, 1.001), (None, None), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(M.numbers_match(df.a, df.b)).collect()]
    assert got == [True, True, False, True, False]
