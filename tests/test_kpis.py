"""KPI values on a small typed portfolio, hand-computed (period January to June 2026)."""

from __future__ import annotations

import datetime as dt

import pytest

from estatepulse.operators import checks
from estatepulse.operators import kpis as K

D = dt.date


@pytest.fixture(scope="module")
def portfolio(spark):
    properties = spark.createDataFrame(
        [("K1", "Quay", "Porto"), ("K2", "Mill", "Braga"), ("K3", "Plot", "Faro")],
        "property_id string, property_name string, city string",
    )
    units = spark.createDataFrame(
        [("A1", "K1", 80.0, 1), ("A2", "K1", 45.5, 1), ("A3", "K1", 30.5, 1), ("A4", "K1", 44.0, 0), ("B1", "K2", 60.0, 0)],
        "unit_id string, property_id string, floor_area_sqm double, active int",
    )
    leases = spark.createDataFrame(
        [("C1", "A1", D(2026, 2, 10), D(2026, 4, 30), 900.0), ("C2", "A2", D(2025, 6, 1), None, 650.25)],
        "lease_id string, unit_id string, start_date date, end_date date, monthly_rent_usd double",
    )
    orders = spark.createDataFrame(
        [
            ("T1", "A1", D(2026, 3, 2), D(2026, 3, 3), "CRITICAL", 4.0, 31.0, "RESOLVED"),
            ("T2", "A2", D(2026, 3, 10), D(2026, 3, 12), "MEDIUM", 48.5, 12.0, "RESOLVED"),
            ("T3", "A4", D(2026, 3, 15), D(2026, 3, 20), "LOW", None, 7.5, "RESOLVED"),
            ("T4", "A3", D(2026, 3, 20), None, "HIGH", 2.0, 0.0, "OPEN"),
            ("T5", "A3", D(2026, 5, 2), None, "MEDIUM", None, 4.0, "OPEN"),
            ("T6", "A1", D(2026, 7, 4), D(2026, 7, 5), "LOW", 1.0, 4.0, "RESOLVED"),
        ],
        "work_order_id string, unit_id string, opened_date date, closed_date date, priority string, "
        "response_hours double, cost_usd double, status string",
    )
    readings = spark.createDataFrame(
        [("M1", "A1", D(2026, 3, 1), 210.5), ("M2", "A4", D(2026, 3, 9), 89.5), ("M3", "B1", D(2026, 3, 5), 12.0)],
        "reading_id string, unit_id string, reading_month date, energy_kwh double",
    )
    kpis = K.property_month_kpis(properties, units, leases, orders, readings)
    rows = {(r["property_id"], r["month"]): r for r in kpis.collect()}
    return {
        "kpis": kpis,
        "rows": rows,
        "properties": properties,
        "units": units,
        "leases": leases,
        "orders": orders,
        "readings": readings,
    }


def test_one_row_per_property_month(portfolio):
    assert len(portfolio["rows"]) == 18


def test_occupancy_and_rent(portfolio):
    found = [portfolio["rows"][("K1", D(2026, m, 1))] for m in range(1, 7)]
    assert [r["total_units"] for r in found] == [3] * 6
    assert [r["occupied_units"] for r in found] == [1, 2, 2, 2, 1, 1]
    assert [r["earned_monthly_rent_usd"] for r in found] == [650.25, 1550.25, 1550.25, 1550.25, 650.25, 650.25]
    assert found[2]["occupancy_rate"] == pytest.approx(2 / 3)


def test_sla_counts(portfolio):
    columns = ("resolved_orders", "sla_eligible_orders", "sla_compliant_orders",
               "sla_noncompliant_orders", "missing_response_orders", "open_orders")
    march, may = (portfolio["rows"][("K1", D(2026, m, 1))] for m in (3, 5))
    assert [march[c] for c in columns] == [3, 3, 1, 2, 1, 1]
    assert march["sla_compliance_rate"] == pytest.approx(1 / 3)
    assert [may[c] for c in columns] == [0, 0, 0, 0, 0, 1] and may["sla_compliance_rate"] is None


def test_energy(portfolio):
    march, june = (portfolio["rows"][("K1", D(2026, m, 1))] for m in (3, 6))
    assert (march["energy_kwh"], march["floor_area_sqm"], march["energy_intensity_kwh_sqm"]) == (300.0, 200.0, 1.5)
    assert june["energy_kwh"] == 0.0 and june["energy_intensity_kwh_sqm"] == 0.0


def test_very_large_and_very_precise_readings_are_summed(spark, portfolio):
    readings = spark.createDataFrame(
        [("M1", "A1", D(2026, 3, 1), 1e25), ("M2", "A1", D(2026, 4, 1), 12.3456789), ("M3", "A2", D(2026, 4, 1), 4e-7)],
        "reading_id string, unit_id string, reading_month date, energy_kwh double",
    )
    found = {r["month"].month: r["energy_kwh"] for r in K.energy_by_property_month(portfolio["units"], readings).collect()}
    assert found == {3: 1e25, 4: pytest.approx(12.3456793, abs=1e-12)}


def test_property_without_active_units(portfolio):
    idle, empty = (portfolio["rows"][(k, D(2026, 3, 1))] for k in ("K2", "K3"))
    assert idle["total_units"] == 0 and idle["occupancy_rate"] is None and idle["energy_intensity_kwh_sqm"] == 0.2
    assert empty["total_units"] == 0 and empty["energy_intensity_kwh_sqm"] is None


def test_output_check_passes(portfolio):
    verdict = checks.check_kpi_output(portfolio["kpis"], portfolio["properties"]).collect()[0]
    assert verdict["passed"] and verdict["expected_rows"] == 18


def test_lease_ending_day_before_month_end_does_not_count(spark, portfolio):
    leases = spark.createDataFrame(
        [("C1", "A3", D(2026, 3, 31), D(2026, 4, 29), 300.0)],
        "lease_id string, unit_id string, start_date date, end_date date, monthly_rent_usd double",
    )
    snap = K.lease_snapshot(portfolio["units"], leases).filter("unit_id = 'A3' AND occupied = 1")
    assert [r["month"] for r in snap.collect()] == [D(2026, 3, 1)]


def test_doubled_leases_are_detected(portfolio):
    doubled = portfolio["leases"].unionByName(portfolio["leases"].where("lease_id = 'C1'"))
    found = K.snapshot_overlaps(portfolio["units"], doubled).collect()
    assert sorted((r["unit_id"], r["month"].month, r["lease_count"]) for r in found) == [("A1", m, 2) for m in (2, 3, 4)]


def test_doubled_units_fail_id_check(portfolio):
    units = portfolio["units"].unionByName(portfolio["units"])
    with pytest.raises(checks.CheckFailed):
        checks.require_unique_ids({"units": units})


def test_failed_check_leaves_the_earlier_table(spark, portfolio, tmp_path, monkeypatch):
    from estatepulse.plans import kpi
    from estatepulse.sources.curated import read_curated

    accepted = kpi.Accepted(*(portfolio[k] for k in ("properties", "units", "leases", "orders", "readings")))
    path = str(tmp_path / "kpis")
    assert kpi.run_kpi_job(accepted, path).count() == 18
    monkeypatch.setattr(kpi, "compute_kpis", lambda acc, period: portfolio["kpis"].where("property_id = 'K1'"))
    with pytest.raises(checks.CheckFailed):
        kpi.run_kpi_job(accepted, path)
    assert read_curated(spark, path).count() == 18


def test_adding_orders_never_changes_rent(portfolio):
    more = portfolio["orders"].unionByName(portfolio["orders"]).unionByName(portfolio["orders"])
    again = K.property_month_kpis(
        portfolio["properties"], portfolio["units"], portfolio["leases"], more, portfolio["readings"]
    )
    cols = ["property_id", "month", "total_units", "occupied_units", "earned_monthly_rent_usd"]
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, portfolio["kpis"].select(cols).collect()))


def test_covered_months_of_long_lease(spark):
    df = spark.createDataFrame([(D(2025, 3, 15), None), (D(2026, 2, 10), D(2026, 4, 29)), (D(2026, 6, 30), None)],
                               "s date, e date")
    got = [r[0] for r in df.select(K.covered_month_ends(df.s, df.e, K.DEFAULT_PERIOD)).collect()]
    assert [len(x) for x in got] == [6, 2, 1]
    assert got[1] == [D(2026, 2, 1), D(2026, 3, 1)]
