"""Mart reports on four hand-made facts."""

from __future__ import annotations

import datetime as dt

import pytest

from estatepulse.operators import mart as M

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


@pytest.fixture(scope="module")
def facts(spark):
    names = ["property_id", "month", "total_units", "occupied_units", "earned_monthly_rent_usd", "resolved_orders", "sla_eligible_orders",
             "sla_compliant_orders", "sla_noncompliant_orders", "missing_response_orders", "open_orders", "energy_kwh", "floor_area_sqm",
             "occupancy_rate", "sla_compliance_rate", "energy_intensity_kwh_sqm"]
    rows = [
        ("K1", JAN, 4, 1, 100.0, 4, 4, 3, 1, 1, 2, 50.0, 100.0, 0.25, 0.75, 0.5),
        ("K1", FEB, 4, 3, 300.0, 0, 0, 0, 0, 0, 1, 10.0, 100.0, 0.75, None, 0.1),
        ("K2", JAN, 2, 2, 250.5, 1, 1, 0, 1, 0, 0, 300.0, 100.0, 1.0, 0.0, 3.0),
        ("K3", JAN, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0.0, None, None, None, None),
    ]
    kinds = ["string", "date", *["int"] * 2, "double", *["int"] * 6, *["double"] * 5]
    return spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([("K1", "Quay", "Porto"), ("K2", "Mill", "Porto"), ("K3", "Plot", "Faro")], "property_id string, property_name string, city string")


def test_rank_by_mean_occupancy(facts, names):
    got = [(r.property_id, r.occupancy_rank, r.average_monthly_occupancy) for r in M.occupancy_rank(facts, names).collect()]
    assert got == [("K2", 1, 1.0), ("K1", 2, 0.5), ("K3", 3, None)]


def test_rent_by_city(facts, names):
    got = [(r.month, r.city, float(r.earned_monthly_rent_usd)) for r in M.rent_by_city(facts, names).collect()]
    assert got == [(JAN, "Faro", 0.0), (JAN, "Porto", 350.5), (FEB, "Porto", 300.0)]


def test_sla_by_property(facts):
    got = [(r.property_id, r.resolved_orders, r.compliant_orders, r.excluded_unresolved_orders, r.sla_compliance_rate) for r in M.sla_by_property(facts).collect()]
    assert got == [("K1", 4, 3, 3, 0.75), ("K2", 1, 0, 0, 0.0), ("K3", 0, 0, 0, None)]


def test_energy_above_portfolio(facts):
    got = [(r.property_id, r.month, r.portfolio_energy_intensity) for r in M.energy_above_portfolio(facts).collect()]
    assert got == [("K2", JAN, 1.75)]
