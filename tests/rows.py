"""Small raw tables for rule tests: one valid row per table, mutated per case."""

from __future__ import annotations

from estatepulse.schema import SOURCE_BY_NAME

BASELINE = {
    "properties": [{"property_id": "PX-07", "property_name": "Harbour Court", "city": "Porto"}],
    "units": [{"unit_id": "A-12", "property_id": "PX-07", "floor_area_sqm": "71.5", "active": "1"}],
    "leases": [
        {"lease_id": "C-88", "unit_id": "A-12", "start_date": "2026-1-5", "end_date": "", "monthly_rent_usd": "1180.50"}
    ],
    "work_orders": [
        {
            "work_order_id": "T-3051",
            "unit_id": "A-12",
            "opened_date": "2026-03-09",
            "closed_date": "2026-03-11",
            "priority": "MEDIUM",
            "response_hours": "30.5",
            "cost_usd": "75.25",
            "status": "RESOLVED",
        }
    ],
    "meter_readings": [{"reading_id": "M-640", "unit_id": "A-12", "reading_month": "2026-01-12", "energy_kwh": "212.4"}],
}


def tables(spark, changes=None, extra=None):
    """Raw text frames: the baseline with ``changes`` (table -> field updates of row 0) and ``extra`` rows."""
    data = {name: [dict(r) for r in rows] for name, rows in BASELINE.items()}
    for name, update in (changes or {}).items():
        data[name][0].update(update)
    for name, rows in (extra or {}).items():
        data[name].extend(rows)
    out = {}
    for name, rows in data.items():
        cols = SOURCE_BY_NAME[name].columns
        schema = ", ".join(f"{c} string" for c in cols)
        out[name] = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
    return out


def codes_of(run, table):
    """Sorted reason-code strings of the quarantined rows of ``table``."""
    return sorted(r["reason_code"] for r in run.quarantine(table).collect())
