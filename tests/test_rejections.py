"""Quarantined rows as delivered, and what their rejection goes back to. All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
import rows
import support as S

from estatepulse.operators import checks
from estatepulse.operators.quality import validate
from estatepulse.plans import validation
from estatepulse.schema import SOURCES


def test_quarantined_rows_keep_null_and_empty_apart(spark):
    more = {
        "properties": [{"property_id": "PX-07", "property_name": "Harbour Court", "city": "Porto"}],
        "leases": [{"lease_id": "L1", "unit_id": "A-12", "start_date": "2020-01-01", "end_date": "2020-02-01", "monthly_rent_usd": end} for end in ("", None, "", None, None)]
        + [{"lease_id": "C-88", "unit_id": "A-12", "start_date": "2026-1-5", "end_date": None, "monthly_rent_usd": "1180.50"}],
    }
    raw = rows.tables(spark, extra=more)
    run = validate(raw, "run")
    leases = run.quarantined_rows("leases")
    cells = Counter(r.monthly_rent_usd for r in leases.filter("lease_id = 'L1'").collect())
    assert cells == {"": 2, None: 3}
    assert [r.reason_code for r in leases.filter("lease_id = 'C-88'").collect()] == ["EXACT_DUPLICATE"]
    assert [tuple(r) for r in run.quarantined_rows("properties").collect()] == [("PX-07", "Harbour Court", "Porto", "EXACT_DUPLICATE", "run")]


def test_quarantined_rows_come_from_the_raw_tables(spark):
    folder = S.data_dir("odd")
    found = validation.quarantine_rows(spark, folder, "run").collect()
    counts = {r.table_name: r.quarantined_rows for r in validation.table_summary(spark, folder).collect()}
    raw = validation.raw_extracts(spark, folder)
    for spec in SOURCES:
        mine = Counter(tuple(r[c] for c in spec.columns) for r in found if r.table_name == spec.name)
        delivered = Counter(map(tuple, raw[spec.name].select(*spec.columns).collect()))
        assert mine <= delivered and mine.total() == counts[spec.name]


def test_causes_pass_through_blocked_units(spark):
    more = {
        "properties": [{"property_id": "P2", "property_name": "", "city": "Porto"}],
        "units": [
            {"unit_id": "U2", "property_id": " P2", "floor_area_sqm": "50", "active": "1"},
            {"unit_id": "U3", "property_id": "PX-07", "floor_area_sqm": "0", "active": "9"},
        ],
        "leases": [
            {"lease_id": f"L{i}", "unit_id": unit, "start_date": "2026-01-05", "end_date": "", "monthly_rent_usd": "10"}
            for i, unit in enumerate(["U2", "U3", "U4", "U4 ", None])
        ],
        "meter_readings": [{"reading_id": "R1", "unit_id": "U2", "reading_month": "2026-01-05", "energy_kwh": "1"}] * 2,
    }
    found = validate(rows.tables(spark, extra=more), "run").rejection_causes()
    # Blocked units, leases, work orders and meter readings; a copy of a reading isn't blocked.
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == {
        ("properties", "P2"): (["MISSING_PROPERTY_NAME"], 1, 1, 0, 1),
        ("units", "U3"): (["INVALID_ACTIVE", "ZERO_AREA"], 0, 1, 0, 0),
        ("units", "U4"): ([], 0, 2, 0, 0),
        ("units", ""): ([], 0, 1, 0, 0),
    }


def test_summary_that_leaves_out_a_row_fails(spark, tmp_path):
    folder = S.data_dir("odd")
    summary = validation.quality_summary(spark, folder, path=str(tmp_path / "summary"))
    assert summary.count() == len(SOURCES) and list((tmp_path / "summary").glob("*.json"))
    raw = validation.raw_extracts(spark, folder)
    raw["leases"] = raw["leases"].unionByName(raw["leases"].limit(1))
    with pytest.raises(checks.CheckFailed):
        validation.require_all_rows_summarised(raw, summary)
