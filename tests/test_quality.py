"""Reason codes on small hand-built tables (period January to June 2026)."""

from __future__ import annotations

import pytest
from rows import BASELINE, codes_of, tables

from estatepulse.operators.quality import validate


def run_of(spark, changes=None, extra=None):
    return validate(tables(spark, changes, extra), run_id="test-run")


def counts(run, table):
    row = run.table_counts(table).collect()[0]
    return row["input_rows"], row["accepted_rows"], row["quarantined_rows"]


def test_baseline_is_accepted(spark):
    run = run_of(spark)
    for name in BASELINE:
        assert counts(run, name) == (1, 1, 0)
    order = run.accepted("work_orders").collect()[0]
    assert order["sla_compliant"] is True and order["missing_response"] is False


def test_repeated_order_is_exact_duplicate(spark):
    run = run_of(spark, extra={"work_orders": [dict(BASELINE["work_orders"][0])]})
    assert counts(run, "work_orders") == (2, 1, 1)
    assert codes_of(run, "work_orders") == ["EXACT_DUPLICATE"]


def test_conflicting_unit_cascades(spark):
    second = dict(BASELINE["units"][0], floor_area_sqm="60")
    run = run_of(spark, extra={"units": [second]})
    assert codes_of(run, "units") == ["DUPLICATE_ID", "DUPLICATE_ID"]
    assert codes_of(run, "leases") == ["UNKNOWN_UNIT"]


def test_padding_only_difference_is_conflict_not_copy(spark):
    padded = dict(BASELINE["units"][0], unit_id=" A-12\t")
    run = run_of(spark, extra={"units": [padded]})
    assert codes_of(run, "units") == ["DUPLICATE_ID", "DUPLICATE_ID"]


def test_unknown_property_and_reading(spark):
    run = run_of(spark, changes={"units": {"property_id": "P9"}})
    assert codes_of(run, "units") == ["UNKNOWN_PROPERTY"]
    assert codes_of(run, "meter_readings") == ["UNKNOWN_UNIT"]


@pytest.mark.parametrize(
    "table, change, expected",
    [
        ("meter_readings", {"energy_kwh": "-1"}, "INVALID_ENERGY_KWH"),
        ("units", {"floor_area_sqm": "0"}, "ZERO_AREA"),
        ("units", {"floor_area_sqm": "-0"}, "ZERO_AREA"),
        ("leases", {"monthly_rent_usd": "lots"}, "INVALID_MONTHLY_RENT_USD"),
        ("work_orders", {"cost_usd": "inf"}, "INVALID_COST_USD"),
        ("work_orders", {"cost_usd": "1,250.00"}, "INVALID_COST_USD"),
        ("leases", {"start_date": "03/01/2024"}, "INVALID_START_DATE"),
        ("leases", {"end_date": "2026-02-30"}, "INVALID_END_DATE"),
        ("leases", {"end_date": "2025-12-31"}, "LEASE_DATE_ORDER"),
        ("properties", {"property_id": " "}, "MISSING_ID;UNKNOWN_PROPERTY"),
        ("properties", {"property_name": " "}, "MISSING_PROPERTY_NAME"),
        ("properties", {"city": None}, "MISSING_CITY"),
        ("units", {"active": "1.0"}, "INVALID_ACTIVE"),
        ("units", {"floor_area_sqm": "NaN"}, "INVALID_FLOOR_AREA_SQM"),
        ("work_orders", {"opened_date": "TBD"}, "INVALID_OPENED_DATE"),
        ("work_orders", {"response_hours": "3h"}, "INVALID_RESPONSE_HOURS"),
        ("work_orders", {"closed_date": "", "status": "RESOLVED"}, "MISSING_CLOSED_DATE"),
        ("work_orders", {"status": "OPEN"}, "OPEN_WITH_CLOSED_DATE"),
        ("work_orders", {"priority": "high"}, "INVALID_PRIORITY"),
        ("work_orders", {"status": "Resolved"}, "INVALID_STATUS"),
        ("meter_readings", {"reading_month": "2026-07-01"}, "READING_OUT_OF_RANGE"),
        ("meter_readings", {"reading_month": "2026-01"}, "INVALID_READING_MONTH;READING_OUT_OF_RANGE"),
    ],
)
def test_single_row_codes(spark, table, change, expected):
    run = run_of(spark, changes={table: change})
    if table == "properties" and expected.startswith("MISSING_ID"):
        assert codes_of(run, "properties") == ["MISSING_ID"]
        assert codes_of(run, "units") == ["UNKNOWN_PROPERTY"]
    else:
        assert codes_of(run, table) == [expected]


def test_unparseable_close_date_depends_on_status(spark):
    resolved = run_of(spark, changes={"work_orders": {"closed_date": "soon"}})
    assert codes_of(resolved, "work_orders") == ["INVALID_CLOSED_DATE;MISSING_CLOSED_DATE"]
    opened = run_of(spark, changes={"work_orders": {"closed_date": "soon", "status": "OPEN"}})
    assert codes_of(opened, "work_orders") == ["INVALID_CLOSED_DATE"]


def test_rules_do_not_stop_at_first_failure(spark):
    change = {"opened_date": "2026-01-05", "closed_date": "2026-01-02", "priority": "URGENT", "status": "DONE"}
    run = run_of(spark, changes={"work_orders": change})
    assert codes_of(run, "work_orders") == ["INVALID_PRIORITY;INVALID_STATUS;WORK_ORDER_DATE_ORDER"]


def test_blank_response_is_retained_and_noncompliant(spark):
    run = run_of(spark, changes={"work_orders": {"response_hours": " "}})
    order = run.accepted("work_orders").collect()[0]
    assert order["missing_response"] is True and order["sla_compliant"] is False
    assert run.table_counts("work_orders").collect()[0]["missing_response_retained"] == 1


def test_leases_sharing_a_day_overlap(spark):
    first = {"end_date": "2026-02-01"}
    second = {"lease_id": "L2", "unit_id": "A-12", "start_date": "2026-02-01", "end_date": "", "monthly_rent_usd": "600"}
    run = run_of(spark, changes={"leases": first}, extra={"leases": [second]})
    assert codes_of(run, "leases") == ["OVERLAPPING_LEASE", "OVERLAPPING_LEASE"]


def test_adjacent_leases_do_not_overlap(spark):
    first = {"end_date": "2026-01-31"}
    second = {"lease_id": "L2", "unit_id": "A-12", "start_date": "2026-02-01", "end_date": "", "monthly_rent_usd": "600"}
    run = run_of(spark, changes={"leases": first}, extra={"leases": [second]})
    assert codes_of(run, "leases") == []


def test_nested_lease_overlaps_only_its_container(spark):
    leases = [
        {"lease_id": "L2", "unit_id": "A-12", "start_date": "2025-01-01", "end_date": "2025-12-31", "monthly_rent_usd": "1"},
        {"lease_id": "L3", "unit_id": "A-12", "start_date": "2025-03-01", "end_date": "2025-03-31", "monthly_rent_usd": "1"},
        {"lease_id": "L4", "unit_id": "A-12", "start_date": "2024-01-01", "end_date": "2024-01-31", "monthly_rent_usd": "1"},
    ]
    run = run_of(spark, extra={"leases": leases})
    flagged = sorted(r["lease_id"] for r in run.quarantine("leases").collect())
    assert flagged == ["L2", "L3"]


def test_invalid_lease_does_not_knock_out_valid_one(spark):
    bad = {"lease_id": "L2", "unit_id": "A-12", "start_date": "2026-01-01", "end_date": "", "monthly_rent_usd": "-5"}
    run = run_of(spark, extra={"leases": [bad]})
    assert codes_of(run, "leases") == ["INVALID_MONTHLY_RENT_USD"]


def test_second_reading_in_month_flags_both(spark):
    second = {"reading_id": "R2", "unit_id": "A-12", "reading_month": "2026-01-15", "energy_kwh": "5"}
    run = run_of(spark, extra={"meter_readings": [second]})
    assert codes_of(run, "meter_readings") == ["DUPLICATE_UNIT_MONTH", "DUPLICATE_UNIT_MONTH"]


def test_invalid_reading_knocks_out_valid_one(spark):
    second = {"reading_id": "R2", "unit_id": "A-12", "reading_month": "2026-01-20", "energy_kwh": "n/a"}
    run = run_of(spark, extra={"meter_readings": [second]})
    assert codes_of(run, "meter_readings") == ["DUPLICATE_UNIT_MONTH", "DUPLICATE_UNIT_MONTH;INVALID_ENERGY_KWH"]


def test_exact_copy_keeps_row_codes_but_no_multi_row_codes(spark):
    copy = dict(BASELINE["meter_readings"][0], energy_kwh="-001")
    run = run_of(spark, changes={"meter_readings": {"energy_kwh": "-001"}}, extra={"meter_readings": [copy]})
    assert codes_of(run, "meter_readings") == ["EXACT_DUPLICATE;INVALID_ENERGY_KWH", "INVALID_ENERGY_KWH"]
    quarantined = run.quarantine("meter_readings").collect()
    assert {r["energy_kwh"] for r in quarantined} == {"-001"}
    assert {r["run_id"] for r in quarantined} == {"test-run"}


def test_many_copies_expand_to_rows(spark):
    copies = [dict(BASELINE["work_orders"][0]) for _ in range(9999)]
    run = run_of(spark, extra={"work_orders": copies})
    assert counts(run, "work_orders") == (10000, 1, 9999)
    assert run.quarantine("work_orders").count() == 9999


def test_null_and_empty_text_are_the_same_copy(spark):
    null_end = dict(BASELINE["leases"][0], end_date=None)
    run = run_of(spark, extra={"leases": [null_end]})
    assert codes_of(run, "leases") == ["EXACT_DUPLICATE"]


def test_row_order_does_not_matter(spark):
    extra = {
        "units": [{"unit_id": "U2", "property_id": "PX-07", "floor_area_sqm": "0", "active": "1"}],
        "work_orders": [dict(BASELINE["work_orders"][0], work_order_id="W2", unit_id="U2")],
    }
    base = tables(spark, extra=extra)
    flipped = {name: df.orderBy(df.columns[0], ascending=False).repartition(3) for name, df in base.items()}
    a, b = validate(base, "r"), validate(flipped, "r")
    for name in BASELINE:
        assert sorted(map(tuple, a.quarantine(name).collect())) == sorted(map(tuple, b.quarantine(name).collect()))


def test_lost_rows_fail_the_reconciliation(spark, tmp_path):
    from estatepulse.operators.checks import CheckFailed
    from estatepulse.plans.validation import require_all_rows_written
    from estatepulse.sources.staging import write_validation_outputs

    raw = tables(spark, extra={"units": [dict(BASELINE["units"][0])]})
    write_validation_outputs(validate(raw, "r"), str(tmp_path))
    require_all_rows_written(raw, str(tmp_path))
    spark.createDataFrame([], raw["units"].schema).write.mode("overwrite").parquet(str(tmp_path / "staging/units"))
    with pytest.raises(CheckFailed):
        require_all_rows_written(raw, str(tmp_path))


def test_exact_copies_are_listed_once_per_extra_row(spark, tmp_path):
    from estatepulse.plans.validation import rule_exact_duplicate

    for name, table in tables(spark, extra={"units": [dict(BASELINE["units"][0])] * 2}).items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    listed = [tuple(r) for r in rule_exact_duplicate(spark, str(tmp_path)).collect()]
    assert listed == [("units", "A-12", "EXACT_DUPLICATE")] * 2


def test_row_rules_scan_without_shuffle_and_keep_null_ids(spark, tmp_path):
    from estatepulse.plans.validation import rule_required_text

    rows = [(None, " ", "Porto"), ("", " ", "Porto"), ("PX-07", "Harbour Court", "Porto")]
    columns = "property_id string, property_name string, city string"
    made = tables(spark) | {"properties": spark.createDataFrame(rows, columns)}
    for name, table in made.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = rule_required_text(spark, str(tmp_path))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    listed = [(r["record_id"], r["reason_code"]) for r in found.collect()]
    assert sorted(listed, key=str) == sorted(
        [(i, code) for i in (None, "") for code in ("MISSING_ID", "MISSING_PROPERTY_NAME")], key=str
    )
