"""Jobs that explain gaps and changes: missing readings, restatements, trends, unaudited objects.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from rows import tables

from estatepulse.operators import arrivals as A
from estatepulse.operators import kpis as K
from estatepulse.operators import mart as M
from estatepulse.operators.quality import validate
from estatepulse.plans import validation
from estatepulse.sources.mart_store import TABLES, MartStore

D = dt.date


def reading(number, month, energy="5"):
    return {"reading_id": number, "unit_id": "A-12", "reading_month": month, "energy_kwh": energy}


def test_missing_readings_tell_undelivered_from_rejected(spark):
    bad = reading("M-2", "2026-02-03", "-1")
    shared = [reading("M-3", "2026-03-01"), reading("M-4", "2026-03-09")]
    run = validate(tables(spark, extra={"meter_readings": [bad, dict(bad), *shared, reading("M-5", "soon")]}), "run")
    found = {r.month.month: r for r in K.missing_readings(run.accepted("units"), run.readings_by_unit_month()).collect()}
    assert sorted(found) == [2, 3, 4, 5, 6]
    assert (found[2].rejected_readings, found[2].reason_codes) == (2, ["EXACT_DUPLICATE", "INVALID_ENERGY_KWH"])
    assert (found[3].rejected_readings, found[3].reason_codes) == (2, ["DUPLICATE_UNIT_MONTH"])
    assert (found[4].rejected_readings, found[4].reason_codes) == (0, [])


def facts(spark, rows):
    """Facts with the given key, rent, energy, area and occupancy; every count is 1."""
    names = [c for c in M.FACT_COLUMNS if c not in M.FACT_RATES]
    schema = ", ".join(f"{c} {kind(c)}" for c in M.FACT_COLUMNS)
    data = []
    for key, month, rent, energy, area, occupancy in rows:
        given = {"property_id": key, "month": month, "earned_monthly_rent_usd": rent, "energy_kwh": energy, "floor_area_sqm": area}
        data.append((*[given.get(c, 1) for c in names], occupancy, None, None))
    return spark.createDataFrame(data, schema)


def kind(column):
    if column in M.FACT_AMOUNTS:
        return "decimal(18,2)"
    return {"property_id": "string", "month": "date"}.get(column, "double" if column in M.FACT_RATES else "int")


def test_restatements_list_changed_and_added_figures(spark):
    one, two = Decimal("1.00"), Decimal("2.00")
    before = facts(spark, [("P", D(2026, 1, 1), one, one, None, 0.5), ("Q", D(2026, 1, 1), one, one, one, 0.5)])
    after = before.filter("property_id = 'Q'").unionByName(
        facts(spark, [("P", D(2026, 1, 1), two, one, None, 0.5), ("R", D(2026, 1, 1), one, one, None, 0.5)])
    )
    found = M.restatements(before, after).collect()
    assert [tuple(r)[2:] for r in found if r.property_id == "P"] == [("earned_monthly_rent_usd", "restated", one, two)]
    added = {r.measure for r in found if r.property_id == "R" and r.change == "added" and r.old_value is None}
    assert added == {*M.FACT_COUNTS, "earned_monthly_rent_usd", "energy_kwh"}
    assert len(found) == 1 + len(added)
    assert M.restatements(after, after).isEmpty()


def test_trends_compare_with_the_calendar_month_before(spark):
    months = [(D(2025, 12, 1), "10.00", 0.5), (D(2026, 1, 1), "12.50", 0.75), (D(2026, 3, 1), "1.00", None), (D(2026, 4, 1), "1.00", 0.25)]
    table = facts(spark, [("P", month, Decimal(rent), Decimal("3.00"), None, rate) for month, rent, rate in months])
    found = {r.month: (r.earned_monthly_rent_usd_change, r.occupancy_rate_change) for r in M.property_trends(table).collect()}
    assert found == {
        D(2025, 12, 1): (None, None),
        D(2026, 1, 1): (Decimal("2.50"), 0.25),
        D(2026, 3, 1): (None, None),
        D(2026, 4, 1): (Decimal("0.00"), None),
    }


def test_every_object_has_an_audit_outcome(spark):
    stored = spark.createDataFrame(
        [
            ("b", "raw/a.csv", "v1", "e", 5, "text/csv", False, dt.datetime(2026, 1, 1)),
            ("b", "raw/a.csv", "v2", "e", 5, "text/csv", True, dt.datetime(2026, 1, 2)),
            ("b", "raw/quiet.CSV", None, "e", 5, "text/csv", True, dt.datetime(2026, 1, 2)),
            ("b", "raw/notes.txt", None, "e", 5, "text/plain", True, dt.datetime(2026, 1, 2)),
        ],
        "bucket string, object_key string, version_id string, etag string, size_bytes long, content_type string, "
        "is_latest boolean, last_modified timestamp",
    )
    announced = spark.createDataFrame(
        [(1, 0, "b", "raw/a.csv", None, "old"), (2, 0, "b", "raw/a.csv", "v2", "e"), (3, 0, "b", "raw/gone.csv", "v9", "e")],
        "delivery_id long, record_index int, bucket string, object_key string, version_id string, event_etag string",
    )
    found = A.reconcile_arrivals(A.arrival_classify(announced, stored), stored)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("b", "raw/a.csv", "v1", "unnotified", 0),
        ("b", "raw/a.csv", "v2", "audited", 2),
        ("b", "raw/gone.csv", "v9", "missing", 1),
        ("b", "raw/quiet.CSV", None, "unnotified", 0),
    ]


def test_copies_keep_null_and_empty_ids_apart(spark, tmp_path):
    copies = [{"property_id": i, "property_name": "Nook", "city": "Faro"} for i in (None, "", None)]
    raw = tables(spark, extra={"properties": copies})
    listed = [r.property_id for r in validate(raw, "run").quarantine("properties").collect()]
    assert sorted(listed, key=str) == ["", None, None]
    for name, table in raw.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    later = [r.record_id for r in validation.rule_exact_duplicate(spark, str(tmp_path)).collect()]
    assert later == [None, None]


def test_shared_unit_months_need_the_readings_alone(spark, tmp_path):
    tables(spark, extra={"meter_readings": [reading("M-9", "2026-01-30")]})["meter_readings"].write.parquet(f"{tmp_path}/meter_readings.parquet")
    found = validation.rule_duplicate_unit_month(spark, str(tmp_path)).collect()
    assert sorted(r.record_id for r in found) == ["M-640", "M-9"]


def test_unreadable_publishing_log_is_an_error(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    assert store.current_version() is None
    for _ in range(2):
        version = store.stage({name: spark.range(1) for name in TABLES})
        store.publish(version)
        assert store.current_version() == version
    (tmp_path / "_published" / "part-broken.json.gz").write_bytes(b"not gzip")
    with pytest.raises(Exception):
        store.current_version()
