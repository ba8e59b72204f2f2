"""Rows that share no key with others skip grouping and joining and earn the same codes as before."""

from __future__ import annotations

from collections import Counter

import pytest

from estatepulse.operators.quality import accepted_tables, keys_at_odds, validate
from estatepulse.plans.refresh import changed_rows
from estatepulse.schema import SOURCE_BY_NAME
from rows import BASELINE, tables


def test_stored_and_lazy_ledgers_agree(spark, tmp_path):
    order, reading = BASELINE["work_orders"][0], BASELINE["meter_readings"][0]
    orders = [
        order,
        {**order, "work_order_id": " T-3051 ", "cost_usd": "1"},
        {**order, "work_order_id": "T-1", "unit_id": "nowhere"},
        {**order, "work_order_id": "T-2", "status": "LOST"},
        {**order, "work_order_id": "T-3", "response_hours": None},
        {**order, "work_order_id": None},
        {**order, "work_order_id": ""},
    ]
    readings = [
        {**reading, "reading_id": "M-1", "reading_month": "2026-01-30"},
        {**reading, "reading_id": "M-2", "reading_month": "2026-02-01"},
        {**reading, "reading_id": "M-3", "reading_month": "2026-03-01"},
        {**reading, "reading_id": "M-3", "reading_month": "2026-03-01"},
        {**reading, "reading_id": "M-4", "reading_month": "soon"},
        {**reading, "reading_id": "M-5", "reading_month": None, "unit_id": None},
    ]
    raw = tables(spark, extra={"work_orders": orders, "meter_readings": readings})

    def stored(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    split, whole = validate(raw, "r", materialize=stored), validate(raw, "r")
    for name in ("work_orders", "meter_readings"):
        columns = whole.ledgers[name].columns
        want = Counter(map(tuple, whole.ledgers[name].collect()))
        assert Counter(map(tuple, split.ledgers[name].select(columns).collect())) == want and len(want) > 5


def test_most_rows_are_not_at_odds(spark):
    order = BASELINE["work_orders"][0]
    raw = tables(spark, extra={"work_orders": [{**order, "work_order_id": f"T-{i % 50}"} for i in range(51)]})
    parents = spark.createDataFrame([("A-12",)], "key string")
    assert keys_at_odds(raw["work_orders"], SOURCE_BY_NAME["work_orders"], parents).count() == 1


LEASE = BASELINE["leases"][0]


@pytest.fixture
def odd_leases(spark):
    """Leases made up for the test: overlapping ones, copies, ones that only a rejected lease overlaps, open and bad ends."""
    spans = [
        ("L-1", "2020-01-01", "2020-03-31"), ("L-2", "2020-03-31", "2020-04-30"), ("L-3", "2020-05-01", "2020-05-31"),
        ("L-4", "2020-06-01", "2020-07-31"), ("L-5", "2020-07-01", "2020-07-02"), ("L-6", "2020-09-01", "2020-09-30"),
        ("L-6", "2020-09-01", "2020-09-30"), ("L-7", "2020-11-01", "soon"), ("L-8", "2020-12-01", "2020-12-31"),
        ("L-9", "2021-03-01", "2021-02-01"), ("L-10", None, "2021-02-01"), (" L-3", "2021-05-01", "2021-05-02"),
    ]
    rows = [{**LEASE, "lease_id": name, "start_date": start, "end_date": end} for name, start, end in spans]
    rows[4]["monthly_rent_usd"] = "free"
    return tables(spark, extra={"leases": rows, "units": [{**BASELINE["units"][0], "unit_id": "U-9", "property_id": "nowhere"}]})


def written(spark, folder):
    def stored(df, name):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return stored


def test_leases_and_units_of_stored_and_lazy_ledgers_agree(spark, tmp_path, odd_leases):
    split, whole = validate(odd_leases, "r", materialize=written(spark, tmp_path)), validate(odd_leases, "r")
    for name in ("units", "leases"):
        want = Counter(map(tuple, whole.ledgers[name].collect()))
        assert Counter(map(tuple, split.ledgers[name].select(whole.ledgers[name].columns).collect())) == want
    found = {r.lease_id: r._codes_first for r in split.ledgers["leases"].collect()}
    assert found["L-1"] == found["L-2"] == "OVERLAPPING_LEASE" and found["L-4"] == found["L-8"] == ""


def test_accepted_rows_are_stored_without_raw_texts(spark, tmp_path, odd_leases):
    found, run = accepted_tables(odd_leases, ["leases"], written(spark, tmp_path)), validate(odd_leases, "r")
    assert list(found) == ["properties", "units", "leases"]
    for name, rows in found.items():
        assert rows.schema.names == run.accepted(name).schema.names
        assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, run.accepted(name).collect()))
        assert set(spark.read.parquet(f"{tmp_path}/{name}").columns) == {*rows.columns, "_accepted"}


def test_leases_without_overlap_are_not_at_odds(spark):
    rows = [{**LEASE, "lease_id": f"L-{year}", "start_date": f"{year}-01-01", "end_date": f"{year}-12-31"} for year in range(1950, 1990)]
    leases = spark.createDataFrame(rows, odd_schema(rows[0]))
    parents = leases.selectExpr("trim(unit_id) AS key").distinct()
    assert keys_at_odds(leases, SOURCE_BY_NAME["leases"], parents).count() == 0


def odd_schema(row):
    return ", ".join(f"{name} string" for name in row)


def test_changed_rows_are_those_of_one_side(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b"), (3, "b")], "n int, c string")
    after = spark.createDataFrame([(1, None), (2, "A"), (4, None)], "n int, c string")
    assert sorted(map(str, changed_rows(before, after).collect())) == sorted(
        map(str, before.subtract(after).unionByName(after.subtract(before)).collect())
    )
