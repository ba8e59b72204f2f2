"""Mart loads that build on each other, months that lose their rows, backlog and vacancies. Raw rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
import rows
import support as S

from estatepulse.operators import kpis as K
from estatepulse.plans import kpi, mart, refresh
from estatepulse.schema import Period

JANUARY = Period(dt.date(2026, 1, 1), dt.date(2026, 1, 31))
TO_FEBRUARY = Period(dt.date(2026, 1, 1), dt.date(2026, 2, 28))


def as_folder(spark, path, raw):
    """A data folder with these raw tables and an empty mart."""
    for name, df in raw.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    for name in ("mart_properties", "mart_facts"):
        spark.read.parquet(f"{S.data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loads_build_on_each_other(spark, tmp_path):
    other = {"properties": {"property_id": "PX-08"}, "units": {"property_id": "PX-08"}}
    first = as_folder(spark, tmp_path / "first", rows.tables(spark))
    second = as_folder(spark, tmp_path / "second", rows.tables(spark, other))
    root = str(tmp_path / "mart")
    mart.load_mart(spark, first, root, JANUARY)
    facts = mart.load_mart(spark, second, root, TO_FEBRUARY)
    keys = {(r.property_id, r.month.month) for r in facts.collect()}
    assert keys == {("PX-07", 1), ("PX-08", 1), ("PX-08", 2)}
    by_month = mart.mart_backfill(spark, second, TO_FEBRUARY, str(tmp_path / "by month"))
    assert sorted_rows(by_month) == sorted_rows(facts.filter("property_id = 'PX-08'"))


def test_refresh_empties_months_without_properties(spark):
    earlier = rows.tables(spark)
    twin = {"property_id": "PX-07", "property_name": "Another name", "city": "Porto"}
    combined = rows.tables(spark, extra={"properties": [twin]})
    assert refresh.incremental_kpi_refresh_from(spark, earlier, combined, TO_FEBRUARY).count() == 0


@pytest.fixture(scope="module")
def accepted(spark):
    return kpi.accepted(spark, S.data_dir("sf0.001"))


def test_vacancies_agree_with_month_end_snapshot(accepted):
    found = K.vacancy_periods(accepted.units, accepted.leases).collect()
    vacant = {(r.unit_id, r.vacant_from + dt.timedelta(days=i)) for r in found for i in range(r.vacant_days)}
    assert len(vacant) == sum(r.vacant_days for r in found) and all(r.vacant_from <= r.vacant_to for r in found)
    assert not any((r.unit_id, r.vacant_from - dt.timedelta(days=1)) in vacant for r in found)
    ends = {m.start: m.end for m in Period().months()}
    for r in K.lease_snapshot(accepted.units, accepted.leases).collect():
        assert ((r.unit_id, ends[r.month]) in vacant) == (r.occupied == 0)
    leases = accepted.leases.collect()
    for r in found:
        before = [(x.end_date, x.monthly_rent_usd) for x in leases if x.unit_id == r.unit_id and x.end_date and x.end_date < r.vacant_from]
        assert r.last_monthly_rent_usd == (max(before)[1] if before else None)


def test_backlog_counts_orders_waiting_at_month_end(accepted):
    owner = {r.unit_id: r.property_id for r in accepted.units.collect()}
    orders = [(owner[r.unit_id], r.opened_date, r.closed_date) for r in accepted.work_orders.collect()]
    got = {(r.property_id, r.month): tuple(r)[2:] for r in K.maintenance_backlog(accepted.properties, accepted.units, accepted.work_orders).collect()}
    want = {}
    for p in accepted.properties.collect():
        mine = [(opened, closed) for of, opened, closed in orders if of == p.property_id]
        for m in Period().months():
            waiting = [opened for opened, closed in mine if opened <= m.end and (closed is None or closed > m.end)]
            came, went = sum(m.start <= o <= m.end for o, _ in mine), sum(c is not None and m.start <= c <= m.end for _, c in mine)
            want[p.property_id, m.start] = (came, went, len(waiting), min(waiting, default=None))
    assert got == want
