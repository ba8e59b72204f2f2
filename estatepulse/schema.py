"""Declarative description of the five property-management extracts.

One place states, per source table, its required raw columns, its identifier,
which columns hold dates and numbers, and the staged (typed) schema. Rules,
scans and writers are generic and read these specifications.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class SourceTable:
    name: str
    columns: tuple[str, ...]
    id_column: str
    parent: str | None = None
    parent_column: str | None = None
    date_columns: tuple[str, ...] = ()
    number_columns: tuple[str, ...] = ()
    staged_types: dict[str, DataType] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    def staged_schema(self) -> StructType:
        fields = [StructField(c, self.staged_types.get(c, StringType()), True) for c in self.columns]
        if self.name == "work_orders":
            fields += [
                StructField("missing_response", BooleanType(), True),
                StructField("sla_compliant", BooleanType(), True),
            ]
        return StructType(fields)


PROPERTIES = SourceTable(
    name="properties",
    columns=("property_id", "property_name", "city"),
    id_column="property_id",
)
UNITS = SourceTable(
    name="units",
    columns=("unit_id", "property_id", "floor_area_sqm", "active"),
    id_column="unit_id",
    parent="properties",
    parent_column="property_id",
    number_columns=("floor_area_sqm",),
    staged_types={"floor_area_sqm": DoubleType(), "active": IntegerType()},
)
LEASES = SourceTable(
    name="leases",
    columns=("lease_id", "unit_id", "start_date", "end_date", "monthly_rent_usd"),
    id_column="lease_id",
    parent="units",
    parent_column="unit_id",
    date_columns=("start_date", "end_date"),
    number_columns=("monthly_rent_usd",),
    staged_types={"start_date": DateType(), "end_date": DateType(), "monthly_rent_usd": DoubleType()},
)
WORK_ORDERS = SourceTable(
    name="work_orders",
    columns=(
        "work_order_id",
        "unit_id",
        "opened_date",
        "closed_date",
        "priority",
        "response_hours",
        "cost_usd",
        "status",
    ),
    id_column="work_order_id",
    parent="units",
    parent_column="unit_id",
    date_columns=("opened_date", "closed_date"),
    number_columns=("cost_usd", "response_hours"),
    staged_types={
        "opened_date": DateType(),
        "closed_date": DateType(),
        "response_hours": DoubleType(),
        "cost_usd": DoubleType(),
    },
)
METER_READINGS = SourceTable(
    name="meter_readings",
    columns=("reading_id", "unit_id", "reading_month", "energy_kwh"),
    id_column="reading_id",
    parent="units",
    parent_column="unit_id",
    date_columns=("reading_month",),
    number_columns=("energy_kwh",),
    staged_types={"reading_month": DateType(), "energy_kwh": DoubleType()},
)

# Parents come before children: foreign keys are tested against accepted parents.
SOURCES: tuple[SourceTable, ...] = (PROPERTIES, UNITS, LEASES, WORK_ORDERS, METER_READINGS)
SOURCE_BY_NAME: dict[str, SourceTable] = {s.name: s for s in SOURCES}

# Response-time limit in hours per work-order priority, limit included.
SLA_LIMIT_HOURS: dict[str, int] = {"CRITICAL": 4, "HIGH": 12, "MEDIUM": 48, "LOW": 72}
WORK_ORDER_STATUSES: tuple[str, ...] = ("OPEN", "RESOLVED")
ACTIVE_FLAGS: tuple[str, ...] = ("0", "1")


@dataclass(frozen=True)
class Period:
    """Reporting period, both ends inclusive; ``end`` is the last day of the last month."""

    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 6, 30)

    @property
    def first_month(self) -> dt.date:
        return self.start.replace(day=1)

    @property
    def last_month(self) -> dt.date:
        return self.end.replace(day=1)

    def month_count(self) -> int:
        return (self.last_month.year - self.first_month.year) * 12 + (
            self.last_month.month - self.first_month.month
        ) + 1

    def months(self) -> list[Period]:
        """The calendar months from the first to the last, each as a period of its own."""
        found, first = [], self.first_month
        while first <= self.last_month:
            following = (first + dt.timedelta(days=31)).replace(day=1)
            found.append(Period(first, following - dt.timedelta(days=1)))
            first = following
        return found


DEFAULT_PERIOD = Period()
