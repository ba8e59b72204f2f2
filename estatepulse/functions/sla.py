"""Service-level limits of work orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatepulse.schema import SLA_LIMIT_HOURS


def sla_limit_hours(priority: Column) -> Column:
    """Response-time limit in hours for a priority; NULL for an unknown priority."""
    pairs = []
    for name, hours in SLA_LIMIT_HOURS.items():
        pairs += [F.lit(name), F.lit(float(hours))]
    return F.try_element_at(F.create_map(*pairs), priority)


def is_sla_compliant(status: Column, priority: Column, response_hours: Column) -> Column:
    """RESOLVED with 0 <= response <= limit for the priority; false (never NULL) otherwise."""
    ok = (status == "RESOLVED") & (response_hours >= 0) & (response_hours <= sla_limit_hours(priority))
    return F.coalesce(ok, F.lit(False))
