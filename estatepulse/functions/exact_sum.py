"""Sums of doubles that do not depend on the order of the rows.

Adding doubles rounds after every step, so another partitioning of the same rows can
change the last digits. Here each value is split into a whole number and a power of two,
which loses nothing. Whole numbers of one power are added exactly; only then, once per
group, are the powers' totals put together, smallest first. The powers lie ``STEP`` apart,
so even a group of readings from tiny to huge has a few hundred totals at most.

Use it in two steps::

    parts = rows.groupBy(*keys, scale_of("x").alias("scale")).agg(F.sum(whole_of("x")).alias("whole"))
    parts.groupBy(*keys).agg(total("scale", "whole").alias("x"))

Parts may be summed again in between, by fewer keys and their scale. The total of a
group without values is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP = 8
#: Binary digits of a double's mantissa.
DIGITS = 53


def scale_of(value: str) -> Column:
    """The power of two, a multiple of ``STEP``, just below a value; 0 for zero."""
    power = F.floor(F.log2(F.abs(F.col(value))) / STEP) * STEP
    return F.when(F.col(value).isNotNull(), F.coalesce(power, F.lit(0))).cast("int")


def _shifted(value: Column, by: Column) -> Column:
    """``value * 2**by``, in two steps as 2**by alone may be out of range."""
    half = F.floor(by / 2)
    return value * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), by - half)


def whole_of(value: str) -> Column:
    """The value as a whole number of units of its scale."""
    return _shifted(F.col(value), DIGITS - scale_of(value)).cast("long").cast("decimal(28,0)")


def total(scale: str, whole: str) -> Column:
    """Aggregate that joins the exact totals of all scales of a group into one double."""
    parts = F.array_sort(F.collect_list(F.when(F.col(whole).isNotNull(), F.struct(F.col(scale).alias("scale"), F.col(whole).alias("whole")))))
    added = F.aggregate(parts, F.lit(0.0), lambda sofar, part: sofar + _shifted(part["whole"].cast("double"), part["scale"] - DIGITS))
    return F.when(F.size(parts) > 0, added)
