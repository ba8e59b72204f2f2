"""Sums of doubles give the same bits for every order and partitioning of the rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from estatepulse.functions.exact_sum import scale_of, total, whole_of

dice = random.Random(11)
GROUPS = {
    "prices": [round(dice.uniform(0, 3000), 2) for _ in range(2000)],
    "huge and tiny": [1e300, -1e300, 1e-300, 5e-324, 0.1, 2.0**52, 1.0, 3e15],
    "powers of two": [2.0**k for k in range(-40, 60)] + [-(2.0**k) for k in range(-39, 40)],
    "largest": [1.7976931348623157e308, -1.7976931348623157e308, 0.25],
    "zeros": [0.0, -0.0, None],
    "none": [None, None],
}


def sums(spark, rows, parts):
    frame = spark.createDataFrame(rows, "name string, x double").repartition(parts)
    by_scale = frame.groupBy("name", scale_of("x").alias("scale")).agg(F.sum(whole_of("x")).alias("whole"))
    return dict(map(tuple, by_scale.groupBy("name").agg(total("scale", "whole")).collect()))


def test_order_and_partitions_do_not_matter(spark):
    rows = [(name, x) for name, values in GROUPS.items() for x in values]
    found = sums(spark, rows, 1)
    for parts in (3, 8):
        dice.shuffle(rows)
        assert sums(spark, rows, parts) == found
    for name, values in GROUPS.items():
        values = [x for x in values if x is not None]
        assert found[name] == (pytest.approx(math.fsum(values), rel=1e-15, abs=0) if values else None)
