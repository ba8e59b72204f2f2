"""A bit set of fixed size that thins out rows before a join.

The filter of a set of keys has 2**24 bits in at most 2**18 rows unless ``bits`` says
otherwise, whatever the number of keys, so it can always be broadcast. Filter and rows
must name the same ``bits``. It lets through every row whose key
is in the set and, while the set is much smaller than the filter, few others; the
join that follows decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def _spot(key: Column, bits: int = BITS) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - bits)


def key_filter(keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """The bit set of a column of long keys: word number and 64 bits each."""
    spot = _spot(F.col(key), bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(F.lit(63)).cast("int"))
    return keys.groupBy(F.shiftright(spot, 6).alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits"))


def may_match(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """The rows whose key may be in the filter, columns unchanged."""
    spot = _spot(F.col(key))
    passed = rows.join(F.broadcast(found), F.shiftright(spot, 6) == F.col("filter_word"))
    return passed.where(F.getbit("filter_bits", spot.bitwiseAND(F.lit(63)).cast("int")) == 1).select(rows.columns)


def passes(rows: DataFrame, keys: list[str], found: DataFrame, name: str, bits: int = BITS) -> DataFrame:
    """All rows with a column ``name`` that tells whether any of their keys may be in the filter."""
    columns, hit = rows.columns, F.lit(False)
    for number, key in enumerate(keys):
        words = found.select(F.col("filter_word").alias(f"_word{number}"), F.col("filter_bits").alias(f"_bits{number}"))
        rows = rows.join(F.broadcast(words), F.shiftright(_spot(F.col(key), bits), 6) == F.col(f"_word{number}"), "left")
        bit = F.getbit(f"_bits{number}", _spot(F.col(key), bits).bitwiseAND(F.lit(63)).cast("int"))
        hit = hit | F.coalesce(bit == 1, F.lit(False))
    return rows.select(*columns, hit.alias(name))
