"""Profiles, rule counts and the per-table quality summary of a validation run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatepulse.functions import codes as C
from estatepulse.functions.parsing import parse_date, parse_number
from estatepulse.functions.text import null_as_empty, strip_text
from estatepulse.operators.quality import COPIES, ValidationRun
from estatepulse.schema import SOURCE_BY_NAME


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long_format(agg_row: DataFrame, table: str, columns: list[str], metrics: list[str]) -> DataFrame:
    """Turns one wide aggregate row into one row per column via ``stack``."""
    parts = []
    for c in columns:
        parts.append(f"'{c}'")
        parts += [f"`{m}__{c}`" for m in metrics]
    stacked = agg_row.selectExpr(
        "*", f"stack({len(columns)}, {', '.join(parts)}) as (column_name, {', '.join(metrics)})"
    )
    return stacked.select(F.lit(table).alias("table_name"), "column_name", *metrics, *[
        c for c in agg_row.columns if "__" not in c
    ])


def profile_table(raw: DataFrame, table: str) -> DataFrame:
    """Rows, blank-or-null count per column and repeated raw identifiers of one raw table."""
    id_col = SOURCE_BY_NAME[table].id_column
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(strip_text(F.col(f"`{c}`")) == "").cast("long").alias(f"blank_or_null__{c}") for c in cols]
    distinct_ids = F.count_distinct(F.col(id_col)) + F.max(F.col(id_col).isNull().cast("int"))
    aggs.append((F.count(F.lit(1)) - F.coalesce(distinct_ids, F.lit(0))).cast("long").alias("duplicate_identifiers"))
    wide = raw.agg(*aggs)
    return _long_format(wide, table, cols, ["blank_or_null"]).select(
        "table_name", "column_name", F.col("row_count").cast("long"), "blank_or_null", "duplicate_identifiers"
    )


def approx_profile_table(raw: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Like ``profile_table`` but with an approximate distinct count (HyperLogLog++) per column."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in cols:
        aggs.append(F.count_if(strip_text(F.col(f"`{c}`")) == "").cast("long").alias(f"blank_or_null__{c}"))
        aggs.append(F.approx_count_distinct(F.col(f"`{c}`"), rsd).cast("double").alias(f"approx_distinct__{c}"))
    wide = raw.agg(*aggs)
    return _long_format(wide, table, cols, ["blank_or_null", "approx_distinct"]).select(
        "table_name", "column_name", F.col("row_count").cast("long"), "blank_or_null", "approx_distinct"
    )


def rule_counts(run: ValidationRun) -> DataFrame:
    """Raw rows per table and reason code, plus ``MISSING_RESPONSE_RETAINED`` for work orders."""
    per_code = union_all([run.code_counts(name) for name in run.ledgers]).groupBy("table_name", "reason_code").agg(
        F.sum(COPIES).cast("long").alias("row_count")
    )
    frames = [per_code]
    if "work_orders" in run.ledgers:
        retained = run.table_counts("work_orders").select(
            "table_name",
            F.lit(C.MISSING_RESPONSE_RETAINED).alias("reason_code"),
            F.col("missing_response_retained").alias("row_count"),
        )
        frames.append(retained)
    return union_all(frames)


def table_counts(run: ValidationRun) -> DataFrame:
    return union_all([run.table_counts(name) for name in run.ledgers])


def quality_summary(run: ValidationRun) -> DataFrame:
    """One row per table: counts, profile, blank counts and rule counts as maps."""
    counts = table_counts(run)
    profiles = union_all([profile_table(run.raw[name], name) for name in run.ledgers])
    blanks = profiles.groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "blank_or_null"))).alias("blank_counts"),
        F.first("duplicate_identifiers").alias("duplicate_identifiers"),
    )
    rules = rule_counts(run).groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("reason_code", "row_count"))).alias("rule_counts")
    )
    return (
        counts.join(blanks, "table_name", "left")
        .join(rules, "table_name", "left")
        .select(
            "table_name",
            F.lit(run.run_id).alias("run_id"),
            "input_rows",
            "accepted_rows",
            "quarantined_rows",
            "exact_duplicates",
            "duplicate_identifiers",
            "blank_counts",
            F.coalesce(F.col("rule_counts"), F.create_map().cast("map<string,bigint>")).alias("rule_counts"),
        )
    )


def normalize_text(raw: DataFrame, table: str) -> DataFrame:
    """One row per raw cell: the text with NULL as '' and surrounding whitespace removed."""
    cols = raw.columns
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), strip_text(F.col(f"`{c}`")).alias("value")) for c in cols])
    )
    return raw.select(cells.alias("cell")).select(F.lit(table).alias("table_name"), "cell.column_name", "cell.value")


def raw_cells(raw: DataFrame, table: str) -> DataFrame:
    """One row per raw cell, unchanged except NULL shown as ''."""
    cols = raw.columns
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), null_as_empty(F.col(f"`{c}`")).alias("value")) for c in cols])
    )
    return raw.select(cells.alias("cell")).select(F.lit(table).alias("table_name"), "cell.column_name", "cell.value")


def parsed_cells(raw: DataFrame, table: str, kind: str) -> DataFrame:
    """Date (``kind='date'``) or number cells of a raw table with their parsed value."""
    spec = SOURCE_BY_NAME[table]
    cols = spec.date_columns if kind == "date" else spec.number_columns
    parse = parse_date if kind == "date" else parse_number
    if not cols:
        return None
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), parse(F.col(c)).alias("parsed"))
                for c in cols
            ]
        )
    )
    return raw.select(F.col(spec.id_column).alias("record_id"), cells.alias("cell")).select(
        F.lit(table).alias("table_name"), "record_id", "cell.column_name", "cell.raw_value", "cell.parsed"
    )
