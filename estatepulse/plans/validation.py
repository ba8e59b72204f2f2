"""Validation jobs over a folder of raw extracts.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
folder holds the five extracts as ``<table>.parquet``. Rule listings re-expand
copy counts so repeated raw rows appear once per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.functions import codes as C
from estatepulse.operators import checks
from estatepulse.operators import profile as prof
from estatepulse.operators.multiplicity import expand_counted
from estatepulse.operators.quality import (
    COPIES,
    ValidationRun,
    distinct_rows,
    later_copies,
    row_rules,
    shared_key_flag,
    t,
    unit_month_key,
    validate,
    validate_partial,
    with_clean_columns,
)
from estatepulse.schema import DEFAULT_PERIOD, SOURCE_BY_NAME, SOURCES, Period
from estatepulse.session import new_run_folder, new_run_id, written_tables
from estatepulse.sources.extracts import load_extracts
from estatepulse.sources.staging import QUARANTINE, STAGING, write_validation_outputs

LISTING_COLUMNS = ["table_name", "record_id", "reason_code"]


def raw_extracts(spark: SparkSession, data_dir: str, tables=None) -> dict[str, DataFrame]:
    """The raw extracts of ``data_dir`` (``<table>.parquet``) as text frames."""
    return load_extracts(spark, data_dir, "parquet", tables)


def findings(run: ValidationRun, family: tuple[str, ...], tables=None) -> DataFrame:
    """Raw rows (one per copy) earning a code of ``family``."""
    frames = [
        run.code_counts(name).filter(F.col("reason_code").isin(*family))
        for name in (tables or run.ledgers)
    ]
    counted = prof.union_all(frames).select(*LISTING_COLUMNS, COPIES)
    return expand_counted(counted, COPIES)


def row_findings(spark: SparkSession, data_dir: str, family: tuple[str, ...], tables: list[str],
                 period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Findings of a single-row rule family: a scan and a filter, one row per raw row and code."""
    raw = raw_extracts(spark, data_dir, tables)
    frames = []
    for name in tables:
        spec = SOURCE_BY_NAME[name]
        rows = with_clean_columns(raw[name], spec)
        earned = [F.when(rule, F.lit(code)) for code, rule in row_rules(spec, period) if code in family]
        frames.append(
            rows.select(
                F.lit(name).alias("table_name"),
                F.col(spec.id_column).alias("record_id"),
                F.explode(F.array_compact(F.array(*earned))).alias("reason_code"),
            )
        )
    return prof.union_all(frames)


def run_validation(spark: SparkSession, data_dir: str, run_id: str | None = None,
                   period: Period = DEFAULT_PERIOD, materialize=None) -> ValidationRun:
    return validate(raw_extracts(spark, data_dir), run_id or new_run_id(), period, materialize)


# --- rule families -----------------------------------------------------------


def rule_required_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank ids, property names and cities."""
    return row_findings(spark, data_dir, C.REQUIRED_TEXT, [s.name for s in SOURCES])


def rule_required_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required dates that are blank or do not parse."""
    return row_findings(spark, data_dir, C.REQUIRED_DATE, ["leases", "work_orders", "meter_readings"])


def rule_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unparseable, negative or infinite amounts and zero floor areas."""
    return row_findings(spark, data_dir, C.NUMERIC_RANGE, ["units", "leases", "work_orders", "meter_readings"])


def rule_optional_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional dates filled in but unparseable."""
    return row_findings(spark, data_dir, C.OPTIONAL_PARSE, ["leases", "work_orders"])


def rule_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active flag, priority and status outside their case-sensitive domains."""
    return row_findings(spark, data_dir, C.ALLOWED_VALUES, ["units", "work_orders"])


def rule_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leases ending before they start, orders closed before they opened."""
    return row_findings(spark, data_dir, C.DATE_ORDER, ["leases", "work_orders"])


def rule_status_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """RESOLVED orders without a usable close date, OPEN ones with one."""
    return row_findings(spark, data_dir, C.STATUS_CONSISTENCY, ["work_orders"])


def rule_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a missing date or one outside the reporting period."""
    return row_findings(spark, data_dir, C.IN_PERIOD, ["meter_readings"])


def rule_exact_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later copies of identical raw rows."""
    raw = raw_extracts(spark, data_dir)
    frames = []
    for spec in SOURCES:
        d = distinct_rows(raw[spec.name], spec.id_column)
        frames.append(
            later_copies(d, spec.id_column).select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.id_column).alias("record_id"),
                F.lit(C.EXACT_DUPLICATE).alias("reason_code"),
                COPIES,
            )
        )
    return expand_counted(prof.union_all(frames), COPIES)


def sharing_rows(spark: SparkSession, data_dir: str, table: str, code: str) -> DataFrame:
    """Distinct rows of one table that share their id, or their unit and month, with another one."""
    spec = SOURCE_BY_NAME[table]
    rows = with_clean_columns(distinct_rows(raw_extracts(spark, data_dir, [table])[table], spec.id_column), spec)
    key = [F.col(t(spec.id_column))] if code == C.DUPLICATE_ID else [F.col(t("unit_id")), unit_month_key(rows)]
    shared = shared_key_flag(rows, key, "_shared").filter("_shared")
    return shared.select(F.lit(table).alias("table_name"), F.col(spec.id_column).alias("record_id"), F.lit(code).alias("reason_code"))


def rule_conflicting_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows sharing a trimmed id with a different row, exact copies set aside."""
    return prof.union_all([sharing_rows(spark, data_dir, s.name, C.DUPLICATE_ID) for s in SOURCES])


def rule_duplicate_unit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sharing a unit and calendar month with another reading."""
    return sharing_rows(spark, data_dir, "meter_readings", C.DUPLICATE_UNIT_MONTH)


def rule_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to unknown or rejected parents, cascading downward."""
    run = validate_partial(raw_extracts(spark, data_dir), [s.name for s in SOURCES])
    return findings(run, C.FOREIGN_KEY)


def rule_interval_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Otherwise valid leases overlapping another valid lease of their unit."""
    run = validate_partial(raw_extracts(spark, data_dir), ["leases"])
    return findings(run, C.INTERVAL_OVERLAP, ["leases"])


# --- outputs of the whole run ------------------------------------------------------


def quarantine_split(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantined raw rows with original id text, sorted ';'-joined codes and run id."""
    run = run_validation(spark, data_dir, run_id)
    frames = []
    for spec in SOURCES:
        q = run.quarantine_counted(spec.name)
        frames.append(
            q.select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.id_column).alias("record_id"),
                "reason_code",
                "run_id",
                COPIES,
            )
        )
    return expand_counted(prof.union_all(frames), COPIES)


def quarantine_rows(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Every quarantined raw row as it was delivered, with its codes, for its owner to correct.

    The five tables share one frame; columns that a table doesn't have are NULL.
    """
    run = run_validation(spark, data_dir, run_id, materialize=written_tables(spark, "ledgers"))
    columns = list(dict.fromkeys(c for s in SOURCES for c in s.columns))
    frames = []
    for spec in SOURCES:
        own = [F.col(c) if c in spec.columns else F.lit(None).cast("string").alias(c) for c in columns]
        frames.append(run.quarantined_rows(spec.name).select(F.lit(spec.name).alias("table_name"), *own, "reason_code", "run_id"))
    return prof.union_all(frames)


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties and units at fault for the rejection of rows below them."""
    return run_validation(spark, data_dir, materialize=written_tables(spark, "ledgers")).rejection_causes()


def table_summary(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Input, accepted, quarantined and duplicate counts per table, without writing outputs."""
    run = run_validation(spark, data_dir, run_id)
    return prof.table_counts(run)


def validate_sources(spark: SparkSession, data_dir: str, run_id: str | None = None,
                     output_folder: str | None = None, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The validation job: writes staging, quarantine and summary; returns per-table counts.

    Each table's annotated rows are checkpointed to the shared folder before its
    three outputs and its children read them.
    """
    folder = output_folder or new_run_folder(spark, "validation")
    run = run_validation(spark, data_dir, run_id, period, materialize=written_tables(spark, "ledgers"))
    write_validation_outputs(run, folder)
    require_all_rows_written(run.raw, folder)
    return prof.table_counts(run)


def require_all_rows_written(raw: dict[str, DataFrame], folder: str) -> None:
    """Fails unless every raw row is in the written staging or quarantine tables."""
    frames = []
    for name, table in raw.items():
        read = table.sparkSession.read.parquet
        parts = {"raw": table, "written": read(f"{folder}/{STAGING}/{name}"), "set_aside": read(f"{folder}/{QUARANTINE}/{name}")}
        frames += [
            part.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n")
            for kind, part in parts.items()
        ]
    signed = F.when(F.col("kind") == "raw", F.col("n")).otherwise(-F.col("n"))
    lost = prof.union_all(frames).groupBy("table_name").agg(F.sum(signed).alias("lost_rows"))
    checks.require_empty(lost.filter("lost_rows != 0"), "input rows differ from accepted plus quarantined rows")


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_extracts(spark, data_dir)
    return prof.union_all([prof.profile_table(raw[s.name], s.name) for s in SOURCES])


def approx_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_extracts(spark, data_dir)
    return prof.union_all([prof.approx_profile_table(raw[s.name], s.name) for s in SOURCES])


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.rule_counts(run_validation(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str, run_id: str | None = None, path: str | None = None) -> DataFrame:
    """Writes the summary of a validation run as JSON and returns it; fails if it leaves out raw rows."""
    path = path or new_run_folder(spark, "quality_summary")
    run = run_validation(spark, data_dir, run_id, materialize=written_tables(spark, "ledgers"))
    summary = prof.quality_summary(run)
    summary.coalesce(1).write.mode("overwrite").json(path)
    written = spark.read.schema(summary.schema).json(path)
    require_all_rows_summarised(run.raw, written)
    return written


def require_all_rows_summarised(raw: dict[str, DataFrame], summary: DataFrame) -> None:
    """Fails unless accepted and quarantined rows add up to the rows counted in the raw tables."""
    counted = prof.union_all([df.agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name)) for name, df in raw.items()])
    both = counted.join(summary, "table_name", "left")
    adds_up = (F.col("n") == F.col("input_rows")) & (F.col("n") == F.col("accepted_rows") + F.col("quarantined_rows"))
    checks.require_empty(both.filter(~F.coalesce(adds_up, F.lit(False))), "input rows differ from accepted plus quarantined rows")


def sla_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted work orders with missing-response and SLA-compliance flags."""
    run = validate_partial(raw_extracts(spark, data_dir), ["work_orders"])
    return run.accepted("work_orders").select(
        "work_order_id", "priority", "status", "response_hours", "missing_response", "sla_compliant"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_extracts(spark, data_dir)
    return prof.union_all([prof.normalize_text(raw[s.name], s.name) for s in SOURCES])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_extracts(spark, data_dir)
    frames = [prof.parsed_cells(raw[s.name], s.name, "date") for s in SOURCES if s.date_columns]
    return prof.union_all(frames)


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_extracts(spark, data_dir)
    frames = [prof.parsed_cells(raw[s.name], s.name, "number") for s in SOURCES if s.number_columns]
    return prof.union_all(frames)


def check_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and repeated trimmed ids of the raw tables."""
    return checks.check_ids(raw_extracts(spark, data_dir))
