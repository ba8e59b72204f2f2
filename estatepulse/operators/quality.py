"""Row validation of the raw extracts: reason codes, quarantine and accepted rows.

Design
------
Every raw table is first collapsed to its *distinct* rows with a copy count
(``groupBy`` over all raw columns, pre-aggregated map-side, so a block of
identical rows never lands whole in one task). All rules then run on distinct
rows:

* row rules are column expressions (no shuffle);
* ``DUPLICATE_ID`` and ``DUPLICATE_UNIT_MONTH`` count distinct rows per key with
  an aggregate and mark members with an equi-join, instead of a window over a
  possibly huge key group;
* foreign keys are a left join to the accepted parent keys, which are unique;
* ``OVERLAPPING_LEASE`` aggregates valid leases to one row per (unit, start
  day), whose size per unit is bounded by the calendar, runs a window over that
  summary and joins the verdict back.

The first copy of a group earns all codes; the other ``copies - 1`` earn the row
and foreign-key codes plus ``EXACT_DUPLICATE`` (copies never earn multi-row
codes). Per-row outputs re-expand the counts with ``expand_counted``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatepulse.functions import codes as C
from estatepulse.functions.keyfilter import key_filter, passes
from estatepulse.functions.parsing import parse_date, parse_number
from estatepulse.functions.sla import is_sla_compliant
from estatepulse.functions.text import null_as_empty, strip_text
from estatepulse.operators.multiplicity import expand_counted
from estatepulse.schema import (
    ACTIVE_FLAGS,
    DEFAULT_PERIOD,
    SLA_LIMIT_HOURS,
    SOURCE_BY_NAME,
    SOURCES,
    WORK_ORDER_STATUSES,
    Period,
    SourceTable,
)

OPEN_END = dt.date(9999, 12, 31)

#: Stored tables of which only the rows at odds with others are grouped and joined.
SPLIT_TABLES = ("units", "leases", "work_orders", "meter_readings")
#: Size of the filter of keys at odds: a large portfolio has millions of them, and rows that pass by chance cost a shuffle.
ODD_BITS = 26

COPIES = "_copies"
NULL_IDS = "_null_ids"
ROW_CODES = "_codes_row"
FIRST_CODES = "_codes_first"
COPY_CODES = "_codes_copy"
ACCEPTED = "_accepted"


def t(col: str) -> str:
    """Name of the trimmed text column."""
    return f"_t_{col}"


def p(col: str) -> str:
    """Name of the parsed (typed) column."""
    return f"_p_{col}"


# ---------------------------------------------------------------------------
# distinct rows and row-level rules
# ---------------------------------------------------------------------------


def distinct_rows(raw: DataFrame, id_column: str) -> DataFrame:
    """Distinct raw rows with ``_copies``; NULL and '' count as the same text.

    A column is NULL in the result only if it was NULL in every copy;
    ``_null_ids`` counts the copies whose id was NULL. The aggregation buffer holds only a count and booleans, so Spark keeps the fast
    hash aggregate with map-side partial aggregation.
    """
    cols = raw.columns
    keys = [null_as_empty(F.col(f"`{c}`")).alias(c) for c in cols]
    nulls = [F.min(F.col(f"`{c}`").isNull()).alias(f"_null{i}") for i, c in enumerate(cols)]
    grouped = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(COPIES), F.count_if(F.col(f"`{id_column}`").isNull()).alias(NULL_IDS), *nulls
    )
    restored = [
        F.when(F.col(f"_null{i}"), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
        for i, c in enumerate(cols)
    ]
    return grouped.select(*restored, COPIES, NULL_IDS)


def single_rows(raw: DataFrame, id_column: str) -> DataFrame:
    """Like ``distinct_rows``, for rows that are known to have no copies."""
    return raw.select("*", F.lit(1).cast("long").alias(COPIES), F.col(f"`{id_column}`").isNull().cast("long").alias(NULL_IDS))


def later_copies(rows: DataFrame, id_column: str) -> DataFrame:
    """Second and later copies of distinct rows, counted by ``_copies``; NULL ids stay apart from empty ones."""
    null_ids = F.least(F.col(NULL_IDS), F.col(COPIES) - 1)
    by_id = F.array(
        F.struct(F.col(id_column).alias("id"), (F.col(COPIES) - 1 - null_ids).alias("n")),
        F.struct(F.lit(None).cast("string").alias("id"), null_ids.alias("n")),
    )
    later = rows.filter(F.col(COPIES) > 1).withColumn("_later", F.explode(by_id)).filter("_later.n > 0")
    return later.withColumns({id_column: F.col("_later.id"), COPIES: F.col("_later.n")}).drop("_later")


def with_clean_columns(df: DataFrame, spec: SourceTable) -> DataFrame:
    """Adds trimmed text for every column and parsed values for date and number columns."""
    # One projection: the parsers repeat the trim expression, which Spark's
    # subexpression elimination evaluates once per row.
    trimmed = [strip_text(F.col(c)).alias(t(c)) for c in spec.columns]
    parsed = [parse_date(F.col(c)).alias(p(c)) for c in spec.date_columns]
    parsed += [parse_number(F.col(c)).alias(p(c)) for c in spec.number_columns]
    return df.select("*", *trimmed, *parsed)


def _required_number(col: str) -> Column:
    return F.col(p(col)).isNull() | (F.col(p(col)) < 0)


def row_rules(spec: SourceTable, period: Period) -> list[tuple[str, Column]]:
    """(code, condition) pairs that depend on one row only."""
    rules: list[tuple[str, Column]] = [(C.MISSING_ID, F.col(t(spec.id_column)) == "")]
    name = spec.name
    if name == "properties":
        rules += [
            (C.MISSING_PROPERTY_NAME, F.col(t("property_name")) == ""),
            (C.MISSING_CITY, F.col(t("city")) == ""),
        ]
    elif name == "units":
        area = F.col(p("floor_area_sqm"))
        rules += [
            (C.INVALID_FLOOR_AREA_SQM, area.isNull() | (area < 0)),
            (C.ZERO_AREA, area == 0),
            (C.INVALID_ACTIVE, ~F.col(t("active")).isin(*ACTIVE_FLAGS)),
        ]
    elif name == "leases":
        rules += [
            (C.INVALID_START_DATE, F.col(p("start_date")).isNull()),
            (C.INVALID_MONTHLY_RENT_USD, _required_number("monthly_rent_usd")),
            (C.INVALID_END_DATE, (F.col(t("end_date")) != "") & F.col(p("end_date")).isNull()),
            (C.LEASE_DATE_ORDER, F.col(p("start_date")) > F.col(p("end_date"))),
        ]
    elif name == "work_orders":
        status = F.col(t("status"))
        closed = F.col(p("closed_date"))
        resp = F.col(p("response_hours"))
        rules += [
            (C.INVALID_OPENED_DATE, F.col(p("opened_date")).isNull()),
            (C.INVALID_COST_USD, _required_number("cost_usd")),
            (C.INVALID_RESPONSE_HOURS, (F.col(t("response_hours")) != "") & (resp.isNull() | (resp < 0))),
            (C.INVALID_CLOSED_DATE, (F.col(t("closed_date")) != "") & closed.isNull()),
            (C.INVALID_PRIORITY, ~F.col(t("priority")).isin(*SLA_LIMIT_HOURS)),
            (C.INVALID_STATUS, ~status.isin(*WORK_ORDER_STATUSES)),
            (C.MISSING_CLOSED_DATE, (status == "RESOLVED") & closed.isNull()),
            (C.OPEN_WITH_CLOSED_DATE, (status == "OPEN") & closed.isNotNull()),
            (C.WORK_ORDER_DATE_ORDER, F.col(p("opened_date")) > closed),
        ]
    elif name == "meter_readings":
        month = F.col(p("reading_month"))
        rules += [
            (C.INVALID_READING_MONTH, month.isNull()),
            (C.INVALID_ENERGY_KWH, _required_number("energy_kwh")),
            (
                C.READING_OUT_OF_RANGE,
                ~F.coalesce(month.between(F.lit(period.start), F.lit(period.end)), F.lit(False)),
            ),
        ]
    return rules


def flag(code: str) -> str:
    """Name of the boolean column telling whether a row earns ``code``."""
    return f"_f_{code}"


def any_flag(codes) -> Column:
    return reduce(lambda a, b: a | b, [F.col(flag(c)) for c in codes], F.lit(False))


def annotate_rows(raw: DataFrame, spec: SourceTable, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Distinct rows with clean columns, one flag per row-level code and their listing."""
    return with_row_flags(distinct_rows(raw, spec.id_column), spec, period)


def with_row_flags(rows: DataFrame, spec: SourceTable, period: Period) -> DataFrame:
    d = with_clean_columns(rows, spec)
    conditions = {code: F.coalesce(cond, F.lit(False)) for code, cond in row_rules(spec, period)}
    listing = F.concat_ws(";", *[F.when(conditions[c], F.lit(c)) for c in sorted(conditions)])
    return d.select("*", *[cond.alias(flag(code)) for code, cond in conditions.items()], listing.alias(ROW_CODES))


# ---------------------------------------------------------------------------
# multi-row rules
# ---------------------------------------------------------------------------


def shared_key_flag(d: DataFrame, key_cols: list[Column], flag: str) -> DataFrame:
    """Marks distinct rows whose key is held by more than one distinct row."""
    names = [f"_key{i}" for i in range(len(key_cols))]
    keyed = d.select("*", *[k.alias(n) for k, n in zip(key_cols, names)])
    shared = (
        keyed.groupBy(*names)
        .agg(F.count(F.lit(1)).alias("_holders"))
        .filter(F.col("_holders") > 1)
        .select(*names, F.lit(True).alias(flag))
    )
    return keyed.join(shared, on=names, how="left").drop(*names)


def unit_month_key(d: DataFrame) -> Column:
    """Year-month of a reading, or '' for every unparseable month of the unit."""
    return F.coalesce(F.date_format(F.col(p("reading_month")), "yyyy-MM"), F.lit(""))


def with_parent_check(d: DataFrame, spec: SourceTable, parent_keys: DataFrame | None) -> DataFrame:
    """Adds ``_fk_ok``: the trimmed reference names an accepted parent."""
    if spec.parent is None:
        return d.withColumn("_fk_ok", F.lit(True))
    keys = parent_keys.select(F.col("key").alias("_parent_key"), F.lit(True).alias("_fk_ok"))
    joined = d.join(keys, d[t(spec.parent_column)] == keys["_parent_key"], "left").drop("_parent_key")
    return joined.withColumn("_fk_ok", F.coalesce(F.col("_fk_ok"), F.lit(False)))


def overlap_flags(candidates: DataFrame) -> DataFrame:
    """(unit, start) pairs whose valid leases overlap another valid lease of the unit.

    Leases sharing a start day always overlap. Otherwise a lease overlaps an earlier
    one when the running maximum end before its start day reaches it, and a later one
    when the next start day is not after its end.
    """
    unit, start = F.col(t("unit_id")), F.col(p("start_date"))
    end = F.coalesce(F.col(p("end_date")), F.lit(OPEN_END))
    by_start = candidates.groupBy(unit.alias("_unit"), start.alias("_start")).agg(
        F.count(F.lit(1)).alias("_leases"), F.max(end).alias("_max_end")
    )
    w = Window.partitionBy("_unit").orderBy("_start")
    earlier_end = F.max("_max_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("_start").over(w)
    overlapped = (
        (F.col("_leases") > 1)
        | F.coalesce(earlier_end >= F.col("_start"), F.lit(False))
        | F.coalesce(next_start <= F.col("_max_end"), F.lit(False))
    )
    return by_start.select("_unit", "_start", overlapped.alias("_overlaps")).filter("_overlaps")


def related_keys(raw: DataFrame, spec: SourceTable) -> dict[str, Column]:
    """Hashes of the keys by which a raw row may be at odds with other rows, by name."""
    keys = {"id": F.xxhash64(F.lit("id"), strip_text(spec.id_column))}
    if spec.parent:
        keys["parent"] = F.xxhash64(F.lit("parent"), strip_text(spec.parent_column))
    if spec.name == "meter_readings":
        month = F.coalesce(F.date_format(parse_date("reading_month"), "yyyy-MM"), F.lit(""))
        keys["unit_month"] = F.xxhash64(F.lit("unit_month"), strip_text("unit_id"), month)
    if spec.name == "leases":
        keys["start"] = F.xxhash64(F.lit("start"), strip_text("unit_id"), parse_date("start_date"))
    return keys


def overlap_candidates(raw: DataFrame) -> DataFrame:
    """Leases by their dates alone: those of the overlap rule and some more, so none that overlap are missed."""
    dated = raw.select(
        strip_text("unit_id").alias(t("unit_id")), parse_date("start_date").alias(p("start_date")), parse_date("end_date").alias(p("end_date"))
    )
    return dated.filter(F.col(p("start_date")) <= F.coalesce(p("end_date"), F.lit(OPEN_END)))


def keys_at_odds(raw: DataFrame, spec: SourceTable, parent_keys: DataFrame | None) -> DataFrame:
    """Hashes of keys that several raw rows hold, and of references to parents that aren't accepted (``key``)."""
    found = []
    for name, key in related_keys(raw, spec).items():
        if name == "parent":
            parents = raw.select(strip_text(spec.parent_column).alias("key")).distinct().join(parent_keys, "key", "left_anti")
            found.append(parents.select(F.xxhash64(F.lit("parent"), "key").alias("key")))
        elif name == "start":
            overlaps = overlap_flags(overlap_candidates(raw))
            found.append(overlaps.select(F.xxhash64(F.lit("start"), "_unit", "_start").alias("key")))
        else:
            found.append(raw.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"))
    return reduce(DataFrame.unionByName, found)


def split_ledger(raw: DataFrame, spec: SourceTable, period: Period, parent_keys: DataFrame | None, materialize) -> DataFrame:
    """The ledger of one table, with only those rows grouped and joined that may be at odds with others.

    Whole rows are costly to shuffle, and most have an id of their own and an accepted
    parent. Hashes of the other rows' keys go into a filter of fixed size. A row outside
    the filter earns codes by itself alone. All rows that share a key pass the filter
    together, so the rules find their groups complete; rows that pass by chance do no harm.
    """
    odd = materialize(key_filter(keys_at_odds(raw, spec, parent_keys), "key", ODD_BITS), f"{spec.name}_keys_at_odds")
    keys = related_keys(raw, spec)
    keyed = raw.select("*", *[key.alias(f"_{name}_key") for name, key in keys.items()])
    marked = passes(keyed, [f"_{name}_key" for name in keys], odd, "_at_odds", ODD_BITS)
    alone = single_rows(marked.filter(~F.col("_at_odds")).select(raw.columns), spec.id_column)
    others = annotate_rows(materialize(marked.filter("_at_odds").select(raw.columns), f"{spec.name}_at_odds"), spec, period)
    ledger = finish_codes(with_row_flags(alone, spec, period), spec, None, alone=True)
    return ledger.unionByName(finish_codes(others, spec, parent_keys))


def finish_codes(d: DataFrame, spec: SourceTable, parent_keys: DataFrame | None, alone: bool = False) -> DataFrame:
    """Adds the code listings of the first copy and of the other copies, and ``_accepted``.

    Rows that are ``alone`` are known to share no key with others, to overlap none and to have an accepted parent.
    """
    row_codes = [c[len(flag("")):] for c in d.columns if c.startswith(flag(""))]
    if alone:
        none = F.lit(None).cast("boolean")
        d = d.withColumns({"_dup_id": none, "_dup_unit_month": none, "_fk_ok": F.lit(True)})
    else:
        d = shared_key_flag(d, [F.col(t(spec.id_column))], "_dup_id")
        if spec.name == "meter_readings":
            d = shared_key_flag(d, [F.col(t("unit_id")), unit_month_key(d)], "_dup_unit_month")
        d = with_parent_check(d, spec, parent_keys)

    extra = {C.DUPLICATE_ID: F.col("_dup_id").isNotNull()}
    fk_codes = []
    if spec.parent:
        fk_code = C.UNKNOWN_PROPERTY if spec.name == "units" else C.UNKNOWN_UNIT
        fk_codes = [fk_code]
        extra[fk_code] = ~F.col("_fk_ok")
    if spec.name == "meter_readings":
        extra[C.DUPLICATE_UNIT_MONTH] = F.col("_dup_unit_month").isNotNull()
    d = d.select("*", *[cond.alias(flag(code)) for code, cond in extra.items()])
    first_codes = row_codes + list(extra)

    if spec.name == "leases" and not alone:
        d = d.withColumn("_any_pre", any_flag(first_codes))
        flags = overlap_flags(d.filter(~F.col("_any_pre")))
        cond = (d[t("unit_id")] == flags["_unit"]) & (d[p("start_date")] == flags["_start"])
        d = d.join(flags, cond, "left").drop("_unit", "_start")
        d = d.withColumn(flag(C.OVERLAPPING_LEASE), ~F.col("_any_pre") & F.col("_overlaps").isNotNull())
        first_codes.append(C.OVERLAPPING_LEASE)

    copy_codes = row_codes + fk_codes + [C.EXACT_DUPLICATE]
    # Every later copy is an exact duplicate; the other flags are columns by now.
    earned = {code: F.col(flag(code)) for code in first_codes}
    earned[C.EXACT_DUPLICATE] = F.lit(True)

    def listing(codes) -> Column:
        return F.concat_ws(";", *[F.when(earned[c], F.lit(c)) for c in sorted(set(codes))])

    # Downstream steps read the parsed values, not the trimmed text they came from.
    helpers = {"_dup_id", "_dup_unit_month", "_fk_ok", "_any_pre", "_overlaps", ROW_CODES}
    helpers |= {t(c) for c in spec.date_columns + spec.number_columns}
    keep = [c for c in d.columns if not (c.startswith(flag("")) or c in helpers)]
    # ``_accepted`` is a plain boolean so a stored ledger can skip row groups on it.
    return d.select(
        *keep,
        listing(first_codes).alias(FIRST_CODES),
        listing(copy_codes).alias(COPY_CODES),
        (~any_flag(first_codes)).alias(ACCEPTED),
    )


# ---------------------------------------------------------------------------
# typed accepted rows
# ---------------------------------------------------------------------------


def typed_columns(spec: SourceTable) -> list[Column]:
    """Staged columns of an accepted row: trimmed text, parsed dates and numbers."""
    out = []
    for c in spec.columns:
        if c in spec.date_columns or c in spec.number_columns:
            out.append(F.col(p(c)).alias(c))
        elif c == "active":
            out.append(F.col(t(c)).try_cast("int").alias(c))
        else:
            out.append(F.col(t(c)).alias(c))
    if spec.name == "work_orders":
        out += [missing_response_flag().alias("missing_response"), sla_compliant_flag().alias("sla_compliant")]
    return out


def missing_response_flag() -> Column:
    return F.col(p("response_hours")).isNull()


def sla_compliant_flag() -> Column:
    return is_sla_compliant(F.col(t("status")), F.col(t("priority")), F.col(p("response_hours")))


# ---------------------------------------------------------------------------
# whole validation run
# ---------------------------------------------------------------------------


@dataclass
class ValidationRun:
    """Annotated distinct rows per table plus the run parameters."""

    ledgers: dict[str, DataFrame]
    run_id: str
    period: Period
    raw: dict[str, DataFrame] = field(default_factory=dict)

    def spec(self, table: str) -> SourceTable:
        return SOURCE_BY_NAME[table]

    def accepted(self, table: str) -> DataFrame:
        """Accepted rows, trimmed and typed (one per distinct raw row without codes)."""
        ledger = self.ledgers[table]
        return ledger.filter(F.col(ACCEPTED)).select(*typed_columns(self.spec(table)))

    def accepted_keys(self, table: str) -> DataFrame:
        spec = self.spec(table)
        return self.ledgers[table].filter(F.col(ACCEPTED)).select(F.col(t(spec.id_column)).alias("key"))

    def code_counts(self, table: str) -> DataFrame:
        """Per distinct row and code: how many raw rows carry it (``_copies`` column)."""
        spec = self.spec(table)
        ledger = self.ledgers[table]
        first = ledger.filter(~F.col(ACCEPTED)).select(
            F.col(spec.id_column).alias("record_id"),
            F.explode(F.split(FIRST_CODES, ";")).alias("reason_code"),
            F.lit(1).cast("long").alias(COPIES),
        )
        later = later_copies(ledger, spec.id_column).select(
            F.col(spec.id_column).alias("record_id"),
            F.explode(F.split(COPY_CODES, ";")).alias("reason_code"),
            COPIES,
        )
        return first.unionByName(later).withColumn("table_name", F.lit(table))

    def quarantine_counted(self, table: str) -> DataFrame:
        """Quarantined rows as (original columns, reason_code, run_id, _copies)."""
        ledger = self.ledgers[table]
        raw_cols = self.raw[table].columns
        first = ledger.filter(~F.col(ACCEPTED)).select(
            *raw_cols,
            F.col(FIRST_CODES).alias("reason_code"),
            F.lit(1).cast("long").alias(COPIES),
        )
        later = later_copies(ledger, self.spec(table).id_column).select(
            *raw_cols,
            F.col(COPY_CODES).alias("reason_code"),
            COPIES,
        )
        return first.unionByName(later).withColumn("run_id", F.lit(self.run_id))

    def quarantine(self, table: str) -> DataFrame:
        """One row per quarantined raw row with its original text, codes and run id."""
        return expand_counted(self.quarantine_counted(table), COPIES)

    def quarantined_rows(self, table: str) -> DataFrame:
        """Like ``quarantine``, with NULL and empty cells of every single copy as they were delivered.

        Copies that differ only there share one ledger row. Where that can be (repeated rows with an
        empty cell) the raw rows are counted again by their exact cells; all others come from the ledger.
        """
        cols, ledger = self.raw[table].columns, self.ledgers[table]
        mixed = (F.col(COPIES) > 1) & reduce(lambda a, b: a | b, [F.coalesce(F.col(f"`{c}`") == "", F.lit(False)) for c in cols])
        plain = replace(self, ledgers={table: ledger.filter(~mixed)}).quarantine_counted(table)
        keys = [f"_key{i}" for i in range(len(cols))]
        cells = [null_as_empty(F.col(f"`{c}`")).alias(k) for c, k in zip(cols, keys)]
        groups = ledger.filter(mixed).select(*cells, FIRST_CODES, COPY_CODES, ACCEPTED)
        exact = self.raw[table].groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias(COPIES))
        # A window holds at most one row for each way to exchange NULL and empty text in one row.
        first = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(f"`{c}`") for c in cols])) == 1
        split = exact.select("*", *cells).join(groups, keys).withColumn("_first", first)
        codes = F.array(
            F.struct(F.col(FIRST_CODES).alias("codes"), (F.col("_first") & ~F.col(ACCEPTED)).cast("long").alias("n")),
            F.struct(F.col(COPY_CODES).alias("codes"), (F.col(COPIES) - F.col("_first").cast("long")).alias("n")),
        )
        counted = split.withColumn("_by_code", F.explode(codes)).select(
            *[F.col(f"`{c}`") for c in cols], F.col("_by_code.codes").alias("reason_code"), F.col("_by_code.n").alias(COPIES)
        )
        return expand_counted(plain.unionByName(counted.withColumn("run_id", F.lit(self.run_id))), COPIES)

    def rejection_causes(self) -> DataFrame:
        """The properties and units for which other rows were rejected, with their codes and the rows they block.

        A row is blocked if its only code is that its parent is unknown. A unit that is
        blocked itself passes what it blocks on to its property.
        """
        names = [s.name for s in SOURCES if s.parent]

        def blocked(table: str) -> DataFrame:
            code = C.UNKNOWN_PROPERTY if table == "units" else C.UNKNOWN_UNIT
            return self.ledgers[table].filter(F.col(FIRST_CODES) == code)

        # An id shared by several rows earns them another code, so a blocked unit's id is unique.
        owner = blocked("units").select(F.col(t("unit_id")).alias("parent"), F.col(t("property_id")).alias("owner"))
        by_unit = [
            blocked(name).groupBy(F.col(t("unit_id")).alias("parent")).agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(name))
            for name in names[1:]
        ]
        by_unit = reduce(DataFrame.unionByName, by_unit).join(owner, "parent", "left").select(
            F.when(F.col("owner").isNull(), "units").otherwise("properties").alias("cause_table"),
            F.coalesce("owner", "parent").alias("cause_id"),
            "table",
            "n",
        )
        of_units = owner.groupBy(F.col("owner").alias("cause_id")).agg(F.count(F.lit(1)).alias("n"))
        causes = by_unit.unionByName(of_units.select(F.lit("properties").alias("cause_table"), "cause_id", F.lit("units").alias("table"), "n"))
        counts = [F.coalesce(F.sum(F.when(F.col("table") == name, F.col("n"))), F.lit(0)).alias(f"blocked_{name}") for name in names]
        causes = causes.groupBy("cause_table", "cause_id").agg(*counts)

        def codes(table: str) -> DataFrame:
            earned = F.concat_ws(";", F.nullif(F.col(FIRST_CODES), F.lit("")), F.when(F.col(COPIES) > 1, F.col(COPY_CODES)))
            rows = self.ledgers[table].select(F.col(t(self.spec(table).id_column)).alias("cause_id"), F.explode(F.split(earned, ";")).alias("code"))
            found = rows.filter("code != ''").groupBy("cause_id").agg(F.array_sort(F.collect_set("code")).alias("reason_codes"))
            return found.withColumn("cause_table", F.lit(table))

        known = codes("properties").unionByName(codes("units"))
        return causes.join(known, ["cause_table", "cause_id"], "left").select(
            "cause_table",
            "cause_id",
            F.coalesce("reason_codes", F.array().cast("array<string>")).alias("reason_codes"),
            *[f"blocked_{name}" for name in names],
        )

    def readings_by_unit_month(self) -> DataFrame:
        """Delivered meter readings per unit and month: whether one is accepted, their number and their codes."""
        later = F.when(F.col(COPIES) > 1, F.col(COPY_CODES))
        listings = F.collect_set(F.concat_ws(";", F.nullif(F.col(FIRST_CODES), F.lit("")), later))
        codes = F.array_distinct(F.flatten(F.transform(listings, lambda listing: F.split(listing, ";"))))
        month = F.trunc(F.col(p("reading_month")), "month")
        return self.ledgers["meter_readings"].filter(month.isNotNull()).groupBy(
            F.col(t("unit_id")).alias("unit_id"), month.alias("month")
        ).agg(
            F.max(ACCEPTED).alias("has_accepted"),
            F.sum(COPIES).alias("n_readings"),
            F.array_sort(codes).alias("reason_codes"),
        )

    def table_counts(self, table: str) -> DataFrame:
        """input, accepted, quarantined and exact-duplicate row counts of one table."""
        ledger = self.ledgers[table]
        has_codes = ~F.col(ACCEPTED)
        if table == "work_orders":
            retained = F.count_if(~has_codes & F.col(p("response_hours")).isNull())
        else:
            retained = F.lit(0)
        return ledger.agg(
            F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("input_rows"),
            F.count_if(~has_codes).cast("long").alias("accepted_rows"),
            F.coalesce(F.sum(F.col(COPIES) - 1 + has_codes.cast("long")), F.lit(0))
            .cast("long")
            .alias("quarantined_rows"),
            F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("long").alias("exact_duplicates"),
            retained.cast("long").alias("missing_response_retained"),
        ).select(F.lit(table).alias("table_name"), "*")


def validate(
    raw: dict[str, DataFrame],
    run_id: str,
    period: Period = DEFAULT_PERIOD,
    materialize=None,
) -> ValidationRun:
    """Applies every rule to the five raw tables, parents first.

    ``materialize(df, table_name)`` may store each table's annotated rows (and
    return them read back) before its children read the accepted keys, cutting
    lineage on long runs.
    """
    return validate_partial(raw, [s.name for s in SOURCES], run_id, period, materialize)


def validate_partial(
    raw: dict[str, DataFrame],
    tables: list[str],
    run_id: str = "",
    period: Period = DEFAULT_PERIOD,
    materialize=None,
) -> ValidationRun:
    """Validates only ``tables`` and the parents they need."""
    specs = with_parents(tables)
    subset = {k: v for k, v in raw.items() if k in {spec.name for spec in specs}}
    ledgers: dict[str, DataFrame] = {}
    run = ValidationRun(ledgers=ledgers, run_id=run_id, period=period, raw=subset)
    for spec in specs:
        parent_keys = run.accepted_keys(spec.parent) if spec.parent else None
        ledger = table_ledger(subset[spec.name], spec, period, parent_keys, materialize)
        if materialize is not None:
            ledger = materialize(ledger, spec.name)
        ledgers[spec.name] = ledger
    return run


def with_parents(tables: list[str]) -> list[SourceTable]:
    """The given tables and those they refer to, parents first."""
    needed: set[str] = set()
    for name in tables:
        while name:
            needed.add(name)
            name = SOURCE_BY_NAME[name].parent
    return [spec for spec in SOURCES if spec.name in needed]


def table_ledger(raw: DataFrame, spec: SourceTable, period: Period, parent_keys: DataFrame | None, materialize=None) -> DataFrame:
    """The annotated rows of one table; what ``materialize`` stores on the way is small."""
    if materialize is not None and spec.name in SPLIT_TABLES:
        return split_ledger(raw, spec, period, parent_keys, materialize)
    return finish_codes(annotate_rows(raw, spec, period), spec, parent_keys)


def accepted_tables(raw: dict[str, DataFrame], tables: list[str], materialize, period: Period = DEFAULT_PERIOD) -> dict[str, DataFrame]:
    """The accepted rows of ``tables`` and their parents, validated by every rule and stored once.

    For jobs that don't list rejected rows: neither raw texts nor codes are stored. Rows are
    filtered where they are read again, as a filter before that would parse every cell once per rule.
    """
    found: dict[str, DataFrame] = {}
    for spec in with_parents(tables):
        parent_keys = found[spec.parent].select(F.col(spec.parent_column).alias("key")) if spec.parent else None
        ledger = table_ledger(raw[spec.name], spec, period, parent_keys, materialize)
        found[spec.name] = materialize(ledger.select(*typed_columns(spec), ACCEPTED), spec.name).filter(ACCEPTED).drop(ACCEPTED)
    return found
