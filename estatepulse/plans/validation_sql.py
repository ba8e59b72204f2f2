"""Reference SQL (DuckDB) for the validation queries, written independently of the Spark code.

The tables are read through views named after them. Where the Spark jobs collapse
exact copies and use aggregates and joins, this SQL numbers raw rows, flags
copies with ``row_number``, finds conflicting keys with window counts and
overlapping leases with a pairwise self-join, which makes it a useful
cross-check. Period: 2026-01-01 to 2026-06-30.
"""

from __future__ import annotations

# Surrounding whitespace removed by trimming (RE2 syntax).
_WS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_DATE_RE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_NUM_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


def _date(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{_DATE_RE}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"


def _num(t: str) -> str:
    v = f"CASE WHEN regexp_full_match({t}, '{_NUM_RE}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _copy_flag(cols: list[str]) -> str:
    part = ", ".join(f"coalesce({c}, '')" for c in cols)
    return f"row_number() OVER (PARTITION BY {part} ORDER BY rid) > 1"


_CODES = "list_filter([{items}], lambda x: x IS NOT NULL)"


def _codes(pairs: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{code}' END" for code, cond in pairs)
    return _CODES.format(items=items)


# Per-row reason codes of all five tables, parents first, plus the accepted rows.
VALIDATION_CTES = f"""
p0 AS MATERIALIZED (SELECT property_id, property_name, city, row_number() OVER () AS rid FROM properties),
p1 AS MATERIALIZED (
  SELECT *, {_copy_flag(["property_id", "property_name", "city"])} AS is_copy,
         {_trim("property_id")} AS t_id, {_trim("property_name")} AS t_name, {_trim("city")} AS t_city
  FROM p0),
p2 AS MATERIALIZED (
  SELECT *, (NOT is_copy AND count(*) FILTER (WHERE NOT is_copy) OVER (PARTITION BY t_id) > 1) AS dup_id FROM p1),
p3 AS MATERIALIZED (
  SELECT *, {_codes([("MISSING_ID", "t_id = ''"), ("MISSING_PROPERTY_NAME", "t_name = ''"),
                     ("MISSING_CITY", "t_city = ''"), ("EXACT_DUPLICATE", "is_copy"), ("DUPLICATE_ID", "dup_id")])}
         AS codes
  FROM p2),
p_acc AS MATERIALIZED (
  SELECT t_id AS property_id, t_name AS property_name, t_city AS city FROM p3 WHERE len(codes) = 0),

u0 AS MATERIALIZED (SELECT unit_id, property_id, floor_area_sqm, active, row_number() OVER () AS rid FROM units),
u1 AS MATERIALIZED (
  SELECT *, {_copy_flag(["unit_id", "property_id", "floor_area_sqm", "active"])} AS is_copy,
         {_trim("unit_id")} AS t_id, {_trim("property_id")} AS t_prop, {_trim("floor_area_sqm")} AS t_area,
         {_trim("active")} AS t_active
  FROM u0),
u2 AS MATERIALIZED (
  SELECT *, {_num("t_area")} AS area,
         (NOT is_copy AND count(*) FILTER (WHERE NOT is_copy) OVER (PARTITION BY t_id) > 1) AS dup_id
  FROM u1),
u3 AS MATERIALIZED (
  SELECT *, {_codes([("MISSING_ID", "t_id = ''"), ("INVALID_FLOOR_AREA_SQM", "area IS NULL OR area < 0"),
                     ("ZERO_AREA", "area = 0"), ("INVALID_ACTIVE", "t_active NOT IN ('0', '1')"),
                     ("EXACT_DUPLICATE", "is_copy"), ("DUPLICATE_ID", "dup_id"),
                     ("UNKNOWN_PROPERTY", "t_prop NOT IN (SELECT property_id FROM p_acc)")])} AS codes
  FROM u2),
u_acc AS MATERIALIZED (
  SELECT t_id AS unit_id, t_prop AS property_id, area AS floor_area_sqm, CAST(t_active AS INTEGER) AS active
  FROM u3 WHERE len(codes) = 0),

l0 AS MATERIALIZED (
  SELECT lease_id, unit_id, start_date, end_date, monthly_rent_usd, row_number() OVER () AS rid FROM leases),
l1 AS MATERIALIZED (
  SELECT *, {_copy_flag(["lease_id", "unit_id", "start_date", "end_date", "monthly_rent_usd"])} AS is_copy,
         {_trim("lease_id")} AS t_id, {_trim("unit_id")} AS t_unit, {_trim("start_date")} AS t_start,
         {_trim("end_date")} AS t_end, {_trim("monthly_rent_usd")} AS t_rent
  FROM l0),
l2 AS MATERIALIZED (
  SELECT *, {_date("t_start")} AS s, {_date("t_end")} AS e, {_num("t_rent")} AS rent,
         (NOT is_copy AND count(*) FILTER (WHERE NOT is_copy) OVER (PARTITION BY t_id) > 1) AS dup_id
  FROM l1),
l3 AS MATERIALIZED (
  SELECT *, {_codes([("MISSING_ID", "t_id = ''"), ("INVALID_START_DATE", "s IS NULL"),
                     ("INVALID_MONTHLY_RENT_USD", "rent IS NULL OR rent < 0"),
                     ("INVALID_END_DATE", "t_end <> '' AND e IS NULL"), ("LEASE_DATE_ORDER", "s > e"),
                     ("EXACT_DUPLICATE", "is_copy"), ("DUPLICATE_ID", "dup_id"),
                     ("UNKNOWN_UNIT", "t_unit NOT IN (SELECT unit_id FROM u_acc)")])} AS codes_pre
  FROM l2),
l_overlap AS MATERIALIZED (
  SELECT DISTINCT a.rid
  FROM l3 a JOIN l3 b ON a.t_unit = b.t_unit AND a.rid <> b.rid
  WHERE len(a.codes_pre) = 0 AND len(b.codes_pre) = 0
    AND a.s <= coalesce(b.e, DATE '9999-12-31') AND b.s <= coalesce(a.e, DATE '9999-12-31')),
l4 AS MATERIALIZED (
  SELECT *, CASE WHEN rid IN (SELECT rid FROM l_overlap) THEN list_append(codes_pre, 'OVERLAPPING_LEASE')
            ELSE codes_pre END AS codes
  FROM l3),
l_acc AS MATERIALIZED (
  SELECT t_id AS lease_id, t_unit AS unit_id, s AS start_date, e AS end_date, rent AS monthly_rent_usd
  FROM l4 WHERE len(codes) = 0),

w0 AS MATERIALIZED (
  SELECT work_order_id, unit_id, opened_date, closed_date, priority, response_hours, cost_usd, status,
         row_number() OVER () AS rid
  FROM work_orders),
w1 AS MATERIALIZED (
  SELECT *, {_copy_flag(["work_order_id", "unit_id", "opened_date", "closed_date", "priority",
                         "response_hours", "cost_usd", "status"])} AS is_copy,
         {_trim("work_order_id")} AS t_id, {_trim("unit_id")} AS t_unit, {_trim("opened_date")} AS t_opened,
         {_trim("closed_date")} AS t_closed, {_trim("priority")} AS t_priority,
         {_trim("response_hours")} AS t_resp, {_trim("cost_usd")} AS t_cost, {_trim("status")} AS t_status
  FROM w0),
w2 AS MATERIALIZED (
  SELECT *, {_date("t_opened")} AS opened, {_date("t_closed")} AS closed, {_num("t_resp")} AS resp,
         {_num("t_cost")} AS cost,
         (NOT is_copy AND count(*) FILTER (WHERE NOT is_copy) OVER (PARTITION BY t_id) > 1) AS dup_id
  FROM w1),
w3 AS MATERIALIZED (
  SELECT *, {_codes([("MISSING_ID", "t_id = ''"), ("INVALID_OPENED_DATE", "opened IS NULL"),
                     ("INVALID_COST_USD", "cost IS NULL OR cost < 0"),
                     ("INVALID_RESPONSE_HOURS", "t_resp <> '' AND (resp IS NULL OR resp < 0)"),
                     ("INVALID_CLOSED_DATE", "t_closed <> '' AND closed IS NULL"),
                     ("INVALID_PRIORITY", "t_priority NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')"),
                     ("INVALID_STATUS", "t_status NOT IN ('OPEN', 'RESOLVED')"),
                     ("MISSING_CLOSED_DATE", "t_status = 'RESOLVED' AND closed IS NULL"),
                     ("OPEN_WITH_CLOSED_DATE", "t_status = 'OPEN' AND closed IS NOT NULL"),
                     ("WORK_ORDER_DATE_ORDER", "opened > closed"),
                     ("EXACT_DUPLICATE", "is_copy"), ("DUPLICATE_ID", "dup_id"),
                     ("UNKNOWN_UNIT", "t_unit NOT IN (SELECT unit_id FROM u_acc)")])} AS codes
  FROM w2),
w_acc AS MATERIALIZED (
  SELECT t_id AS work_order_id, t_unit AS unit_id, opened AS opened_date, closed AS closed_date,
         t_priority AS priority, resp AS response_hours, cost AS cost_usd, t_status AS status
  FROM w3 WHERE len(codes) = 0),

r0 AS MATERIALIZED (
  SELECT reading_id, unit_id, reading_month, energy_kwh, row_number() OVER () AS rid FROM meter_readings),
r1 AS MATERIALIZED (
  SELECT *, {_copy_flag(["reading_id", "unit_id", "reading_month", "energy_kwh"])} AS is_copy,
         {_trim("reading_id")} AS t_id, {_trim("unit_id")} AS t_unit, {_trim("reading_month")} AS t_month,
         {_trim("energy_kwh")} AS t_energy
  FROM r0),
r2 AS MATERIALIZED (
  SELECT *, {_date("t_month")} AS rm, {_num("t_energy")} AS energy,
         (NOT is_copy AND count(*) FILTER (WHERE NOT is_copy) OVER (PARTITION BY t_id) > 1) AS dup_id
  FROM r1),
r3 AS MATERIALIZED (
  SELECT *, (NOT is_copy AND count(*) FILTER (WHERE NOT is_copy)
             OVER (PARTITION BY t_unit, coalesce(strftime(rm, '%Y-%m'), '')) > 1) AS dup_unit_month
  FROM r2),
r4 AS MATERIALIZED (
  SELECT *, {_codes([("MISSING_ID", "t_id = ''"), ("INVALID_READING_MONTH", "rm IS NULL"),
                     ("INVALID_ENERGY_KWH", "energy IS NULL OR energy < 0"),
                     ("READING_OUT_OF_RANGE", "rm IS NULL OR rm < DATE '2026-01-01' OR rm > DATE '2026-06-30'"),
                     ("EXACT_DUPLICATE", "is_copy"), ("DUPLICATE_ID", "dup_id"),
                     ("DUPLICATE_UNIT_MONTH", "dup_unit_month"),
                     ("UNKNOWN_UNIT", "t_unit NOT IN (SELECT unit_id FROM u_acc)")])} AS codes
  FROM r3),
r_acc AS MATERIALIZED (
  SELECT t_id AS reading_id, t_unit AS unit_id, rm AS reading_month, energy AS energy_kwh
  FROM r4 WHERE len(codes) = 0),

coded AS (
  SELECT 'properties' AS table_name, rid, property_id AS record_id, codes, is_copy, NULL::DOUBLE AS resp FROM p3
  UNION ALL SELECT 'units', rid, unit_id, codes, is_copy, NULL FROM u3
  UNION ALL SELECT 'leases', rid, lease_id, codes, is_copy, NULL FROM l4
  UNION ALL SELECT 'work_orders', rid, work_order_id, codes, is_copy, resp FROM w3
  UNION ALL SELECT 'meter_readings', rid, reading_id, codes, is_copy, NULL FROM r4),
code_rows AS (
  SELECT table_name, rid, record_id, unnest(codes) AS reason_code FROM coded)
"""


def with_validation(select: str) -> str:
    return f"WITH {VALIDATION_CTES}\n{select}"


# validate_sources: per-table input, accepted, quarantined, copies and retained blank responses.
VALIDATE_SOURCES_SQL = with_validation(
    """
SELECT table_name,
       count(*) AS input_rows,
       count(*) FILTER (WHERE len(codes) = 0) AS accepted_rows,
       count(*) FILTER (WHERE len(codes) > 0) AS quarantined_rows,
       count(*) FILTER (WHERE is_copy) AS exact_duplicates,
       count(*) FILTER (WHERE table_name = 'work_orders' AND len(codes) = 0 AND resp IS NULL)
         AS missing_response_retained
FROM coded GROUP BY table_name
"""
)


def rule_listing_sql(codes: tuple[str, ...]) -> str:
    """Raw rows (one per copy) carrying one of ``codes``."""
    quoted = ", ".join(f"'{c}'" for c in codes)
    return with_validation(
        f"SELECT table_name, record_id, reason_code FROM code_rows WHERE reason_code IN ({quoted})"
    )


# rule_counts: raw rows per table and code, plus retained blank responses of accepted orders.
RULE_COUNTS_SQL = with_validation(
    """
SELECT table_name, reason_code, count(*) AS row_count FROM code_rows GROUP BY ALL
UNION ALL
SELECT 'work_orders', 'MISSING_RESPONSE_RETAINED',
       count(*) FILTER (WHERE table_name = 'work_orders' AND len(codes) = 0 AND resp IS NULL)
FROM coded
"""
)

# quarantine_split without the run id: raw rows with their sorted, ';'-joined codes.
QUARANTINE_CODES_SQL = with_validation(
    """
SELECT table_name, record_id, array_to_string(list_sort(list_distinct(codes)), ';') AS reason_code
FROM coded WHERE len(codes) > 0
"""
)

# sla_flags: accepted work orders with their two flags.
SLA_FLAGS_SQL = with_validation(
    """
SELECT work_order_id, priority, status, response_hours,
       response_hours IS NULL AS missing_response,
       coalesce(status = 'RESOLVED' AND response_hours <= CASE priority WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 12
                WHEN 'MEDIUM' THEN 48 WHEN 'LOW' THEN 72 END, false) AS sla_compliant
FROM w_acc
"""
)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# normalize_text: every raw cell, NULL as '' and surrounding whitespace removed.
NORMALIZE_TEXT_SQL = _union(
    [
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {_trim(col)} AS value FROM {table}"
        for table, cols in (
            ("properties", ("property_id", "property_name", "city")),
            ("units", ("unit_id", "property_id", "floor_area_sqm", "active")),
            ("leases", ("lease_id", "unit_id", "start_date", "end_date", "monthly_rent_usd")),
            ("work_orders", ("work_order_id", "unit_id", "opened_date", "closed_date", "priority",
                             "response_hours", "cost_usd", "status")),
            ("meter_readings", ("reading_id", "unit_id", "reading_month", "energy_kwh")),
        )
        for col in cols
    ]
)

# parse_dates: date cells with the raw id, the raw text and the parsed date.
PARSE_DATES_SQL = _union(
    [
        f"SELECT '{table}' AS table_name, {key} AS record_id, '{col}' AS column_name, {col} AS raw_value, "
        f"{_date(_trim(col))} AS parsed FROM {table}"
        for table, key, col in (
            ("leases", "lease_id", "start_date"),
            ("leases", "lease_id", "end_date"),
            ("work_orders", "work_order_id", "opened_date"),
            ("work_orders", "work_order_id", "closed_date"),
            ("meter_readings", "reading_id", "reading_month"),
        )
    ]
)

# parse_numbers: numeric cells with the raw id, the raw text and the parsed value.
PARSE_NUMBERS_SQL = _union(
    [
        f"SELECT '{table}' AS table_name, {key} AS record_id, '{col}' AS column_name, {col} AS raw_value, "
        f"{_num(_trim(col))} AS parsed FROM {table}"
        for table, key, col in (
            ("units", "unit_id", "floor_area_sqm"),
            ("leases", "lease_id", "monthly_rent_usd"),
            ("work_orders", "work_order_id", "cost_usd"),
            ("work_orders", "work_order_id", "response_hours"),
            ("meter_readings", "reading_id", "energy_kwh"),
        )
    ]
)

_TABLE_COLUMNS = (
    ("properties", "property_id", ("property_id", "property_name", "city")),
    ("units", "unit_id", ("unit_id", "property_id", "floor_area_sqm", "active")),
    ("leases", "lease_id", ("lease_id", "unit_id", "start_date", "end_date", "monthly_rent_usd")),
    ("work_orders", "work_order_id", ("work_order_id", "unit_id", "opened_date", "closed_date", "priority",
                                      "response_hours", "cost_usd", "status")),
    ("meter_readings", "reading_id", ("reading_id", "unit_id", "reading_month", "energy_kwh")),
)

# profile_table: rows, blank-or-null cells per column, repeated raw identifiers.
PROFILE_TABLE_SQL = _union(
    [
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {_trim(col)} = '') AS blank_or_null, "
        f"count(*) - count(DISTINCT {key}) - CAST(count(*) FILTER (WHERE {key} IS NULL) > 0 AS INTEGER) "
        f"AS duplicate_identifiers FROM {table}"
        for table, key, cols in _TABLE_COLUMNS
        for col in cols
    ]
)

# check_ids: blank trimmed ids, and ids held by more than one raw row.
CHECK_IDS_SQL = _union(
    [
        f"SELECT '{table}' AS table_name, id_value, count(*) AS row_count, "
        f"CASE WHEN id_value = '' THEN 'missing' ELSE 'repeated' END AS fault "
        f"FROM (SELECT {_trim(key)} AS id_value FROM {table}) GROUP BY id_value "
        f"HAVING id_value = '' OR count(*) > 1"
        for table, key, _ in _TABLE_COLUMNS
    ]
)
