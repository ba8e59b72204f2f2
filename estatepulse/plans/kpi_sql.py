"""Reference SQL (DuckDB) for the KPI queries, built on the validation reference SQL.

Unlike the Spark jobs, which expand leases into covered months, this SQL joins
active units to a calendar and finds the lease in force with a range condition.
"""

from __future__ import annotations

from estatepulse.plans.validation_sql import VALIDATION_CTES

# Monthly KPI inputs and the 16-column KPI table over the accepted rows.
KPI_CTES = """
months AS (
  SELECT CAST(m AS DATE) AS month, CAST(last_day(m) AS DATE) AS month_end
  FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
snapshot AS (
  SELECT u.unit_id, u.property_id, m.month, l.lease_id,
         CASE WHEN l.lease_id IS NULL THEN 0 ELSE 1 END AS occupied,
         coalesce(l.monthly_rent_usd, 0) AS monthly_rent_usd
  FROM u_acc u CROSS JOIN months m
  LEFT JOIN l_acc l ON l.unit_id = u.unit_id AND l.start_date <= m.month_end
                   AND (l.end_date IS NULL OR l.end_date >= m.month_end)
  WHERE u.active = 1),
occupancy AS (
  SELECT property_id, month, count(*) AS total_units, sum(occupied) AS occupied_units,
         CAST(sum(CAST(monthly_rent_usd AS DECIMAL(28, 6))) AS DOUBLE) AS earned_monthly_rent_usd
  FROM snapshot GROUP BY ALL),
orders_pm AS (
  SELECT u.property_id, CAST(date_trunc('month', w.opened_date) AS DATE) AS month, w.*
  FROM w_acc w JOIN u_acc u USING (unit_id)),
maintenance AS (
  SELECT property_id, month,
         count(*) FILTER (WHERE status = 'RESOLVED') AS resolved_orders,
         count(*) FILTER (WHERE status = 'RESOLVED') AS sla_eligible_orders,
         count(*) FILTER (WHERE status = 'RESOLVED' AND response_hours >= 0 AND response_hours <=
           CASE priority WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 12 WHEN 'MEDIUM' THEN 48 WHEN 'LOW' THEN 72 END)
           AS sla_compliant_orders,
         count(*) FILTER (WHERE status = 'RESOLVED' AND response_hours IS NULL) AS missing_response_orders,
         count(*) FILTER (WHERE status = 'OPEN') AS open_orders
  FROM orders_pm GROUP BY ALL),
energy AS (
  SELECT u.property_id, CAST(date_trunc('month', r.reading_month) AS DATE) AS month,
         CAST(sum(CAST(r.energy_kwh AS DECIMAL(28, 6))) AS DOUBLE) AS energy_kwh
  FROM r_acc r JOIN u_acc u USING (unit_id) GROUP BY ALL),
area AS (
  SELECT property_id, CAST(sum(CAST(floor_area_sqm AS DECIMAL(28, 6))) AS DOUBLE) AS floor_area_sqm
  FROM u_acc GROUP BY ALL),
joined AS (
  SELECT p.property_id, m.month,
         coalesce(o.total_units, 0) AS total_units, coalesce(o.occupied_units, 0) AS occupied_units,
         coalesce(o.earned_monthly_rent_usd, 0) AS earned_monthly_rent_usd,
         coalesce(s.resolved_orders, 0) AS resolved_orders, coalesce(s.sla_eligible_orders, 0) AS sla_eligible_orders,
         coalesce(s.sla_compliant_orders, 0) AS sla_compliant_orders,
         coalesce(s.resolved_orders, 0) - coalesce(s.sla_compliant_orders, 0) AS sla_noncompliant_orders,
         coalesce(s.missing_response_orders, 0) AS missing_response_orders,
         coalesce(s.open_orders, 0) AS open_orders,
         coalesce(e.energy_kwh, 0) AS energy_kwh, a.floor_area_sqm
  FROM p_acc p CROSS JOIN months m
  LEFT JOIN occupancy o ON o.property_id = p.property_id AND o.month = m.month
  LEFT JOIN maintenance s ON s.property_id = p.property_id AND s.month = m.month
  LEFT JOIN energy e ON e.property_id = p.property_id AND e.month = m.month
  LEFT JOIN area a ON a.property_id = p.property_id),
kpis AS (
  SELECT *,
         CASE WHEN total_units > 0 THEN occupied_units / total_units END AS occupancy_rate,
         CASE WHEN sla_eligible_orders > 0 THEN sla_compliant_orders / sla_eligible_orders END AS sla_compliance_rate,
         CASE WHEN floor_area_sqm > 0 THEN energy_kwh / floor_area_sqm END AS energy_intensity_kwh_sqm
  FROM joined)
"""


def with_kpis(select: str) -> str:
    return f"WITH {VALIDATION_CTES},\n{KPI_CTES}\n{select}"


PROPERTY_MONTH_KPIS_SQL = with_kpis("SELECT * FROM kpis")

LEASE_SNAPSHOT_SQL = with_kpis(
    "SELECT unit_id, property_id, month, lease_id, occupied, monthly_rent_usd FROM snapshot"
)

MAINTENANCE_SLA_SQL = with_kpis(
    """
SELECT property_id, month, resolved_orders, sla_eligible_orders, sla_compliant_orders,
       resolved_orders - sla_compliant_orders AS sla_noncompliant_orders, missing_response_orders, open_orders
FROM maintenance
"""
)

ENERGY_BY_PROPERTY_MONTH_SQL = with_kpis("SELECT property_id, month, energy_kwh FROM energy")

PROPERTY_AREA_SQL = with_kpis("SELECT property_id, floor_area_sqm FROM area")

OCCUPANCY_RENT_SQL = with_kpis(
    "SELECT property_id, month, total_units, occupied_units, earned_monthly_rent_usd FROM occupancy"
)

TOP_OCCUPANCY_SQL = with_kpis(
    """
SELECT property_id, month, total_units, occupied_units, occupancy_rate FROM kpis
WHERE occupancy_rate IS NOT NULL
ORDER BY occupancy_rate DESC, property_id, month LIMIT 5
"""
)

MONTHLY_ENERGY_SQL = with_kpis(
    """
SELECT month, CAST(round(sum(CAST(energy_kwh AS DECIMAL(28, 6))), 2) AS DECIMAL(38, 2)) AS total_energy_kwh
FROM kpis GROUP BY month ORDER BY month
"""
)

MONTHLY_COVERAGE_SQL = with_kpis(
    """
SELECT month, count(*) AS property_count,
       CAST(round(sum(CAST(energy_kwh AS DECIMAL(28, 6))), 2) AS DECIMAL(38, 2)) AS total_energy_kwh
FROM kpis GROUP BY month ORDER BY month
"""
)

DIM_MONTH_SQL = with_kpis("SELECT DISTINCT month FROM kpis")

ENTITY_MONTH_SPINE_SQL = with_kpis(
    """
SELECT 'unit' AS grain, u.unit_id AS entity_id, u.property_id, m.month, m.month_end
FROM u_acc u CROSS JOIN months m WHERE u.active = 1
UNION ALL
SELECT 'property', p.property_id, p.property_id, m.month, m.month_end FROM p_acc p CROSS JOIN months m
"""
)

ATTACH_PROPERTY_MONTH_SQL = with_kpis(
    """
SELECT 'work_orders' AS source, w.work_order_id AS record_id, w.unit_id, u.property_id,
       CAST(date_trunc('month', w.opened_date) AS DATE) AS month
FROM w_acc w LEFT JOIN u_acc u USING (unit_id)
UNION ALL
SELECT 'meter_readings', r.reading_id, r.unit_id, u.property_id, CAST(date_trunc('month', r.reading_month) AS DATE)
FROM r_acc r LEFT JOIN u_acc u USING (unit_id)
"""
)

JOIN_KPIS_SQL = with_kpis("SELECT * FROM joined")

KPI_RATES_SQL = with_kpis(
    "SELECT property_id, month, occupancy_rate, sla_compliance_rate, energy_intensity_kwh_sqm FROM kpis"
)

CURATED_SCAN_SQL = with_kpis(
    """
SELECT property_id, month, total_units, occupied_units, earned_monthly_rent_usd, energy_kwh, occupancy_rate
FROM kpis
"""
)

CATALOG_REGISTER_SQL = with_kpis("SELECT month, count(*) AS row_count FROM kpis GROUP BY month")

CHECK_KPI_OUTPUT_SQL = with_kpis(
    """
SELECT (SELECT count(*) FROM kpis) AS row_count,
       (SELECT count(*) * 6 FROM p_acc) AS expected_rows,
       (SELECT count(*) FROM (SELECT DISTINCT property_id, month FROM kpis)) AS distinct_keys,
       (SELECT count(*) FROM kpis WHERE occupancy_rate < 0 OR occupancy_rate > 1) AS bad_occupancy_rates,
       (SELECT count(*) FROM kpis WHERE sla_compliance_rate < 0 OR sla_compliance_rate > 1) AS bad_sla_rates,
       (SELECT count(*) FROM kpis) = (SELECT count(*) * 6 FROM p_acc)
         AND (SELECT count(*) FROM (SELECT DISTINCT property_id, month FROM kpis)) = (SELECT count(*) * 6 FROM p_acc)
         AND (SELECT count(*) FROM kpis WHERE occupancy_rate < 0 OR occupancy_rate > 1
              OR sla_compliance_rate < 0 OR sla_compliance_rate > 1) = 0 AS passed
"""
)

# check_snapshot_overlap: raw leases of active accepted units with a parseable start and
# a blank or parseable end, counted per unit and month end they cover.
CHECK_SNAPSHOT_OVERLAP_SQL = with_kpis(
    """
SELECT c.unit_id, m.month, count(*) AS lease_count
FROM (SELECT t_unit AS unit_id, s, e FROM l2 WHERE s IS NOT NULL AND (t_end = '' OR e IS NOT NULL)) c
JOIN u_acc u ON u.unit_id = c.unit_id AND u.active = 1
JOIN months m ON c.s <= m.month_end AND (c.e IS NULL OR c.e >= m.month_end)
GROUP BY c.unit_id, m.month HAVING count(*) > 1
"""
)
