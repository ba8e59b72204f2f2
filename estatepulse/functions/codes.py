"""Reason codes a raw row can earn during validation, grouped by the rule that emits them."""

from __future__ import annotations

MISSING_ID = "MISSING_ID"
MISSING_PROPERTY_NAME = "MISSING_PROPERTY_NAME"
MISSING_CITY = "MISSING_CITY"
INVALID_START_DATE = "INVALID_START_DATE"
INVALID_OPENED_DATE = "INVALID_OPENED_DATE"
INVALID_READING_MONTH = "INVALID_READING_MONTH"
INVALID_FLOOR_AREA_SQM = "INVALID_FLOOR_AREA_SQM"
INVALID_MONTHLY_RENT_USD = "INVALID_MONTHLY_RENT_USD"
INVALID_COST_USD = "INVALID_COST_USD"
INVALID_ENERGY_KWH = "INVALID_ENERGY_KWH"
INVALID_RESPONSE_HOURS = "INVALID_RESPONSE_HOURS"
ZERO_AREA = "ZERO_AREA"
INVALID_END_DATE = "INVALID_END_DATE"
INVALID_CLOSED_DATE = "INVALID_CLOSED_DATE"
INVALID_ACTIVE = "INVALID_ACTIVE"
INVALID_PRIORITY = "INVALID_PRIORITY"
INVALID_STATUS = "INVALID_STATUS"
LEASE_DATE_ORDER = "LEASE_DATE_ORDER"
WORK_ORDER_DATE_ORDER = "WORK_ORDER_DATE_ORDER"
MISSING_CLOSED_DATE = "MISSING_CLOSED_DATE"
OPEN_WITH_CLOSED_DATE = "OPEN_WITH_CLOSED_DATE"
READING_OUT_OF_RANGE = "READING_OUT_OF_RANGE"
UNKNOWN_PROPERTY = "UNKNOWN_PROPERTY"
UNKNOWN_UNIT = "UNKNOWN_UNIT"
OVERLAPPING_LEASE = "OVERLAPPING_LEASE"
EXACT_DUPLICATE = "EXACT_DUPLICATE"
DUPLICATE_ID = "DUPLICATE_ID"
DUPLICATE_UNIT_MONTH = "DUPLICATE_UNIT_MONTH"

# Counter reported next to the codes; it does not reject a row.
MISSING_RESPONSE_RETAINED = "MISSING_RESPONSE_RETAINED"

# Codes per rule family, used to select one family's findings.
REQUIRED_TEXT = (MISSING_ID, MISSING_PROPERTY_NAME, MISSING_CITY)
REQUIRED_DATE = (INVALID_START_DATE, INVALID_OPENED_DATE, INVALID_READING_MONTH)
NUMERIC_RANGE = (
    INVALID_FLOOR_AREA_SQM,
    INVALID_MONTHLY_RENT_USD,
    INVALID_COST_USD,
    INVALID_ENERGY_KWH,
    INVALID_RESPONSE_HOURS,
    ZERO_AREA,
)
OPTIONAL_PARSE = (INVALID_END_DATE, INVALID_CLOSED_DATE)
ALLOWED_VALUES = (INVALID_ACTIVE, INVALID_PRIORITY, INVALID_STATUS)
DATE_ORDER = (LEASE_DATE_ORDER, WORK_ORDER_DATE_ORDER)
STATUS_CONSISTENCY = (MISSING_CLOSED_DATE, OPEN_WITH_CLOSED_DATE)
IN_PERIOD = (READING_OUT_OF_RANGE,)
FOREIGN_KEY = (UNKNOWN_PROPERTY, UNKNOWN_UNIT)
INTERVAL_OVERLAP = (OVERLAPPING_LEASE,)
EXACT_COPY = (EXACT_DUPLICATE,)
CONFLICTING_ID = (DUPLICATE_ID,)
UNIT_MONTH = (DUPLICATE_UNIT_MONTH,)

ALL_CODES = (
    REQUIRED_TEXT
    + REQUIRED_DATE
    + NUMERIC_RANGE
    + OPTIONAL_PARSE
    + ALLOWED_VALUES
    + DATE_ORDER
    + STATUS_CONSISTENCY
    + IN_PERIOD
    + FOREIGN_KEY
    + INTERVAL_OVERLAP
    + EXACT_COPY
    + CONFLICTING_ID
    + UNIT_MONTH
)
