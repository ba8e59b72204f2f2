"""Queries without reference SQL against plain-Python versions over the same tables."""

from __future__ import annotations

import hashlib
import json
import urllib.parse

import duckdb
import pyarrow.parquet as pq
import pytest
import support as S

from estatepulse.plans import arrivals, validation


def python_decode(key: str) -> str:
    """'+' is a space and %XX a byte; malformed escapes or bytes keep the key as sent."""
    i, out = 0, bytearray()
    while i < len(key):
        ch = key[i]
        if ch == "%":
            pair = key[i + 1 : i + 3]
            if len(pair) < 2 or any(c not in "0123456789abcdefABCDEF" for c in pair):
                return key
            out.append(int(pair, 16))
            i += 3
            continue
        out += b" " if ch == "+" else ch.encode("utf-8")
        i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return key


def brute_force_audit(folder: str):
    notices = pq.read_table(f"{folder}/arrival_notices.parquet").to_pylist()
    inventory = pq.read_table(f"{folder}/object_inventory.parquet").to_pylist()
    by_version = {(r["bucket"], r["object_key"], r["version_id"]): r for r in inventory if r["version_id"]}
    latest = {(r["bucket"], r["object_key"]): r for r in inventory if r["is_latest"]}
    audit = {}
    for notice in notices:
        for record in notice["Records"] or []:
            obj = record["s3"]["object"]
            key = python_decode(obj["key"])
            if record["eventSource"] != "aws:s3" or not (record["eventName"] or "").startswith("ObjectCreated:"):
                continue
            if not key.startswith("raw/") or not key.lower().endswith(".csv"):
                continue
            bucket, version = record["s3"]["bucket"]["name"], obj["versionId"]
            etag = obj["eTag"].strip('"') if obj["eTag"] is not None else None
            found = by_version.get((bucket, key, version)) if version else latest.get((bucket, key))
            if found is None or found["size_bytes"] == 0:
                continue
            inv_etag = found["etag"].strip('"')
            if version is None and etag is not None and etag != inv_etag:
                continue
            text = json.dumps([bucket, key, version if version is not None else inv_etag])
            audit_key = "audit/" + hashlib.sha256(text.encode("utf-8")).hexdigest() + ".json"
            audit[audit_key] = (bucket, key, found["size_bytes"], found["content_type"], version, inv_etag)
    return audit


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_arrival_audit_matches_python(spark, name):
    folder = S.data_dir(name)
    got = {
        r.audit_key: (r.source_bucket, r.source_file, r.size_bytes, r.content_type, r.version_id, r.etag)
        for r in arrivals.arrival_audit(spark, folder).collect()
    }
    assert got == brute_force_audit(folder)


def test_arrival_filter_decodes_like_python(spark):
    folder = S.data_dir("odd")
    got = sorted((r.delivery_id, r.record_index, r.object_key) for r in arrivals.arrival_filter(spark, folder).collect())
    want = []
    for notice in pq.read_table(f"{folder}/arrival_notices.parquet").to_pylist():
        for i, record in enumerate(notice["Records"] or []):
            key = python_decode(record["s3"]["object"]["key"])
            if (
                record["eventSource"] == "aws:s3"
                and (record["eventName"] or "").startswith("ObjectCreated:")
                and key.startswith("raw/")
                and key.lower().endswith(".csv")
            ):
                want.append((notice["delivery_id"], i, key))
    assert got == sorted(want)
    assert urllib.parse.unquote_plus("raw/a+b%20c.csv") == python_decode("raw/a+b%20c.csv")


def test_approximate_distinct_within_five_percent(spark):
    folder = S.data_dir("sf0.01")
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in validation.approx_profile_table(spark, folder).collect()}
    con = duckdb.connect()
    for (table, column), estimate in approx.items():
        exact = con.execute(f'SELECT count(DISTINCT "{column}") FROM read_parquet(\'{folder}/{table}.parquet\')').fetchone()[0]
        assert abs(estimate - exact) <= 0.05 * exact, (table, column, estimate, exact)


def test_quality_summary_agrees_with_its_parts(spark):
    folder = S.data_dir("sf0.001")
    summary = {r.table_name: r for r in validation.quality_summary(spark, folder, run_id="run-x").collect()}
    profile = validation.profile_table(spark, folder).collect()
    counts = {(r.table_name, r.reason_code): r.row_count for r in validation.rule_counts(spark, folder).collect()}
    for row in profile:
        assert summary[row.table_name].blank_counts[row.column_name] == row.blank_or_null
        assert summary[row.table_name].duplicate_identifiers == row.duplicate_identifiers
    for (table, code), n in counts.items():
        assert summary[table].rule_counts[code] == n
    for row in summary.values():
        assert row.run_id == "run-x" and row.input_rows == row.accepted_rows + row.quarantined_rows
