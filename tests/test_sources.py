"""Raw CSV extracts: text fidelity, contract checks, manifest and staging round trips.

The extract contents below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os

import pytest

from estatepulse.sources import manifest as MF
from estatepulse.sources.extracts import read_extract

HEADERS = {
    "properties": "city,property_id,property_name",
    "units": "active,floor_area_sqm,property_id,unit_id",
    "leases": "end_date,lease_id,monthly_rent_usd,start_date,unit_id",
    "work_orders": "closed_date,cost_usd,opened_date,priority,response_hours,status,unit_id,work_order_id",
    "meter_readings": "energy_kwh,reading_id,reading_month,unit_id",
}
ROWS = {
    "properties": ['Lagos,001,"Tower, East"', 'NA,002,"Say ""hi"""', ' Abuja ,003,'],
    "units": ["1,50,001,U1"],
    "leases": [",L1,500,2026-01-01,U1"],
    "work_orders": ["2026-01-02,20,2026-01-01,HIGH,4,RESOLVED,U1,W1"],
    "meter_readings": ["100,R1,2026-01-01,U1"],
}


def write_extracts(folder, bom=False, skip=(), overrides=None):
    os.makedirs(folder, exist_ok=True)
    for name, header in HEADERS.items():
        if name in skip:
            continue
        text = (overrides or {}).get(name, header + "\n" + "\n".join(ROWS[name]) + "\n")
        data = text.encode("utf-8")
        if bom:
            data = b"\xef\xbb\xbf" + data
        with open(os.path.join(folder, f"{name}.csv"), "wb") as handle:
            handle.write(data)


def test_text_is_kept_exactly(spark, tmp_path):
    folder = str(tmp_path / "raw")
    write_extracts(folder, bom=True)
    df = read_extract(spark, f"{folder}/properties.csv", "csv")
    assert df.columns == ["city", "property_id", "property_name"]
    rows = sorted((r.property_id, r.property_name, r.city) for r in df.collect())
    assert rows == [("001", "Tower, East", "Lagos"), ("002", 'Say "hi"', "NA"), ("003", None, " Abuja ")]


def test_line_breaks_and_padding_survive_csv(spark, tmp_path):
    from estatepulse.sources import reports
    from estatepulse.sources import staging as ST

    rows = [(" P1\t", "Tower\nEast", 'Say "hi"'), ("P2", "a,b", "Lagos")]
    table = spark.createDataFrame(rows, "property_id string, property_name string, city string")
    ST.write_table(table, str(tmp_path / "quarantine/properties"), "csv")
    ST.write_table(table, str(tmp_path / "staging/properties"), "csv")
    reports.write_report(table, str(tmp_path / "report"))
    assert sorted(map(tuple, ST.read_quarantine(spark, str(tmp_path), "properties", "csv").collect())) == sorted(rows)
    assert sorted(map(tuple, reports.read_report(spark, str(tmp_path / "report")).collect())) == sorted(rows)
    staged = ST.read_staging(spark, str(tmp_path), "properties", "csv")
    assert ST.validate_typed(staged).collect()[0]["row_count"] == 2


def test_contract_statuses(spark, tmp_path):
    folder = str(tmp_path / "raw")
    write_extracts(
        folder,
        skip=("leases",),
        overrides={"units": "unit_id,property_id\nU1,P1\n", "work_orders": HEADERS["work_orders"] + "\n", "meter_readings": ""},
    )
    status = {r.table_name: (r.status, list(r.missing_columns)) for r in MF.source_contract_check(spark, folder, "csv").collect()}
    assert status["properties"] == ("ok", [])
    assert status["leases"] == ("missing_file", [])
    assert status["units"] == ("missing_columns", ["active", "floor_area_sqm"])
    assert status["work_orders"][0] == "empty"
    assert status["meter_readings"][0] in ("empty", "unreadable")
    with pytest.raises(MF.SourceContractError):
        MF.require_contracts(MF.source_contract_check(spark, folder, "csv"))


def test_manifest_hash_and_rows(spark, tmp_path):
    folder = str(tmp_path / "raw")
    write_extracts(folder)
    rows = {r.filename: r for r in MF.file_manifest(spark, folder, "csv").collect()}
    with open(os.path.join(folder, "properties.csv"), "rb") as handle:
        digest = hashlib.sha256(handle.read()).hexdigest()
    assert rows["properties.csv"].sha256 == digest
    assert rows["properties.csv"].row_count == 3
    again = {r.filename: r.sha256 for r in MF.file_manifest(spark, folder, "csv").collect()}
    assert again == {name: r.sha256 for name, r in rows.items()}


def test_multi_part_hash_is_concatenation(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    parts = [b"a,b\n1,2\n", b"3,4\n", b"5,6\n"]
    for i, data in enumerate(parts):
        (folder / f"part-{i:05d}.csv").write_bytes(data)
    got = MF.dataset_sha256(spark, str(folder)).collect()[0].sha256
    assert got == hashlib.sha256(b"".join(parts)).hexdigest()


def test_manifest_refused_inside_raw_folder(spark, tmp_path):
    from estatepulse.plans.ingest import ingest

    folder = str(tmp_path / "raw")
    write_extracts(folder)
    with pytest.raises(MF.SourceContractError):
        ingest(spark, folder, f"{folder}/manifest", "csv")


def test_failed_ingest_keeps_earlier_manifest(spark, tmp_path):
    from estatepulse.plans.ingest import ingest

    folder = str(tmp_path / "raw")
    manifest = str(tmp_path / "manifest")
    write_extracts(folder)
    _, first = ingest(spark, folder, manifest, "csv")
    before = sorted(map(tuple, first.collect()))
    os.remove(os.path.join(folder, "units.csv"))
    with pytest.raises(MF.SourceContractError):
        ingest(spark, folder, manifest, "csv")
    after = sorted(map(tuple, spark.read.schema(first.schema).json(manifest).collect()))
    assert after == before


def test_typed_staging_scan_fails_on_any_malformed_value(spark, tmp_path):
    from estatepulse.sources import staging as ST

    folder = str(tmp_path / "run")
    good = "active,floor_area_sqm,property_id,unit_id\n1,50.5,P1,U1\n0,20,P1,U2\n"
    os.makedirs(f"{folder}/staging/units")
    with open(f"{folder}/staging/units/part-00000.csv", "w") as handle:
        handle.write(good)
    df = ST.read_staging(spark, folder, "units", fmt="csv")
    assert df.columns == ["unit_id", "property_id", "floor_area_sqm", "active"]
    assert ST.validate_typed(df).collect()[0]["row_count"] == 2
    with open(f"{folder}/staging/units/part-00001.csv", "w") as handle:
        handle.write("active,floor_area_sqm,property_id,unit_id\nyes,20,P1,U3\n")
    with pytest.raises(Exception):
        ST.validate_typed(ST.read_staging(spark, folder, "units", fmt="csv")).collect()
