"""Arrival filtering, classification and audit keys on hand-made notifications.

The buckets, keys, ETags and versions below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from estatepulse.operators import arrivals as A

NOTICE_SCHEMA = (
    "delivery_id bigint, received_at timestamp, Records array<struct<eventSource: string, eventName: string, "
    "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, eTag: string, "
    "versionId: string>>>>"
)
INVENTORY_SCHEMA = (
    "bucket string, object_key string, version_id string, etag string, size_bytes bigint, "
    "content_type string, is_latest boolean, last_modified timestamp"
)
T = dt.datetime(2026, 1, 1)


def record(key, source="aws:s3", event="ObjectCreated:Put", bucket="landing", etag='"e1"', version=None):
    return (source, event, ((bucket,), (key, 10, etag, version)))


@pytest.fixture(scope="module")
def frames(spark):
    notices = [
        (1, T, [record("raw/a.csv")]),
        (2, T, [record("raw/a.csv", source="aws:sqs")]),
        (3, T, [record("raw/a.csv", event="ObjectRemoved:Delete")]),
        (4, T, [record("staging/a.csv")]),
        (5, T, [record("raw/B.CSV", etag=None)]),
        (6, T, [record("raw/my+file%20x.csv", etag='"e3"')]),
        (7, T, [record("raw/bad%2.csv")]),
        (8, T, [record("raw/empty.csv")]),
        (9, T, [record("raw/gone.csv")]),
        (10, T, [record("raw/a.csv", etag='"old"')]),
        (11, T, [record("raw/v.csv", bucket="versioned", etag='"v1e"', version="v1")]),
        (12, T, [record("raw/a.csv"), record("raw/caf%C3%A9.csv", etag="e5")]),
        (13, T, None),
        (14, T, []),
        (15, T, [record("raw/%FF.csv")]),
        (16, T, [record("raw/a.txt")]),
    ]
    inventory = [
        ("landing", "raw/a.csv", None, '"e1"', 10, "text/csv", True, T),
        ("landing", "raw/B.CSV", None, '"e2"', 20, None, True, T),
        ("landing", "raw/my file x.csv", None, '"e3"', 30, "text/csv", True, T),
        ("landing", "raw/empty.csv", None, '"e4"', 0, "text/csv", True, T),
        ("landing", "raw/café.csv", None, '"e5"', 50, "text/csv", True, T),
        ("versioned", "raw/v.csv", "v1", '"v1e"', 40, "text/csv", False, T),
        ("versioned", "raw/v.csv", "v2", '"v2e"', 41, "text/csv", True, T + dt.timedelta(hours=1)),
    ]
    notices_df = spark.createDataFrame(notices, NOTICE_SCHEMA)
    inventory_df = spark.createDataFrame(inventory, INVENTORY_SCHEMA)
    filtered = A.arrival_filter(notices_df)
    classified = A.arrival_classify(filtered, inventory_df)
    return {
        "filtered": filtered.collect(),
        "classified": {(r.delivery_id, r.record_index): r for r in classified.collect()},
        "audit": A.arrival_audit(classified).collect(),
    }


def test_filter_keeps_raw_csv_creations(frames):
    kept = sorted((r.delivery_id, r.record_index, r.object_key) for r in frames["filtered"])
    assert kept == [
        (1, 0, "raw/a.csv"),
        (5, 0, "raw/B.CSV"),
        (6, 0, "raw/my file x.csv"),
        (7, 0, "raw/bad%2.csv"),
        (8, 0, "raw/empty.csv"),
        (9, 0, "raw/gone.csv"),
        (10, 0, "raw/a.csv"),
        (11, 0, "raw/v.csv"),
        (12, 0, "raw/a.csv"),
        (12, 1, "raw/café.csv"),
        (15, 0, "raw/%FF.csv"),
    ]


def test_etag_quotes_removed(frames):
    by_id = {r.delivery_id: r for r in frames["filtered"]}
    assert by_id[1].event_etag == "e1" and by_id[5].event_etag is None


@pytest.mark.parametrize(
    "key, status",
    [
        ((1, 0), "accepted"),
        ((5, 0), "accepted"),
        ((6, 0), "accepted"),
        ((8, 0), "empty"),
        ((9, 0), "missing"),
        ((10, 0), "superseded"),
        ((11, 0), "accepted"),
        ((12, 1), "accepted"),
    ],
)
def test_classification(frames, key, status):
    assert frames["classified"][key].status == status


def test_versioned_lookup_uses_event_version(frames):
    row = frames["classified"][(11, 0)]
    assert row.size_bytes == 40


def test_audit_keys_match_python_json(frames):
    audit = {r.source_file: r for r in frames["audit"]}
    assert sorted(audit) == ["raw/B.CSV", "raw/a.csv", "raw/café.csv", "raw/my file x.csv", "raw/v.csv"]
    for row in audit.values():
        version = row.version_id if row.version_id is not None else row.etag
        text = json.dumps([row.source_bucket, row.source_file, version])
        assert row.audit_key == "audit/" + hashlib.sha256(text.encode("utf-8")).hexdigest() + ".json"
    assert audit["raw/a.csv"].etag == "e1" and audit["raw/a.csv"].status == "accepted"


def test_json_text_matches_python(spark):
    from pyspark.sql import functions as F

    from estatepulse.functions.jsontext import json_array

    samples = ['plain', 'quo"te', "back\\slash", "tab\tnew\nline", "é ü", "\U0001F600", "\x01ctl", "del\x7f", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(json_array(F.col("s"), F.lit("b"))).collect()]
    assert got == [json.dumps([s, "b"]) for s in samples]
