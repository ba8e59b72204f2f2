"""Audit of raw-file arrivals announced by object-store notifications.

Works the same on batch and streaming frames: unnest the notification records,
keep object-creation events of raw CSV files, look each object up in the
inventory with one equi-join, classify it, and key accepted arrivals by a
SHA-256 of their identity so redeliveries collapse onto one audit record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatepulse.functions.jsontext import json_array

RAW_PREFIX = "raw/"
LATEST = "\u0000latest"

FILTERED_COLUMNS = ["delivery_id", "record_index", "bucket", "object_key", "version_id", "event_etag"]
AUDIT_COLUMNS = [
    "audit_key",
    "source_bucket",
    "source_file",
    "size_bytes",
    "content_type",
    "version_id",
    "etag",
    "status",
]


def _count(haystack: Column, needle: str) -> Column:
    return F.size(F.split(haystack, needle, -1)) - 1


def decode_key(key: Column) -> Column:
    """URL-decodes an object key ('+' is a space); a malformed key is kept as sent.

    Malformed means a '%' without two hex digits or bytes that are not UTF-8 (the
    decoder yields more replacement characters than the key itself encodes).
    """
    decoded = F.try_url_decode(key)
    replacement = "\ufffd"
    legit = _count(F.upper(key), "%EF%BF%BD") + _count(key, replacement)
    valid = ~key.rlike("%(?![0-9A-Fa-f]{2})") & decoded.isNotNull() & (_count(decoded, replacement) <= legit)
    return F.when(valid, decoded).otherwise(key)


def strip_quotes(c: Column) -> Column:
    return F.regexp_replace(c, '^"+|"+$', "")


def arrival_filter(notices: DataFrame) -> DataFrame:
    """One row per notification record that announces a new raw CSV object."""
    records = notices.select("delivery_id", F.posexplode("Records").alias("record_index", "r"))
    key = decode_key(F.col("r.s3.object.key"))
    kept = records.filter(
        (F.col("r.eventSource") == "aws:s3")
        & F.col("r.eventName").startswith("ObjectCreated:")
        & key.startswith(RAW_PREFIX)
        & F.lower(key).endswith(".csv")
    )
    return kept.select(
        "delivery_id",
        F.col("record_index").cast("int"),
        F.col("r.s3.bucket.name").alias("bucket"),
        key.alias("object_key"),
        F.col("r.s3.object.versionId").alias("version_id"),
        strip_quotes(F.col("r.s3.object.eTag")).alias("event_etag"),
    )


def inventory_lookup(inventory: DataFrame) -> DataFrame:
    """Inventory rows addressable by (bucket, key, lookup version).

    Each object version is listed under its own version id, and the latest one
    also under a marker that unversioned events look up. One row per address
    survives (the most recently modified).
    """
    base = inventory.select(
        "bucket", "object_key", "version_id", "etag", "size_bytes", "content_type", "is_latest", "last_modified"
    )
    by_version = base.filter(F.col("version_id").isNotNull()).withColumn("_lookup", F.col("version_id"))
    latest = base.filter(F.col("is_latest")).withColumn("_lookup", F.lit(LATEST))
    both = by_version.unionByName(latest)
    found = F.struct("last_modified", "etag", "size_bytes", "content_type", "version_id")
    return (
        both.groupBy("bucket", "object_key", "_lookup")
        .agg(F.max(found).alias("_found"))
        .select(
            F.col("bucket").alias("_inv_bucket"),
            F.col("object_key").alias("_inv_key"),
            "_lookup",
            F.col("_found.etag").alias("inventory_etag"),
            F.col("_found.size_bytes").alias("size_bytes"),
            F.col("_found.content_type").alias("content_type"),
            F.col("_found.version_id").alias("inventory_version"),
        )
    )


def arrival_classify(filtered: DataFrame, inventory: DataFrame) -> DataFrame:
    """Adds status ('missing', 'empty', 'superseded', 'accepted'), size and content type."""
    lookup = inventory_lookup(inventory)
    keyed = filtered.withColumn("_lookup", F.coalesce(F.col("version_id"), F.lit(LATEST)))
    joined = keyed.join(
        lookup,
        (keyed["bucket"] == lookup["_inv_bucket"])
        & (keyed["object_key"] == lookup["_inv_key"])
        & (keyed["_lookup"] == lookup["_lookup"]),
        "left",
    )
    inv_etag = strip_quotes(F.col("inventory_etag"))
    status = (
        F.when(F.col("_inv_bucket").isNull(), F.lit("missing"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(
            F.col("version_id").isNull() & F.col("event_etag").isNotNull() & (F.col("event_etag") != inv_etag),
            F.lit("superseded"),
        )
        .otherwise(F.lit("accepted"))
    )
    return joined.select(
        *[keyed[c] for c in FILTERED_COLUMNS],
        status.alias("status"),
        "size_bytes",
        "content_type",
        inv_etag.alias("inventory_etag"),
        "inventory_version",
    )


def audit_rows(classified: DataFrame, *others: str) -> DataFrame:
    """Accepted arrivals as audit records (not yet deduplicated), with other columns if wanted."""
    accepted = classified.filter(F.col("status") == "accepted")
    identity = json_array(F.col("bucket"), F.col("object_key"), F.coalesce(F.col("version_id"), F.col("inventory_etag")))
    key = F.concat(F.lit("audit/"), F.sha2(F.encode(identity, "UTF-8"), 256), F.lit(".json"))
    return accepted.select(
        key.alias("audit_key"),
        F.col("bucket").alias("source_bucket"),
        F.col("object_key").alias("source_file"),
        "size_bytes",
        "content_type",
        "version_id",
        F.col("inventory_etag").alias("etag"),
        "status",
        *others,
    )


def arrival_audit(classified: DataFrame) -> DataFrame:
    """One audit record per key; redeliveries carry the same values."""
    return audit_rows(classified).dropDuplicates(["audit_key"])


#: What became of an object, the strongest outcome first.
OUTCOMES = ("accepted", "empty", "superseded", "missing", "unnotified")


def reconcile_arrivals(classified: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every raw CSV object that is stored or was announced: whether it was audited, else why not.

    A notification counts for the stored version it was looked up to, or for the
    object it names if none was found. Announcements are summed before the shuffle,
    so an object that is announced very often costs no more than others.
    """
    version = F.when(F.col("status") == "missing", F.col("version_id")).otherwise(F.col("inventory_version"))
    announced = classified.select("bucket", "object_key", version.alias("version_id"), "status", F.lit(1).alias("records"))
    raw_csv = F.col("object_key").startswith(RAW_PREFIX) & F.lower("object_key").endswith(".csv")
    stored = inventory.filter(raw_csv).select(
        "bucket", "object_key", "version_id", F.lit("unnotified").alias("status"), F.lit(0).alias("records")
    )
    outcomes = F.array(*[F.lit(o) for o in ("audited", *OUTCOMES[1:])])
    strength = F.array_position(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("status"))
    return (
        announced.unionByName(stored)
        .groupBy("bucket", "object_key", "version_id")
        .agg(F.min(strength).cast("int").alias("outcome"), F.sum("records").alias("record_count"))
        .select("bucket", "object_key", "version_id", F.element_at(outcomes, F.col("outcome")).alias("status"), "record_count")
    )
