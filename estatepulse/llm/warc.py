"""Resolves not-modified revisits in web archives.

A revisit record says that a page was unchanged (HTTP 304) and carries no body. Its
content is that of the latest earlier full response for the same canonical URL, if
the validators agree. The resolved record takes that response's body and headers,
updated by those headers that a 304 answer may change.

The as-of join never gathers all captures of one URL: captures are ordered within a
URL and day, and only each day's last full response is carried to later days, so a
URL with a large share of all captures is spread over its days. Bodies are fetched
once, after the responses are chosen.

Odd input: records without a URL or capture time, and revisits without an earlier
full response, stay ``missing``; captures of the same instant are ordered by
record_id, a revisit after full responses; repeated records are resolved each; null
header maps count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or the connection, which a 304 answer doesn't change.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]
TRACKING = "(?i)(^|&)(utm_[^=&]*|gclid|fbclid|sessionid|phpsessid)(=[^&]*)?"


def canonical_url(url: Column) -> Column:
    """Without scheme, user, leading www, default port, fragment and tracking parameters; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.trim(url), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), "^www\\d*\\.|:(80|443)$|\\.$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_replace(F.regexp_extract(bare, "\\?(.*)$", 1), TRACKING, "")
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: part != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the first counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    entries = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def validators_agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide (compared weakly) where both have one, else the modification dates; one in common is needed."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.coalesce(tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"], F.lit(False))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with its resolution.

    ``records``: record_id, url, captured_at (timestamp), kind ('response' or 'revisit'),
    headers (map), body. Returns record_id, canonical_url, captured_at, source_id (the
    response), resolution ('resolved', 'changed' where validators disagree, 'missing'),
    headers and body; the last two are null unless resolved.
    """
    full = F.col("kind") == "response"
    captures = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", "captured_at", canonical_url(F.col("url")).alias("canonical_url"), lower_keys(F.col("headers")).alias("headers")
    ).withColumn("day", F.to_date("captured_at"))
    order = ["captured_at", "kind", "record_id"]
    response = F.when(full, F.struct("captured_at", "record_id"))
    in_day = Window.partitionBy("canonical_url", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = captures.drop("headers").withColumn("same_day", F.last(response, ignorenulls=True).over(in_day))
    days = captures.groupBy("canonical_url", "day").agg(F.max(response).alias("last_response"))
    before = Window.partitionBy("canonical_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.last("last_response", ignorenulls=True).over(before)).drop("last_response")
    known = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    chosen = marked.where(~full & known).join(days, ["canonical_url", "day"], "left").select(
        "record_id", F.coalesce("same_day.record_id", "earlier.record_id").alias("source_id")
    ).distinct()
    revisits = captures.where(~full).join(chosen, "record_id", "left")
    bodies = records.where(full).select(F.col("record_id").alias("source_id"), lower_keys(F.col("headers")).alias("stored"), "body")
    joined = revisits.join(bodies.dropDuplicates(["source_id"]), "source_id", "left")
    agree = validators_agree(F.col("headers"), F.col("stored"))
    update = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(update, name))
    resolution = F.when(F.col("source_id").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    return joined.withColumn("resolution", resolution).select(
        "record_id",
        "canonical_url",
        "captured_at",
        "source_id",
        "resolution",
        F.when(F.col("resolution") == "resolved", F.map_concat(kept, update)).alias("headers"),
        F.when(F.col("resolution") == "resolved", F.col("body")).alias("body"),
    )
