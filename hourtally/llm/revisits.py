"""Resolves "not modified" captures of web pages to the response they stand for.

A crawler that fetches a page again may only be told that it has not changed. Such
a revisit has no body; it stands for the latest full response captured earlier at
the same canonical URL, if the validators agree. The stored response's headers then
take over the values that a "not modified" answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.tables import stored

# Headers that a 304 response sends to update a stored response (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")

_WEB_ADDRESS = r"(?i)^\s*(https?)://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+):?(\d*)([^?#]*)\??([^#]*)(?:#.*)?$"


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Scheme and host in lower case and without user, default port, leading "www."
    and fragment; http and https alike; query parameters in order; "/" for an
    empty path. Text that is no web address stays as it is.
    """
    part = [F.regexp_extract(url, _WEB_ADDRESS, i) for i in range(6)]
    port = F.when(part[3].isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), part[3]))
    query = F.array_join(F.array_sort(F.filter(F.split(part[5], "&"), lambda x: x != "")), "&")
    page = F.concat(F.lower(part[2]), port, F.when(part[4] == "", "/").otherwise(part[4]),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(part[1] == "", url).otherwise(page)


def _lower_keys(headers: Column) -> Column:
    """The headers under lower-case names; of a name given twice the last value holds."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Match each revisit with the latest earlier full response of its page.

    ``captures`` has capture_id, url, captured_at, kind ("response" or "revisit")
    and headers (map). Returns one row per revisit: capture_id, page, captured_at,
    response_id, outcome and the merged ``headers``. ``outcome`` is "resolved",
    "no_response" (none captured earlier) or "changed" (the revisit's ETag, or
    without one its Last-Modified, is not the response's); a revisit that names no
    validator is resolved. Unless resolved, response_id and headers are null.

    Responses captured at the same instant are not earlier; of several at one
    earlier instant the largest capture_id holds. Null urls are one page. Rows
    without a time match nothing. Repeated revisits give repeated rows.

    Captures are dealt out by ranges of (page, time), which cuts a page with very
    many captures over several tasks. Each range finds the latest response before
    each row, and one row per page and range carries it on to the next ranges.
    """
    rows = captures.select("capture_id", F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("page"), "captured_at", "kind",
                           _lower_keys(F.col("headers")).alias("own"))
    dealt = stored(rows.repartitionByRange("page", "captured_at").withColumn("range", F.spark_partition_id()), "captures")
    full = F.when((F.col("kind") == "response") & F.col("captured_at").isNotNull(), F.struct("captured_at", "capture_id"))
    response = F.struct(F.col("capture_id").alias("id"), F.col("own").alias("headers"))

    own = Window.partitionBy("page", "range").orderBy(F.unix_micros(F.col("captured_at").cast("timestamp"))).rangeBetween(
        Window.unboundedPreceding, -1)
    carried = (dealt.where(full.isNotNull()).groupBy("page", "range").agg(F.max_by(response, full).alias("latest")))
    ranges = dealt.select("page", "range").distinct().join(carried, ["page", "range"], "left").select(
        "page", "range", F.last("latest", ignorenulls=True).over(
            Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = (dealt.withColumn("inside", F.max_by(response, full).over(own)).where("kind = 'revisit'")
                  .join(ranges, ["page", "range"]).withColumn("response", F.when(
                      F.col("captured_at").isNotNull(), F.coalesce("inside", "before"))))
    plain = lambda value: F.regexp_replace(value, r"^\s*W/", "")  # a weak ETag matches the strong one
    same = lambda name: plain(F.col("own")[name]).eqNullSafe(plain(F.col("response.headers")[name]))
    valid = F.when(F.col("own")["etag"].isNotNull(), same("etag")).when(
        F.col("own")["last-modified"].isNotNull(), same("last-modified")).otherwise(True)
    outcome = F.when(F.col("response").isNull(), "no_response").when(valid, "resolved").otherwise("changed")
    updates = F.map_filter("own", lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(updates, name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "capture_id", "page", "captured_at", F.when(resolved, F.col("response.id")).alias("response_id"), "outcome",
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"))
