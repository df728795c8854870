"""Crawl records that say "not modified", resolved to the response they stand for.

A revisit has no body.  It stands for the latest earlier full response of the
same canonical URL, provided that the validators it carries agree; its own
headers then replace those that a not-modified answer may update.

The search is an as-of join in two steps, so that one URL with very many
records never fills a task: within each URL's hour by a window, and across hours
over one row per hour.  Bodies take no part in it and are joined by record at
the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer updates in the stored response.
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, fragment, default port, tracking parameters or last slash.

    The host is lower-cased and parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$|\.$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("(?i)^(utm_[a-z]+|fbclid|gclid)=")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ in case only, the last by name holds."""
    entries = F.array_sort(F.map_entries(headers))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e.key)))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e.key) == n), -1).value))


def resolve_revisits(records: DataFrame, permitted: list[str] | None = None) -> DataFrame:
    """One row per revisit of ``records``, with the response that it stands for.

    ``records`` holds record_id long, url string, fetched_at timestamp, kind
    ("response" or "revisit"), status int, headers map<string,string>, digest
    string and body string.  Full responses have status 200.  Returns record_id,
    canonical_url, fetched_at, response_id, outcome, headers and body.  outcome is
    - "resolved": etag, last-modified and digest agree wherever the revisit has
      them; headers are the response's with the permitted ones updated;
    - "changed": a validator disagrees; headers are the revisit's own, body is null;
    - "missing": there is no earlier full response (or no url or time); likewise.
    Of responses at one time the largest record_id counts; one at the revisit's
    own time is not earlier.  Repeated revisits get a row each; a repeated
    response counts once.  Other columns are ignored.
    """
    allowed = F.array(*[F.lit(h) for h in (PERMITTED_HEADERS if permitted is None else permitted)])
    headers = F.coalesce(_lower_keys(F.col("headers")), F.create_map().cast("map<string,string>"))
    slim = records.select("record_id", canonical_url(F.col("url")).alias("canonical_url"), "fetched_at", "kind",
                          "status", "digest", headers.alias("headers"))
    is_full = ((F.col("kind") == "response") & (F.col("status") == 200) & F.col("record_id").isNotNull() 
               & F.col("fetched_at").isNotNull())
    slim = (slim.where(is_full | (F.col("kind") == "revisit"))
            .withColumn("hour", F.date_trunc("hour", "fetched_at"))
            .withColumn("full", F.when(is_full, F.struct("fetched_at", "record_id", "digest",
                                                         F.col("headers")["etag"].alias("etag"),
                                                         F.col("headers")["last-modified"].alias("modified")))))
    earlier = (Window.partitionBy("canonical_url", "hour").orderBy(F.unix_micros("fetched_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    by_hour = slim.groupBy("canonical_url", "hour").agg(F.max("full").alias("of_hour"))
    before = by_hour.select("canonical_url", "hour", F.max("of_hour").over(
        Window.partitionBy("canonical_url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = (slim.withColumn("same_hour", F.max("full").over(earlier)).where("kind = 'revisit'")
             .join(before, ["canonical_url", "hour"], "left")
             .withColumn("match", F.when(F.col("fetched_at").isNotNull() & F.col("canonical_url").isNotNull(),
                                         F.coalesce("same_hour", "before"))))
    agrees = lambda own, kept: own.isNull() | own.eqNullSafe(kept)
    outcome = (F.when(F.col("match").isNull(), "missing")
               .when(agrees(F.col("digest"), F.col("match.digest"))
                     & agrees(F.col("headers")["etag"], F.col("match.etag"))
                     & agrees(F.col("headers")["last-modified"], F.col("match.modified")), "resolved")
               .otherwise("changed"))
    found = found.select("record_id", "canonical_url", "fetched_at", F.col("match.record_id").alias("response_id"),
                         outcome.alias("outcome"), F.col("headers").alias("own_headers"))
    bodies = (records.where(is_full).select(F.col("record_id").alias("body_id"), headers.alias("kept_headers"), "body")
              .dropDuplicates(["body_id"]))
    update = F.map_filter("own_headers", lambda k, _: F.array_contains(allowed, k))
    merged = F.map_concat(F.map_filter("kept_headers", lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    return (found.join(bodies, (F.col("response_id") == F.col("body_id")) & (F.col("outcome") == "resolved"), "left")
            .select("record_id", "canonical_url", "fetched_at", "response_id", "outcome",
                    F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("own_headers")).alias("headers"),
                    "body"))
