"""Resolve "not modified" captures of a web archive to the response they stand for.

A crawler that is told a page has not changed stores a capture without a body. It
stands for the latest earlier full response of the same canonical URL, if their
validators agree, and its permitted headers replace those of that response.

The as-of join runs in two steps, so that a URL with very many captures is shared
among tasks: within one period of time per URL, and then over one row per URL and
period that tells what the periods before ended with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "not modified" response that update the stored response.
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
PERIOD_SECONDS = 6 * 3600


def canonical_url(url: str | Column) -> Column:
    """Host in lower case, path and sorted query; no scheme, user, default port, fragment or final slash."""
    def part(group):
        return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)(:[0-9]+)?([^?#]*)(?:\?([^#]*))?", group)
    port = F.when(part(2).isin(":80", ":443"), "").otherwise(part(2))
    query = F.array_join(F.array_sort(F.filter(F.split(part(4), "&"), lambda p: p != "")), "&")
    whole = F.concat(F.lower(part(1)), port, F.regexp_replace(part(3), "/+$", ""), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(whole == "", url).otherwise(whole)


def _header(headers: str, name: str) -> Column:
    """The last value of a header, or null."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(-1))["value"]


def _agreement(mine: str, earlier: str) -> Column:
    """Whether the validators of two captures agree; null if they have none in common."""
    tags = [F.regexp_replace(_header(h, "etag"), "^W/", "") for h in (mine, earlier)]
    dates = [_header(h, "last-modified") for h in (mine, earlier)]
    return F.coalesce(tags[0] == tags[1], dates[0] == dates[1])


def resolve_revisits(captures: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """One row per "not modified" capture, with the full response it stands for.

    ``captures`` has ``capture_id``, ``url``, ``fetched_at``, ``status`` and ``headers``
    (an array of ``name`` and ``value``). Full responses have status 200, revisits 304.
    ``outcome`` is ``resolved``, ``unverified`` (no validator in common), ``changed``
    (validators differ) or ``missing`` (no earlier response); only the first two have
    an ``original_id`` and merged ``headers``. Of responses at the same time the one with
    the largest ``capture_id`` counts. A capture without URL or time is missing its original.
    """
    rows = captures.where("status IN (200, 304)").select(
        "capture_id", "fetched_at", "status", F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)).alias("headers"),
        canonical_url("url").alias("page"), F.unix_micros("fetched_at").alias("at"))
    rows = rows.withColumn("period", F.floor(F.col("at") / (period_seconds * 1_000_000)))
    is_full = F.col("status") == 200
    order, original = F.struct("at", "capture_id"), F.struct("capture_id", "headers")
    latest = F.max_by(F.when(is_full, original), F.when(is_full, order))

    ended = rows.where(is_full & F.col("page").isNotNull() & F.col("at").isNotNull()) \
        .groupBy("page", "period").agg(latest.alias("last"))
    periods = ended.unionByName(rows.where("status = 304").select("page", "period").distinct(), allowMissingColumns=True) \
        .groupBy("page", "period").agg(F.first("last", ignorenulls=True).alias("last"))
    earlier = periods.select("page", "period", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))

    within = Window.partitionBy("page", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", latest.over(within)).where("status = 304").join(earlier, ["page", "period"], "left") \
        .withColumn("original", F.when(F.col("page").isNotNull() & F.col("at").isNotNull(), F.coalesce("near", "carried")))
    found = found.withColumn("earlier", F.col("original.headers")).withColumn("agree", _agreement("headers", "earlier"))
    outcome = F.when(F.col("original").isNull(), "missing").when(F.col("agree"), "resolved") \
        .when(F.col("agree").isNull(), "unverified").otherwise("changed")
    news = F.filter("headers", lambda h: F.lower(h["name"]).isin(PERMITTED_HEADERS))
    replaced = F.transform(news, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("earlier", lambda h: ~F.coalesce(F.array_contains(replaced, F.lower(h["name"])), F.lit(False))), news)
    usable = F.col("outcome").isin("resolved", "unverified")
    return found.withColumn("outcome", outcome).select(
        "capture_id", "page", "fetched_at", "outcome", F.when(usable, F.col("original.capture_id")).alias("original_id"),
        F.when(usable, merged).alias("headers"))
