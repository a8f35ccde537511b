"""The paged sales service as a table of its responses, and the page scan over it.

A request is one (store, day). The client asks pages 1, 2, ... and stops at the
first page with no response, a status other than 200, a null body, a body that
is not JSON, or a JSON value that is empty or false (``[] {} null "" 0
false``). Pages before the stop are saved; later pages are never requested.

Here the service is a table with one row per served response
``(store_id, sale_date, page, status, body)``; rows sharing a
(store, day, page) are identical copies. The stop page of every request is
found with set operations instead of a per-request loop:

* the first bad page = the smallest page whose response is not usable;
* the first missing page = the smallest ``p + 1`` over the present pages
  ``p`` (page 0 counts as present) for which ``p + 1`` has no response;
* the stop page is the smaller of the two.

Both are a join and a grouped ``min`` keyed by request, so a request with very
many pages is handled by partial aggregation rather than by one task walking
its pages. :mod:`quarry.sources.live_sales` fetches the same responses from
the live HTTP service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.session import checkpoint_root

DAY = ["store_id", "sale_date"]
RESPONSE_COLUMNS = ["store_id", "sale_date", "page", "status", "body"]


def all_requests(responses: DataFrame) -> DataFrame:
    """Every store that appears in the responses with every day that does.

    Both are distinct sets of the size of a dimension, and the result is by
    definition their product.
    """
    return responses.select("store_id").distinct().crossJoin(responses.select("sale_date").distinct())


def classify_responses(pages: DataFrame) -> DataFrame:
    """Each response (one per store, day and page) with ``usable`` and the ``reason`` it is not.

    Reasons: ``status_<code>`` for a status other than 200; ``bad_json`` for
    a null body or one that is not JSON; ``empty`` for a JSON value that is
    empty or false.
    """
    # As a column of its own the value is parsed once, not once for every rule that looks at it.
    value = F.col("__value")
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("status_"), F.col("status").cast("string")))
              .when(value.isNull(), F.lit("bad_json"))
              .when(J.is_empty_or_false(value), F.lit("empty")))
    return (pages.withColumn("__value", J.parse(F.col("body"))).withColumn("reason", reason).drop("__value")
            .withColumn("usable", F.col("reason").isNull()))


def stop_points(classified: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: ``stop_page``, ``stop_reason`` and ``pages_saved`` (= stop_page - 1)."""
    requests = requests.select(*DAY)
    present = (classified.select(*DAY, "page")
               .unionByName(requests.withColumn("page", F.lit(0))))
    successors = present.select(*DAY, (F.col("page") - 1).alias("page"))
    first_gap = (present.join(successors, [*DAY, "page"], "left_anti")
                 .groupBy(*DAY).agg((F.min("page") + 1).alias("gap_page")))
    first_bad = (classified.filter(~F.col("usable"))
                 .groupBy(*DAY).agg(F.min(F.struct("page", "reason")).alias("bad")))
    stops = (requests.join(first_gap, DAY, "left").join(first_bad, DAY, "left")
             .withColumn("stop_page", F.least(F.coalesce("gap_page", F.lit(1)), F.col("bad.page")))
             .withColumn("stop_reason", F.when(F.col("bad.page") == F.col("stop_page"), F.col("bad.reason"))
                         .otherwise(F.lit("no_response"))))
    return stops.select(*DAY, F.col("stop_page").cast("int").alias("stop_page"), "stop_reason",
                        (F.col("stop_page") - 1).cast("int").alias("pages_saved"))


def restrict(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Responses that belong to one of ``requests``."""
    return responses.join(requests.select(*DAY), DAY, "left_semi")


def scan(responses: DataFrame, requests: DataFrame | None = None,
         restrict_responses: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(saved_pages, stops)`` for ``requests`` (default: all stores × all days).

    ``saved_pages``: ``store_id, sale_date, page, payload`` for every page
    before its request's stop page. ``stops``: one row per request. Pass
    ``restrict_responses=False`` when ``requests`` cover every response
    (as the default requests do), which saves a join over the page bodies.
    """
    checkpoint_root(responses.sparkSession)
    candidates = restrict(responses, requests) if requests is not None and restrict_responses else responses
    # One shuffle of the bodies, with an explicit partition count: it serves the
    # de-duplication and is kept (not merged by adaptive execution) for the
    # per-page file writers downstream.
    n = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = (candidates.select(*RESPONSE_COLUMNS).repartition(n, "store_id", "sale_date", "page")
             .dropDuplicates(["store_id", "sale_date", "page"]))
    # The bodies are parsed once; what the stop rule needs of them is small and kept.
    classified = classify_responses(pages).select(*DAY, "page", "usable", "reason").checkpoint()
    stops = stop_points(classified, all_requests(classified) if requests is None else requests).checkpoint()
    # Every page below its request's stop page is usable by construction: no second parse.
    saved = (pages.join(stops.select(*DAY, "stop_page"), DAY)
             .filter(F.col("page") < F.col("stop_page"))
             .select(*DAY, F.col("page").cast("int").alias("page"), F.col("body").alias("payload")))
    return saved, stops


def paginated_scan_of(responses: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Saved pages (``stop_reason`` null) plus one marker row per request at its stop page."""
    saved, stops = scan(responses, requests)
    markers = stops.select(*DAY, F.col("stop_page").alias("page"), F.lit(None).cast("string").alias("payload"),
                           "stop_reason")
    return saved.withColumn("stop_reason", F.lit(None).cast("string")).unionByName(markers)


def page_stop_report_of(responses: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Per request: where and why paging stopped, and how many 200 pages were left behind."""
    _, stops = scan(responses, requests)
    served = responses if requests is None else restrict(responses, requests)
    later_ok = (served.filter(F.col("status") == 200)
                .select(*DAY, "page").distinct()
                .join(stops.select(*DAY, "stop_page"), DAY)
                .filter(F.col("page") > F.col("stop_page"))
                .groupBy(*DAY).agg(F.count(F.lit(1)).alias("unfetched_pages")))
    report = stops.join(later_ok, DAY, "left").withColumn(
        "unfetched_pages", F.coalesce("unfetched_pages", F.lit(0)).cast("bigint"))
    return report.select(*DAY, "pages_saved", "stop_page", "stop_reason", "unfetched_pages",
                         ((F.col("stop_reason") != "empty") | (F.col("unfetched_pages") > 0)).alias("suspect"))
