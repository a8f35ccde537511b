"""Plan checks and invariants: no Python in the relational queries, results independent of partitioning."""

from __future__ import annotations

import pytest

from quarry.plans import payments, rentals, rides, search
from tests.compare import normalised_rows, plan_text

RELATIONAL = [rentals.films_per_category, rentals.top_actors_by_rentals, rentals.top_revenue_category,
              rentals.films_not_in_inventory, rentals.top_actors_in_category, rentals.late_rentals,
              rentals.top_actors_per_category, rentals.rental_integrity_check, search.film_term_search,
              search.document_term_search, rides.driver_totals, rides.ride_integrity_check, rides.ride_envelope,
              payments.store_monthly_revenue]


@pytest.mark.parametrize("query", RELATIONAL, ids=[q.__name__ for q in RELATIONAL])
def test_no_python_in_plan(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(rides.driver_totals(spark, sf0001))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("user_uuid" not in line and "price" not in line for line in read_schemas)


@pytest.mark.parametrize("query", [rentals.top_actors_per_category, rentals.category_revenue_ranking,
                                   rides.driver_revenue, rentals.rental_load_check, payments.monthly_revenue],
                         ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf0001, query):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(normalised_rows([tuple(r) for r in query(spark, sf0001).collect()]), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("terms", [["red"], ["RED", "Widget"], ["the", "a"], ["ça"], ["2"], ["nosuchword"]])
def test_fulltext_index_agrees_with_term_search(spark, sf001, terms):
    direct = sorted(r["film_id"] for r in search.film_term_search(spark, sf001, terms).collect())
    index = search.film_fulltext_index(spark, sf001)
    via_index = sorted(r["film_id"] for r in search.search_fulltext(index, terms).collect())
    assert direct == via_index


def test_term_search_matches_whole_tokens_only(spark):
    # Made-up film rows for the test.
    films = spark.createDataFrame(
        [(1, "RED WIDGET", None), (2, "REDDISH WIDGETS", "no"), (3, "Blue", "a red-widget, really"),
         (4, "Ünïcode", "Widget rot"), (5, "x", None)],
        "film_id bigint, title string, description string")
    got = sorted(r["film_id"] for r in search.search_terms(films, ["title", "description"], ["red", "widget"])
                 .collect())
    assert got == [1, 3]
    index = {r["film_id"]: r["fulltext"] for r in search.film_fulltext_index_of(films).collect()}
    assert index[3] == ["a", "blue", "really", "red", "widget"] and index[5] == ["x"]
    assert index[4] == ["rot", "widget", "ünïcode"]


def test_dense_ids_with_a_hot_key(spark):
    from pyspark.sql import functions as F

    from quarry.operators.identity import assign_dense_ids
    rows = [(0 if i % 3 == 0 else i, f"v{i}") for i in range(3000)]  # a third of the rows share key 0
    df = spark.createDataFrame(rows, "k bigint, v string")
    numbered = assign_dense_ids(df, [F.col("k").asc(), F.col("v").asc()], start=101, num_partitions=7)
    got = [(r["id"], r["k"], r["v"]) for r in numbered.orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(101, 3101))
    assert [(g[1], g[2]) for g in got] == sorted(rows)
