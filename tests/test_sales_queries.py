"""Sales jobs over the recorded service table against their reference SQL."""

from __future__ import annotations

import pytest

from quarry.plans import sales_jobs as sj
from tests.compare import assert_same_rows

CASES = [
    (sj.paginated_scan, sj.PAGINATED_SCAN_SQL),
    (sj.page_stop_reasons, sj.PAGE_STOP_REASONS_SQL),
    (sj.stage_sales, sj.STAGE_SALES_SQL),
    (sj.staged_sales_read, sj.STAGED_SALES_READ_SQL),
    (sj.stage_custom_schema, sj.STAGE_CUSTOM_SCHEMA_SQL),
    (sj.raw_sales_read, sj.RAW_SALES_READ_SQL),
    (sj.sales_quarantine, sj.SALES_QUARANTINE_SQL),
    (sj.sales_daily_run, sj.SALES_DAILY_RUN_SQL),
    (sj.sales_daily_revenue, sj.SALES_DAILY_REVENUE_SQL),
    (sj.sales_top_products, sj.SALES_TOP_PRODUCTS_SQL),
    (sj.sales_client_spend, sj.SALES_CLIENT_SPEND_SQL),
    (sj.sales_duplicate_records, sj.SALES_DUPLICATE_RECORDS_SQL),
    (sj.sales_off_date_records, sj.SALES_OFF_DATE_RECORDS_SQL),
    (sj.json_page_sink, sj.JSON_PAGE_SINK_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)
