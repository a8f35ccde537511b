"""Sales jobs over a recorded service: the ``sale_api_pages`` table of served responses.

Each function takes ``(spark, tables_dir)``, replays the recorded responses
through the real jobs of :mod:`quarry.plans.sales` into a fresh folder under
the session's checkpoint root, and returns the job's rows. The recorded
service accepts any credential, so the token is taken from
``SALES_API_TOKEN`` when set and is otherwise the recording's own name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import sales
from quarry.session import apply_runtime_settings, work_dir
from quarry.sources import live_sales, raw_zone, sales_service
from quarry.tables import TableSet

TOKEN_ENV = "SALES_API_TOKEN"
RECORDED_TOKEN = "recorded:sale_api_pages"

# Sale plus two optional fields: the schema a caller passes to keep discounts and channels.
SALE_WITH_EXTRAS_SCHEMA: dict = {
    "type": "record",
    "name": "Sale",
    "fields": [
        {"name": "client", "type": "string"},
        {"name": "purchase_date", "type": "string"},
        {"name": "product", "type": "string"},
        {"name": "price", "type": "int"},
        {"name": "discount", "type": ["null", "int"], "default": None},
        {"name": "channel", "type": ["null", "string"], "default": None},
    ],
}


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir).sale_api_pages


def _token() -> str:
    return os.environ.get(TOKEN_ENV) or RECORDED_TOKEN


def _root(spark: SparkSession, purpose: str) -> str:
    return work_dir(spark, purpose)


def extract_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store × day extracted to a fresh raw zone; one summary row per request."""
    return sales.extract_sales(spark, responses(spark, tables_dir), _root(spark, "sales"), _token())


def extracted_zone(spark: SparkSession, tables_dir: str) -> str:
    """A fresh zone holding the raw pages of every store × day."""
    root = _root(spark, "sales")
    sales.extract_sales(spark, responses(spark, tables_dir), root, _token())
    return root


def staged_zone(spark: SparkSession, tables_dir: str, schema: dict | None = None) -> str:
    """A fresh zone with raw pages extracted and every valid day staged."""
    root = extracted_zone(spark, tables_dir)
    sales.stage_sales(spark, root, root, schema=schema)
    return root


def stage_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every valid day, read back from the staged Avro files."""
    root = staged_zone(spark, tables_dir)
    return sales.staged_rows(sales.read_staged(spark, root))


def staged_sales_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record with its file of origin and position."""
    return sales.read_staged(spark, staged_zone(spark, tables_dir))


def stage_custom_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging under Sale plus optional ``discount`` and ``channel``."""
    root = staged_zone(spark, tables_dir, SALE_WITH_EXTRAS_SCHEMA)
    return sales.staged_rows(sales.read_staged(spark, root, SALE_WITH_EXTRAS_SCHEMA))


def raw_sales_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of the raw page files, with file name and position."""
    root = extracted_zone(spark, tables_dir)
    return raw_zone.raw_sales_read_of(raw_zone.read_raw_files(spark, root))


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw elements (or whole pages) that break the staging schema, with their first failed rule."""
    root = staged_zone(spark, tables_dir)
    return spark.read.parquet(f"{root}/_quarantine/*")


def sales_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_run(spark, responses(spark, tables_dir), _root(spark, "sales"), _token())


def sales_backfill_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.backfill(spark, responses(spark, tables_dir), _root(spark, "sales"), _token())


def paginated_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_runtime_settings(spark)
    return sales_service.paginated_scan_of(responses(spark, tables_dir))


def page_stop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_runtime_settings(spark)
    return sales_service.page_stop_report_of(responses(spark, tables_dir))


def json_page_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved pages of the paginated scan written as named JSON files."""
    saved = paginated_scan(spark, tables_dir).filter(F.col("stop_reason").isNull())
    return sales.json_page_sink(spark, saved, _root(spark, "pages"))


def live_sales_extract(spark: SparkSession, tables_dir: str, timeout: float = live_sales.TIMEOUT) -> DataFrame:
    """Extract the pages of recorded HTTP exchanges to a fresh raw zone, fetched on the executors.

    One row per store account and day: the extraction's summary, the status that ended
    paging (null without a response), and how many requests were made.
    """
    apply_runtime_settings(spark)
    account = F.regexp_replace("base_url", r"\D", "").cast("bigint")  # each account has a host with its own number
    exchanges = TableSet(spark, tables_dir).sale_exchanges.withColumn("store_id", account)
    root = _root(spark, "live-sales")
    live_sales.replay_responses(exchanges, timeout).write.parquet(f"{root}/_responses")
    answers = spark.read.parquet(f"{root}/_responses")
    asked = answers.groupBy("store_id", "sale_date").agg(F.max_by("status", "page").alias("last_status"), F.sum("attempts").alias("requests"))
    extracted = sales.extract_sales(spark, answers, root, _token(), asked.select("store_id", "sale_date"))
    return extracted.join(asked, ["store_id", "sale_date"])


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged records for a report, found without writing the zones."""
    return sales.valid_records(responses(spark, tables_dir))


def sales_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_daily_revenue_of(_staged(spark, tables_dir))


def sales_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_top_products_of(_staged(spark, tables_dir))


def sales_client_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_client_spend_of(_staged(spark, tables_dir))


def sales_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_duplicate_records_of(_staged(spark, tables_dir))


def sales_off_date_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_off_date_records_of(_staged(spark, tables_dir))



# ---------------------------------------------------------------------------
# Reference SQL over the recorded service table ``sale_api_pages``: the same
# stop rule, validity rules and staged records, stated directly in SQL.

_SERVICE_CTES = """
pages AS (SELECT DISTINCT store_id, sale_date, page, status, body FROM sale_api_pages),
requests AS (SELECT s.store_id, d.sale_date
             FROM (SELECT DISTINCT store_id FROM sale_api_pages) s,
                  (SELECT DISTINCT sale_date FROM sale_api_pages) d),
classified AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS jt, CASE
      WHEN status <> 200 THEN 'status_' || CAST(status AS VARCHAR)
      WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
      WHEN json_type(body) = 'NULL'
        OR (json_type(body) = 'ARRAY' AND json_array_length(body) = 0)
        OR (json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0)
        OR (json_type(body) = 'VARCHAR' AND json_extract_string(body, '$') = '')
        OR (json_type(body) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            AND TRY_CAST(json_extract_string(body, '$') AS DOUBLE) = 0)
        OR (json_type(body) = 'BOOLEAN' AND json_extract_string(body, '$') = 'false')
      THEN 'empty' END AS reason
  FROM pages),
present AS (SELECT store_id, sale_date, page FROM classified
            UNION ALL SELECT store_id, sale_date, 0 FROM requests),
gaps AS (SELECT p.store_id, p.sale_date, min(p.page) + 1 AS gap_page FROM present p
         WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.store_id = p.store_id
                           AND q.sale_date = p.sale_date AND q.page = p.page + 1)
         GROUP BY 1, 2),
bad AS (SELECT store_id, sale_date, min(page) AS bad_page FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2),
stops AS (
  SELECT r.store_id, r.sale_date,
         least(g.gap_page, coalesce(b.bad_page, g.gap_page)) AS stop_page,
         CASE WHEN b.bad_page IS NOT NULL AND b.bad_page <= g.gap_page
              THEN (SELECT c.reason FROM classified c WHERE c.store_id = r.store_id
                    AND c.sale_date = r.sale_date AND c.page = b.bad_page)
              ELSE 'no_response' END AS stop_reason
  FROM requests r JOIN gaps g USING (store_id, sale_date) LEFT JOIN bad b USING (store_id, sale_date)),
saved AS (SELECT c.store_id, c.sale_date, c.page, c.body, c.jt FROM classified c
          JOIN stops s USING (store_id, sale_date) WHERE c.page < s.stop_page)
"""

_ELEMENT_CTES = """
elements AS (
  SELECT store_id, sale_date, page, i + 1 AS position, json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(CASE WHEN jt = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS BIGINT))) AS i
        FROM saved) x),
checked AS (
  SELECT *, CASE
      WHEN json_type(e) <> 'OBJECT' THEN 'not_object'
      WHEN json_type(e, '$.client') IS NULL THEN 'missing_client'
      WHEN json_type(e, '$.client') = 'NULL' THEN 'null_client'
      WHEN json_type(e, '$.client') <> 'VARCHAR' THEN 'type_client'
      WHEN json_type(e, '$.purchase_date') IS NULL THEN 'missing_purchase_date'
      WHEN json_type(e, '$.purchase_date') = 'NULL' THEN 'null_purchase_date'
      WHEN json_type(e, '$.purchase_date') <> 'VARCHAR' THEN 'type_purchase_date'
      WHEN json_type(e, '$.product') IS NULL THEN 'missing_product'
      WHEN json_type(e, '$.product') = 'NULL' THEN 'null_product'
      WHEN json_type(e, '$.product') <> 'VARCHAR' THEN 'type_product'
      WHEN json_type(e, '$.price') IS NULL THEN 'missing_price'
      WHEN json_type(e, '$.price') = 'NULL' THEN 'null_price'
      WHEN json_type(e, '$.price') NOT IN ('BIGINT', 'UBIGINT') THEN 'type_price'
      WHEN TRY_CAST(json_extract_string(e, '$.price') AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
        THEN 'range_price'
      {extra_rules}
      END AS reason
  FROM elements),
failures AS (
  SELECT store_id, sale_date, page, 0 AS position, 'not_array' AS reason FROM saved WHERE jt <> 'ARRAY'
  UNION ALL
  SELECT store_id, sale_date, page, position, reason FROM checked WHERE reason IS NOT NULL),
valid_days AS (SELECT DISTINCT store_id, sale_date FROM saved
               EXCEPT SELECT DISTINCT store_id, sale_date FROM failures),
staged AS (
  SELECT store_id, sale_date, CAST(page AS INT) AS page, CAST(position AS INT) AS position,
         json_extract_string(e, '$.client') AS client,
         json_extract_string(e, '$.purchase_date') AS purchase_date,
         json_extract_string(e, '$.product') AS product,
         CAST(json_extract_string(e, '$.price') AS INT) AS price
         {extra_columns}
  FROM checked JOIN valid_days USING (store_id, sale_date))
"""

_EXTRA_RULES = """
      WHEN json_type(e, '$.discount') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'type_discount'
      WHEN json_type(e, '$.discount') IN ('BIGINT', 'UBIGINT')
       AND TRY_CAST(json_extract_string(e, '$.discount') AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
        THEN 'range_discount'
      WHEN json_type(e, '$.channel') NOT IN ('NULL', 'VARCHAR') THEN 'type_channel'
"""

_EXTRA_COLUMNS = """,
         CASE WHEN json_type(e, '$.discount') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(e, '$.discount') AS INT) END AS discount,
         CASE WHEN json_type(e, '$.channel') = 'VARCHAR' THEN json_extract_string(e, '$.channel') END AS channel
"""

_STAGED_WITH = "WITH " + _SERVICE_CTES + "," + _ELEMENT_CTES.format(extra_rules="", extra_columns="")

PAGINATED_SCAN_SQL = "WITH " + _SERVICE_CTES + """
SELECT store_id, sale_date, CAST(page AS INT) AS page, body AS payload, CAST(NULL AS VARCHAR) AS stop_reason
FROM saved
UNION ALL
SELECT store_id, sale_date, CAST(stop_page AS INT), NULL, stop_reason FROM stops
"""

PAGE_STOP_REASONS_SQL = "WITH " + _SERVICE_CTES + """
SELECT s.store_id, s.sale_date, CAST(s.stop_page - 1 AS INT) AS pages_saved, CAST(s.stop_page AS INT) AS stop_page,
       s.stop_reason, coalesce(u.n, 0) AS unfetched_pages,
       s.stop_reason <> 'empty' OR coalesce(u.n, 0) > 0 AS suspect
FROM stops s LEFT JOIN (
  SELECT p.store_id, p.sale_date, count(DISTINCT p.page) AS n
  FROM sale_api_pages p JOIN stops t USING (store_id, sale_date)
  WHERE p.status = 200 AND p.page > t.stop_page GROUP BY 1, 2) u USING (store_id, sale_date)
"""

STAGE_SALES_SQL = _STAGED_WITH + "SELECT * FROM staged"

STAGED_SALES_READ_SQL = _STAGED_WITH + """
SELECT store_id, sale_date, 'sales_' || sale_date || '_' || CAST(page AS VARCHAR) || '.avro' AS file_name,
       position, client, purchase_date, product, price
FROM staged
"""

STAGE_CUSTOM_SCHEMA_SQL = ("WITH " + _SERVICE_CTES + ","
                           + _ELEMENT_CTES.format(extra_rules=_EXTRA_RULES, extra_columns=_EXTRA_COLUMNS)
                           + "SELECT * FROM staged")

SALES_QUARANTINE_SQL = _STAGED_WITH + """
SELECT store_id, sale_date, CAST(page AS INT) AS page, CAST(position AS INT) AS position, reason FROM failures
"""

RAW_SALES_READ_SQL = _STAGED_WITH + """
SELECT store_id, sale_date, 'sales_' || sale_date || '_' || CAST(page AS VARCHAR) || '.json' AS file_name,
       CAST(position AS INT) AS position,
       CASE WHEN json_type(e, '$.client') = 'VARCHAR' THEN json_extract_string(e, '$.client') END AS client,
       CASE WHEN json_type(e, '$.purchase_date') = 'VARCHAR'
            THEN json_extract_string(e, '$.purchase_date') END AS purchase_date,
       CASE WHEN json_type(e, '$.product') = 'VARCHAR' THEN json_extract_string(e, '$.product') END AS product,
       CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(e, '$.price') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(e, '$.price') AS INT) END AS price
FROM checked
UNION ALL
SELECT store_id, sale_date, 'sales_' || sale_date || '_' || CAST(page AS VARCHAR) || '.json', 0,
       NULL, NULL, NULL, NULL
FROM saved WHERE jt <> 'ARRAY'
"""

SALES_DAILY_REVENUE_SQL = _STAGED_WITH + """
SELECT store_id, purchase_date, count(*) AS records, CAST(sum(price) AS BIGINT) AS revenue
FROM staged GROUP BY 1, 2
"""

SALES_TOP_PRODUCTS_SQL = _STAGED_WITH + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INT) AS rank, product, revenue, records
FROM (SELECT product, CAST(sum(price) AS BIGINT) AS revenue, count(*) AS records FROM staged GROUP BY 1) p
ORDER BY revenue DESC, product LIMIT 10
"""

SALES_CLIENT_SPEND_SQL = _STAGED_WITH + """
SELECT client, count(*) AS purchases, CAST(sum(price) AS BIGINT) AS spend, count(DISTINCT store_id) AS stores
FROM staged GROUP BY 1
"""

SALES_DUPLICATE_RECORDS_SQL = _STAGED_WITH + """
SELECT store_id, sale_date, client, purchase_date, product, price, count(*) AS copies
FROM staged GROUP BY ALL HAVING count(*) >= 2
"""

SALES_OFF_DATE_RECORDS_SQL = _STAGED_WITH + """
SELECT store_id, sale_date, count(*) FILTER (WHERE purchase_date IS DISTINCT FROM sale_date) AS off_date,
       count(*) AS records
FROM staged GROUP BY 1, 2 HAVING count(*) FILTER (WHERE purchase_date IS DISTINCT FROM sale_date) > 0
"""

SALES_DAILY_RUN_SQL = _STAGED_WITH + """,
staged_counts AS (SELECT store_id, sale_date, count(*) AS n FROM staged GROUP BY 1, 2),
status AS (
  SELECT s.store_id, s.sale_date, CAST(s.stop_page - 1 AS INT) AS pages_saved,
         NOT EXISTS (SELECT 1 FROM failures f WHERE f.store_id = s.store_id AND f.sale_date = s.sale_date)
           AS stage_success
  FROM stops s)
SELECT st.store_id, st.sale_date, st.pages_saved, st.stage_success,
       CAST(CASE WHEN st.stage_success THEN st.pages_saved ELSE 0 END AS INT) AS files_converted,
       CAST(CASE WHEN st.stage_success THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS staged_records
FROM status st LEFT JOIN staged_counts c USING (store_id, sale_date)
"""

JSON_PAGE_SINK_SQL = "WITH " + _SERVICE_CTES + """
SELECT store_id, sale_date, 'sales_' || sale_date || '_' || CAST(page AS VARCHAR) || '.json' AS file_name,
       CASE WHEN jt = 'ARRAY' THEN CAST(json_array_length(body) AS INT) END AS elements
FROM saved
"""
