"""Lakehouse jobs over a folder of raw tables: loads, dedup, gate, publish, catalog, ledger.

Jobs that write create a fresh warehouse folder under the session's shared folder and
return what they read back from it.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import month_label
from bazaar.operators.fact import FACT_COLUMNS, PARTITION_COLUMNS
from bazaar.operators.quality import REPORT_SCHEMA, gate, quality_checks as checks_of, quality_report
from bazaar.plans.inputs import DEFAULT_RUN_TIME, silver_fact, silver_tables
from bazaar.plans.ledger import latest_state
from bazaar.plans.refresh import (
    GOLD_TABLES,
    full_refresh as _full_refresh,
    lite_refresh as _lite_refresh,
    partition_counts,
    partition_reconciliation as _reconcile,
    publish_months,
    write_bronze,
    write_silver,
)
from bazaar.session import fresh_folder
from bazaar.sources.catalog import register_table
from bazaar.sources.schemas import BATCH_SOURCES
from bazaar.sources.sinks import read_json, write_json, write_table
from bazaar.plans.sql_parts import naive_utc


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild into a fresh warehouse; the gating check rows."""
    return _full_refresh(spark, root, fresh_folder(spark, "warehouse"), DEFAULT_RUN_TIME)


def lite_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Lite rebuild into a fresh warehouse; its daily KPIs."""
    return _lite_refresh(spark, root, fresh_folder(spark, "warehouse"), DEFAULT_RUN_TIME)


def source_load(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Bronze copies of the eight sources; rows per table as stored."""
    bronze = write_bronze(spark, root, fresh_folder(spark, "warehouse"), run_time)
    return _union(
        [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n, df in bronze.items()]
    )


def silver_dedup(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Silver copies of the eight sources; bronze and silver rows per table."""
    wh = fresh_folder(spark, "warehouse")
    bronze = write_bronze(spark, root, wh, run_time)
    silver = write_silver(spark, wh, BATCH_SOURCES)
    frames = []
    for n in BATCH_SOURCES:
        b = bronze[n].agg(F.count(F.lit(1)).alias("bronze_rows"))
        s = silver[n].agg(F.count(F.lit(1)).alias("silver_rows"))
        one = F.lit(1).alias("_one")
        pair = b.select("*", one).join(s.select("*", one), "_one")
        frames.append(pair.select(F.lit(n).alias("table_name"), "bronze_rows", "silver_rows"))
    return _union(frames)


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The five publication checks on silver orders and the fact."""
    t = silver_tables(spark, root, ("shop_orders",))
    return checks_of(t["shop_orders"], silver_fact(spark, root))


def quality_gate(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Save the quality report as JSON, read it back, and stop when a check fails."""
    out = fresh_folder(spark, "reports")
    t = silver_tables(spark, root, ("shop_orders",))
    write_json(quality_report(checks_of(t["shop_orders"], silver_fact(spark, root)), run_time), out)
    report = read_json(spark, out, REPORT_SCHEMA)
    gate(report)
    return report


def fact_partition_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fact by purchase year and month, then its newest month alone once more.

    The first write replaces the whole table, the second only the month in which orders still
    change.  Returns the rows per partition read back.
    """
    staged, path = fresh_folder(spark, "fact_staged"), fresh_folder(spark, "fact_orders")
    write_table(silver_fact(spark, root).select(*FACT_COLUMNS), staged)
    fact = spark.read.parquet(staged)
    write_table(fact, path, PARTITION_COLUMNS, dynamic=False)
    publish_months(fact, path, fact.agg(F.max(month_label(*PARTITION_COLUMNS)).alias("partition")))
    return partition_counts(spark.read.parquet(path))


def register_gold(spark: SparkSession, warehouse: str, database: str) -> DataFrame:
    """Register the four gold tables under ``database``; fact partitions are discovered.

    Registering again is harmless and picks up partitions written since.  Returns one row
    per table: name, partition count and the rows a SQL query by that name returns.
    """
    frames = []
    for name in GOLD_TABLES:
        qualified = f"`{database}`.`{name}`"
        partitioned = name == "fact_orders"
        register_table(spark, database, name, f"{warehouse}/gold/{name}", partitioned)
        parts = spark.sql(f"SHOW PARTITIONS {qualified}").count() if partitioned else 0
        frames.append(
            spark.sql(
                f"SELECT '{name}' AS table_name, CAST({parts} AS BIGINT) AS partitions, "
                f"COUNT(*) AS row_count FROM {qualified}"
            )
        )
    return _union(frames)


def gold_catalog_register(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild, then register the gold tables by name."""
    wh = fresh_folder(spark, "warehouse")
    _full_refresh(spark, root, wh, DEFAULT_RUN_TIME).collect()
    return register_gold(spark, wh, "gold_" + uuid.uuid4().hex[:10])


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild, then the latest run state from the ledger."""
    wh = fresh_folder(spark, "warehouse")
    _full_refresh(spark, root, wh, DEFAULT_RUN_TIME).collect()
    return latest_state(spark, f"{wh}/ledger")


def partition_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild, then published months against the ledger's months."""
    wh = fresh_folder(spark, "warehouse")
    _full_refresh(spark, root, wh, DEFAULT_RUN_TIME).collect()
    return _reconcile(spark, wh)


def _sql() -> dict[str, str]:
    from bazaar.plans.sql_parts import DAILY_CTE, FACT_CTE, RUN_TIME_SQL, SILVER_CTES, WITH_FACT, rounded_ratio_sql

    raw_ctes = SILVER_CTES.replace("SELECT DISTINCT * FROM", "SELECT * FROM")
    with_raw_fact = "WITH " + raw_ctes.strip() + ",\n" + FACT_CTE.strip() + "\n"
    sql: dict[str, str] = {}
    sql["lite_refresh"] = (
        with_raw_fact
        + ","
        + DAILY_CTE
        + """SELECT order_date, orders, customers, revenue, average_order_value, on_time_delivery_rate,
       average_delivery_days, average_review_score FROM daily"""
    )
    sql["source_load"] = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t in BATCH_SOURCES
    )
    sql["silver_dedup"] = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS bronze_rows, "
        f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS silver_rows"
        for t in BATCH_SOURCES
    )
    checks = f""", c AS (
  SELECT (SELECT COUNT(*) FROM s_orders) AS src, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE item_revenue < 0 OR freight_value < 0 OR payment_value < 0) AS neg,
         COUNT(*) FILTER (WHERE customer_unique_id IS NULL) AS miss,
         (SELECT COUNT(*) FROM (SELECT order_id FROM fact GROUP BY order_id HAVING COUNT(*) > 1)) AS dup
  FROM fact),
checks AS (
  SELECT 1 AS k, 'source_order_count' AS name, CASE WHEN src >= 1 THEN 'PASS' ELSE 'FAIL' END AS status,
         CAST(src AS DOUBLE) AS observed, '>= 1' AS expectation FROM c
  UNION ALL SELECT 2, 'fact_matches_orders', CASE WHEN n = src THEN 'PASS' ELSE 'FAIL' END, CAST(n AS DOUBLE),
         '== ' || CAST(src AS VARCHAR) FROM c
  UNION ALL SELECT 3, 'duplicate_order_rate', CASE WHEN dup = 0 THEN 'PASS' ELSE 'FAIL' END,
         COALESCE({rounded_ratio_sql('dup', 'n', 6)}, 0.0), '<= 0.0' FROM c
  UNION ALL SELECT 4, 'negative_amount_rate', CASE WHEN neg = 0 THEN 'PASS' ELSE 'FAIL' END,
         COALESCE({rounded_ratio_sql('neg', 'n', 6)}, 0.0), '<= 0.0' FROM c
  UNION ALL SELECT 5, 'missing_customer_rate',
         CASE WHEN n = 0 OR miss::DOUBLE / n <= 0.001 THEN 'PASS' ELSE 'FAIL' END,
         COALESCE({rounded_ratio_sql('miss', 'n', 6)}, 0.0), '<= 0.001' FROM c)
"""
    sql["quality_checks"] = WITH_FACT + checks + "SELECT name, status, observed, expectation FROM checks"
    sql["full_refresh"] = sql["quality_checks"]
    sql["quality_gate"] = (
        WITH_FACT
        + checks
        + f"""SELECT {RUN_TIME_SQL} AS generated_at_utc,
       CASE WHEN bool_and(status = 'PASS') THEN 'PASS' ELSE 'FAIL' END AS status,
       list(struct_pack(name := name, status := status, observed := observed, expectation := expectation)
            ORDER BY k) AS checks
FROM checks"""
    )
    sql["fact_partition_publish"] = (
        WITH_FACT
        + "SELECT purchase_year, purchase_month, CAST(COUNT(*) AS BIGINT) AS rows FROM fact GROUP BY 1, 2"
    )
    label = "printf('%04d-%02d', purchase_year, purchase_month)"
    sql["run_ledger"] = (
        WITH_FACT
        + f"""SELECT {RUN_TIME_SQL} AS last_successful_run,
       list(DISTINCT {label} ORDER BY {label}) FILTER (WHERE purchase_year IS NOT NULL) AS processed_partitions
FROM fact"""
    )
    sql["partition_reconciliation"] = (
        WITH_FACT
        + f"""SELECT CASE WHEN purchase_year IS NULL THEN NULL ELSE {label} END AS partition,
       CAST(COUNT(*) AS BIGINT) AS fact_rows, purchase_year IS NOT NULL AS in_ledger,
       CASE WHEN purchase_year IS NULL THEN 'unrecorded' ELSE 'ok' END AS status
FROM fact GROUP BY purchase_year, purchase_month"""
    )
    from bazaar.plans.marts import CUSTOMER_RFM_SQL, SELLER_PERFORMANCE_SQL

    sql["gold_catalog_register"] = (
        WITH_FACT
        + ","
        + DAILY_CTE
        + f"""SELECT 'fact_orders' AS table_name,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT purchase_year, purchase_month FROM fact)) AS BIGINT) AS partitions,
       CAST((SELECT COUNT(*) FROM fact) AS BIGINT) AS row_count
UNION ALL SELECT 'daily_sales_kpis', 0, (SELECT COUNT(*) FROM daily)
UNION ALL SELECT 'seller_performance', 0, (SELECT COUNT(*) FROM ({SELLER_PERFORMANCE_SQL}))
UNION ALL SELECT 'customer_rfm', 0, (SELECT COUNT(*) FROM ({CUSTOMER_RFM_SQL}))"""
    )
    return sql


_STATEMENTS = _sql()
LITE_REFRESH_SQL = _STATEMENTS["lite_refresh"]
SOURCE_LOAD_SQL = _STATEMENTS["source_load"]
SILVER_DEDUP_SQL = _STATEMENTS["silver_dedup"]
QUALITY_CHECKS_SQL = _STATEMENTS["quality_checks"]
FULL_REFRESH_SQL = _STATEMENTS["full_refresh"]
QUALITY_GATE_SQL = naive_utc(_STATEMENTS["quality_gate"], ("generated_at_utc",))
FACT_PARTITION_PUBLISH_SQL = _STATEMENTS["fact_partition_publish"]
RUN_LEDGER_SQL = naive_utc(_STATEMENTS["run_ledger"], ("last_successful_run",))
PARTITION_RECONCILIATION_SQL = _STATEMENTS["partition_reconciliation"]
GOLD_CATALOG_REGISTER_SQL = _STATEMENTS["gold_catalog_register"]
