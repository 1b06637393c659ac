"""Marts that are checked before readers get them.

The marts are written as a new version, checked there, and made current only if every check
passes; see :mod:`bazaar.plans.versions`.  The report is saved in either case.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import utc_date
from bazaar.operators.cleaning import filter_status
from bazaar.operators.quality import QualityGateError
from bazaar.operators.table_checks import TableRules, check_table
from bazaar.plans.inputs import DEFAULT_RUN_TIME, FACT_SOURCES, fact_from, silver_tables
from bazaar.plans.marts import CUSTOMER_RFM_SQL, DAILY_SALES_KPIS_SQL, SELLER_PERFORMANCE_SQL
from bazaar.plans.refresh import gold_marts
from bazaar.plans.sql_parts import WITH_FACT, rounded_ratio_sql, utc_date_sql
from bazaar.plans.versions import read_version, switch_to, write_version
from bazaar.session import cut_lineage, fresh_folder
from bazaar.sources.sinks import read_json, write_json

MART_RULES = {
    "daily_sales_kpis": TableRules(("order_date",), ("revenue", "freight_revenue"), group="order_date"),
    "seller_performance": TableRules(("seller_id", "seller_city", "seller_state"), ("item_revenue", "freight_value"), group="seller_id"),
    "customer_rfm": TableRules(("customer_unique_id",), ("monetary_value",), group="customer_unique_id"),
}
REPORT = "mart string, name string, status string, observed double, expectation string"


def mart_groups(fact: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """What each mart must have a row for: purchase dates, sellers with lines, and buyers."""
    delivered = filter_status(fact, ("delivered",))
    return {
        "daily_sales_kpis": delivered.select(utc_date("order_purchase_timestamp")),
        "seller_performance": items.select("seller_id"),
        "customer_rfm": delivered.select("customer_unique_id"),
    }


def publish_checked(
    marts: Mapping[str, DataFrame],
    groups: Mapping[str, DataFrame],
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Mapping[str, TableRules] = MART_RULES,
) -> DataFrame:
    """Publish the marts together if all pass their rules; returns the saved report.

    Otherwise raises :class:`QualityGateError` naming every failed mart and check, and readers
    keep the version they had.
    """
    spark = next(iter(marts.values())).sparkSession
    version = write_version(spark, folder, marts)
    checked = [
        check_table(read_version(spark, folder, name, version), rules[name], groups.get(name)).select(F.lit(name).alias("mart"), "*")
        for name in marts
    ]
    path = f"{folder}/reports/{run_time:%Y%m%dT%H%M%S}-{version}"
    write_json(reduce(DataFrame.unionByName, checked), path)
    report = read_json(spark, path, REPORT)
    failed = report.where("status <> 'PASS'").select(F.concat_ws(".", "mart", "name")).collect()
    if failed:
        raise QualityGateError([r[0] for r in failed])
    switch_to(spark, folder, version)
    return report


def mart_gate(spark: SparkSession, root: str) -> DataFrame:
    """Build the three marts and publish them behind their checks; one row per mart and check."""
    silver = silver_tables(spark, root, (*FACT_SOURCES, "sellers"))
    fact = cut_lineage(fact_from(silver))
    return publish_checked(gold_marts(fact, silver), mart_groups(fact, silver["order_items"]), fresh_folder(spark, "marts"))


def _sql() -> str:
    groups = {
        "daily_sales_kpis": f"SELECT {utc_date_sql('order_purchase_timestamp')} AS g FROM fact WHERE order_status = 'delivered'",
        "seller_performance": "SELECT seller_id AS g FROM s_items",
        "customer_rfm": "SELECT customer_unique_id AS g FROM fact WHERE order_status = 'delivered'",
    }
    statements = {"daily_sales_kpis": DAILY_SALES_KPIS_SQL, "seller_performance": SELLER_PERFORMANCE_SQL, "customer_rfm": CUSTOMER_RFM_SQL}
    ctes, rows = [WITH_FACT], []
    for mart, rules in MART_RULES.items():
        ctes.append(f"{mart} AS ({statements[mart]})")
        negative = " OR ".join(f"{c} < 0" for c in rules.amounts)
        rates = {
            "duplicate_key_rate": (f"SELECT COUNT(*) FROM (SELECT 1 FROM {mart} GROUP BY {', '.join(rules.key)} HAVING COUNT(*) > 1)", f"SELECT COUNT(*) FROM {mart}"),
            "negative_amount_rate": (f"SELECT COUNT(*) FROM {mart} WHERE {negative}", f"SELECT COUNT(*) FROM {mart}"),
            "missing_group_rate": (
                f"SELECT COUNT(DISTINCT g) FROM ({groups[mart]}) WHERE g NOT IN (SELECT {rules.group} FROM {mart} WHERE {rules.group} IS NOT NULL)",
                f"SELECT COUNT(DISTINCT g) FROM ({groups[mart]})",
            ),
        }
        rows.append(f"SELECT '{mart}' AS mart, 'row_count' AS name, CASE WHEN COUNT(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(COUNT(*) AS DOUBLE) AS observed, '>= 1' AS expectation FROM {mart}")
        rows += [
            f"SELECT '{mart}', '{name}', CASE WHEN hits = 0 THEN 'PASS' ELSE 'FAIL' END, COALESCE({rounded_ratio_sql('hits', 'n', 6)}, 0.0), '<= 0.0' FROM (SELECT ({hits}) AS hits, ({n}) AS n)"
            for name, (hits, n) in rates.items()
        ]
    return ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(rows)


MART_GATE_SQL = _sql()
