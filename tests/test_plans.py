"""Physical plans: filters and column pruning reach the scan, no Python in relational
jobs, no single-partition exchange over data-sized tables."""

from __future__ import annotations

import os

import pytest

from bazaar.operators import marts, measures
from bazaar.operators.fact import FACT_COLUMNS, PARTITION_COLUMNS
from bazaar.plans import experiments, marts as mart_jobs, reporting
from bazaar.plans.inputs import raw, silver_fact
from bazaar.plans.refresh import gold_marts
from bazaar.sources.schemas import BATCH_SOURCES
from bazaar.sources.sinks import write_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_fact(spark, sf0001, tmp_path_factory):
    path = os.path.join(str(tmp_path_factory.mktemp("gold")), "fact_orders")
    write_table(silver_fact(spark, sf0001).select(*FACT_COLUMNS), path, PARTITION_COLUMNS)
    return spark.read.parquet(path)


def test_kpis_prune_columns_and_push_status(stored_fact):
    p = plan_of(marts.daily_kpis(stored_fact))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in scan
    read = scan.split("ReadSchema: ")[1]
    assert "customer_city" not in read and "payment_types" not in read and "_transformed_at" not in read


def test_month_filter_prunes_partitions(stored_fact):
    from pyspark.sql import functions as F

    p = plan_of(measures.measure(stored_fact.filter(F.col("purchase_year") == 2022), ["revenue"], ["purchase_month"]))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(purchase_year" in scan


@pytest.mark.parametrize(
    "job",
    [
        mart_jobs.order_fact,
        mart_jobs.daily_sales_kpis,
        mart_jobs.seller_performance,
        experiments.experiment_by_state,
        reporting.measures_by_state,
        reporting.category_performance,
    ],
    ids=lambda j: j.__name__,
)
def test_relational_jobs_stay_in_the_jvm(spark, sf0001, job):
    p = plan_of(job(spark, sf0001))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "Exchange SinglePartition" not in p


def test_rfm_has_no_unpartitioned_window_over_customers(spark, sf0001):
    p = plan_of(mart_jobs.customer_rfm_recent_best(spark, sf0001))
    # the only global windows rank the per-partition offset rows
    for line in p.splitlines():
        if "Window [" in line and "ntile" in line:
            pytest.fail("ntile over the whole table")


def test_no_python_anywhere_in_heavier_jobs(spark, sf0001):
    for job in (experiments.cuped_adjusted_test, reporting.cohort_retention):
        p = plan_of(job(spark, sf0001))
        assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_seller_mart_shuffles_lines_once(spark, sf0001, stored_fact, large_tables):
    p = plan_of(gold_marts(stored_fact, raw(spark, sf0001, BATCH_SOURCES))["seller_performance"])
    # lines and reviews by order, their sums by seller, the places as they are counted and by seller
    assert p.count("Exchange hashpartitioning") == 5


def test_stored_rows_are_put_in_partitions_where_they_are(spark, tmp_path):
    months = spark.range(0, 40, 1, 2).selectExpr("id", "2023 AS purchase_year", "id % 2 AS purchase_month")
    write_table(months, f"{tmp_path}/t", PARTITION_COLUMNS, gather=False)
    assert len(list(tmp_path.glob("t/*/*/*.parquet"))) == 4
    assert spark.read.parquet(f"{tmp_path}/t").count() == 40


def test_order_fact_shuffles_once_per_source(spark, sf0001):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        p = plan_of(mart_jobs.order_fact(spark, sf0001))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # five sources partitioned on their join key, plus the buyer join on the customer key
    assert p.count("Exchange hashpartitioning") == 6
