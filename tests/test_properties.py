"""Properties: exact tiles equal ntile, results do not depend on partitioning, and the
fact's money equals the money of the children that match an order."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators.ranking import TileSpec, add_tile
from bazaar.plans import marts as jobs
from bazaar.plans import reporting
from tests.conftest import assert_same_rows, spark_rows

values = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, ascending=st.booleans(), n=st.integers(min_value=1, max_value=7))
def test_tiles_equal_ntile(spark, vals, ascending, n):
    rows = [(f"id{i:03d}", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id string, v int")
    got = {r.id: r.t for r in add_tile(df, TileSpec("t", "v", ascending), "id", n, partitions=4).collect()}
    order = (F.col("v").asc_nulls_first() if ascending else F.col("v").desc_nulls_last(), F.col("id"))
    want = {r.id: r.t for r in df.select("id", F.ntile(n).over(Window.orderBy(*order)).alias("t")).collect()}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf001):
    jobs_to_check = [jobs.daily_sales_kpis, jobs.seller_performance, jobs.customer_rfm_recent_best, reporting.kpi_summary]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = [spark_rows(j(spark, sf001)) for j in jobs_to_check]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(results["3"], results["17"]):
        assert_same_rows(a, b)


def test_fact_money_equals_matched_children(spark, sf001):
    r = reporting.revenue_reconciliation(spark, sf001).first()
    assert r.fact_payment_total == r.matched_payments_total
    assert r.fact_item_total == r.matched_items_total
    assert r.seller_mart_total == r.items_total
