"""Rebuild behaviour: missing sources, the gate, reruns, partition overwrites, text input."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaar.operators.fact import FACT_COLUMNS, PARTITION_COLUMNS
from bazaar.operators.quality import QualityGateError
from bazaar.plans import lakehouse
from bazaar.plans.inputs import silver_fact
from bazaar.plans.ledger import latest_state
from bazaar.plans.refresh import full_refresh, publish_months
from bazaar.sources.load import MissingSourceError, load_sources, normalize_columns
from bazaar.sources.schemas import BATCH_SOURCES
from bazaar.sources.sinks import write_table

RUN = datetime(2024, 2, 1, tzinfo=timezone.utc)


def copy_sources(src: str, names, into: str | None = None) -> str:
    root = into or tempfile.mkdtemp(prefix="sources-")
    for n in names:
        shutil.copyfile(os.path.join(src, f"{n}.parquet"), os.path.join(root, f"{n}.parquet"))
    return root


def test_missing_sources_fail_before_writing(spark, sf0001):
    root = copy_sources(sf0001, [n for n in BATCH_SOURCES if n not in ("sellers", "category_names", "order_items")])
    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "warehouse")
    with pytest.raises(MissingSourceError) as err:
        full_refresh(spark, root, wh, RUN)
    assert err.value.missing == ["category_names", "order_items", "sellers"]
    assert "category_names, order_items, sellers" in str(err.value)
    assert not os.path.exists(wh)


def test_failed_gate_keeps_gold_and_ledger(spark, sf0001, sf001):
    good = copy_sources(sf001, BATCH_SOURCES)
    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "warehouse")
    full_refresh(spark, good, wh, RUN).collect()
    gold_before = spark.read.parquet(f"{wh}/gold/fact_orders").count()
    # made-up failure: every buyer record is missing, so no order has a customer
    bad = copy_sources(sf0001, [n for n in BATCH_SOURCES if n != "shop_customers"])
    schema = pq.read_schema(os.path.join(sf0001, "shop_customers.parquet"))
    pq.write_table(pa.Table.from_pylist([], schema=schema), os.path.join(bad, "shop_customers.parquet"))
    later = datetime(2024, 3, 1, tzinfo=timezone.utc)
    with pytest.raises(QualityGateError) as err:
        full_refresh(spark, bad, wh, later)
    assert err.value.failed == ["missing_customer_rate"]
    reports = os.listdir(f"{wh}/reports")
    assert len(reports) == 2
    assert spark.read.parquet(f"{wh}/gold/fact_orders").count() == gold_before
    state = latest_state(spark, f"{wh}/ledger").first()
    assert state.last_successful_run == RUN.replace(tzinfo=None)
    assert spark.read.parquet(f"{wh}/ledger").count() == 1


def test_rerun_gives_same_gold(spark, sf001):
    root = copy_sources(sf001, BATCH_SOURCES)
    a = os.path.join(tempfile.mkdtemp(prefix="wh-"), "a")
    b = os.path.join(tempfile.mkdtemp(prefix="wh-"), "b")
    full_refresh(spark, root, a, RUN).collect()
    full_refresh(spark, root, b, datetime(2024, 2, 8, tzinfo=timezone.utc)).collect()
    for t in ("fact_orders", "daily_sales_kpis", "seller_performance", "customer_rfm"):
        x = spark.read.parquet(f"{a}/gold/{t}").drop("_transformed_at")
        y = spark.read.parquet(f"{b}/gold/{t}").drop("_transformed_at")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t
    silver = spark.read.parquet(f"{a}/silver/order_items")
    assert "_ingested_at" not in silver.columns
    bronze = spark.read.parquet(f"{a}/bronze/order_items")
    assert bronze.select("_ingested_at").distinct().count() == 1


def test_partial_partition_write_keeps_other_months(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact_orders")
    fact = silver_fact(spark, sf0001).select(*FACT_COLUMNS)
    write_table(fact, path, PARTITION_COLUMNS)
    before = spark.read.parquet(path)
    total = before.count()
    month = before.filter(F.col("purchase_year").isNotNull()).select("purchase_year", "purchase_month").first()
    one = spark.createDataFrame([(f"{month.purchase_year:04d}-{month.purchase_month:02d}",)], "partition string")
    trimmed = fact.filter(
        (F.col("purchase_year") == month.purchase_year) & (F.col("purchase_month") == month.purchase_month)
    ).limit(1)
    in_month = before.filter(
        (F.col("purchase_year") == month.purchase_year) & (F.col("purchase_month") == month.purchase_month)
    ).count()
    publish_months(trimmed, path, one)
    after = spark.read.parquet(path)
    assert after.count() == total - in_month + 1
    write_table(fact, path, PARTITION_COLUMNS)
    assert spark.read.parquet(path).count() == total


def test_partition_publish_counts(spark, sf0001):
    rows = lakehouse.fact_partition_publish(spark, sf0001).collect()
    assert sum(r.rows for r in rows) == silver_fact(spark, sf0001).count()
    assert len({(r.purchase_year, r.purchase_month) for r in rows}) == len(rows)


def test_csv_sources_are_typed_leniently(spark, sf0001, tmp_path):
    root = tmp_path / "csv"
    root.mkdir()
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    rows = orders.limit(20).withColumn("order_purchase_timestamp", F.col("order_purchase_timestamp").cast("string"))
    # made-up damaged row: a timestamp that does not parse
    broken = rows.limit(1).withColumn("order_purchase_timestamp", F.lit("not a time"))
    rows.unionByName(broken).toDF(*[f" {c.upper()} " for c in rows.columns]).coalesce(1).write.option(
        "header", True
    ).csv(str(root / "shop_orders.csv"))
    t = load_sources(spark, str(root), ["shop_orders"], fmt="csv")["shop_orders"]
    assert dict(t.dtypes)["order_purchase_timestamp"] == "timestamp"
    assert t.count() == 21
    assert t.filter(F.col("order_purchase_timestamp").isNull()).count() >= 1


def test_normalize_rejects_clashing_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Id", " id ")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_quality_gate_job_report_round_trip(spark, sf001):
    report = lakehouse.quality_gate(spark, sf001).first()
    assert report.status == "PASS"
    assert [c.name for c in report.checks] == [
        "source_order_count",
        "fact_matches_orders",
        "duplicate_order_rate",
        "negative_amount_rate",
        "missing_customer_rate",
    ]


def test_odd_tables_fail_the_gate(spark, odd):
    with pytest.raises(QualityGateError) as err:
        lakehouse.quality_gate(spark, odd)
    assert "duplicate_order_rate" in err.value.failed


def test_quarantine_splits_every_distinct_row_once(spark, odd):
    from bazaar.operators.contracts import CONTRACTS, quarantine
    from bazaar.plans.inputs import raw

    t = raw(spark, odd, [k.table for k in CONTRACTS])
    for k in CONTRACTS:
        clean, bad = quarantine(t[k.table], k)
        distinct = t[k.table].distinct()
        assert clean.count() + bad.count() == distinct.count(), k.table
        back = clean.unionByName(bad.drop("reasons", "row_key"))
        assert back.exceptAll(distinct).count() == 0, k.table


def test_catalog_registration_is_repeatable(spark, sf001):
    from bazaar.plans.lakehouse import register_gold

    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "warehouse")
    full_refresh(spark, sf001, wh, RUN).collect()
    first = {r.table_name: (r.partitions, r.row_count) for r in register_gold(spark, wh, "gold_test").collect()}
    again = {r.table_name: (r.partitions, r.row_count) for r in register_gold(spark, wh, "gold_test").collect()}
    assert first == again
    fact = spark.read.parquet(f"{wh}/gold/fact_orders")
    extra = fact.limit(3).withColumn("purchase_year", F.lit(2031)).withColumn("purchase_month", F.lit(1))
    extra.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(f"{wh}/gold/fact_orders")
    later = {r.table_name: (r.partitions, r.row_count) for r in register_gold(spark, wh, "gold_test").collect()}
    assert later["fact_orders"] == (first["fact_orders"][0] + 1, first["fact_orders"][1] + 3)
    assert spark.sql("SELECT COUNT(*) AS n FROM gold_test.daily_sales_kpis").first().n == first["daily_sales_kpis"][1]


def test_full_refresh_from_csv_equals_parquet(spark, sf001, tmp_path):
    csv_root = tmp_path / "csv"
    for name in BATCH_SOURCES:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        df.coalesce(1).write.option("header", True).option("escape", '"').option(
            "timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
        ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
            str(csv_root / f"{name}.csv")
        )
    a = str(tmp_path / "from_parquet")
    b = str(tmp_path / "from_csv")
    full_refresh(spark, sf001, a, RUN).collect()
    full_refresh(spark, str(csv_root), b, RUN, fmt="csv").collect()
    for t in ("fact_orders", "daily_sales_kpis", "seller_performance", "customer_rfm"):
        x = spark.read.parquet(f"{a}/gold/{t}")
        y = spark.read.parquet(f"{b}/gold/{t}").select(*x.columns)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t
    reviews = spark.read.parquet(f"{b}/silver/order_reviews")
    assert dict(reviews.dtypes)["review_score"] == "int"
    assert reviews.filter(F.col("review_comment_message").contains("\n")).count() > 0
