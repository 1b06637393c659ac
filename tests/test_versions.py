"""Versions of gold tables switch together, and merged deliveries equal a full rebuild, stops included."""

from __future__ import annotations

import glob
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from bazaar.plans import merging, versions
from bazaar.plans.refresh import GOLD_TABLES, read_silver, refresh_from
from bazaar.sources.load import load_sources
from bazaar.sources.schemas import BATCH_SOURCES


def stop(*_, **__):
    raise RuntimeError("stopped")


def gold(spark, mark):
    rows = spark.createDataFrame([(mark, 2022, 1), (mark, None, None)], "payment_value double, purchase_year int, purchase_month int")
    return {name: rows if name == "fact_orders" else rows.select("payment_value") for name in GOLD_TABLES}


def test_all_names_follow_one_switch(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    values = lambda read: {r[0] for name in GOLD_TABLES for r in read(name).select("payment_value").collect()}
    named = lambda name: spark.table(f"versioned_gold.{name}")
    assert versions.publish_version(spark, folder, gold(spark, 1.0)) == 1
    versions.register_versions(spark, folder, "versioned_gold")
    with monkeypatch.context() as patch:
        patch.setattr(versions, "switch_to", stop)
        with pytest.raises(RuntimeError):
            versions.publish_version(spark, folder, gold(spark, 9.0))
    assert values(named) == {1.0}
    assert versions.publish_version(spark, folder, gold(spark, 2.0)) == 2
    assert values(named) == {2.0}
    for _ in range(2):
        versions.restore(spark, folder, 1)
        assert values(named) == {1.0} and spark.read.parquet(f"{folder}/current").count() == 3
    assert values(lambda name: versions.read_version(spark, folder, name, 2)) == {2.0}
    assert {tuple(r) for r in versions.version_summary(spark, folder).collect()} == {(1, 2, 2.0, True), (2, 2, 4.0, False)}
    with pytest.raises(ValueError):
        versions.restore(spark, folder, 7)


def test_stopped_merge_reaches_the_full_rebuild(spark, sf001, tmp_path, monkeypatch):
    """The last month arrives later, with an order that was first put into a month of its own."""
    tables = load_sources(spark, sf001, BATCH_SOURCES)
    orders, bought = tables["shop_orders"], F.col("order_purchase_timestamp")
    late = bought >= F.lit(datetime(2023, 12, 1, tzinfo=timezone.utc))
    ids = orders.where(late).select("order_id").distinct()
    moved = orders.where(~late).agg(F.min("order_id")).first()[0]
    wrong = F.when(F.col("order_id") == moved, F.lit(datetime(2019, 1, 5, tzinfo=timezone.utc))).otherwise(bought)
    first = tables | {"shop_orders": orders.join(ids, "order_id", "left_anti").select(orders.columns).withColumn("order_purchase_timestamp", wrong)}
    delivery = {"shop_orders": orders.join(ids, "order_id", "left_semi").select(orders.columns).union(orders.where(F.col("order_id") == moved))}
    for name in merging.CHILDREN:
        first[name] = tables[name].join(ids, "order_id", "left_anti").select(tables[name].columns)
        delivery[name] = tables[name].join(ids, "order_id", "left_semi").select(tables[name].columns)
    merged, whole = str(tmp_path / "merged"), str(tmp_path / "whole")
    refresh_from(first, merged)
    refresh_from(tables, whole)
    months = lambda: set(glob.glob(f"{merged}/gold/fact_orders/*/*/*.parquet"))
    before, run = months(), datetime(2024, 2, 1, tzinfo=timezone.utc)
    for name in ("clear_months", "_add_rows", "write_gold"):
        with monkeypatch.context() as patch:
            patch.setattr(merging, name, stop)
            with pytest.raises(RuntimeError):
                merging.merge_delivery(delivery, merged, run)
    found = {str(r[0]): tuple(r)[1:] for r in merging.merge_delivery(delivery, merged, run).collect()}
    after = months()
    assert found.pop("2023-12-01") == (ids.count(), 0) and list(found.values()) == [(0, 1)]
    assert len(before - after) == 2
    for name in BATCH_SOURCES:
        got, want = (read_silver(spark, folder, name) for folder in (merged, whole))
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    for name in GOLD_TABLES:
        got, want = (spark.read.parquet(f"{folder}/gold/{name}").drop("_transformed_at") for folder in (merged, whole))
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    merging.merge_delivery(delivery, merged, run)
    assert months() == after


def test_a_new_version_writes_its_fact_once(spark, sf001, tmp_path):
    versions.refresh_version(load_sources(spark, sf001, BATCH_SOURCES), str(tmp_path))
    written = {path.removeprefix(f"{tmp_path}/").split("/purchase_year")[0] for path in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True) if "fact_orders" in path}
    assert written == {"versions/fact_orders/version=1"}
