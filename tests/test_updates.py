"""Order statuses merged in place, month bounds at the scan, slim de-duplication, checks by experiment."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from bazaar.operators import experiments as ex
from bazaar.operators.cleaning import drop_exact_duplicates
from bazaar.operators.marts import seller_performance
from bazaar.plans.incremental import fact_for_months
from bazaar.plans.inputs import FACT_SOURCES, raw, silver_fact, silver_tables
from bazaar.sources.sinks import write_table
from tests.test_plans import plan_of

NOW = datetime(2024, 1, 15, tzinfo=timezone.utc)


def test_mean_scores_are_rounded_from_exact_fractions(spark):
    """Five orders with a score of 4 and three with a mean of 13 / 3: in all 33 / 8, or 4.125."""
    scores = [(f"order {i}", score) for i in range(8) for score in ((4,) if i < 5 else (4, 4, 5))]
    items = spark.createDataFrame([(f"order {i}", "s", 1.0, 0.0) for i in range(8)], "order_id string, seller_id string, price double, freight_value double")
    sellers = spark.createDataFrame([("s", "c", "st")], "seller_id string, seller_city string, seller_state string")
    found = seller_performance(items, sellers, spark.createDataFrame(scores, "order_id string, review_score int"))
    assert found.first()["average_review_score"] == 4.13


def test_review_texts_are_not_shuffled(spark, sf0001):
    for line in plan_of(silver_fact(spark, sf0001)).splitlines():
        assert "review_comment" not in line or "Exchange" not in line and "HashAggregate" not in line


def test_left_out_columns_still_tell_rows_apart(spark):
    rows = [(1, "a", "bc"), (1, "ab", "c"), (1, "a", "bc"), (1, None, "c"), (1, "", "c"), (1, None, "c")]
    df = spark.createDataFrame(rows, "id int, x string, y string")
    slim = drop_exact_duplicates(df, leave_out=("x", "y"))
    assert slim.columns == ["id"] and slim.count() == df.distinct().count() == 4


def test_month_bounds_reach_the_scan(spark, sf0001):
    fact = fact_for_months(silver_tables(spark, sf0001, FACT_SOURCES), ["2022-12", "2023-02"], NOW)
    scans = [line for line in plan_of(fact).splitlines() if "FileScan" in line and "order_approved_at" in line]
    assert scans and all("GreaterThanOrEqual(order_purchase_timestamp" in line for line in scans)
    wanted = silver_fact(spark, sf0001).where("(purchase_year, purchase_month) IN ((2022, 12), (2023, 2))")
    assert fact.count() == wanted.count() > 0


def test_checks_of_two_experiments_equal_those_of_each(spark, sf0001):
    one = ex.experiment_assignments(silver_fact(spark, sf0001)).withColumn("experiment", F.lit("a"))
    other = one.where("payment_value < 100").withColumn("experiment", F.lit("b"))
    both, by = one.union(other), ("experiment",)
    checks = {
        "audit": lambda df, by=(): ex.exposure_audit(df, by=by),
        "balance": lambda df, by=(): ex.covariate_balance(df, by),
        "guardrails": lambda df, by=(): ex.guardrail_check(df, by=by),
        "size": lambda df, by=(): ex.sample_size_check(ex.arm_counts(df, by), by=by),
    }
    for check in checks.values():
        together = check(both, by)
        for name, alone in (("a", one), ("b", other)):
            got = together.where(F.col("experiment") == name).drop("experiment")
            rounded = lambda df: sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())
            assert rounded(got) == rounded(check(alone))


def test_repeated_rows_are_dropped_after_the_cut_to_months(spark, sf0001):
    months, delivered = ["2022-12", "2023-02"], raw(spark, sf0001, FACT_SOURCES)
    twice = {name: df.union(df) for name, df in delivered.items()}
    fact = fact_for_months(twice, months, NOW, repeats=True)
    wanted = fact_for_months(silver_tables(spark, sf0001, FACT_SOURCES), months, NOW)
    assert sorted(map(repr, fact.collect())) == sorted(map(repr, wanted.collect())) != []
