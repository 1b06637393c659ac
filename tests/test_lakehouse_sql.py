"""Lakehouse jobs against independent DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from bazaar.plans import lakehouse as lh
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("lite_refresh", lh.lite_refresh, lh.LITE_REFRESH_SQL),
    ("source_load", lh.source_load, lh.SOURCE_LOAD_SQL),
    ("silver_dedup", lh.silver_dedup, lh.SILVER_DEDUP_SQL),
    ("quality_checks", lh.quality_checks, lh.QUALITY_CHECKS_SQL),
    ("full_refresh", lh.full_refresh, lh.FULL_REFRESH_SQL),
    ("quality_gate", lh.quality_gate, lh.QUALITY_GATE_SQL),
    ("fact_partition_publish", lh.fact_partition_publish, lh.FACT_PARTITION_PUBLISH_SQL),
    ("run_ledger", lh.run_ledger, lh.RUN_LEDGER_SQL),
    ("partition_reconciliation", lh.partition_reconciliation, lh.PARTITION_RECONCILIATION_SQL),
    ("gold_catalog_register", lh.gold_catalog_register, lh.GOLD_CATALOG_REGISTER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck(sf001), sql))


@pytest.mark.parametrize(
    "name,job,sql",
    [c for c in CASES if c[0] in ("lite_refresh", "source_load", "silver_dedup", "quality_checks")],
    ids=lambda c: c if isinstance(c, str) else None,
)
def test_odd_tables(spark, odd, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck(odd), sql))
