"""Lineage names what each written table was made from, and nothing that wasn't written."""

from __future__ import annotations

import pytest

from bazaar.operators.quality import QualityGateError
from bazaar.plans import lineage
from bazaar.session import fresh_folder
from bazaar.sources.load import load_sources
from bazaar.sources.schemas import BATCH_SOURCES
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def test_lineage_matches_sql(spark, sf001):
    assert_same_rows(spark_rows(lineage.refresh_lineage(spark, sf001)), duck_rows(duck(sf001), lineage.REFRESH_LINEAGE_SQL))


def test_stopped_run_has_no_gold_lineage(spark, odd):
    """Without buyers the checks stop the run; empty tables are written and counted too."""
    tables = load_sources(spark, odd, BATCH_SOURCES)
    warehouse = fresh_folder(spark, "traced")
    with pytest.raises(QualityGateError):
        lineage.traced_refresh({**tables, "shop_customers": tables["shop_customers"].limit(0)}, warehouse)
    found = {r.target_table: r for r in spark.read.parquet(f"{warehouse}/lineage").collect()}
    assert found.keys() == {f"{layer}.{name}" for layer in ("bronze", "silver") for name in BATCH_SOURCES}
    assert (found["silver.shop_customers"].source_rows, found["silver.shop_customers"].target_rows) == (0, 0)
    assert found["bronze.sellers"].run_time is not None
