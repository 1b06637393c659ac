"""Which tables each written table was made from, with the rows of both, to trace wrong numbers.

A rebuild writes its tables through a :class:`TableLog`, which observes the rows of each while
they are written.  Only tables that were written have lineage, so a run that its checks stop
leaves the lineage of bronze and silver alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from bazaar.plans.inputs import DEFAULT_RUN_TIME, FACT_SOURCES
from bazaar.plans.lakehouse import GOLD_CATALOG_REGISTER_SQL, SILVER_DEDUP_SQL
from bazaar.plans.refresh import refresh_from
from bazaar.session import fresh_folder
from bazaar.sources.load import load_sources
from bazaar.sources.schemas import BATCH_SOURCES
from bazaar.sources.sinks import append_table, write_table

GOLD_MADE_FROM = {
    "gold.fact_orders": tuple(f"silver.{name}" for name in FACT_SOURCES),
    "gold.daily_sales_kpis": ("gold.fact_orders",),
    "gold.seller_performance": ("silver.order_items", "silver.sellers", "silver.order_reviews"),
    "gold.customer_rfm": ("gold.fact_orders",),
}
LINEAGE = "target_table string, source_table string, source_rows long, target_rows long, run_time timestamp"


def made_from(table: str) -> tuple[str, ...]:
    """The tables, named layer.name, that a table of the warehouse is made from."""
    layer, name = table.split(".")
    below = {"bronze": "source", "silver": "bronze"}
    return (f"{below[layer]}.{name}",) if layer in below else GOLD_MADE_FROM[table]


class TableLog:
    """Writes tables and remembers how many rows each got."""

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
        """Write a table to ``.../<layer>/<name>``."""
        written = Observation()
        write_table(df, path, partition_by, written=written, gather=gather)
        layer, name = path.split("/")[-2:]
        self.rows[f"{layer}.{name}"] = written.get["rows"]
        if layer == "bronze":  # every source row is kept there
            self.rows[f"source.{name}"] = written.get["rows"]

    def lineage(self) -> list[tuple[str, str, int | None, int]]:
        """A row for each written table and table it is made from."""
        targets = [t for t in sorted(self.rows) if not t.startswith("source.")]
        return [(t, s, self.rows.get(s), self.rows[t]) for t in targets for s in made_from(t)]


def traced_refresh(tables: Mapping[str, DataFrame], warehouse: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The full rebuild, with its lineage appended to ``{warehouse}/lineage``, also if it fails."""
    spark, log = tables["shop_orders"].sparkSession, TableLog()
    try:
        return refresh_from(tables, warehouse, run_time, log.write)
    finally:
        found = spark.createDataFrame([(*row, run_time) for row in log.lineage()], LINEAGE)
        append_table(found.coalesce(1), f"{warehouse}/lineage")


def refresh_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild a fresh warehouse; which tables were made from which, with their rows."""
    warehouse = fresh_folder(spark, "warehouse")
    traced_refresh(load_sources(spark, root, BATCH_SOURCES), warehouse)
    return spark.read.schema(LINEAGE).parquet(f"{warehouse}/lineage").drop("run_time")


def _sql() -> str:
    targets = [f"{layer}.{name}" for layer in ("bronze", "silver") for name in BATCH_SOURCES] + list(GOLD_MADE_FROM)
    pairs = ", ".join(f"('{t}', '{s}')" for t in targets for s in made_from(t))
    return f"""WITH kept AS ({SILVER_DEDUP_SQL}), gold AS ({GOLD_CATALOG_REGISTER_SQL}),
n AS (SELECT 'source.' || table_name AS t, bronze_rows AS n FROM kept
      UNION ALL SELECT 'bronze.' || table_name, bronze_rows FROM kept
      UNION ALL SELECT 'silver.' || table_name, silver_rows FROM kept
      UNION ALL SELECT 'gold.' || table_name, row_count FROM gold)
SELECT p.target AS target_table, p.source AS source_table, s.n AS source_rows, t.n AS target_rows
FROM (VALUES {pairs}) p(target, source) JOIN n s ON s.t = p.source JOIN n t ON t.t = p.target"""


REFRESH_LINEAGE_SQL = _sql()
