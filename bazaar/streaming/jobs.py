"""Streaming jobs over a folder of raw table files, each into a fresh sink and checkpoint.

The functions process what is available, stop, and return the resulting table; run
again with new files in the folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans.inputs import DEFAULT_RUN_TIME, raw
from bazaar.plans.sql_parts import naive_utc
from bazaar.session import fresh_folder
from bazaar.streaming import feeds
from bazaar.streaming.order_fact import current_fact, maintain_order_fact

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, order_status string, changes long"
LATEST_SCHEMA = "order_id string, order_status string, changed_at timestamp, change_id long"
DAY_SCHEMA = "order_date date, order_status string, orders long"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def status_counts(spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch=None) -> DataFrame:
    feed = feeds.file_stream(spark, folder, "status_changes", files_per_batch)
    feeds.run_to_changelog(feeds.first_receipts_stream(feed), sink, checkpoint, "update")
    from pyspark.sql.types import _parse_datatype_string

    log = feeds.read_changelog(spark, sink, _parse_datatype_string(feeds.DEDUP_SCHEMA))
    return feeds.hourly_counts(feeds.current_first_receipts(log.drop("batch_id")), 72).select(
        "window_start", "window_end", "order_status", "changes"
    )


def status_dedup(spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch=None) -> DataFrame:
    feed = feeds.file_stream(spark, folder, "status_changes", files_per_batch)
    feeds.run_to_changelog(feeds.first_receipts_stream(feed), sink, checkpoint, "update")
    from pyspark.sql.types import _parse_datatype_string

    log = feeds.read_changelog(spark, sink, _parse_datatype_string(feeds.DEDUP_SCHEMA))
    return feeds.current_first_receipts(log.drop("batch_id"))


def status_latest(spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch=None) -> DataFrame:
    feed = feeds.file_stream(spark, folder, "status_changes", files_per_batch)
    feeds.run_to_changelog(feeds.latest_status_stream(feed), sink, checkpoint, "update")
    from pyspark.sql.types import _parse_datatype_string

    log = feeds.read_changelog(spark, sink, _parse_datatype_string(LATEST_SCHEMA))
    return feeds.latest_per_key(log, ["order_id"]).select("order_id", "order_status", "changed_at", "change_id")


def order_day_counts(spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch=None) -> DataFrame:
    orders = feeds.file_stream(spark, folder, "shop_orders", files_per_batch)
    feeds.run_to_changelog(feeds.order_day_counts_stream(orders), sink, checkpoint, "update")
    from pyspark.sql.types import _parse_datatype_string

    log = feeds.read_changelog(spark, sink, _parse_datatype_string(DAY_SCHEMA))
    return feeds.latest_per_key(log, ["order_date", "order_status"]).select("order_date", "order_status", "orders")


def status_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly status change counts by event time with a 72-hour lateness allowance."""
    return status_counts(spark, root, *_paths(spark, "status_counts"))


def status_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once copy of the status feed."""
    return status_dedup(spark, root, *_paths(spark, "status_dedup"))


def status_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Keyed table of each order's current status from the feed."""
    return status_latest(spark, root, *_paths(spark, "status_latest"))


def order_stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct order counts per purchase day and status."""
    return order_day_counts(spark, root, *_paths(spark, "order_day_counts"))


def order_stream_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order fact maintained from streams of orders, lines, payments and reviews."""
    base = fresh_folder(spark, "order_fact_stream")
    customers = raw(spark, root, ("shop_customers",))["shop_customers"]
    maintain_order_fact(spark, root, f"{base}/warehouse", f"{base}/checkpoint", customers, DEFAULT_RUN_TIME)
    return current_fact(spark, f"{base}/warehouse")


def _hour(col: str) -> str:
    return f"to_timestamp(floor(epoch({col}) / 3600) * 3600)"


_STATUS_STREAM_COUNTS_SQL = f"""WITH first AS (
  SELECT DISTINCT ON (change_id) change_id, lower(trim(order_status)) AS order_status, changed_at, received_at
  FROM status_changes ORDER BY change_id, received_at, changed_at, order_id, order_status),
r AS (SELECT *, {_hour('changed_at')} AS ws FROM first)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, order_status,
       CAST(COUNT(*) AS BIGINT) AS changes
FROM r WHERE received_at <= ws + INTERVAL 73 HOUR
GROUP BY ws, order_status"""

_STATUS_STREAM_DEDUP_SQL = """SELECT DISTINCT ON (change_id) change_id, order_id, order_status, changed_at, received_at
FROM status_changes ORDER BY change_id, received_at, changed_at, order_id, order_status"""

_STATUS_STREAM_LATEST_SQL = """SELECT DISTINCT ON (order_id) order_id, lower(trim(order_status)) AS order_status,
       changed_at, change_id
FROM status_changes ORDER BY order_id, changed_at DESC, change_id DESC"""

ORDER_STREAM_DAILY_COUNTS_SQL = """SELECT CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_date,
       order_status, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM shop_orders GROUP BY 1, 2"""

STATUS_STREAM_COUNTS_SQL = naive_utc(_STATUS_STREAM_COUNTS_SQL, ("window_start", "window_end"))
STATUS_STREAM_DEDUP_SQL = naive_utc(_STATUS_STREAM_DEDUP_SQL, ("changed_at", "received_at"))
STATUS_STREAM_LATEST_SQL = naive_utc(_STATUS_STREAM_LATEST_SQL, ("changed_at",))
