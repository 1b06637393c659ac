"""Streaming jobs: results equal the batch definition whatever the batches, and a job
stopped and restarted from its checkpoint neither loses nor double counts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from bazaar.plans.inputs import DEFAULT_RUN_TIME
from bazaar.plans.marts import ORDER_FACT_SQL
from bazaar.streaming import jobs
from bazaar.streaming.order_fact import current_fact, fact_from_state, maintain_order_fact, order_rollup_stream, tagged_stream
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def split(root: str, table: str, parts: int, out: str, sort_by: str | None = None) -> list[str]:
    """Write a table as ``parts`` files (in ``sort_by`` order); returns their paths."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    if sort_by:
        t = t.sort_by(sort_by)
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        p = os.path.join(out, f"{table}-{i:02d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def staged(root: str, table: str, parts: int, sort_by: str | None):
    src = tempfile.mkdtemp(prefix="stream-src-")
    hold = tempfile.mkdtemp(prefix="stream-hold-")
    paths = split(root, table, parts, hold, sort_by)
    return src, paths


_arrivals = iter(range(1_700_000_000, 1_800_000_000, 10))


def feed_files(src: str, paths: list[str]) -> None:
    """Copy files into the stream folder as separate arrivals, in list order.

    File streams take files in modification-time order, so each copy gets its own,
    later time, as files landing one after another would.
    """
    for p in paths:
        target = os.path.join(src, os.path.basename(p))
        with open(p, "rb") as f, open(target, "wb") as g:
            g.write(f.read())
        t = next(_arrivals)
        os.utime(target, (t, t))


CASES = [
    ("status_stream_counts", jobs.status_counts, "status_changes", "received_at", jobs.STATUS_STREAM_COUNTS_SQL),
    ("status_stream_dedup", jobs.status_dedup, "status_changes", "received_at", jobs.STATUS_STREAM_DEDUP_SQL),
    ("status_stream_latest", jobs.status_latest, "status_changes", None, jobs.STATUS_STREAM_LATEST_SQL),
    ("order_stream_daily_counts", jobs.order_day_counts, "shop_orders", None, jobs.ORDER_STREAM_DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,table,order,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stream_restart_matches_batch(spark, request, scale, name, job, table, order, sql):
    sf001 = request.getfixturevalue(scale)
    src, paths = staged(sf001, table, 6, order)
    out = tempfile.mkdtemp(prefix="stream-out-")
    sink, cp = os.path.join(out, "table"), os.path.join(out, "checkpoint")
    feed_files(src, paths[:3])
    job(spark, src, sink, cp, files_per_batch=1).collect()
    feed_files(src, paths[3:])
    again = job(spark, src, sink, cp, files_per_batch=2)
    assert_same_rows(spark_rows(again), duck_rows(duck(sf001), sql))


def test_single_batch_matches_batch(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = jobs.status_counts(spark, sf001, os.path.join(out, "t"), os.path.join(out, "c"))
    assert_same_rows(spark_rows(got), duck_rows(duck(sf001), jobs.STATUS_STREAM_COUNTS_SQL))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_order_fact_stream_matches_batch_fact(spark, request, scale):
    from bazaar.plans.inputs import DEFAULT_RUN_TIME, raw

    sf001 = request.getfixturevalue(scale)

    src = tempfile.mkdtemp(prefix="stream-src-")
    hold = tempfile.mkdtemp(prefix="stream-hold-")
    groups = [split(sf001, t, 3, hold) for t in ("shop_orders", "order_items", "order_payments", "order_reviews")]
    out = tempfile.mkdtemp(prefix="stream-out-")
    customers = raw(spark, sf001, ("shop_customers",))["shop_customers"]
    for i in range(3):
        feed_files(src, [g[i] for g in groups])
        maintain_order_fact(
            spark, src, os.path.join(out, "wh"), os.path.join(out, "cp"), customers, DEFAULT_RUN_TIME, files_per_batch=2
        )
    got = current_fact(spark, os.path.join(out, "wh"))
    assert_same_rows(spark_rows(got), duck_rows(duck(sf001), ORDER_FACT_SQL))


def test_changed_orders_are_joined_to_buyers_only(spark, sf0001):
    customers = spark.read.parquet(f"{sf0001}/shop_customers.parquet")
    rollups = order_rollup_stream(tagged_stream(spark, sf0001))
    batch = spark.createDataFrame([], rollups.schema)
    plan = fact_from_state(batch, customers, DEFAULT_RUN_TIME)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") == 1
