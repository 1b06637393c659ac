"""Jobs fail where an input is missing, and streams read everything that is there."""

from __future__ import annotations

import pytest

from bazaar.operators import experiments, measures
from bazaar.streaming import feeds

ARMS = "order_id string, variant string, converted int, order_value_guardrail double, delivery_days_guardrail double"


@pytest.mark.parametrize("rows", [[], [("a", "control", 1, 2.0, 3.0)]])
def test_experiments_need_both_arms(spark, rows):
    assigned = spark.createDataFrame(rows, ARMS)
    counts = experiments.arm_counts(assigned)
    for job in (experiments.variant_summary(assigned), experiments.guardrails(counts), experiments.sample_size_check(counts)):
        with pytest.raises(Exception, match="both of its arms"):
            job.collect()


def test_a_slice_filter_needs_its_table(spark):
    with pytest.raises(ValueError, match="segment_of"):
        measures.slice_fact(spark.range(1), segments=["Champions"])


def _appended(spark, folder: str, out: str):
    stream = feeds.first_receipts_stream(feeds.file_stream(spark, folder, "status_changes"))
    feeds.run_to_changelog(stream, f"{out}/log", f"{out}/state")
    return spark.read.parquet(f"{out}/log")


def test_streams_read_folders_of_part_files_and_append_repeats_once(spark, sf0001, tmp_path):
    changes = spark.read.parquet(f"{sf0001}/status_changes.parquet")
    changes.repartition(3).write.parquet(f"{tmp_path}/in/status_changes.parquet")
    ids = changes.select("change_id").distinct().count()
    assert _appended(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == ids
    changes.write.parquet(f"{tmp_path}/in/status_changes-later.parquet")
    assert _appended(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == ids
