"""Rules for any table, and marts that are published only if they pass."""

from __future__ import annotations

import pytest

from bazaar.operators.quality import QualityGateError
from bazaar.operators.table_checks import TableRules, check_table
from bazaar.plans import gating
from bazaar.plans.versions import current_version, read_version
from bazaar.session import fresh_folder
from bazaar.sources.sinks import read_json
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def test_mart_gate_matches_sql(spark, sf001):
    assert_same_rows(spark_rows(gating.mart_gate(spark, sf001)), duck_rows(duck(sf001), gating.MART_GATE_SQL))


def test_rules_count_what_breaks_them(spark):
    table = spark.createDataFrame([("a", 1.0), ("a", -1.0), (None, None), (None, 2.0), ("b", 3.0)], "id string, paid double")
    wanted = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "id string")
    rules = TableRules(("id",), ("paid",), {"paid": 0.2, "id": 0.1}, "id")
    assert [(r.name, r.status, r.observed) for r in check_table(table, rules, wanted).collect()] == [
        ("row_count", "PASS", 5.0),
        ("duplicate_key_rate", "FAIL", 0.4),
        ("negative_amount_rate", "FAIL", 0.2),
        ("missing_paid_rate", "PASS", 0.2),
        ("missing_id_rate", "FAIL", 0.4),
        ("missing_group_rate", "FAIL", 0.5),
    ]
    empty = check_table(table.limit(0), TableRules(("id",), ("paid",))).collect()
    assert [(r.status, r.observed) for r in empty] == [("FAIL", 0.0), ("PASS", 0.0), ("PASS", 0.0)]
    with pytest.raises(ValueError):
        check_table(table, TableRules(("id",)), wanted)


def test_bad_mart_is_named_and_readers_keep_the_old_ones(spark):
    rules = {"one": TableRules(("id",), ("paid",)), "two": TableRules(("id",), group="id")}
    make = lambda *rows: spark.createDataFrame(rows, "id int, paid double")
    groups, folder = {"two": make((1, 0.0), (2, 0.0)).select("id")}, fresh_folder(spark, "gated")
    good = {"one": make((1, 5.0)), "two": make((1, 1.0), (2, 1.0))}
    assert {r.status for r in gating.publish_checked(good, groups, folder, rules=rules).collect()} == {"PASS"}
    bad = {"one": make((1, 6.0), (1, -1.0)), "two": make((1, 2.0))}
    with pytest.raises(QualityGateError) as error:
        gating.publish_checked(bad, groups, folder, rules=rules)
    assert error.value.failed == ["one.duplicate_key_rate", "one.negative_amount_rate", "two.missing_group_rate"]
    assert read_json(spark, f"{folder}/reports/*-2", gating.REPORT).where("status = 'FAIL'").count() == 3
    assert current_version(spark, folder) == 1
    assert [tuple(r) for r in read_version(spark, folder, "one").collect()] == [(1, 5.0)]
    gating.publish_checked({**good, "one": make((7, 7.0))}, groups, folder, rules=rules)
    assert [tuple(r) for r in read_version(spark, folder, "one").collect()] == [(7, 7.0)]
