"""Repeated rows of stored tables: found by hashes, dropped once, with NULL equal to NULL."""

from __future__ import annotations

import pytest

from bazaar.operators import cleaning
from bazaar.operators.contracts import Contract, quarantine

ROWS = [("a", 0.0, 1), ("a", -0.0, 2), ("a", None, 3), ("a", None, 4), (None, 1.0, 5), (None, 1.0, 6), ("b", 1.0, 7), ("c", 2.0, 8), ("c", 3.0, 9)]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, "name string, value double, run_id long")


def test_only_repeated_rows_are_compared(table):
    once, others = cleaning.split_repeated(table, ["name", "value"])
    assert {r["run_id"] for r in once.collect()} == {7, 8, 9}
    assert {r["run_id"] for r in others.collect()} == {1, 2, 3, 4, 5, 6}


@pytest.mark.parametrize("most", [0, 10])
def test_stored_rows_are_kept_once(table, monkeypatch, most):
    monkeypatch.setattr(cleaning, "MOST_REPEATED", most)
    found = [(r["name"], r["value"]) for r in cleaning.distinct_stored(table).collect()]
    assert len(found) == 6 and set(found) == {r[:2] for r in ROWS}


@pytest.mark.parametrize("most", [0, 10])
def test_quarantine_splits_all_distinct_rows(table, monkeypatch, most):
    monkeypatch.setattr(cleaning, "MOST_REPEATED", most)
    clean, bad = quarantine(table.drop("run_id"), Contract("t", ("name",), ("value",)))
    assert [tuple(r) for r in clean.collect()] == [("b", 1.0)]
    reasons = {(r["name"], r["value"]): r["reasons"] for r in bad.collect()}
    both = ["duplicate_key", "null_required"]
    assert reasons == {("a", 0.0): both[:1], ("a", None): both, (None, 1.0): both[1:], ("c", 2.0): both[:1], ("c", 3.0): both[:1]}


@pytest.mark.parametrize("most", [0, 10])
def test_rows_are_split_by_the_keys_of_another_table(spark, table, monkeypatch, most):
    monkeypatch.setattr(cleaning, "MOST_REPEATED", most)
    keys = spark.createDataFrame([("a",), ("a",), ("x",), (None,)], "name string")
    found, others = cleaning.split_by_keys(table, keys, "name")
    assert sorted(r["run_id"] for r in found.collect()) == [1, 2, 3, 4]
    assert sorted(r["run_id"] for r in others.collect()) == [5, 6, 7, 8, 9]
