"""CSV files are read in small byte ranges, also where records and quotes cross their borders."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from bazaar.sources.load import read_csv, write_parsed_csv

SCHEMA = StructType([StructField("id", IntegerType()), StructField("note", StringType()), StructField("size", IntegerType())])


@pytest.fixture
def small_ranges(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path, rows):
    field = lambda v: "" if v is None else str(v) if isinstance(v, int) else '"' + v.replace('"', '""') + '"'
    path.write_text("id,note, SIZE\n" + "".join(",".join(map(field, row)) + "\n" for row in rows), newline="")


def test_records_survive_any_cut(small_ranges, tmp_path):
    rng = random.Random(7)
    note = lambda: "".join(rng.choices(['"', "\n", "\r\n", ",", " ", "é", "word", "😀"], k=rng.randint(0, 12)))
    rows = [(i, rng.choice([None, "", note(), note()]), rng.choice([None, i])) for i in range(120)] + [(120, "a\nlong one\n" * 60, 1), (121, "\n", None)]
    (tmp_path / "t.csv").mkdir()
    write(tmp_path / "t.csv" / "a.csv", rows[:70])
    write(tmp_path / "t.csv" / "b.csv", rows[70:])
    found = read_csv(small_ranges, str(tmp_path / "t.csv"), SCHEMA)
    assert sorted(map(tuple, found.collect())) == rows and found.columns == ["id", "note", "size"]
    assert found.rdd.getNumPartitions() > 20


def test_values_that_do_not_fit_are_counted(spark, tmp_path):
    write(tmp_path / "t.csv", [(1, "x", 5), (2, None, "n/a"), (3, "", ""), (4, "7", None)])
    counts = write_parsed_csv(spark, str(tmp_path / "t.csv"), SCHEMA, str(tmp_path / "typed"))
    assert {tuple(r) for r in counts.collect()} == {("id", 4, 4, 0), ("note", 4, 3, 0), ("size", 4, 1, 2)}
    assert {r["size"] for r in spark.read.parquet(str(tmp_path / "typed")).collect()} == {5, None}


def test_a_file_with_only_a_header_has_no_rows(spark, tmp_path):
    write(tmp_path / "t.csv", [])
    assert read_csv(spark, str(tmp_path / "t.csv"), SCHEMA).count() == 0
