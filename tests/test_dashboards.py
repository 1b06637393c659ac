"""Dashboard tables: measures by every filter, one spelling a city, words of poor reviews."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from bazaar.functions.text import one_spelling
from bazaar.operators import spellings
from bazaar.operators.cube import measure_cube
from bazaar.operators.measures import measure
from bazaar.plans import dashboards as d
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (d.dashboard_cube, d.DASHBOARD_CUBE_SQL),
    (d.city_directory, d.CITY_DIRECTORY_SQL),
    (d.poor_review_words, d.POOR_REVIEW_WORDS_SQL),
]
MEASURES = ["revenue", "orders", "customers", "average_order_value", "on_time_delivery_rate", "average_review_score"]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql))


def test_cube_equals_each_grouping_alone(spark):
    """One person in two months and states, an order id used twice, and NULL as a value."""
    rows = [
        ("o1", "ann", "SP", "jan", 10.0, 1, 5.0),
        ("o2", "ann", "RJ", "feb", 20.0, 0, None),
        ("o2", "bob", "SP", "feb", 5.0, None, 3.5),
        ("o3", None, None, None, 1.0, 1, 4.0),
    ]
    fact = spark.createDataFrame(rows, "order_id string, customer_unique_id string, state string, month string, payment_value double, delivered_on_time int, review_score double")
    cube = measure_cube(fact, ("state", "month"))
    for by in ([], ["state"], ["month"], ["state", "month"]):
        others = ",".join(sorted({"state", "month"} - set(by)))
        got = cube.where(F.col("totals_over") == others).select(*by, *MEASURES)
        assert_same_rows(spark_rows(got), spark_rows(measure(fact, MEASURES, by)))
    assert measure_cube(fact.limit(0), ("state", "month")).count() == 0


def test_one_spelling_is_stable_and_joins_accents(spark):
    names = ["São Paulo", unicodedata.normalize("NFD", "SÃO  PAULO "), " são\tpaulo", "sao paulo", " \n", "", None]
    once = spark.createDataFrame([(n,) for n in names], "name string").select(one_spelling(F.col("name")).alias("name"))
    found = [r[0] for r in once.collect()]
    assert found == ["são paulo"] * 3 + ["sao paulo", None, None, None]
    assert [r[0] for r in once.select(one_spelling(F.col("name"))).collect()] == found


def test_review_words_equal_plain_python(spark):
    """Comments made up for the test."""
    rows = [
        (1, "Não chegou!\r\nnão CHEGOU"),
        (2, unicodedata.normalize("NFD", "não veio 2x")),
        (5, "chegou bem, a tempo"),
        (4, "😀"),
        (3, "chegou"),
        (None, "chegou"),
        (1, None),
        (0, ""),
    ]
    words = [(s, set(re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", m.lower())))) for s, m in rows if s is not None and s != 3 and m is not None]
    poor, good = ([w for s, w in words if (s < 3) is low] for low in (True, False))
    count = lambda word, sets: sum(word in w for w in sets)
    want = [(w, count(w, poor), count(w, good), count(w, poor) / len(poor), count(w, good) / len(good)) for w in set().union(*poor, *good)]
    reviews = spark.createDataFrame(rows, "review_score int, review_comment_message string")
    assert_same_rows(spark_rows(spellings.review_words(reviews)), want)
    only_good = spellings.review_words(reviews.where("review_score = 5"))
    assert {r["poor_share"] for r in only_good.collect()} == {None}
