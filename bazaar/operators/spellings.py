"""Cities under one spelling, and the words that tell poor reviews from good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import composed, one_spelling
from bazaar.operators.marts import with_scalar


def city_places(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every state and stored city name with the persons and sellers there, without repeats."""
    buyers = customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("stored"), F.lit("customer").alias("kind"), F.col("customer_unique_id").alias("id"))
    shops = sellers.select(F.col("seller_state").alias("state"), F.col("seller_city").alias("stored"), F.lit("seller").alias("kind"), F.col("seller_id").alias("id"))
    return buyers.unionByName(shops).distinct()


def city_lookup(places: DataFrame) -> DataFrame:
    """From every stored spelling to its city; NULL for names of white space only."""
    return places.select("stored").where("stored IS NOT NULL").distinct().select("stored", one_spelling(F.col("stored")).alias("city"))


def city_directory(places: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per state and city: distinct spellings, persons and sellers.

    A person or seller with several places counts in each.  NULL is a state and a city of its own.
    """
    named = places.join(lookup, "stored", "left")
    spelled = F.struct(F.lit("spelling").alias("kind"), F.col("stored").alias("id"))
    facts = named.select("state", "city", F.explode(F.array(F.struct("kind", "id"), spelled)).alias("_f")).distinct()
    count = lambda kind: F.count(F.when(F.col("_f.kind") == kind, F.col("_f.id")))
    return facts.groupBy("state", "city").agg(count("spelling").alias("spellings"), count("customer").alias("customers"), count("seller").alias("sellers"))


def review_words(reviews: DataFrame) -> DataFrame:
    """Per word, how many and what share of poor (below 3) and good (4 or more) comments have it.

    ``reviews`` holds distinct rows; those without a score or comment are left out.  A word is a
    longest run of letters in the lower-cased, composed comment and counts once a review.
    """
    poor, good = (F.col("review_score") < 3), (F.col("review_score") >= 4)
    judged = reviews.where((poor | good) & F.col("review_comment_message").isNotNull()).select(poor.alias("_poor"), "review_comment_message")
    totals = judged.agg(F.count_if("_poor").alias("_all_poor"), F.count_if(~F.col("_poor")).alias("_all_good"))
    found = F.regexp_extract_all(composed(F.lower("review_comment_message")), F.lit(r"\p{L}+"), 0)
    counted = judged.select("_poor", F.explode(F.array_distinct(found)).alias("word")).groupBy("word").agg(
        F.count_if("_poor").alias("poor_reviews"), F.count_if(~F.col("_poor")).alias("good_reviews")
    )
    return with_scalar(counted, totals).select(
        "word",
        "poor_reviews",
        "good_reviews",
        F.try_divide("poor_reviews", "_all_poor").alias("poor_share"),
        F.try_divide("good_reviews", "_all_good").alias("good_share"),
    )
