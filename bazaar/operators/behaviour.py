"""Customer and payment behaviour: repeat-purchase cohorts, payment mix, review answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import month_start, utc_date
from bazaar.functions.money import cents, cents_to_double, rounded_ratio
from bazaar.operators.cleaning import filter_status

_DAY_MICROS = 86_400_000_000


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def second_purchase(fact: DataFrame) -> DataFrame:
    """Per person with delivered purchases: the first purchase time and the next later one.

    Purchases are first reduced to the earliest and latest time per person and UTC day,
    so even a person with a huge share of all orders contributes at most one row per
    calendar day to the per-person step.
    """
    d = filter_status(fact, ("delivered",), ("customer_unique_id", "order_purchase_timestamp"))
    ts = "order_purchase_timestamp"
    days = d.groupBy("customer_unique_id", utc_date(ts).alias("_day")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    per = days.groupBy("customer_unique_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("_day", "_first", "_last"))), 1, 2).alias("_two")
    )
    head, nxt = F.get("_two", 0), F.get("_two", 1)
    second = F.when(head["_last"] > head["_first"], head["_last"]).otherwise(nxt["_first"])
    return per.select("customer_unique_id", head["_first"].alias("first_purchase"), second.alias("second_purchase"))


def cohort_retention(fact: DataFrame, horizons: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Per month of first delivered purchase: persons and the share buying again within
    each horizon (days after the first purchase, later purchases only)."""
    p = second_purchase(fact)
    gap = _micros("second_purchase") - _micros("first_purchase")
    aggs = [F.count(F.lit(1)).alias("customers")]
    for h in horizons:
        aggs.append(F.count(F.when(gap <= h * _DAY_MICROS, F.lit(1))).alias(f"repeat_{h}d"))
    g = p.groupBy(month_start("first_purchase").alias("cohort_month")).agg(*aggs)
    rates = [rounded_ratio(f"repeat_{h}d", "customers", 4).alias(f"repeat_{h}d_rate") for h in horizons]
    return g.select(
        "cohort_month",
        F.col("customers").cast("long"),
        *[F.col(f"repeat_{h}d").cast("long") for h in horizons],
        *rates,
    )


def order_months(orders: DataFrame) -> DataFrame:
    """One purchase month per order id (the earliest when order rows clash)."""
    return (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min(month_start("order_purchase_timestamp")).alias("month_start"))
    )


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, paid value, its share of the month
    and mean instalments.  Payments of unknown or undated orders are left out."""
    dated = payments.join(order_months(orders), "order_id")
    g = dated.groupBy("month_start", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(cents("payment_value")).alias("_paid"),
        F.avg("payment_installments").alias("average_installments"),
    )
    month = g.groupBy("month_start").agg(F.sum("_paid").alias("_month"))
    j = g.join(month, "month_start")
    return j.select(
        "month_start",
        "payment_type",
        F.col("payments").cast("long"),
        cents_to_double("_paid").alias("paid_value"),
        F.when(F.col("_month") != 0, F.col("_paid").cast("double") / F.col("_month").cast("double")).alias(
            "value_share"
        ),
        "average_installments",
    )


def review_response_times(reviews: DataFrame, order_states: DataFrame, within_hours: int = 48) -> DataFrame:
    """Per customer state and month of review creation: reviews, answered ones, mean hours
    to answer and the share answered within ``within_hours``.

    ``order_states`` holds one (order_id, customer_state) row per order.
    """
    r = reviews.filter(F.col("review_creation_date").isNotNull()).join(order_states, "order_id", "left")
    hours = (_micros("review_answer_timestamp") - _micros("review_creation_date")) / 3.6e9
    g = r.groupBy("customer_state", month_start("review_creation_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        F.avg(hours).alias("average_response_hours"),
        F.count(F.when(hours <= within_hours, F.lit(1))).alias("_fast"),
    )
    return g.select(
        "customer_state",
        "month_start",
        F.col("reviews").cast("long"),
        F.col("answered").cast("long"),
        "average_response_hours",
        rounded_ratio("_fast", "answered", 4).alias("answered_within_48h_rate"),
    )


def order_states(fact: DataFrame) -> DataFrame:
    """One customer state per order id (the smallest when buyer rows disagree; NULL last)."""
    return fact.groupBy("order_id").agg(
        F.min(F.struct(F.col("customer_state").isNull(), F.col("customer_state").alias("s")))["s"].alias(
            "customer_state"
        )
    )


def delivery_promise_accuracy(fact: DataFrame) -> DataFrame:
    """Per customer state and purchase month of delivered orders with both dates: how the
    delivery date compared with the estimate (slack = estimated date minus delivered date)."""
    d = filter_status(
        fact,
        ("delivered",),
        ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"),
    )
    slack = F.datediff(utc_date("order_estimated_delivery_date"), utc_date("order_delivered_customer_date"))
    g = d.groupBy("customer_state", month_start("order_purchase_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(slack).alias("_slack"),
        F.count(F.when(slack < 0, F.lit(1))).alias("_late"),
        F.count(F.when(slack > 7, F.lit(1))).alias("_early"),
    )
    return g.select(
        "customer_state",
        "month_start",
        F.col("orders").cast("long"),
        rounded_ratio("_slack", "orders", 2).alias("average_slack_days"),
        rounded_ratio("_late", "orders", 4).alias("late_share"),
        rounded_ratio("_early", "orders", 4).alias("over_a_week_early_share"),
    )


def seller_cohorts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month: active sellers, sellers in their first month, returning sellers,
    and the share of item revenue that new sellers brought."""
    lines = items.filter(F.col("seller_id").isNotNull()).join(order_months(orders), "order_id")
    monthly = lines.groupBy("seller_id", "month_start").agg(F.sum(cents("price")).alias("_rev"))
    first = monthly.groupBy("seller_id").agg(F.min("month_start").alias("_first"))
    tagged = monthly.join(first, "seller_id").withColumn("_new", F.col("month_start") == F.col("_first"))
    g = tagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.count(F.when(F.col("_new"), F.lit(1))).alias("new_sellers"),
        F.sum("_rev").alias("_all"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_rev"))), F.lit(0)).alias("_new_rev"),
    )
    return g.select(
        "month_start",
        F.col("active_sellers").cast("long"),
        F.col("new_sellers").cast("long"),
        (F.col("active_sellers") - F.col("new_sellers")).cast("long").alias("returning_sellers"),
        rounded_ratio("_new_rev", "_all", 4).alias("new_seller_revenue_share"),
    )


def seller_review_trend(items: DataFrame, reviews: DataFrame, least_orders: int = 30) -> DataFrame:
    """Per seller and month of review: scored orders, their mean score and share of poor ones.

    An order's score is the mean of its reviews of that month; below 3 it is poor.
    ``enough_reviews`` marks sellers with at least ``least_orders`` scored orders in all.
    """
    scored = reviews.filter(F.col("review_score").isNotNull() & F.col("review_creation_date").isNotNull())
    scores = scored.groupBy("order_id", month_start("review_creation_date").alias("month_start")).agg(
        F.avg("review_score").alias("_score")
    )
    sold = items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    trend = sold.join(scores, "order_id").groupBy("seller_id", "month_start").agg(
        F.count(F.lit(1)).alias("scored_orders"),
        F.avg("_score").alias("average_review_score"),
        F.avg((F.col("_score") < 3).cast("double")).alias("poor_review_rate"),
    )
    in_all = F.sum("scored_orders").over(Window.partitionBy("seller_id"))
    return trend.withColumn("enough_reviews", in_all >= least_orders)


def customer_value_curve(fact: DataFrame) -> DataFrame:
    """Per month of first delivered purchase and month since: what a person has paid so far, on average.

    Persons are reduced to one row per month and cohorts to one row, so windows and maps
    hold no more than the months of the data.
    """
    d = filter_status(fact, ("delivered",), ("customer_unique_id", "order_purchase_timestamp"))
    spent = d.groupBy("customer_unique_id", month_start("order_purchase_timestamp").alias("_month")).agg(
        F.sum(cents("payment_value")).alias("_paid")
    )
    number = lambda month: 12 * F.year(month) + F.month(month)
    first = F.min("_month").over(Window.partitionBy("customer_unique_id"))
    since = (number(F.col("_month")) - number(F.col("cohort_month"))).alias("_since")
    months = spent.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.sum("_paid").alias("_paid"), F.count(F.lit(1)).alias("_persons")
    )
    cohorts = months.groupBy("cohort_month").agg(
        F.sum(F.when(F.col("_since") == 0, F.col("_persons"))).alias("customers"),
        F.map_from_entries(F.collect_list(F.struct("_since", "_paid"))).alias("_by_month"),
        F.max(number(F.col("cohort_month")) + F.col("_since")).alias("_last"),
    )
    latest = F.max("_last").over(Window.partitionBy(F.lit(1)))
    span = F.sequence(F.lit(0), latest - number(F.col("cohort_month")))
    curve = cohorts.withColumn("_span", span).withColumn("months_since_first", F.explode("_span"))
    paid = F.coalesce(F.try_element_at("_by_month", F.col("months_since_first")), F.lit(0))
    so_far = F.sum(paid).over(Window.partitionBy("cohort_month").orderBy("months_since_first"))
    return curve.select(
        "cohort_month", "months_since_first", "customers", (cents_to_double(so_far) / F.col("customers")).alias("average_cumulative_value")
    )
