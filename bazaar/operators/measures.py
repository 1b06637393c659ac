"""Business measures and analytical marts over the order fact.

Named measures are aggregate Columns evaluated at any grain by :func:`measure`; ``by``
and ``where`` play the role a BI tool's filter context plays.  Ratios with a zero or NULL
divisor are NULL, never 0, and NULL is not a customer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import month_start, utc_date
from bazaar.functions.money import cents, cents_to_double, rounded_ratio
from bazaar.operators.cleaning import date_bounds, filter_dates, filter_status
from bazaar.operators.marts import _SCORE_SCALE, scaled


def _ratio(num: Column, den: Column) -> Column:
    return F.when((den != 0) & den.isNotNull(), num.cast("double") / den.cast("double"))


def _revenue() -> Column:
    return cents_to_double(F.sum(cents("payment_value")))


MEASURES: dict[str, Callable[[], Column]] = {
    "revenue": _revenue,
    "orders": lambda: F.count_distinct("order_id").cast("long"),
    "customers": lambda: F.count_distinct("customer_unique_id").cast("long"),
    "average_order_value": lambda: _ratio(_revenue(), F.count_distinct("order_id")),
    "on_time_delivery_rate": lambda: F.avg("delivered_on_time"),
    "average_review_score": lambda: F.avg("review_score"),
    "freight_share": lambda: _ratio(
        F.sum(cents("freight_value")), F.sum(cents("item_revenue")) + F.sum(cents("freight_value"))
    ),
    "revenue_per_customer": lambda: _ratio(_revenue(), F.count_distinct("customer_unique_id")),
    "positive_review_rate": lambda: F.avg((F.col("review_score") >= 4).cast("int")),
}


def measure(fact: DataFrame, names: Sequence[str], by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Evaluate named measures at the grain ``by`` over the rows matching ``where``."""
    rows = fact if where is None else fact.filter(where)
    aggs = [MEASURES[n]().alias(n) for n in names]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def measures_by_state(fact: DataFrame) -> DataFrame:
    """All named measures per customer state over every order status."""
    return measure(fact, list(MEASURES), ("customer_state",)).select("customer_state", *MEASURES)


def calendar(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row per day from ``start`` to ``end`` of a one-row bounds frame."""
    days = bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias("calendar_date"))
    return days.select(
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        (F.weekday("calendar_date") + 1).alias("day_of_week"),
    )


def on_calendar(df: DataFrame, date_col: str, cols: Sequence[str] | None = None) -> DataFrame:
    """The calendar over the date range of ``df`` with its rows joined on ``date_col``.

    Every calendar day appears; days without rows carry NULLs.  The calendar has one row
    per day of the range, so its size follows the span of dates, not the data.
    """
    bounds = date_bounds(df, date_col)
    cal = calendar(bounds.filter(F.col("start").isNotNull()))
    keep = list(cols) if cols is not None else [c for c in df.columns if c != date_col]
    rows = df.filter(F.col(date_col).isNotNull()).select(F.col(date_col).alias("calendar_date"), *keep)
    return cal.join(rows, "calendar_date", "left")


def calendar_kpis(daily: DataFrame) -> DataFrame:
    """The calendar over the KPI date range with that day's orders and revenue."""
    joined = on_calendar(daily, "order_date", ["orders", "revenue"])
    return joined.select("calendar_date", "year", "month", "day_of_week", "orders", "revenue")


def month_spine(months: DataFrame, col: str = "month_start") -> DataFrame:
    """Every calendar month from the first to the last month present in ``months``."""
    b = months.agg(F.min(col).alias("_a"), F.max(col).alias("_b")).filter(F.col("_a").isNotNull())
    return b.select(F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias(col))


def with_previous_month(monthly: DataFrame, value_cols: Sequence[str], col: str = "month_start") -> DataFrame:
    """Attach each value of the calendar month before (NULL when that month has none).

    A self-join on ``add_months(month, -1)`` shifts the calendar, not the rows, so a gap
    month never borrows an older month's value.
    """
    prev = monthly.select(
        F.add_months(F.col(col), 1).alias(col), *[F.col(c).alias(f"previous_{c}") for c in value_cols]
    )
    return monthly.join(prev, col, "left")


def previous_month(fact: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """A named measure per purchase month (and ``by``) with its value one calendar month
    earlier; a month without orders has no value, and the next month's previous is NULL."""
    dated = fact.filter(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month_start", month_start("order_purchase_timestamp")
    )
    monthly = measure(dated, [name], (*by, "month_start"))
    prev = monthly.select(*by, F.add_months("month_start", 1).alias("month_start"), F.col(name).alias(f"previous_{name}"))
    keys = [*by, "month_start"]
    cond = [monthly[k].eqNullSafe(prev[k]) for k in keys]
    joined = monthly.join(prev, cond, "left").select(*[monthly[k] for k in keys], monthly[name], prev[f"previous_{name}"])
    return joined


def month_over_month(fact: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """``(current - previous) / previous`` of a named measure per month; NULL on a zero or
    missing previous value."""
    p = previous_month(fact, name, by)
    cur, prev = F.col(name), F.col(f"previous_{name}")
    return p.withColumn(
        f"{name}_mom", F.when(prev.isNotNull() & (prev != 0) & cur.isNotNull(), (cur - prev) / prev)
    )


def revenue_month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue of all purchases with the previous calendar month and the change."""
    dated = fact.filter(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month_start", month_start("order_purchase_timestamp")
    )
    monthly = dated.groupBy("month_start").agg(cents_to_double(F.sum(cents("payment_value"))).alias("revenue"))
    filled = month_spine(monthly).join(monthly, "month_start", "left")
    joined = with_previous_month(filled, ["revenue"])
    prev = F.col("previous_revenue")
    return joined.select(
        "month_start",
        "revenue",
        prev.alias("previous_month_revenue"),
        F.when(prev.isNotNull() & (prev != 0) & F.col("revenue").isNotNull(), (F.col("revenue") - prev) / prev).alias(
            "mom_change"
        ),
    )


def monthly_kpi_trend(fact: DataFrame) -> DataFrame:
    """Monthly KPIs of delivered orders with month-over-month changes, gaps filled."""
    d = filter_status(fact, ("delivered",), ("order_purchase_timestamp",)).withColumn(
        "month_start", month_start("order_purchase_timestamp")
    )
    m = d.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents("payment_value")).alias("_rev"),
        F.sum(cents("freight_value")).alias("_fr"),
        F.sum(cents("item_revenue")).alias("_it"),
        F.avg("delivered_on_time").alias("on_time_delivery_rate"),
    )
    filled = month_spine(m).join(m, "month_start", "left").withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    ).withColumn("revenue", cents_to_double("_rev"))
    j = with_previous_month(filled, ["revenue", "orders"])

    def change(cur: str, prev: str) -> Column:
        p = F.col(prev)
        return F.when(p.isNotNull() & (p != 0) & F.col(cur).isNotNull(), (F.col(cur) - p) / p)

    return j.select(
        "month_start",
        "orders",
        "revenue",
        _ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        _ratio(F.col("_fr"), F.col("_it") + F.col("_fr")).alias("freight_share"),
        "on_time_delivery_rate",
        change("revenue", "previous_revenue").alias("revenue_change"),
        change("orders", "previous_orders").alias("orders_change"),
    )


def kpi_summary(daily: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Headline numbers over a date range of daily KPIs (defaults: all dated rows).

    The on-time rate weights each day's rounded rate by all its orders, as dashboards do.
    """
    rows = filter_dates(daily, "order_date", start, end)
    rate_units = F.round(F.col("on_time_delivery_rate") * 10000.0, 0).cast("long")
    g = rows.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.sum(cents("revenue")).alias("_rev"),
        F.coalesce(F.sum(F.coalesce(rate_units, F.lit(0)) * F.col("orders")), F.lit(0)).alias("_ot"),
    )
    revenue = F.coalesce(cents_to_double("_rev"), F.lit(0.0))
    return g.select(
        "orders",
        revenue.alias("revenue"),
        F.when(F.col("orders") == 0, F.lit(0.0)).otherwise(revenue / F.col("orders")).alias("average_order_value"),
        F.when(F.col("orders") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_ot").cast("double") / (F.col("orders") * 10000.0))
        .alias("on_time_delivery_rate"),
    )


def order_level(fact: DataFrame) -> DataFrame:
    """One row per order id with its delivery flag, days and score.

    Fact rows repeated by customer fan-out share these order-level values.  When order
    rows clash on the id, the smallest values win, known values before NULL, so the
    choice is deterministic.
    """
    pick = F.struct(
        *[x for c in ("delivered_on_time", "delivery_days", "review_score") for x in (F.col(c).isNull(), F.col(c).alias(c))]
    )
    return fact.groupBy("order_id").agg(F.min(pick).alias("_o")).select(
        "order_id",
        F.col("_o.delivered_on_time").alias("delivered_on_time"),
        F.col("_o.delivery_days").alias("delivery_days"),
        F.col("_o.review_score").alias("review_score"),
    )


def seller_delays(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Per seller: late share of delivered orders and share of poor reviews."""
    pairs = items.filter(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    j = pairs.join(order_level(fact), "order_id")
    g = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivered_on_time").alias("delivered_orders"),
        F.count(F.when(F.col("delivered_on_time") == 0, F.lit(1))).alias("_late"),
        F.count("review_score").alias("reviewed_orders"),
        F.count(F.when(F.col("review_score") < 3, F.lit(1))).alias("_poor"),
        F.sum("delivery_days").alias("_dd"),
        F.count("delivery_days").alias("_dd_n"),
    )
    return g.select(
        "seller_id",
        F.col("orders").cast("long"),
        F.col("delivered_orders").cast("long"),
        rounded_ratio("_late", "delivered_orders", 4).alias("late_rate"),
        F.col("reviewed_orders").cast("long"),
        rounded_ratio("_poor", "reviewed_orders", 4).alias("poor_review_rate"),
        rounded_ratio("_dd", "_dd_n", 2).alias("average_delivery_days"),
    )


def delivery_by_state_month(fact: DataFrame) -> DataFrame:
    """Delivered orders per customer state and purchase month: volume, on-time, days, score."""
    d = filter_status(fact, ("delivered",), ("order_purchase_timestamp",))
    g = d.groupBy("customer_state", month_start("order_purchase_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivered_on_time").alias("_ot"),
        F.count("delivered_on_time").alias("_ot_n"),
        F.sum("delivery_days").alias("_dd"),
        F.count("delivery_days").alias("_dd_n"),
        F.sum(scaled("review_score")).alias("_rs"),
        F.count("review_score").alias("_rs_n"),
    )
    return g.select(
        "customer_state",
        "month_start",
        F.col("orders").cast("long"),
        rounded_ratio("_ot", "_ot_n", 4).alias("on_time_delivery_rate"),
        rounded_ratio("_dd", "_dd_n", 2).alias("average_delivery_days"),
        rounded_ratio(F.col("_rs"), F.col("_rs_n") * _SCORE_SCALE, 2).alias("average_review_score"),
    )


def categorize(items: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """Lines summed per (product, order) with their category: English name, else the
    local name, else NULL.

    Summing first collapses a product repeated within an order before the product
    dimension is joined, so a bestseller brings fewer rows to that join.
    """
    per_product = items.groupBy("product_id", "order_id").agg(
        F.sum(cents("price")).alias("_cents"), F.count(F.lit(1)).alias("_lines")
    )
    p = products.select("product_id", "product_category_name").dropDuplicates(["product_id"])
    n = names.select("product_category_name", "product_category_name_english").dropDuplicates(
        ["product_category_name"]
    )
    lines = per_product.join(p, "product_id", "left").join(n, "product_category_name", "left")
    return lines.select(
        "order_id",
        F.coalesce(F.col("product_category_name_english"), F.col("product_category_name")).alias("category"),
        "_cents",
        "_lines",
    )


def category_performance(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue, orders, lines, late rate and review score per category.

    ``lines`` comes from :func:`categorize`.
    """
    per_order = lines.groupBy("category", "order_id").agg(
        F.sum("_cents").alias("_cents"), F.sum("_lines").alias("_lines")
    )
    j = per_order.join(order_level(fact), "order_id", "left")
    g = j.groupBy("category").agg(
        F.sum("_cents").alias("_rev"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.count(F.when(F.col("delivered_on_time") == 0, F.lit(1))).alias("_late"),
        F.count("delivered_on_time").alias("_flagged"),
        F.sum(scaled("review_score")).alias("_rs"),
        F.count("review_score").alias("_rs_n"),
    )
    return g.select(
        "category",
        cents_to_double("_rev").alias("item_revenue"),
        F.col("orders").cast("long"),
        F.col("lines").cast("long"),
        rounded_ratio("_late", "_flagged", 4).alias("late_rate"),
        rounded_ratio(F.col("_rs"), F.col("_rs_n") * _SCORE_SCALE, 2).alias("average_review_score"),
    )


def category_growth(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly item revenue per category with the previous calendar month and the growth.

    ``lines`` comes from :func:`categorize`.
    """
    months = (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min(month_start("order_purchase_timestamp")).alias("month_start"))
    )
    dated = lines.join(months, "order_id")
    m = dated.groupBy("category", "month_start").agg(F.sum("_cents").alias("_rev"))
    spans = m.groupBy("category").agg(F.min("month_start").alias("_a"), F.max("month_start").alias("_b"))
    spine = spans.select("category", F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("month_start"))
    filled = _null_safe_left(spine, m)
    prev = filled.select(
        "category", F.add_months("month_start", 1).alias("month_start"), F.col("_rev").alias("_prev")
    )
    j = _null_safe_left(filled, prev)
    rev, p = F.col("_rev"), F.col("_prev")
    return j.select(
        "category",
        "month_start",
        cents_to_double(rev).alias("item_revenue"),
        cents_to_double(p).alias("previous_revenue"),
        F.when(rev.isNotNull() & p.isNotNull() & (p != 0), (rev - p).cast("double") / p.cast("double")).alias(
            "growth"
        ),
    )


def _null_safe_left(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on (category, month_start) where a NULL category matches a NULL category."""
    r = right.withColumnRenamed("category", "_rc").withColumnRenamed("month_start", "_rm")
    cond = left["category"].eqNullSafe(r["_rc"]) & (left["month_start"] == r["_rm"])
    return left.join(r, cond, "left").drop("_rc", "_rm")


def approx_daily_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per purchase day of delivered orders."""
    d = filter_status(fact, ("delivered",))
    return d.groupBy(utc_date("order_purchase_timestamp").alias("order_date")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_customers")
    )


def approx_delivery_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state (delivered orders)."""
    d = filter_status(fact, ("delivered",), ("delivery_days",))
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "customer_state",
        F.col("orders").cast("long"),
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def slice_fact(
    fact: DataFrame,
    start: date | None = None,
    end: date | None = None,
    customer_states: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    seller_states: Sequence[str] | None = None,
    seller_orders: DataFrame | None = None,
    segments: Sequence[str] | None = None,
    segment_of: DataFrame | None = None,
    variants: Sequence[str] | None = None,
    variant_of: DataFrame | None = None,
) -> DataFrame:
    """Fact rows meeting every given filter, never duplicated.

    Filters on other tables are semi joins: ``seller_orders`` holds (order_id,
    seller_state) pairs, ``segment_of`` (customer_unique_id, segment), ``variant_of``
    (order_id, variant).  A filter without its table is an error.
    """
    for name, wanted, lookup in (
        ("seller_orders", seller_states, seller_orders),
        ("segment_of", segments, segment_of),
        ("variant_of", variants, variant_of),
    ):
        if wanted is not None and lookup is None:
            raise ValueError(f"this filter needs the table {name}")
    rows = fact
    if start is not None or end is not None:
        d = utc_date("order_purchase_timestamp")
        cond = d.isNotNull()
        if start is not None:
            cond = cond & (d >= F.lit(start))
        if end is not None:
            cond = cond & (d <= F.lit(end))
        rows = rows.filter(cond)
    if customer_states is not None:
        rows = rows.filter(F.col("customer_state").isin(list(customer_states)))
    if statuses is not None:
        rows = rows.filter(F.col("order_status").isin(list(statuses)))
    if seller_states is not None:
        keys = seller_orders.filter(F.col("seller_state").isin(list(seller_states))).select("order_id")
        rows = rows.join(keys, "order_id", "left_semi")
    if segments is not None:
        keys = segment_of.filter(F.col("segment").isin(list(segments))).select("customer_unique_id")
        rows = rows.join(keys, "customer_unique_id", "left_semi")
    if variants is not None:
        keys = variant_of.filter(F.col("variant").isin(list(variants))).select("order_id")
        rows = rows.join(keys, "order_id", "left_semi")
    return rows


__all__ = [
    "MEASURES",
    "approx_daily_customers",
    "approx_delivery_quantiles",
    "calendar",
    "calendar_kpis",
    "categorize",
    "category_growth",
    "category_performance",
    "delivery_by_state_month",
    "kpi_summary",
    "measure",
    "measures_by_state",
    "monthly_kpi_trend",
    "order_level",
    "revenue_month_over_month",
    "seller_delays",
    "slice_fact",
]
