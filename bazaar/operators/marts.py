"""Gold marts over the order fact: daily KPIs, sellers, customer RFM and their relatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from bazaar.functions.dates import utc_date
from bazaar.functions.ids import plain_id
from bazaar.functions.money import cents, cents_to_double, rounded_money_mean, rounded_ratio
from bazaar.operators.cleaning import filter_status
from bazaar.operators.ranking import TileSpec, add_tiles
from bazaar.operators.rollups import review_rollup, seller_order_rollup

# Means of whole scores are turned into integers by this factor before they are added up, so
# that sums don't depend on order.  Every number up to 16 divides it: the mean of that many
# reviews an order is exact.
_SCORE_SCALE = 720_720


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate (a global ``agg`` without grouping) has exactly one row, so it is
    broadcast and joined on a constant key: no shuffle of ``df`` and no row multiplication.
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def scaled(c: Column | str, scale: int = _SCORE_SCALE) -> Column:
    """A double as an integer count of ``1/scale`` units."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * float(scale), 0).cast("long")


def daily_kpis(fact: DataFrame, statuses: tuple[str, ...] = ("delivered",)) -> DataFrame:
    """Per UTC purchase date of delivered orders: volumes, money, rates and means.

    Money is summed exactly in cents; rates are rounded half up to 4 places, the rest to 2.
    Rows without a purchase time form one row with a NULL date.
    """
    d = filter_status(fact, statuses)
    g = d.groupBy(utc_date("order_purchase_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum(cents("payment_value")).alias("_rev"),
        F.count("payment_value").alias("_rev_n"),
        F.sum(cents("freight_value")).alias("_fr"),
        F.sum(cents("item_revenue")).alias("_it"),
        F.sum("delivered_on_time").alias("_ot"),
        F.count("delivered_on_time").alias("_ot_n"),
        F.sum("delivery_days").alias("_dd"),
        F.count("delivery_days").alias("_dd_n"),
        F.sum(scaled("review_score")).alias("_rs"),
        F.count("review_score").alias("_rs_n"),
    )
    return g.select(
        "order_date",
        F.col("orders").cast("long").alias("orders"),
        F.col("customers").cast("long").alias("customers"),
        cents_to_double("_rev").alias("revenue"),
        rounded_money_mean("_rev", "_rev_n").alias("average_order_value"),
        cents_to_double("_fr").alias("freight_revenue"),
        rounded_ratio(F.col("_fr"), F.col("_it") + F.col("_fr"), 4).alias("freight_share"),
        rounded_ratio("_ot", "_ot_n", 4).alias("on_time_delivery_rate"),
        rounded_ratio("_dd", "_dd_n", 2).alias("average_delivery_days"),
        rounded_ratio(F.col("_rs"), F.col("_rs_n") * _SCORE_SCALE, 2).alias("average_review_score"),
    )


LITE_KPI_COLUMNS = (
    "order_date",
    "orders",
    "customers",
    "revenue",
    "average_order_value",
    "on_time_delivery_rate",
    "average_delivery_days",
    "average_review_score",
)


def lite_daily_kpis(fact: DataFrame) -> DataFrame:
    """The lite rebuild's eight KPI columns (no freight revenue or share)."""
    return daily_kpis(fact).select(*LITE_KPI_COLUMNS)


def kpi_extract(daily: DataFrame) -> DataFrame:
    """Dashboard extract: all KPI columns but freight revenue, by date, NULL date last."""
    return daily.select(
        "order_date",
        "orders",
        "customers",
        "revenue",
        "average_order_value",
        "freight_share",
        "on_time_delivery_rate",
        "average_delivery_days",
        "average_review_score",
    ).orderBy(F.col("order_date").asc_nulls_last())


def _seller_places(sellers: DataFrame) -> DataFrame:
    """Distinct (seller, city, state) places with how many seller rows carry each."""
    return sellers.groupBy("seller_id", "seller_city", "seller_state").agg(F.count(F.lit(1)).alias("_copies"))


def seller_performance(items: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and stored place: distinct orders, item revenue, freight, mean order score.

    Lines are first summed per (seller, order), so each order's review score counts once
    per seller.  Everything is aggregated to one row per seller before the seller rows
    are attached, so a seller holding a large share of all lines never meets the
    dimension as a hot join key.  A seller row repeated with the same place multiplies
    the sums, as a plain join would.
    """
    pairs = seller_order_rollup(items).join(review_rollup(reviews), "order_id", "left")
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_cents").alias("_it"),
        F.sum("freight_cents").alias("_fr"),
        F.sum(scaled("review_score")).alias("_rs"),
        F.count("review_score").alias("_rs_n"),
    )
    placed = per_seller.join(_seller_places(sellers), "seller_id", "left")
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    return placed.select(
        "seller_id",
        "seller_city",
        "seller_state",
        F.col("orders").cast("long").alias("orders"),
        cents_to_double(F.col("_it") * copies).alias("item_revenue"),
        cents_to_double(F.col("_fr") * copies).alias("freight_value"),
        rounded_ratio(F.col("_rs"), F.col("_rs_n") * _SCORE_SCALE, 2).alias("average_review_score"),
    )


def seller_performance_unrounded(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Seller groups with their exact item revenue in cents (for reconciliation)."""
    per_seller = seller_order_rollup(items).groupBy("seller_id").agg(F.sum("item_cents").alias("_it"))
    placed = per_seller.join(_seller_places(sellers), "seller_id", "left")
    return placed.select(
        "seller_id",
        "seller_city",
        "seller_state",
        (F.col("_it") * F.coalesce(F.col("_copies"), F.lit(1))).alias("item_cents"),
    )


def top_sellers(sellers_mart: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the highest item revenue, ranked 1..k (ties by id and place)."""
    order = [
        F.col("item_revenue").desc_nulls_last(),
        F.col("seller_id").asc_nulls_first(),
        F.col("seller_city").asc_nulls_first(),
        F.col("seller_state").asc_nulls_first(),
    ]
    top = sellers_mart.orderBy(*order).limit(k)
    # the window runs over at most k rows
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "seller_id",
        "seller_city",
        "seller_state",
        "item_revenue",
        "average_review_score",
    )


def rfm_metrics(fact: DataFrame, unique_orders: bool = False) -> DataFrame:
    """Per person with delivered orders: recency to the anchor, distinct orders, money.

    The anchor is the latest delivered purchase, counting orders without a customer.
    ``monetary_cents`` carries the exact sum used for ranking.  Where no order is in the fact
    twice, ``unique_orders`` counts them without shuffling their ids.
    """
    delivered = filter_status(fact, ("delivered",))
    anchor = delivered.agg(F.max("order_purchase_timestamp").alias("_anchor"))
    per = (
        delivered.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("_last"),
            (F.count if unique_orders else F.count_distinct)("order_id").alias("frequency"),
            F.sum(cents("payment_value")).alias("monetary_cents"),
        )
    )
    return with_scalar(per, anchor).select(
        "customer_unique_id",
        F.datediff(utc_date("_anchor"), utc_date("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        cents_to_double("monetary_cents").alias("monetary_value"),
        "monetary_cents",
    )


def rfm_segment(r: Column | str, f: Column | str) -> Column:
    """Segment from recency and frequency scores; the first matching rule wins."""
    rc = F.col(r) if isinstance(r, str) else r
    fc = F.col(f) if isinstance(f, str) else f
    return (
        F.when((rc >= 4) & (fc >= 4), "Champions")
        .when((rc >= 3) & (fc >= 3), "Loyal")
        .when((rc >= 4) & (fc <= 2), "Promising")
        .when((rc <= 2) & (fc >= 3), "At Risk")
        .otherwise("Needs Attention")
    )


RFM_COLUMNS = (
    "customer_unique_id",
    "recency_days",
    "frequency",
    "monetary_value",
    "r_score",
    "f_score",
    "m_score",
    "rfm_code",
    "segment",
)


def customer_rfm(fact: DataFrame, recent_is_best: bool = True, n: int = 5, unique_orders: bool = False) -> DataFrame:
    """RFM scores and segment per person.

    Each score is an exact equal-count bucket with ties broken by ``customer_unique_id``.
    With ``recent_is_best`` the most recent buyers get ``r_score`` 5; without it the
    recency bucket is taken in descending order and inverted, so the stalest buyers get 5.
    """
    metrics = rfm_metrics(fact, unique_orders).drop("monetary_value")
    specs = [
        TileSpec("_r", "recency_days", ascending=False),
        TileSpec("f_score", "frequency", ascending=True),
        TileSpec("m_score", "monetary_cents", ascending=True),
    ]
    person = "customer_unique_id"
    packed = isinstance(metrics.schema[person].dataType, BinaryType)
    tiled = add_tiles(metrics, specs, plain_id(person) if packed else person, n)
    r = F.col("_r") if recent_is_best else (F.lit(n + 1) - F.col("_r"))
    scored = tiled.withColumns({"r_score": r.cast("int"), "monetary_value": cents_to_double("monetary_cents")})
    return scored.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary_value",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ).alias("rfm_code"),
        rfm_segment("r_score", "f_score").alias("segment"),
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers, share and value per RFM segment."""
    total = rfm.agg(F.count(F.lit(1)).alias("_all"))
    g = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(cents("monetary_value")).alias("_m"),
        F.sum("recency_days").alias("_r"),
        F.count("recency_days").alias("_r_n"),
        F.sum("frequency").alias("_f"),
        F.count("frequency").alias("_f_n"),
    )
    return with_scalar(g, total).select(
        "segment",
        F.col("customers").cast("long").alias("customers"),
        rounded_ratio("customers", "_all", 4).alias("customer_share"),
        cents_to_double("_m").alias("monetary_value"),
        rounded_money_mean("_m", "customers").alias("average_monetary_value"),
        rounded_ratio("_r", "_r_n", 2).alias("average_recency_days"),
        rounded_ratio("_f", "_f_n", 4).alias("average_frequency"),
    )
