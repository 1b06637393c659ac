"""Experiment jobs over the order fact of a folder of raw tables.

The checkout experiment assigns every fact row by a keyed hash and simulates conversion
from cleaned real covariates with a known lift, so the analysis has a known answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from bazaar.functions.dates import utc_date
from bazaar.functions.money import cents, cents_to_double
from bazaar.operators import experiments as ex
from bazaar.operators.running import prior_total
from bazaar.plans.inputs import raw, silver_fact
from bazaar.plans.sql_parts import WITH_FACT
from bazaar.session import fresh_folder
from bazaar.sources.sinks import read_csv_result, read_json, write_csv, write_json, write_table

ALPHA = 0.05


def assignments(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Experiment assignments of the fact, carrying the fact columns named in ``keep``."""
    return ex.experiment_assignments(silver_fact(spark, root), keep=keep)


def experiment_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Every order assigned to an arm with its simulated conversion."""
    return assignments(spark, root)


def variant_summary(spark: SparkSession, root: str) -> DataFrame:
    """Units, conversions, rate and guardrail means per arm."""
    return ex.variant_summary(assignments(spark, root))


def proportion_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-proportion z-test of conversion, treatment against control."""
    return ex.proportion_test(ex.arm_counts(assignments(spark, root)), ALPHA)


def srm_test(spark: SparkSession, root: str) -> DataFrame:
    """Sample ratio mismatch test of the arm sizes against an even split."""
    return ex.srm_test(ex.arm_counts(assignments(spark, root)), 0.5, 0.01)


def experiment_guardrails(spark: SparkSession, root: str) -> DataFrame:
    """Guardrail means per arm."""
    return ex.guardrails(ex.arm_counts(assignments(spark, root)))


def experiment_decision(spark: SparkSession, root: str) -> DataFrame:
    """Ship-or-hold decision."""
    return ex.experiment_decision(ex.arm_counts(assignments(spark, root)), ALPHA)


def experiment_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The experiment per customer state, in one pass."""
    a = assignments(spark, root, keep=("customer_state",))
    return ex.experiment_by_group(a, ("customer_state",), ALPHA)


def multiple_comparison_correction(spark: SparkSession, root: str) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values across the per-state tests."""
    return ex.benjamini_hochberg(experiment_by_state(spark, root), "customer_state", "p_value", 0.05)


def user_level_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Persons instead of orders as the unit of randomisation."""
    return ex.user_level_assignment(silver_fact(spark, root))


def exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated and cross-arm exposure ids."""
    return ex.exposure_audit(assignments(spark, root))


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Standardised mean differences of the pre-treatment covariates."""
    return ex.covariate_balance(assignments(spark, root))


def guardrail_check(spark: SparkSession, root: str) -> DataFrame:
    """Guardrails worsening beyond 1% and the share of adjusted values."""
    return ex.guardrail_check(assignments(spark, root), 0.01)


def sample_size_check(spark: SparkSession, root: str) -> DataFrame:
    """Units needed per arm for the minimum effect against units seen."""
    return ex.sample_size_check(ex.arm_counts(assignments(spark, root)), 0.015, ALPHA, 0.8)


def sequential_test_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily cumulative looks against an alpha-spending boundary."""
    a = assignments(spark, root, keep=("order_purchase_timestamp",))
    dated = a.withColumn("look_date", utc_date("order_purchase_timestamp"))
    return ex.sequential_looks(dated, "look_date", ALPHA)


def cuped_adjusted_test(spark: SparkSession, root: str) -> DataFrame:
    """Conversion test adjusted by each person's spend before the order."""
    a = assignments(spark, root, keep=("customer_unique_id", "order_purchase_timestamp"))
    a = a.withColumn("_cents", cents("payment_value"))
    with_pre = prior_total(a, "customer_unique_id", "order_purchase_timestamp", "_cents", "_pre_cents")
    frame = with_pre.withColumn("pre_spend", cents_to_double("_pre_cents"))
    return ex.cuped_test(frame, "pre_spend", "converted")


def hash_sample_orders(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 10% sample of order ids by a keyed hash."""
    orders = raw(spark, root, ("shop_orders",))["shop_orders"]
    return ex.hash_sample(orders, "order_id", 0.1, 20260911)


METRIC_SCHEMA = StructType(
    [StructField(k, DoubleType(), True) for k in ex.PROPORTION_FIELDS[:-1]]
    + [StructField("significant", BooleanType(), True)]
)


def run_experiment(spark: SparkSession, fact: DataFrame, output: str, alpha: float = ALPHA) -> DataFrame:
    """Assign, analyse and write: assignments (Parquet), primary metric (CSV), result (JSON).

    The analysis reads the written assignments, so the fact is computed once.  Returns the
    nested result as read back from its JSON file.
    """
    write_table(ex.experiment_assignments(fact), f"{output}/experiment_assignments")
    stored = spark.read.parquet(f"{output}/experiment_assignments")
    counts = ex.arm_counts(stored)
    result = ex.experiment_result(counts, alpha)
    write_json(result, f"{output}/experiment_result")
    back = read_json(spark, f"{output}/experiment_result", result.schema)
    write_csv(back.select("primary_metric.*"), f"{output}/experiment_metrics")
    return back


def experiment_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole experiment job into a fresh folder; returns the stored result row."""
    out = fresh_folder(spark, "experiment")
    return run_experiment(spark, silver_fact(spark, root), out)


def lift_measures_from(metrics: DataFrame) -> DataFrame:
    """BI lift measures over stored metric rows: max treatment minus max control rate."""
    g = metrics.agg(F.max("treatment_rate").alias("_t"), F.max("control_rate").alias("_c"))
    lift = F.col("_t") - F.col("_c")
    return g.select(
        lift.alias("absolute_lift"),
        F.when((F.col("_c") != 0) & F.col("_c").isNotNull(), lift / F.col("_c")).alias("relative_lift"),
    )


def lift_measures(spark: SparkSession, root: str) -> DataFrame:
    """Lift measures over the metric rows stored by one experiment run."""
    out = fresh_folder(spark, "experiment")
    run_experiment(spark, silver_fact(spark, root), out)
    metrics = read_csv_result(spark, f"{out}/experiment_metrics", METRIC_SCHEMA)
    return lift_measures_from(metrics)


def _u(seed: int, key: str) -> str:
    return (
        f"(CAST(('0x' || substr(sha256('{seed}:' || {key}), 1, 16)) AS UBIGINT)::DOUBLE"
        " / 18446744073709551616.0)"
    )


ASSIGN_CTE = f""",
asg0 AS (
  SELECT order_id, payment_value, freight_value, delivery_days, customer_state,
         customer_unique_id, order_purchase_timestamp,
         {_u(20260910, 'order_id')} AS assignment_u,
         {_u(20260911, 'order_id')} AS outcome_u,
         least(greatest(coalesce(payment_value, 0.0), 0.0), 1000.0) AS pay,
         least(greatest(coalesce(freight_value, 0.0), 0.0), 300.0) AS fr,
         least(greatest(coalesce(CAST(delivery_days AS DOUBLE), 12.0), 0.0), 90.0) AS days
  FROM fact),
asg1 AS (
  SELECT *, CASE WHEN assignment_u < 0.5 THEN 'treatment' ELSE 'control' END AS variant FROM asg0),
asg AS (
  SELECT *, least(greatest(0.2::DOUBLE + 3e-05::DOUBLE * pay + -0.00012::DOUBLE * fr
                           + CASE WHEN variant = 'treatment' THEN 0.025::DOUBLE ELSE 0.0::DOUBLE END,
                           0.02::DOUBLE), 0.95::DOUBLE) AS prob
  FROM asg1)
"""

EXPERIMENT_ASSIGNMENTS_SQL = (
    WITH_FACT
    + ASSIGN_CTE
    + """SELECT order_id, payment_value, freight_value, delivery_days, assignment_u, variant, outcome_u,
       CAST(outcome_u < prob AS INTEGER) AS converted, pay AS order_value_guardrail,
       days AS delivery_days_guardrail, prob AS simulated_conversion_probability
FROM asg"""
)

VARIANT_SUMMARY_SQL = (
    WITH_FACT
    + ASSIGN_CTE
    + """SELECT variant, CAST(COUNT(order_id) AS BIGINT) AS users,
       CAST(SUM(CAST(outcome_u < prob AS INTEGER)) AS BIGINT) AS conversions,
       SUM(CAST(outcome_u < prob AS INTEGER))::DOUBLE / COUNT(order_id) AS conversion_rate,
       AVG(pay) AS average_order_value, AVG(days) AS average_delivery_days
FROM asg GROUP BY variant"""
)

EXPERIMENT_GUARDRAILS_SQL = (
    WITH_FACT
    + ASSIGN_CTE
    + """SELECT AVG(pay) FILTER (WHERE variant = 'control') AS control_average_order_value,
       AVG(pay) FILTER (WHERE variant = 'treatment') AS treatment_average_order_value,
       AVG(pay) FILTER (WHERE variant = 'treatment') - AVG(pay) FILTER (WHERE variant = 'control')
           AS absolute_aov_change,
       AVG(days) FILTER (WHERE variant = 'control') AS control_average_delivery_days,
       AVG(days) FILTER (WHERE variant = 'treatment') AS treatment_average_delivery_days
FROM asg"""
)

USER_LEVEL_ASSIGNMENT_SQL = (
    WITH_FACT
    + f"""SELECT customer_unique_id, {_u(20260910, 'customer_unique_id')} AS assignment_u,
       CASE WHEN {_u(20260910, 'customer_unique_id')} < 0.5 THEN 'treatment' ELSE 'control' END AS variant,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM fact WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id"""
)

EXPOSURE_AUDIT_SQL = (
    WITH_FACT
    + ASSIGN_CTE
    + """, per_id AS (SELECT order_id, COUNT(*) AS n, COUNT(DISTINCT variant) AS arms FROM asg GROUP BY order_id)
SELECT CAST(SUM(n) AS BIGINT) AS exposures,
       CAST(COALESCE(SUM(n) FILTER (WHERE order_id IS NULL), 0) AS BIGINT) AS null_ids,
       CAST(COUNT(order_id) AS BIGINT) AS distinct_ids,
       CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_ids,
       CAST(COALESCE(SUM(n) FILTER (WHERE order_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS duplicate_rows,
       CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL AND arms > 1) AS BIGINT) AS ids_in_both_arms
FROM per_id"""
)


def _balance_row(name: str, expr: str) -> str:
    c, t = "variant = 'control'", "variant = 'treatment'"
    return f"""SELECT '{name}' AS covariate, AVG({expr}) FILTER (WHERE {c}) AS control_mean,
       AVG({expr}) FILTER (WHERE {t}) AS treatment_mean,
       CASE WHEN COUNT({expr}) FILTER (WHERE {c}) < 2 OR COUNT({expr}) FILTER (WHERE {t}) < 2 THEN NULL
            WHEN sqrt((var_samp({expr}) FILTER (WHERE {c}) + var_samp({expr}) FILTER (WHERE {t})) / 2) = 0
                 THEN NULL
            ELSE (AVG({expr}) FILTER (WHERE {t}) - AVG({expr}) FILTER (WHERE {c}))
                 / sqrt((var_samp({expr}) FILTER (WHERE {c}) + var_samp({expr}) FILTER (WHERE {t})) / 2)
       END AS smd
FROM asg"""


COVARIATE_BALANCE_SQL = (
    WITH_FACT
    + ASSIGN_CTE
    + "\nUNION ALL\n".join(
        [_balance_row("payment_value", "pay"), _balance_row("freight_value", "fr"), _balance_row("delivery_days", "days")]
    )
)


def _guardrail_row(name: str, g: str, raw_col: str, hi: float, higher_worse: bool) -> str:
    c = f"AVG({g}) FILTER (WHERE variant = 'control')"
    t = f"AVG({g}) FILTER (WHERE variant = 'treatment')"
    rel = f"(CASE WHEN {c} = 0 THEN NULL ELSE ({t} - {c}) / {c} END)"
    worse = f"{rel} > 0.01" if higher_worse else f"{rel} < -0.01"
    return f"""SELECT '{name}' AS guardrail, {c} AS control_mean, {t} AS treatment_mean, {rel} AS relative_change,
       COALESCE({worse}, false) AS worsened,
       COUNT(*) FILTER (WHERE {raw_col} IS NULL OR {raw_col} < 0 OR {raw_col} > {hi})::DOUBLE / COUNT(*)
           AS adjusted_share
FROM asg"""


GUARDRAIL_CHECK_SQL = (
    WITH_FACT
    + ASSIGN_CTE
    + "\nUNION ALL\n".join(
        [
            _guardrail_row("order_value", "pay", "payment_value", 1000, False),
            _guardrail_row("delivery_days", "days", "delivery_days", 90, True),
        ]
    )
)

HASH_SAMPLE_ORDERS_SQL = f"""SELECT DISTINCT order_id, {_u(20260911, 'order_id')} AS sample_u
FROM shop_orders WHERE order_id IS NOT NULL AND {_u(20260911, 'order_id')} < 0.1"""


def _sample_size_sql() -> str:
    from bazaar.functions.stats import normal_quantile

    za, zb = normal_quantile(0.975), normal_quantile(0.8)
    return (
        WITH_FACT
        + ASSIGN_CTE
        + f""", c AS (
  SELECT COUNT(order_id) FILTER (WHERE variant = 'control') AS nc,
         COUNT(order_id) FILTER (WHERE variant = 'treatment') AS nt,
         SUM(CAST(outcome_u < prob AS INTEGER)) FILTER (WHERE variant = 'control') AS xc
  FROM asg),
p AS (SELECT *, xc::DOUBLE / nc AS p1 FROM c),
q AS (SELECT *, p1 + 0.015 AS p2, (p1 + p1 + 0.015) / 2 AS qq FROM p),
r AS (SELECT *, CAST(ceil(pow({za!r} * sqrt(2 * qq * (1 - qq)) + {zb!r} * sqrt(p1 * (1 - p1) + p2 * (1 - p2)), 2)
                         / (0.015 * 0.015)) AS BIGINT) AS need FROM q)
SELECT p1 AS baseline_rate, need AS required_per_arm, CAST(nc AS BIGINT) AS control_users,
       CAST(nt AS BIGINT) AS treatment_users, nc >= need AND nt >= need AS enough
FROM r"""
    )


SAMPLE_SIZE_CHECK_SQL = _sample_size_sql()


def _tail_sql(z: str) -> str:
    """Two-sided standard normal tail, by the same series and continued fraction."""
    g = f"(sqrt(2 / pi()) * exp(-({z}) * ({z}) / 2))"
    series = f"list_reduce(range(60, 0, -1), lambda acc, k: 1 + acc * ({z}) * ({z}) / (2 * k + 1), 1.0::DOUBLE)"
    fraction = f"list_reduce(range(60, 0, -1), lambda acc, k: abs({z}) + k / acc, abs({z})::DOUBLE)"
    return (
        f"(CASE WHEN ({z}) IS NULL THEN NULL WHEN abs({z}) < 3 THEN greatest(least(1 - {g} * abs({z}) * {series}, 1.0), 0.0) "
        f"ELSE {g} / {fraction} END)"
    )


def _stat_sql() -> dict[str, str]:
    from bazaar.functions.stats import normal_quantile

    crit = repr(normal_quantile(0.975))
    conv = "CAST(outcome_u < prob AS INTEGER)"
    arms = f"""
  COUNT(order_id) FILTER (WHERE variant = 'control') AS nc,
  COALESCE(SUM({conv}) FILTER (WHERE variant = 'control'), 0) AS xc,
  COUNT(order_id) FILTER (WHERE variant = 'treatment') AS nt,
  COALESCE(SUM({conv}) FILTER (WHERE variant = 'treatment'), 0) AS xt,
  AVG(pay) FILTER (WHERE variant = 'control') AS aov_c, AVG(pay) FILTER (WHERE variant = 'treatment') AS aov_t,
  AVG(days) FILTER (WHERE variant = 'control') AS days_c, AVG(days) FILTER (WHERE variant = 'treatment') AS days_t"""
    stats = f""",
s AS (SELECT *, CASE WHEN nc > 0 THEN xc::DOUBLE / nc END AS pc, CASE WHEN nt > 0 THEN xt::DOUBLE / nt END AS pt,
             CASE WHEN nc + nt > 0 THEN (xc + xt)::DOUBLE / (nc + nt) END AS pp FROM c),
t AS (SELECT *, pt - pc AS lift, sqrt(pp * (1 - pp) * (1.0 / nc + 1.0 / nt)) AS root,
             sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS se FROM s),
u AS (SELECT *, CASE WHEN root = 0 THEN 0.0 ELSE lift / root END AS z,
             (nc - (nc + nt) / 2.0) ^ 2 / ((nc + nt) / 2.0) + (nt - (nc + nt) / 2.0) ^ 2 / ((nc + nt) / 2.0) AS chi
      FROM t),
v AS (SELECT *, {_tail_sql('z')} AS p, {_tail_sql('sqrt(chi)')} AS srm_p FROM u)
"""
    head = WITH_FACT + ASSIGN_CTE + f", c AS (SELECT {arms} FROM asg)" + stats
    decision = "CASE WHEN p < 0.05 AND lift > 0 AND NOT srm_p < 0.01 THEN 'SHIP' ELSE 'HOLD' END"
    sql = {}
    sql["proportion_test"] = head + f"""SELECT pc AS control_rate, pt AS treatment_rate, lift AS absolute_lift,
       CASE WHEN pc = 0 THEN 0.0 ELSE lift / pc END AS relative_lift, se AS standard_error, z AS z_score,
       p AS p_value, lift - {crit} * se AS ci_low, lift + {crit} * se AS ci_high, p < 0.05 AS significant FROM v"""
    sql["srm_test"] = head + "SELECT chi AS chi_square, srm_p AS p_value, srm_p < 0.01 AS srm_detected FROM v"
    sql["experiment_decision"] = head + f"""SELECT p < 0.05 AS significant, lift AS absolute_lift,
       srm_p < 0.01 AS srm_detected, {decision} AS decision FROM v"""
    sql["lift_measures"] = head + """SELECT pt - pc AS absolute_lift,
       CASE WHEN pc = 0 OR pc IS NULL THEN NULL ELSE (pt - pc) / pc END AS relative_lift FROM v"""
    sql["experiment_run"] = head + f"""SELECT '{ex.EXPERIMENT_NAME}' AS experiment_name, '{ex.DATA_NOTE}' AS data_note, 0.05 AS alpha,
       struct_pack(control_rate := pc, treatment_rate := pt, absolute_lift := lift,
                   relative_lift := CASE WHEN pc = 0 THEN 0.0 ELSE lift / pc END, standard_error := se, z_score := z,
                   p_value := p, ci_low := lift - {crit} * se, ci_high := lift + {crit} * se,
                   significant := p < 0.05) AS primary_metric,
       struct_pack(chi_square := chi, p_value := srm_p, srm_detected := srm_p < 0.01) AS sample_ratio_mismatch,
       struct_pack(control_average_order_value := aov_c, treatment_average_order_value := aov_t,
                   absolute_aov_change := aov_t - aov_c, control_average_delivery_days := days_c,
                   treatment_average_delivery_days := days_t) AS guardrails,
       {decision} AS decision FROM v"""
    by_state = (
        WITH_FACT
        + ASSIGN_CTE
        + f", c AS (SELECT customer_state, {arms} FROM asg GROUP BY customer_state)"
        + stats
        + """, w AS (SELECT *, nc > 0 AND nt > 0 AS ok FROM v)"""
    )
    sql["experiment_by_state"] = by_state + f"""
SELECT customer_state, CAST(nc AS BIGINT) AS control_users, CAST(xc AS BIGINT) AS control_conversions,
       CAST(nt AS BIGINT) AS treatment_users, CAST(xt AS BIGINT) AS treatment_conversions,
       CASE WHEN ok THEN lift END AS absolute_lift, CASE WHEN ok THEN z END AS z_score,
       CASE WHEN ok THEN p END AS p_value, CASE WHEN ok THEN srm_p END AS srm_p_value,
       CASE WHEN ok AND p < 0.05 AND lift > 0 AND NOT srm_p < 0.01 THEN 'SHIP' ELSE 'HOLD' END AS decision
FROM w"""
    sql["multiple_comparison_correction"] = by_state + """,
r AS (SELECT customer_state, p,
             row_number() OVER (ORDER BY p, customer_state NULLS FIRST) AS k, COUNT(*) OVER () AS m
      FROM w WHERE ok AND p IS NOT NULL),
a AS (SELECT *, least(min(p * m / k) OVER (ORDER BY k DESC ROWS UNBOUNDED PRECEDING), 1.0) AS adj FROM r)
SELECT customer_state, p AS p_value, adj AS adjusted_p_value, adj <= 0.05 AS rejected FROM a"""
    sql["sequential_test_daily"] = (
        WITH_FACT
        + ASSIGN_CTE
        + f""", d AS (
  SELECT CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS look_date, {arms}
  FROM asg WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
cum AS (SELECT look_date,
               SUM(nc) OVER o AS nc, SUM(xc) OVER o AS xc, SUM(nt) OVER o AS nt, SUM(xt) OVER o AS xt,
               SUM(nc + nt) OVER () AS total
        FROM d WINDOW o AS (ORDER BY look_date ROWS UNBOUNDED PRECEDING)),
s AS (SELECT *, xc::DOUBLE / nc AS pc, xt::DOUBLE / nt AS pt, (xc + xt)::DOUBLE / (nc + nt) AS pp,
             (nc + nt)::DOUBLE / total AS info FROM cum),
z AS (SELECT *, CASE WHEN nc = 0 OR nt = 0 THEN NULL
                     WHEN sqrt(pp * (1 - pp) * (1.0 / nc + 1.0 / nt)) = 0 THEN 0.0
                     ELSE (pt - pc) / sqrt(pp * (1 - pp) * (1.0 / nc + 1.0 / nt)) END AS z,
             1.959964 / sqrt(info) AS boundary FROM s),
x AS (SELECT *, COALESCE(abs(z) >= boundary, false) AS crossed FROM z)
SELECT look_date, CAST(nc AS BIGINT) AS control_users, CAST(xc AS BIGINT) AS control_conversions,
       CAST(nt AS BIGINT) AS treatment_users, CAST(xt AS BIGINT) AS treatment_conversions,
       info AS information, z AS z_score, boundary, crossed,
       COALESCE(look_date = min(look_date) FILTER (WHERE crossed) OVER (), false) AS first_crossing
FROM x"""
    )
    return sql


_STATS = _stat_sql()
PROPORTION_TEST_SQL = _STATS["proportion_test"]
SRM_TEST_SQL = _STATS["srm_test"]
EXPERIMENT_DECISION_SQL = _STATS["experiment_decision"]
LIFT_MEASURES_SQL = _STATS["lift_measures"]
EXPERIMENT_RUN_SQL = _STATS["experiment_run"]
EXPERIMENT_BY_STATE_SQL = _STATS["experiment_by_state"]
MULTIPLE_COMPARISON_CORRECTION_SQL = _STATS["multiple_comparison_correction"]
SEQUENTIAL_TEST_DAILY_SQL = _STATS["sequential_test_daily"]


def _cuped_sql() -> str:
    from bazaar.plans.sql_parts import cents_sql

    return (
        WITH_FACT
        + ASSIGN_CTE
        + f""", pts AS (
  SELECT customer_unique_id AS cu, order_purchase_timestamp AS ts, SUM({cents_sql('payment_value')}) AS c
  FROM asg WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
pre AS (SELECT cu, ts, COALESCE(SUM(c) OVER (PARTITION BY cu ORDER BY ts
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pc
        FROM pts),
xy AS (SELECT a.variant, COALESCE(pre.pc, 0) / 100.0 AS x, CAST(a.outcome_u < a.prob AS DOUBLE) AS y
       FROM asg a LEFT JOIN pre ON a.customer_unique_id = pre.cu AND a.order_purchase_timestamp = pre.ts),
st AS (SELECT CASE WHEN var_samp(x) IS NULL OR var_samp(x) = 0 THEN 0.0 ELSE covar_samp(y, x) / var_samp(x) END
              AS theta, avg(x) AS mx FROM xy),
adj AS (SELECT xy.variant, xy.y - st.theta * (xy.x - st.mx) AS ya, st.theta FROM xy, st),
g AS (SELECT any_value(theta) AS theta,
             avg(ya) FILTER (WHERE variant = 'control') AS mc, avg(ya) FILTER (WHERE variant = 'treatment') AS mt,
             var_samp(ya) FILTER (WHERE variant = 'control') AS vc,
             var_samp(ya) FILTER (WHERE variant = 'treatment') AS vt,
             count(ya) FILTER (WHERE variant = 'control') AS nc, count(ya) FILTER (WHERE variant = 'treatment') AS nt
      FROM adj),
h AS (SELECT *, sqrt(vt / nt + vc / nc) AS se FROM g),
k AS (SELECT *, CASE WHEN se = 0 OR se IS NULL THEN 0.0 ELSE (mt - mc) / se END AS z FROM h)
SELECT theta, mc AS control_mean, mt AS treatment_mean, mt - mc AS adjusted_lift, se AS standard_error,
       z AS z_score, {_tail_sql('z')} AS p_value
FROM k"""
    )


CUPED_ADJUSTED_TEST_SQL = _cuped_sql()
