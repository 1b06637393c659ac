"""A/B experiments as distributed aggregations.

Units are assigned by a keyed hash, so assignment needs no state and no coordination.
Every analysis reads the exposure table once: arm counts and guardrail means are
conditional aggregates, one row per experiment (or per ``by`` group), and the test
statistics are column arithmetic on that row.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.hashing import hash_uniform
from bazaar.functions.stats import chi_square_1df_tail, normal_quantile, normal_two_sided_tail
from bazaar.operators.cleaning import clean_numeric, outside_clip, require_columns

SEED = 20260910
TREATMENT_SHARE = 0.5
LIFT = 0.025
CONTROL, TREATMENT = "control", "treatment"
DATA_NOTE = "Orders and their amounts are as recorded; arms and conversions are drawn by hash, not observed."
EXPERIMENT_NAME = "checkout_reassurance_banner"

# Cleaning of the covariates: (default for missing, low clip, high clip).
PAYMENT_CLEAN = (0.0, 0.0, 1000.0)
FREIGHT_CLEAN = (0.0, 0.0, 300.0)
DELIVERY_CLEAN = (12.0, 0.0, 90.0)

# The simulated outcome: baseline probability and weights on cleaned covariates, bounds.
BASE_RATE = 0.20
PAYMENT_WEIGHT = 0.00003
FREIGHT_WEIGHT = -0.00012
PROBABILITY_BOUNDS = (0.02, 0.95)


def assign_variants(
    df: DataFrame, key: str = "order_id", seed: int = SEED, treatment_share: float = TREATMENT_SHARE
) -> DataFrame:
    """Add ``assignment_u`` and ``variant``; equal keys always land in the same arm.

    A NULL key gets no variant.
    """
    u = hash_uniform(key, seed)
    return df.withColumn("assignment_u", u).withColumn(
        "variant",
        F.when(F.col("assignment_u").isNull(), F.lit(None).cast("string"))
        .when(F.col("assignment_u") < treatment_share, F.lit(TREATMENT))
        .otherwise(F.lit(CONTROL)),
    )


def linear_propensity(
    payment: Column,
    freight: Column,
    treated: Column,
    lift: float,
    intercept: float = BASE_RATE,
    payment_weight: float = PAYMENT_WEIGHT,
    freight_weight: float = FREIGHT_WEIGHT,
    bounds: tuple[float, float] = PROBABILITY_BOUNDS,
) -> Column:
    """Clipped linear probability plus a treatment term."""
    base = F.lit(intercept) + F.lit(payment_weight) * payment + F.lit(freight_weight) * freight
    p = base + F.when(treated, F.lit(lift)).otherwise(F.lit(0.0))
    return F.least(F.greatest(p, F.lit(bounds[0])), F.lit(bounds[1]))


def hash_bernoulli(key: str, probability: Column | float, seed: int) -> tuple[Column, Column]:
    """A repeatable draw: ``(u, u < probability as 0/1)`` from the keyed hash."""
    u = hash_uniform(key, seed)
    p = probability if isinstance(probability, Column) else F.lit(float(probability))
    return u, (u < p).cast("int")


def experiment_assignments(
    fact: DataFrame,
    seed: int = SEED,
    treatment_share: float = TREATMENT_SHARE,
    lift: float = LIFT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign every fact row and simulate its conversion from cleaned covariates.

    ``keep`` carries extra fact columns (such as ``customer_state``) along.
    """
    base = require_columns(fact, ["order_id", "payment_value", "freight_value", "delivery_days", *keep])
    assigned = assign_variants(base, "order_id", seed, treatment_share)
    payment = clean_numeric("payment_value", *PAYMENT_CLEAN)
    freight = clean_numeric("freight_value", *FREIGHT_CLEAN)
    days = clean_numeric("delivery_days", *DELIVERY_CLEAN)
    prob = linear_propensity(payment, freight, F.col("variant") == TREATMENT, lift)
    outcome_u, converted = hash_bernoulli("order_id", F.col("simulated_conversion_probability"), seed + 1)
    return (
        assigned.withColumn("simulated_conversion_probability", prob)
        .withColumn("outcome_u", outcome_u)
        .withColumn("converted", converted)
        .withColumn("order_value_guardrail", payment)
        .withColumn("delivery_days_guardrail", days)
        .select(
            "order_id",
            "payment_value",
            "freight_value",
            F.col("delivery_days").cast("int").alias("delivery_days"),
            "assignment_u",
            "variant",
            "outcome_u",
            "converted",
            "order_value_guardrail",
            "delivery_days_guardrail",
            "simulated_conversion_probability",
            *keep,
        )
    )


def _arm(variant: str, c: Column) -> Column:
    return F.when(F.col("variant") == variant, c)


def arm_counts(assignments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group: units, conversions and guardrail means of both arms.

    Units are rows with a non-NULL id; a single pass with conditional aggregates.
    """
    aggs = []
    for v, p in ((CONTROL, "c"), (TREATMENT, "t")):
        aggs += [
            F.count(_arm(v, F.col("order_id"))).alias(f"n{p}"),
            F.coalesce(F.sum(_arm(v, F.col("converted").cast("long"))), F.lit(0)).alias(f"x{p}"),
            F.avg(_arm(v, F.col("order_value_guardrail"))).alias(f"aov_{p}"),
            F.avg(_arm(v, F.col("delivery_days_guardrail"))).alias(f"days_{p}"),
        ]
    g = assignments.groupBy(*by) if by else assignments
    return g.agg(*aggs)


def variant_summary(assignments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per arm: units, conversions, rate and the two guardrail means; both arms required."""
    summary = assignments.groupBy(*by, "variant").agg(
        F.count("order_id").alias("users"),
        F.sum(F.col("converted").cast("long")).alias("conversions"),
        F.avg("order_value_guardrail").alias("average_order_value"),
        F.avg("delivery_days_guardrail").alias("average_delivery_days"),
    )
    arms = summary.groupBy(*by).agg(F.collect_set("variant").alias("_arms")) if by else summary.agg(
        F.collect_set("variant").alias("_arms")
    )
    # without any row there is still one row of arms, whose check then fails
    joined = summary.join(arms, list(by)) if by else arms.join(summary, F.lit(True), "left")
    ok = F.array_contains("_arms", CONTROL) & F.array_contains("_arms", TREATMENT)
    users = F.when(ok, F.col("users")).otherwise(
        F.raise_error(F.lit("an experiment needs units in both of its arms")).cast("long")
    )
    return joined.select(
        *by,
        "variant",
        users.cast("long").alias("users"),
        F.col("conversions").cast("long").alias("conversions"),
        F.try_divide(F.col("conversions").cast("double"), F.col("users")).alias("conversion_rate"),
        "average_order_value",
        "average_delivery_days",
    )


def _with_both_arms(value: Column) -> Column:
    """``value``, or an error where an arm has no units."""
    missing = F.raise_error(F.lit("an experiment needs units in both of its arms"))
    return F.when((F.col("nc") > 0) & (F.col("nt") > 0), value).otherwise(missing)


def _valid_counts(xc: Column, nc: Column, xt: Column, nt: Column) -> Column:
    return (nc > 0) & (nt > 0) & (xc >= 0) & (xc <= nc) & (xt >= 0) & (xt <= nt)


def _guard(valid: Column, value: Column, strict: bool, message: str) -> Column:
    """``value`` where ``valid``; elsewhere an error (``strict``) or NULL."""
    if strict:
        return F.when(valid, value).otherwise(F.raise_error(F.lit(message)).cast("double"))
    return F.when(valid, value)


def proportion_test_columns(
    xc: Column, nc: Column, xt: Column, nt: Column, alpha: float = 0.05, strict: bool = True
) -> dict[str, Column]:
    """Two-sided two-proportion z-test (pooled) with an unpooled confidence interval.

    Invalid counts raise when ``strict``; otherwise every statistic is NULL.
    """
    valid = _valid_counts(xc, nc, xt, nt)
    msg = "invalid counts: need n > 0 and 0 <= x <= n in both arms"
    ncd, ntd, xcd, xtd = (c.cast("double") for c in (nc, nt, xc, xt))
    pc = F.try_divide(xcd, ncd)
    pt = F.try_divide(xtd, ntd)
    pooled = F.try_divide(xcd + xtd, ncd + ntd)
    lift = pt - pc
    root = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / ncd + F.lit(1.0) / ntd))
    z = F.when(root == 0, F.lit(0.0)).otherwise(F.try_divide(lift, root))
    p = normal_two_sided_tail(z)
    se = F.sqrt(pc * (F.lit(1.0) - pc) / ncd + pt * (F.lit(1.0) - pt) / ntd)
    crit = normal_quantile(1.0 - alpha / 2.0)
    rel = F.when(pc == 0, F.lit(0.0)).otherwise(F.try_divide(lift, pc))
    out = {
        "control_rate": pc,
        "treatment_rate": pt,
        "absolute_lift": lift,
        "relative_lift": rel,
        "standard_error": se,
        "z_score": z,
        "p_value": p,
        "ci_low": lift - F.lit(crit) * se,
        "ci_high": lift + F.lit(crit) * se,
    }
    out = {k: _guard(valid, v, strict, msg) for k, v in out.items()}
    out["significant"] = F.when(valid, out["p_value"] < alpha)
    return out


PROPORTION_FIELDS = (
    "control_rate",
    "treatment_rate",
    "absolute_lift",
    "relative_lift",
    "standard_error",
    "z_score",
    "p_value",
    "ci_low",
    "ci_high",
    "significant",
)


def srm_columns(
    nc: Column, nt: Column, expected_share: float = 0.5, alpha: float = 0.01, strict: bool = True
) -> dict[str, Column]:
    """Chi-square test of arm sizes against ``expected_share`` of units in treatment."""
    if not 0.0 < expected_share < 1.0:
        raise ValueError("expected_share must lie strictly between 0 and 1")
    total = (nc + nt).cast("double")
    valid = total > 0
    et = total * expected_share
    ec = total * (1.0 - expected_share)
    chi = F.pow(nc.cast("double") - ec, 2) / ec + F.pow(nt.cast("double") - et, 2) / et
    chi = _guard(valid, chi, strict, "sample ratio test needs a positive total")
    p = chi_square_1df_tail(chi)
    return {"chi_square": chi, "p_value": p, "srm_detected": p < alpha}


def decision(significant: Column, lift: Column, srm_detected: Column) -> Column:
    """``SHIP`` when significant, lift > 0 and no sample ratio mismatch, else ``HOLD``."""
    ship = F.coalesce(significant & (lift > 0) & ~srm_detected, F.lit(False))
    return F.when(ship, F.lit("SHIP")).otherwise(F.lit("HOLD"))


def proportion_test(counts: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """The z-test row(s) from :func:`arm_counts` output."""
    cols = proportion_test_columns(F.col("xc"), F.col("nc"), F.col("xt"), F.col("nt"), alpha)
    return counts.select(*by, *[cols[k].alias(k) for k in PROPORTION_FIELDS])


def srm_test(counts: DataFrame, expected_share: float = 0.5, alpha: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """The sample-ratio row(s) from :func:`arm_counts` output."""
    cols = srm_columns(F.col("nc"), F.col("nt"), expected_share, alpha)
    return counts.select(*by, *[v.alias(k) for k, v in cols.items()])


def guardrails(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Guardrail means per arm and the change in order value; both arms required."""
    return counts.select(
        *by,
        _with_both_arms(F.col("aov_c")).alias("control_average_order_value"),
        F.col("aov_t").alias("treatment_average_order_value"),
        (F.col("aov_t") - F.col("aov_c")).alias("absolute_aov_change"),
        F.col("days_c").alias("control_average_delivery_days"),
        F.col("days_t").alias("treatment_average_delivery_days"),
    )


def experiment_decision(counts: DataFrame, alpha: float = 0.05, expected_share: float = 0.5) -> DataFrame:
    """Significance, lift, SRM flag and the ship-or-hold decision."""
    t = proportion_test_columns(F.col("xc"), F.col("nc"), F.col("xt"), F.col("nt"), alpha)
    s = srm_columns(F.col("nc"), F.col("nt"), expected_share)
    return counts.select(
        t["significant"].alias("significant"),
        t["absolute_lift"].alias("absolute_lift"),
        s["srm_detected"].alias("srm_detected"),
        decision(t["significant"], t["absolute_lift"], s["srm_detected"]).alias("decision"),
    )


def experiment_result(
    counts: DataFrame, alpha: float = 0.05, expected_share: float = 0.5, name: str = EXPERIMENT_NAME
) -> DataFrame:
    """The nested one-row result: metric, sample ratio, guardrails and decision."""
    t = proportion_test_columns(F.col("xc"), F.col("nc"), F.col("xt"), F.col("nt"), alpha)
    s = srm_columns(F.col("nc"), F.col("nt"), expected_share)
    return counts.select(
        F.lit(name).alias("experiment_name"),
        F.lit(DATA_NOTE).alias("data_note"),
        F.lit(float(alpha)).alias("alpha"),
        F.struct(*[t[k].alias(k) for k in PROPORTION_FIELDS]).alias("primary_metric"),
        F.struct(*[v.alias(k) for k, v in s.items()]).alias("sample_ratio_mismatch"),
        F.struct(
            F.col("aov_c").alias("control_average_order_value"),
            F.col("aov_t").alias("treatment_average_order_value"),
            (F.col("aov_t") - F.col("aov_c")).alias("absolute_aov_change"),
            F.col("days_c").alias("control_average_delivery_days"),
            F.col("days_t").alias("treatment_average_delivery_days"),
        ).alias("guardrails"),
        decision(t["significant"], t["absolute_lift"], s["srm_detected"]).alias("decision"),
    )


def experiment_by_group(
    assignments: DataFrame, by: Sequence[str], alpha: float = 0.05, expected_share: float = 0.5
) -> DataFrame:
    """The experiment per group in one pass; a group missing an arm gets NULLs and HOLD."""
    counts = arm_counts(assignments, by)
    t = proportion_test_columns(F.col("xc"), F.col("nc"), F.col("xt"), F.col("nt"), alpha, strict=False)
    s = srm_columns(F.col("nc"), F.col("nt"), expected_share, strict=False)
    has_arms = (F.col("nc") > 0) & (F.col("nt") > 0)
    srm_p = F.when(has_arms, s["p_value"])
    srm_flag = F.when(has_arms, s["srm_detected"])
    return counts.select(
        *by,
        F.col("nc").cast("long").alias("control_users"),
        F.col("xc").cast("long").alias("control_conversions"),
        F.col("nt").cast("long").alias("treatment_users"),
        F.col("xt").cast("long").alias("treatment_conversions"),
        t["absolute_lift"].alias("absolute_lift"),
        t["z_score"].alias("z_score"),
        t["p_value"].alias("p_value"),
        srm_p.alias("srm_p_value"),
        decision(t["significant"], t["absolute_lift"], srm_flag).alias("decision"),
    )


def user_level_assignment(fact: DataFrame, seed: int = SEED, treatment_share: float = TREATMENT_SHARE) -> DataFrame:
    """Randomise persons: one row per non-NULL ``customer_unique_id`` with its order count."""
    people = (
        fact.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return assign_variants(people, "customer_unique_id", seed, treatment_share).select(
        "customer_unique_id", "assignment_u", "variant", F.col("orders").cast("long").alias("orders")
    )


def exposure_audit(assignments: DataFrame, key: str = "order_id", by: Sequence[str] = ()) -> DataFrame:
    """Missing, repeated and cross-arm exposure ids, from one grouping on the id.

    ``by`` names columns, such as an experiment's id, that get a row of their own each.
    """
    per_id = assignments.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.size(F.collect_set("variant")).alias("_arms"),
    )
    known = F.col(key).isNotNull()
    return per_id.groupBy(*by).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("exposures"),
        F.coalesce(F.sum(F.when(~known, F.col("_rows"))), F.lit(0)).cast("long").alias("null_ids"),
        F.count(F.when(known, F.lit(1))).cast("long").alias("distinct_ids"),
        F.count(F.when(known & (F.col("_rows") > 1), F.lit(1))).cast("long").alias("duplicate_ids"),
        F.coalesce(F.sum(F.when(known & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("duplicate_rows"),
        F.count(F.when(known & (F.col("_arms") > 1), F.lit(1))).cast("long").alias("ids_in_both_arms"),
    )


COVARIATES = (
    ("payment_value", PAYMENT_CLEAN),
    ("freight_value", FREIGHT_CLEAN),
    ("delivery_days", DELIVERY_CLEAN),
)


def covariate_balance(assignments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Standardised mean difference of each cleaned pre-treatment covariate, per ``by`` group."""
    aggs = []
    for name, clean in COVARIATES:
        x = clean_numeric(name, *clean)
        for v, p in ((CONTROL, "c"), (TREATMENT, "t")):
            aggs += [
                F.avg(_arm(v, x)).alias(f"{name}__mean_{p}"),
                F.var_samp(_arm(v, x)).alias(f"{name}__var_{p}"),
                F.count(_arm(v, x)).alias(f"{name}__n_{p}"),
            ]
    wide = assignments.groupBy(*by).agg(*aggs)
    rows = []
    for name, _ in COVARIATES:
        mc, mt = F.col(f"{name}__mean_c"), F.col(f"{name}__mean_t")
        root = F.sqrt((F.col(f"{name}__var_c") + F.col(f"{name}__var_t")) / 2.0)
        enough = (F.col(f"{name}__n_c") >= 2) & (F.col(f"{name}__n_t") >= 2)
        smd = F.when(enough & (root != 0), (mt - mc) / root)
        rows.append(F.struct(F.lit(name).alias("covariate"), mc.alias("control_mean"), mt.alias("treatment_mean"), smd.alias("smd")))
    return wide.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")


GUARDRAILS = (
    # name, guardrail column, raw column, clip range, worse when higher
    ("order_value", "order_value_guardrail", "payment_value", PAYMENT_CLEAN[1:], False),
    ("delivery_days", "delivery_days_guardrail", "delivery_days", DELIVERY_CLEAN[1:], True),
)


def guardrail_check(assignments: DataFrame, tolerance: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group, flag guardrails that worsen beyond ``tolerance`` and the share of adjusted values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, g, raw, (lo, hi), _ in GUARDRAILS:
        aggs += [
            F.avg(_arm(CONTROL, F.col(g))).alias(f"{name}__c"),
            F.avg(_arm(TREATMENT, F.col(g))).alias(f"{name}__t"),
            F.count(F.when(outside_clip(raw, lo, hi), F.lit(1))).alias(f"{name}__adj"),
        ]
    wide = assignments.groupBy(*by).agg(*aggs)
    rows = []
    for name, _, _, _, higher_is_worse in GUARDRAILS:
        c, t = F.col(f"{name}__c"), F.col(f"{name}__t")
        rel = F.when((c != 0) & c.isNotNull(), (t - c) / c)
        worse = rel > tolerance if higher_is_worse else rel < -tolerance
        rows.append(
            F.struct(
                F.lit(name).alias("guardrail"),
                c.alias("control_mean"),
                t.alias("treatment_mean"),
                rel.alias("relative_change"),
                F.coalesce(worse, F.lit(False)).alias("worsened"),
                F.try_divide(F.col(f"{name}__adj").cast("double"), F.col("_rows")).alias("adjusted_share"),
            )
        )
    return wide.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")


def sample_size_check(
    counts: DataFrame, mde: float = 0.015, alpha: float = 0.05, power: float = 0.8, by: Sequence[str] = ()
) -> DataFrame:
    """Units needed per arm to detect ``mde`` over the control rate, against units seen in both."""
    za, zb = normal_quantile(1.0 - alpha / 2.0), normal_quantile(power)
    p1 = F.try_divide(F.col("xc").cast("double"), F.col("nc"))
    p2 = p1 + mde
    q = (p1 + p2) / 2.0
    need = F.pow(
        F.lit(za) * F.sqrt(2.0 * q * (1.0 - q)) + F.lit(zb) * F.sqrt(p1 * (1.0 - p1) + p2 * (1.0 - p2)), 2
    ) / (mde * mde)
    required = F.ceil(need).cast("long")
    return counts.select(
        *by,
        _with_both_arms(p1).alias("baseline_rate"),
        required.alias("required_per_arm"),
        F.col("nc").cast("long").alias("control_users"),
        F.col("nt").cast("long").alias("treatment_users"),
        ((F.col("nc") >= required) & (F.col("nt") >= required)).alias("enough"),
    )


def benjamini_hochberg(tests: DataFrame, key: str, p_col: str = "p_value", q: float = 0.05) -> DataFrame:
    """False-discovery-rate adjusted p-values over test rows (one row per group).

    The table holds one row per tested group, so the global ranking window runs over the
    number of groups, not the number of units.
    """
    t = tests.filter(F.col(p_col).isNotNull()).select(key, p_col)
    order = Window.orderBy(F.col(p_col).asc(), F.col(key).asc_nulls_first())
    ranked = t.withColumn("_rank", F.row_number().over(order)).withColumn(
        "_m", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    )
    scaled = ranked.withColumn("_raw", F.col(p_col) * F.col("_m") / F.col("_rank"))
    suffix = Window.orderBy(F.col("_rank").desc()).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = scaled.withColumn("adjusted_p_value", F.least(F.min("_raw").over(suffix), F.lit(1.0)))
    return adjusted.select(key, p_col, "adjusted_p_value", (F.col("adjusted_p_value") <= q).alias("rejected"))


def sequential_looks(assignments_dated: DataFrame, date_col: str = "look_date", alpha: float = 0.05) -> DataFrame:
    """Cumulative daily looks with an O'Brien-Fleming-type boundary ``z / sqrt(information)``.

    Counts are aggregated per day first; the cumulative window then runs over one row per
    day.
    """
    crit = round(normal_quantile(1.0 - alpha / 2.0), 6)
    daily = arm_counts(assignments_dated.filter(F.col(date_col).isNotNull()), (date_col,))
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select(
        date_col,
        *[F.sum(c).over(w).alias(c) for c in ("nc", "xc", "nt", "xt")],
        F.sum(F.col("nc") + F.col("nt")).over(Window.partitionBy(F.lit(1))).alias("_all"),
    )
    z = proportion_test_columns(F.col("xc"), F.col("nc"), F.col("xt"), F.col("nt"), alpha, strict=False)["z_score"]
    info = F.col("_total_so_far") / F.col("_all")
    staged = cum.withColumn("_total_so_far", (F.col("nc") + F.col("nt")).cast("double"))
    staged = staged.withColumn("information", info).withColumn("z_score", z)
    staged = staged.withColumn("boundary", F.lit(crit) / F.sqrt("information"))
    staged = staged.withColumn("crossed", F.coalesce(F.abs("z_score") >= F.col("boundary"), F.lit(False)))
    first = F.min(F.when(F.col("crossed"), F.col(date_col))).over(Window.partitionBy(F.lit(1)))
    return staged.select(
        date_col,
        F.col("nc").cast("long").alias("control_users"),
        F.col("xc").cast("long").alias("control_conversions"),
        F.col("nt").cast("long").alias("treatment_users"),
        F.col("xt").cast("long").alias("treatment_conversions"),
        "information",
        "z_score",
        "boundary",
        "crossed",
        F.coalesce(F.col(date_col) == first, F.lit(False)).alias("first_crossing"),
    )


def cuped_test(frame: DataFrame, pre_col: str = "pre_spend", y_col: str = "converted") -> DataFrame:
    """Variance-reduced difference in means: ``y' = y - theta (x - mean x)``.

    One aggregate gives the means, variances and covariances of all rows and of each arm;
    the statistics of ``y'`` follow from them, so the rows are read once.
    """
    x, y = F.col(pre_col).cast("double"), F.col(y_col).cast("double")
    both = x.isNotNull() & y.isNotNull()
    aggs = [F.covar_samp(y, x).alias("_cov"), F.var_samp(x).alias("_var"), F.avg(x).alias("_mx")]
    for v, p in ((CONTROL, "c"), (TREATMENT, "t")):
        xa, ya = _arm(v, F.when(both, x)), _arm(v, F.when(both, y))
        aggs += [
            F.count(xa).alias(f"_n{p}"),
            F.avg(xa).alias(f"_x{p}"),
            F.avg(ya).alias(f"_y{p}"),
            F.var_samp(xa).alias(f"_vx{p}"),
            F.var_samp(ya).alias(f"_vy{p}"),
            F.covar_samp(ya, xa).alias(f"_cov{p}"),
        ]
    theta = F.when(F.col("_var").isNull() | (F.col("_var") == 0), F.lit(0.0)).otherwise(F.col("_cov") / F.col("_var"))

    def mean(p: str) -> Column:
        return F.col(f"_y{p}") - F.col("theta") * (F.col(f"_x{p}") - F.col("_mx"))

    def variance(p: str) -> Column:
        v = F.col(f"_vy{p}") - 2 * F.col("theta") * F.col(f"_cov{p}") + F.col("theta") ** 2 * F.col(f"_vx{p}")
        return F.when(v < 0, F.lit(0.0)).otherwise(v)

    arms = frame.agg(*aggs).withColumn("theta", theta)
    arms = arms.select(
        "theta",
        mean("c").alias("control_mean"),
        mean("t").alias("treatment_mean"),
        variance("c").alias("_vc"),
        variance("t").alias("_vt"),
        "_nc",
        "_nt",
    )
    lift = F.col("treatment_mean") - F.col("control_mean")
    se = F.sqrt(F.col("_vt") / F.col("_nt") + F.col("_vc") / F.col("_nc"))
    z = F.when((se == 0) | se.isNull(), F.lit(0.0)).otherwise(lift / se)
    return arms.select(
        "theta",
        "control_mean",
        "treatment_mean",
        lift.alias("adjusted_lift"),
        se.alias("standard_error"),
        z.alias("z_score"),
        normal_two_sided_tail(z).alias("p_value"),
    )


def hash_sample(df: DataFrame, key: str, probability: float, seed: int) -> DataFrame:
    """Distinct keys whose keyed uniform number is below ``probability``.

    Membership depends only on key, seed and probability; raising it only adds keys.
    """
    u = hash_uniform(key, seed)
    keys = df.select(key).filter(F.col(key).isNotNull())
    return keys.withColumn("sample_u", u).filter(F.col("sample_u") < probability).dropDuplicates([key])


