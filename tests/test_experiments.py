"""Experiment operators: hash parity, test statistics, generated-order cases, SQL checks."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bazaar.functions.hashing import hash_uniform
from bazaar.functions.stats import chi_square_1df_tail, normal_two_sided_tail
from bazaar.operators import experiments as ex
from bazaar.plans import experiments as jobs
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def counts(spark, xc, nc, xt, nt):
    return spark.createDataFrame([(xc, nc, xt, nt)], "xc long, nc long, xt long, nt long")


def test_hash_matches_hashlib(spark):
    keys = [f"order-{i}" for i in range(300)] + ["0", "é", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.u for r in df.select("k", hash_uniform("k", 20260910).alias("u")).collect()}
    for k in keys:
        want = int(hashlib.sha256(f"20260910:{k}".encode()).hexdigest()[:16], 16) / float(16**16 - 1)
        assert got[k] == want


@pytest.mark.parametrize(
    "seed,key,u",
    [
        (10, "order-0", 0.9339967833685949),
        (20260910, "order-0", 0.8511200127283001),
        (20260911, "order-0", 0.6138264061863881),
        (20260910, "0", 0.01840832950783414),
    ],
)
def test_hash_vectors(spark, seed, key, u):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(hash_uniform("k", seed)).first()[0] == u


def test_normal_tail_matches_erfc(spark):
    zs = [i / 8 for i in range(0, 240)] + [-1.5, 37.5]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    rows = df.select("z", normal_two_sided_tail("z").alias("p")).collect()
    for r in rows:
        want = math.erfc(abs(r.z) / math.sqrt(2))
        assert math.isclose(r.p, want, rel_tol=1e-11, abs_tol=1e-300), (r.z, r.p, want)


def test_proportion_test_known_case(spark):
    row = ex.proportion_test(counts(spark, 200, 1000, 250, 1000)).first()
    assert row.absolute_lift == pytest.approx(0.05)
    assert row.relative_lift == pytest.approx(0.25)
    assert row.z_score == pytest.approx(2.677398, abs=1e-6)
    assert row.p_value == pytest.approx(0.007420, abs=1e-6)
    assert row.standard_error == pytest.approx(0.018641, abs=1e-6)
    assert row.ci_low == pytest.approx(0.013464, abs=1e-6)
    assert row.ci_high == pytest.approx(0.086536, abs=1e-6)
    assert row.significant is True


def test_proportion_test_rejects_bad_counts(spark):
    with pytest.raises(PySparkException):
        ex.proportion_test(counts(spark, 11, 10, 5, 10)).collect()


def test_srm_cases(spark):
    ok = ex.srm_test(counts(spark, 0, 501, 0, 499)).first()
    assert ok.chi_square == pytest.approx(0.004)
    assert ok.p_value == pytest.approx(0.949571, abs=1e-6)
    assert ok.srm_detected is False
    bad = ex.srm_test(counts(spark, 0, 700, 0, 300)).first()
    assert bad.chi_square == pytest.approx(160.0)
    assert bad.p_value == pytest.approx(1.1315e-36, rel=1e-3)
    assert bad.srm_detected is True


def test_chi_square_tail_far(spark):
    df = spark.createDataFrame([(160.0,), (0.0,)], "x double")
    p = [r[0] for r in df.select(chi_square_1df_tail("x")).collect()]
    assert p[0] == pytest.approx(math.erfc(math.sqrt(160.0 / 2)), rel=1e-10)
    assert p[1] == 1.0


def generated(spark, n):
    rows = [(f"order-{i}", float(100 + i % 50), float(10 + i % 5), 5 + i % 20) for i in range(n)]
    return spark.createDataFrame(rows, "order_id string, payment_value double, freight_value double, delivery_days int")


def test_generated_orders_seed_10(spark):
    a = ex.experiment_assignments(generated(spark, 100), seed=10)
    c = ex.arm_counts(a).first()
    assert (c.xc, c.nc, c.xt, c.nt) == (12, 54, 7, 46)
    again = ex.experiment_assignments(generated(spark, 100), seed=10)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, again.collect()))
    res = ex.experiment_result(ex.arm_counts(a)).first()
    assert res.primary_metric.p_value == pytest.approx(0.373505, abs=1e-6)
    assert res.decision == "HOLD"


def test_generated_orders_lift_005(spark):
    a = ex.experiment_assignments(generated(spark, 4000), lift=0.05)
    c = ex.arm_counts(a).first()
    assert (c.xc, c.nc, c.xt, c.nt) == (425, 2008, 493, 1992)
    res = ex.experiment_result(ex.arm_counts(a)).first()
    assert res.primary_metric.z_score == pytest.approx(2.694917, abs=1e-6)
    assert res.primary_metric.p_value == pytest.approx(0.007041, abs=1e-6)
    assert res.sample_ratio_mismatch.p_value == pytest.approx(0.800282, abs=1e-6)
    assert res.decision == "SHIP"


def test_sample_size_known_case(spark):
    row = ex.sample_size_check(counts(spark, 200, 1000, 0, 1000)).first()
    assert row.baseline_rate == pytest.approx(0.2)
    assert row.required_per_arm == 11472
    assert row.enough is False


def test_variant_summary_needs_both_arms(spark):
    a = ex.experiment_assignments(generated(spark, 20)).filter(F.col("variant") == "control")
    with pytest.raises(PySparkException):
        ex.variant_summary(a).collect()


def test_benjamini_hochberg_matches_definition(spark):
    ps = [("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.20), (None, 0.03)]
    df = spark.createDataFrame(ps, "s string, p_value double")
    got = {r.s: (r.adjusted_p_value, r.rejected) for r in ex.benjamini_hochberg(df, "s").collect()}
    order = sorted(ps, key=lambda t: (t[1], t[0] is not None, t[0] or ""))
    m = len(order)
    raw = [p * m / (i + 1) for i, (_, p) in enumerate(order)]
    adj = [min(1.0, min(raw[i:])) for i in range(m)]
    for (s, _), a in zip(order, adj):
        assert got[s][0] == pytest.approx(a)
        assert got[s][1] == (a <= 0.05)


def test_cuped_prior_spend_brute_force(spark):
    # made-up purchases for the test: person, time, cents, including ties and a NULL person
    rows = [("p1", 1, 100), ("p1", 2, 50), ("p1", 2, 25), ("p1", 5, 10), ("p2", 3, 7), (None, 4, 9), ("p2", None, 3)]
    rows += [("hot", t, t) for t in range(1, 400)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    from bazaar.operators.running import prior_total

    got = [tuple(r) for r in prior_total(df, "k", "t", "v", "pre").select("k", "t", "v", "pre").collect()]
    want = []
    for k, t, v in rows:
        pre = 0
        if k is not None and t is not None:
            pre = sum(v2 for k2, t2, v2 in rows if k2 == k and t2 is not None and t2 < t)
        want.append((k, t, v, pre))
    key = lambda r: tuple((x is None, x if x is not None else 0) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


SQL_CASES = [
    ("experiment_assignments", jobs.experiment_assignments, jobs.EXPERIMENT_ASSIGNMENTS_SQL),
    ("variant_summary", jobs.variant_summary, jobs.VARIANT_SUMMARY_SQL),
    ("experiment_guardrails", jobs.experiment_guardrails, jobs.EXPERIMENT_GUARDRAILS_SQL),
    ("user_level_assignment", jobs.user_level_assignment, jobs.USER_LEVEL_ASSIGNMENT_SQL),
    ("exposure_audit", jobs.exposure_audit, jobs.EXPOSURE_AUDIT_SQL),
    ("covariate_balance", jobs.covariate_balance, jobs.COVARIATE_BALANCE_SQL),
    ("guardrail_check", jobs.guardrail_check, jobs.GUARDRAIL_CHECK_SQL),
    ("hash_sample_orders", jobs.hash_sample_orders, jobs.HASH_SAMPLE_ORDERS_SQL),
    ("sample_size_check", jobs.sample_size_check, jobs.SAMPLE_SIZE_CHECK_SQL),
    ("proportion_test", jobs.proportion_test, jobs.PROPORTION_TEST_SQL),
    ("srm_test", jobs.srm_test, jobs.SRM_TEST_SQL),
    ("experiment_decision", jobs.experiment_decision, jobs.EXPERIMENT_DECISION_SQL),
    ("lift_measures", jobs.lift_measures, jobs.LIFT_MEASURES_SQL),
    ("experiment_run", jobs.experiment_run, jobs.EXPERIMENT_RUN_SQL),
    ("experiment_by_state", jobs.experiment_by_state, jobs.EXPERIMENT_BY_STATE_SQL),
    ("multiple_comparison_correction", jobs.multiple_comparison_correction, jobs.MULTIPLE_COMPARISON_CORRECTION_SQL),
    ("sequential_test_daily", jobs.sequential_test_daily, jobs.SEQUENTIAL_TEST_DAILY_SQL),
    ("cuped_adjusted_test", jobs.cuped_adjusted_test, jobs.CUPED_ADJUSTED_TEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_rows(got, want)


def test_experiment_run_round_trip(spark, sf001):
    res = jobs.experiment_run(spark, sf001).collect()
    assert len(res) == 1
    r = res[0]
    assert r.experiment_name == "checkout_reassurance_banner"
    test = jobs.proportion_test(spark, sf001).first()
    assert r.primary_metric.p_value == pytest.approx(test.p_value)
    assert r.decision == jobs.experiment_decision(spark, sf001).first().decision
    lift = jobs.lift_measures(spark, sf001).first()
    assert lift.absolute_lift == pytest.approx(test.absolute_lift)
    assert lift.relative_lift == pytest.approx(test.relative_lift)


def test_by_state_and_sequential_consistent(spark, sf001):
    states = jobs.experiment_by_state(spark, sf001).collect()
    total = jobs.variant_summary(spark, sf001).collect()
    users = {r.variant: r.users for r in total}
    assert sum(r.control_users for r in states) == users["control"]
    assert sum(r.treatment_users for r in states) == users["treatment"]
    bh = jobs.multiple_comparison_correction(spark, sf001).collect()
    assert len(bh) == sum(1 for r in states if r.p_value is not None)
    looks = jobs.sequential_test_daily(spark, sf001).orderBy("look_date").collect()
    assert looks[-1].information == pytest.approx(1.0)
    assert sum(1 for r in looks if r.first_crossing) <= 1
    cuped = jobs.cuped_adjusted_test(spark, sf001).first()
    assert cuped.p_value is not None
