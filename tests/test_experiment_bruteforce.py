"""Experiment statistics against plain-Python recomputations from the assignment rows."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from bazaar.plans import experiments as jobs


def tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def ztest(xc, nc, xt, nt):
    pc, pt = xc / nc, xt / nt
    p = (xc + xt) / (nc + nt)
    root = math.sqrt(p * (1 - p) * (1 / nc + 1 / nt))
    z = 0.0 if root == 0 else (pt - pc) / root
    return pc, pt, z, tail(z)


def srm_p(nc, nt):
    total = nc + nt
    chi = (nc - total / 2) ** 2 / (total / 2) + (nt - total / 2) ** 2 / (total / 2)
    return chi, tail(math.sqrt(chi))


@pytest.fixture(scope="module")
def rows(spark, sf001):
    a = jobs.assignments(spark, sf001, keep=("customer_state", "customer_unique_id", "order_purchase_timestamp"))
    return a.collect()


def arms(rs):
    c = {"control": [0, 0], "treatment": [0, 0]}
    for r in rs:
        if r.order_id is not None:
            c[r.variant][0] += r.converted
            c[r.variant][1] += 1
    return c["control"][0], c["control"][1], c["treatment"][0], c["treatment"][1]


def test_primary_test_srm_and_decision(spark, sf001, rows):
    xc, nc, xt, nt = arms(rows)
    pc, pt, z, p = ztest(xc, nc, xt, nt)
    got = jobs.proportion_test(spark, sf001).first()
    assert got.control_rate == pytest.approx(pc) and got.treatment_rate == pytest.approx(pt)
    assert got.z_score == pytest.approx(z) and got.p_value == pytest.approx(p, rel=1e-9)
    se = math.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
    crit = NormalDist().inv_cdf(0.975)
    assert got.ci_low == pytest.approx(pt - pc - crit * se) and got.ci_high == pytest.approx(pt - pc + crit * se)
    chi, sp = srm_p(nc, nt)
    s = jobs.srm_test(spark, sf001).first()
    assert s.chi_square == pytest.approx(chi) and s.p_value == pytest.approx(sp, rel=1e-9)
    d = jobs.experiment_decision(spark, sf001).first()
    ship = p < 0.05 and pt - pc > 0 and not sp < 0.01
    assert d.decision == ("SHIP" if ship else "HOLD")


def test_per_state_and_fdr(spark, sf001, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.customer_state].append(r)
    got = {r.customer_state: r for r in jobs.experiment_by_state(spark, sf001).collect()}
    assert set(got) == set(groups)
    pvals = {}
    for state, rs in groups.items():
        xc, nc, xt, nt = arms(rs)
        g = got[state]
        assert (g.control_users, g.control_conversions, g.treatment_users, g.treatment_conversions) == (nc, xc, nt, xt)
        if nc == 0 or nt == 0:
            assert g.p_value is None and g.decision == "HOLD"
            continue
        _, _, z, p = ztest(xc, nc, xt, nt)
        assert g.z_score == pytest.approx(z) and g.p_value == pytest.approx(p, rel=1e-9)
        assert g.srm_p_value == pytest.approx(srm_p(nc, nt)[1], rel=1e-9)
        pvals[state] = p
    order = sorted(pvals.items(), key=lambda kv: (kv[1], kv[0] is not None, kv[0] or ""))
    m = len(order)
    raw = [p * m / (i + 1) for i, (_, p) in enumerate(order)]
    adjusted = {s: min(1.0, min(raw[i:])) for i, (s, _) in enumerate(order)}
    bh = {r.customer_state: r for r in jobs.multiple_comparison_correction(spark, sf001).collect()}
    assert set(bh) == set(adjusted)
    for s, a in adjusted.items():
        assert bh[s].adjusted_p_value == pytest.approx(a, rel=1e-9)
        assert bh[s].rejected == (a <= 0.05)


def test_sequential_looks(spark, sf001, rows):
    daily = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        if r.order_purchase_timestamp is None:
            continue
        d = r.order_purchase_timestamp.date()
        k = 0 if r.variant == "control" else 2
        daily[d][k] += 1
        daily[d][k + 1] += r.converted
    total = sum(v[0] + v[2] for v in daily.values())
    got = {r.look_date: r for r in jobs.sequential_test_daily(spark, sf001).collect()}
    assert set(got) == set(daily)
    nc = xc = nt = xt = 0
    first = None
    for d in sorted(daily):
        nc += daily[d][0]
        xc += daily[d][1]
        nt += daily[d][2]
        xt += daily[d][3]
        g = got[d]
        assert (g.control_users, g.control_conversions, g.treatment_users, g.treatment_conversions) == (nc, xc, nt, xt)
        info = (nc + nt) / total
        assert g.information == pytest.approx(info)
        assert g.boundary == pytest.approx(1.959964 / math.sqrt(info))
        if nc == 0 or nt == 0:
            assert g.z_score is None and g.crossed is False
        else:
            z = ztest(xc, nc, xt, nt)[2]
            assert g.z_score == pytest.approx(z)
            crossed = abs(z) >= 1.959964 / math.sqrt(info)
            assert g.crossed == crossed
            if crossed and first is None:
                first = d
        assert g.first_crossing == (d == first)


def test_cuped(spark, sf001, rows):
    spend = defaultdict(list)
    for r in rows:
        if r.customer_unique_id is not None and r.order_purchase_timestamp is not None:
            spend[r.customer_unique_id].append((r.order_purchase_timestamp, r.payment_value))
    x = []
    for r in rows:
        pre = 0.0
        if r.customer_unique_id is not None and r.order_purchase_timestamp is not None:
            pre = sum(v for t, v in spend[r.customer_unique_id] if t < r.order_purchase_timestamp)
        x.append(pre)
    x = np.array(x)
    y = np.array([r.converted for r in rows], dtype=float)
    var = x.var(ddof=1)
    theta = 0.0 if var == 0 else np.cov(y, x, ddof=1)[0, 1] / var
    adj = y - theta * (x - x.mean())
    treat = np.array([r.variant == "treatment" for r in rows])
    mt, mc = adj[treat].mean(), adj[~treat].mean()
    se = math.sqrt(adj[treat].var(ddof=1) / treat.sum() + adj[~treat].var(ddof=1) / (~treat).sum())
    got = jobs.cuped_adjusted_test(spark, sf001).first()
    assert got.theta == pytest.approx(theta, rel=1e-6, abs=1e-12)
    assert got.adjusted_lift == pytest.approx(mt - mc, rel=1e-6, abs=1e-12)
    assert got.standard_error == pytest.approx(se, rel=1e-6)
    assert got.p_value == pytest.approx(tail((mt - mc) / se), rel=1e-6)
