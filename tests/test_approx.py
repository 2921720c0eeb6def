"""Approximate queries within their stated error bounds, and identity clusters against union-find."""

from __future__ import annotations

import math
import re

import pytest

from conftest import DATA_ROOT, duck_for, sf_dir
from monthend import jobs

FOLDERS = [f for f in ("sf0.01", "odd") if (DATA_ROOT / f).exists()]
BUCKET_SQL = """CASE WHEN lower(method) = 'cash on delivery' THEN 'COD' WHEN lower(method) = 'bkash' THEN 'bKash'
    WHEN lower(method) IN ('cbl', 'cheque', 'partner_wallet', 'ssl', 'transfer') THEN 'Online'
    WHEN lower(method) IN ('bonus', 'wallet') THEN 'Platform_Credit' WHEN lower(method) = 'platformpay' THEN 'PlatformPay'
    ELSE 'Other' END"""


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


def test_distinct_collectors_within_five_percent(spark, folder):
    got = {r[0]: r[1] for r in jobs.approx_distinct_collectors_monthly(spark, sf_dir(folder)).collect()}
    exact = dict(duck_for(sf_dir(folder)).execute(
        "SELECT strftime(created_at, '%Y-%m'), count(DISTINCT created_by_name) FROM partner_order_payments "
        "WHERE created_at IS NOT NULL AND created_by_name IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_credit_users_within_five_percent(spark, folder):
    got = {r[0]: r[1] for r in jobs.approx_distinct_credit_users_monthly(spark, sf_dir(folder)).collect()}
    exact = dict(duck_for(sf_dir(folder)).execute(
        "SELECT strftime(created_at - INTERVAL 6 HOUR, '%Y-%m'), count(DISTINCT user_id) FROM bonus_logs "
        "WHERE created_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _position_ok(values, q, value, slack=0.01):
    n = len(values)
    lo = min(max(math.floor((q - slack) * n), 1), n)
    hi = min(max(math.ceil((q + slack) * n), 1), n)
    return values[lo - 1] <= value <= values[hi - 1] and value in values


def test_payment_quantiles_within_rank_bounds(spark, folder):
    got = {r["bucket"]: r for r in jobs.approx_payment_amount_quantiles(spark, sf_dir(folder)).collect()}
    rows = duck_for(sf_dir(folder)).execute(
        f"SELECT {BUCKET_SQL} AS bucket, amount FROM (SELECT DISTINCT id, method, amount FROM partner_order_payments "
        "WHERE amount IS NOT NULL)").fetchall()
    by_bucket = {}
    for b, a in rows:
        by_bucket.setdefault(b, []).append(a)
    assert set(got) == set(by_bucket)
    for b, values in by_bucket.items():
        values.sort()
        assert got[b]["payments"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _position_ok(values, q, got[b][col]), (b, col)


def test_cycle_time_median_within_rank_bounds(spark, folder):
    got = {r["master_category_id"]: r for r in jobs.approx_cycle_time_quantiles(spark, sf_dir(folder)).collect()}
    rows = duck_for(sf_dir(folder)).execute(
        "SELECT master_category_id, (epoch_us(closed_date) - epoch_us(order_first_created)) / 3600000000.0 "
        "FROM partner_order_report WHERE closed_date IS NOT NULL AND order_first_created IS NOT NULL").fetchall()
    groups = {}
    for k, h in rows:
        groups.setdefault(k, []).append(h)
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        assert got[k]["orders"] == len(values)
        n = len(values)
        lo = min(max(math.floor(0.49 * n), 1), n)
        hi = min(max(math.ceil(0.51 * n), 1), n)
        assert values[lo - 1] - 1e-9 <= got[k]["median_hours"] <= values[hi - 1] + 1e-9


def test_top_collectors_thresholds(spark, folder):
    got = {r[0]: r[1] for r in jobs.approx_top_collectors(spark, sf_dir(folder)).collect()}
    rows = duck_for(sf_dir(folder)).execute(
        "SELECT created_by_name, count(DISTINCT id) FROM partner_order_payments WHERE created_by_name IS NOT NULL "
        "GROUP BY 1").fetchall()
    total = sum(n for _, n in rows)
    exact = {name: n / total for name, n in rows}
    assert all(name in got for name, share in exact.items() if share >= 0.01)
    assert all(exact[name] >= 0.009 for name in got)
    assert all(abs(got[name] - exact[name]) <= 0.1 * exact[name] for name in got)


def _mobile_key(mobile):
    if mobile is None:
        return None
    digits = re.sub(r"[^0-9]", "", mobile)
    return digits[-11:] if digits else None


def test_identity_clusters_match_union_find(spark, folder):
    rows = duck_for(sf_dir(folder)).execute("SELECT id, mobile, email FROM profiles").fetchall()
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for i, mobile, email in rows:
        keys = [("m", _mobile_key(mobile))]
        if email is not None and email.strip() != "":
            keys.append(("e", email.strip().lower()))
        for key in keys:
            if key[1] is None:
                continue
            if key in owners:
                a, b = find(i), find(owners[key])
                parent[max(a, b)] = min(a, b)
            else:
                owners[key] = i
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.profile_identity_clusters(spark, sf_dir(folder)).collect()}
    assert got == want
