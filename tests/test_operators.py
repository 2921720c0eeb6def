"""Distributed ranking, running totals and connected components against brute force on small rows."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from monthend.operators.ranking import running_total, top_k_per_group, value_at_rank
from monthend.plans.profiles import profile_identity_clusters


def _skewed_rows(n=4000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}"
        rows.append((i, key, Decimal(rng.randint(-500, 50_000)) / 100))
    return rows


def test_value_at_rank_is_exact(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id bigint, g string, v decimal(18,2)")
    got = {r["g"]: r["value"] for r in value_at_rank(df, ["g"], "v", F.ceil(F.col("n") / F.lit(2))).collect()}
    groups = {}
    for _, g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in groups.items()}
    assert got == want


def test_top_k_per_group(spark):
    rows = [(i % 5, i, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, u int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("u")], 4)
    got = sorted((r["g"], r["rank"], r["u"]) for r in got.collect())
    want = []
    for g in range(5):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        want.extend((g, i + 1, m[1]) for i, m in enumerate(members))
    assert got == sorted(want)


def test_running_total_spans_partitions(spark):
    rows = _skewed_rows(3000, seed=3)
    df = spark.createDataFrame(rows, "id bigint, g string, v decimal(18,2)")
    got = {r["id"]: r["total"] for r in running_total(df, "g", ["id"], F.col("v"), "total", partitions=7).collect()}
    acc, want = {}, {}
    for i, g, v in sorted(rows, key=lambda r: (r[1], r[0])):
        acc[g] = acc.get(g, Decimal(0)) + v
        want[i] = acc[g]
    assert got == want


def test_running_total_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, None, 2), (2, None, 3), (3, "a", 4)], "id int, g string, v int")
    got = {r["id"]: r["total"] for r in running_total(df, "g", ["id"], F.col("v"), "total", partitions=3).collect()}
    assert got == {1: 2, 2: 5, 3: 4}


def test_identity_clusters_follow_links_transitively(spark):
    # Made-up profiles: 1-2 share a mobile, 2-3 share an email, 4 is alone, 5-6 share a mobile written differently.
    rows = [(1, "+8801011111111", None), (2, "01011111111", "A@x.org "), (3, None, "a@x.org"),
            (4, "01099999999", ""), (5, "+880 1022 222222", None), (6, "8801 022222222", None), (7, None, None)]
    df = spark.createDataFrame(rows, "id bigint, mobile string, email string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in profile_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1)}


def test_running_max_spans_partitions(spark):
    rows = _skewed_rows(2000, seed=11)
    df = spark.createDataFrame(rows, "id bigint, g string, v decimal(18,2)")
    got = {r["id"]: r["m"] for r in running_total(df, "g", ["id"], F.col("v"), "m", partitions=5, how="max").collect()}
    best, want = {}, {}
    for i, g, v in sorted(rows, key=lambda r: (r[1], r[0])):
        best[g] = v if g not in best else max(best[g], v)
        want[i] = best[g]
    assert got == want


def test_forecast_matches_a_least_squares_fit(spark):
    from conftest import sf_dir
    from monthend import jobs

    folder = sf_dir("sf0.01")
    monthly = [(r["period"], r["Divisions"], r["amount_total"])
               for r in jobs.division_monthly_collections(spark, folder).collect()]
    index = {p: int(p[:4]) * 12 + int(p[5:7]) for p, _, _ in monthly}
    last = max(index.values())
    want = {}
    for division in {d for _, d, _ in monthly}:
        pts = [(index[p], float(a)) for p, d, a in monthly if d == division and a is not None]
        if not pts:
            continue
        n = len(pts)
        mx = sum(x for x, _ in pts) / n
        my = sum(y for _, y in pts) / n
        sxx = sum((x - mx) ** 2 for x, _ in pts)
        if sxx == 0:
            value = my
        else:
            slope = sum((x - mx) * (y - my) for x, y in pts) / sxx
            value = my + slope * (last + 1 - mx)
        want[division] = max(value, 0.0)
    got = {r["Divisions"]: float(r["forecast_amount"]) for r in jobs.monthly_collections_forecast(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.01 + 1e-9 * abs(want[d]) for d in want)
    nxt = last + 1
    periods = {r["period"] for r in jobs.monthly_collections_forecast(spark, folder).collect()}
    assert periods == {f"{(nxt - 1) // 12:04d}-{(nxt - 1) % 12 + 1:02d}"}
