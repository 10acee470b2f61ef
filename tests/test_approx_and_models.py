"""Approximate jobs within their stated error, identity clusters against a brute force, model quality."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import identity, risk, skew
from tests.conftest import duck_for, plan_text


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_customers_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["month"]: (r["customers"], r["lines"]) for r in skew.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = duck_for(folder).sql(
        "SELECT date_trunc('month', sale_date)::DATE, count(DISTINCT customer_id), count(*) FROM raw_sales GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, distinct, lines in exact:
        est, n = got[month]
        assert n == lines
        assert abs(est - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    amounts = {}
    sql = """
      WITH lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
          status DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
          currency DESC NULLS LAST) rn FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
      SELECT CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END, amount
      FROM lo WHERE amount IS NOT NULL"""
    for st, a in con.sql(sql).fetchall():
        amounts.setdefault(st, []).append(a)
    rows = skew.approx_amount_quantiles(spark, folder).collect()
    assert {r["status"] for r in rows} == set(amounts)
    for r in rows:
        vals = sorted(amounts[r["status"]])
        n = len(vals)
        assert r["orders"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck_for(folder)
    n = con.sql("SELECT count(*) FROM raw_orders").fetchall()[0][0]
    true = dict(con.sql("SELECT customer_id, count(*) FROM raw_orders GROUP BY 1").fetchall())
    got = {r["customer_id"]: r["est_rows"] for r in skew.approx_hot_customers(spark, folder).collect()}
    for key, c in true.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - true[key]) <= 0.001 * n


def test_heavy_hitters_with_a_third_of_rows_on_one_key(spark):
    from lakeshore.operators.heavy_hitters import heavy_hitters

    # Made-up keys: one key on a third of the rows, a long tail, some NULLs.
    df = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")))
        .alias("k")
    ).repartition(7)
    got = {r["k"]: r["est_rows"] for r in heavy_hitters(df, "k").collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 10_000) <= 30
    plan = plan_text(heavy_hitters(df, "k"))
    assert "Python" not in plan and "Pandas" not in plan and plan.count("Range (0, 30000") == 1
    nulls = heavy_hitters(spark.sql("select if(id < 2, null, 'x') k from range(5)"), "k").collect()
    assert {tuple(r) for r in nulls} == {(None, 2, 0.4), ("x", 3, 0.6)}
    assert heavy_hitters(df.where("false"), "k").collect() == []


def _norm_name(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


def _norm_email(s):
    if s is None:
        return None
    e = s.strip(" ").lower()
    return e if e.count("@") == 1 else None


def test_identity_clusters_match_union_find(spark, odd):
    folder = odd
    con = duck_for(folder)
    rows = con.sql(
        """SELECT customer_id, customer_name, email, region FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
               customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST, created_at DESC NULLS LAST) rn
             FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1"""
    ).fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for cid, name, email, region in rows:
        keys = []
        e = _norm_email(email)
        if e is not None:
            keys.append(("e", e))
        n = _norm_name(name)
        r = region.strip(" ").upper() if region is not None else None
        if n is not None and r is not None:
            keys.append(("n", n, r))
        for k in keys:
            if k in first:
                union(first[k], cid)
            else:
                first[k] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    expect = {(c, min(m), len(m)) for m in members.values() if len(m) >= 2 for c in m}
    got = {tuple(r) for r in identity.customer_identity_clusters(spark, folder).collect()}
    assert got == expect


def test_components_on_a_chain_and_a_big_group(spark):
    from lakeshore.operators.components import components

    # Made-up graph: a chain a-b-c-d through pairwise groups, and one group of 50 members.
    chain = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("c", "g3"), ("d", "g3"), ("e", "solo")]
    star = [(f"m{i:02d}", "big") for i in range(50)]
    df = spark.createDataFrame(chain + star, "node string, group string")
    got = {r["node"]: (r["component"], r["size"]) for r in components(df).collect()}
    assert all(got[x] == ("a", 4) for x in "abcd")
    assert got["e"] == ("e", 1)
    assert all(got[f"m{i:02d}"] == ("m00", 50) for i in range(50))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cancellation_model_scores_pending_and_beats_chance(spark, request, which):
    from lakeshore.operators.latest import latest_orders
    from lakeshore.sources import raw

    folder = request.getfixturevalue(which)
    scores, auc, _ = risk.fit_and_score(latest_orders(raw.raw_orders(spark, folder)))
    assert auc >= 0.60
    pending = duck_for(folder).sql(
        """SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
             status DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
             currency DESC NULLS LAST) rn FROM raw_orders WHERE order_id IS NOT NULL)
           WHERE rn = 1 AND lower(trim(status)) = 'pending'"""
    ).fetchall()[0][0]
    stats = scores.agg(F.count("*"), F.count("cancel_probability"), F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert stats[0] == stats[1] == pending
    assert 0.0 <= stats[2] <= stats[3] <= 1.0


def test_approximate_profile_within_its_error(spark, sf001):
    from lakeshore.plans.quality import column_profile
    from lakeshore.sources import raw

    orders = raw.raw_orders(spark, sf001)
    exact = {r["column_name"]: r for r in column_profile(orders, "raw_orders").collect()}
    approx = {r["column_name"]: r for r in column_profile(orders, "raw_orders", exact=False).collect()}
    for c, r in exact.items():
        assert approx[c]["rows"] == r["rows"] and approx[c]["null_count"] == r["null_count"]
        assert abs(approx[c]["distinct_count"] - r["distinct_count"]) <= max(2, 0.05 * r["distinct_count"])


def test_components_of_a_long_chain(spark):
    from lakeshore.operators.components import components

    # Group i links nodes i and i + 1, with ids in an order unlike the chain's.
    links = spark.range(300).select(F.explode(F.array("id", F.col("id") + 1)).alias("at"), F.col("id").alias("group"))
    got = components(links.select((F.col("at") * 7919 % 1009).alias("node"), "group")).agg(F.countDistinct("component"), F.min("component"), F.count("node")).first()
    assert tuple(got) == (1, min(i * 7919 % 1009 for i in range(301)), 301)
