"""Approximate reports stay within their stated error against exact answers."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import logs
from quarry.reports import air as RA
from quarry.reports import logs as RL
from quarry.reports import sales as RS
from quarry.reports import sensors as RN


def rank_ok(values, got, q):
    """``got`` is an element of ``values`` within ceil(1% n) ranks of ceil(q n)."""
    v = sorted(values)
    n = len(v)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_no2_percentiles_rank_error(spark, scale, request):
    folder = request.getfixturevalue(scale)
    cur = RA.current(spark, folder).where(F.col("NO2").isNotNull()).select("station_name", "NO2").toPandas()
    for r in RA.no2_approx_percentiles(spark, folder).collect():
        vals = cur[cur.station_name.isna()].NO2 if r.station_name is None else cur[cur.station_name == r.station_name].NO2
        assert r.n == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(list(vals), got, q)


def test_pm25_quartiles_rank_error(spark, sf001):
    pdf = RN.series(spark, sf001).select("site", "pm25_ugm3").toPandas().dropna()
    for r in RN.pm25_approx_quantiles_by_site(spark, sf001).collect():
        vals = list(pdf[pdf.site == r.site].pm25_ugm3)
        assert r.n == len(vals) and r.q1 <= r.q2 <= r.q3
        for q, got in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert rank_ok(vals, got, q)


def test_response_size_quantiles_rank_error(spark, sf001):
    vals = [r.bytes for r in RL.requests(spark, sf001).select("bytes").collect() if r.bytes is not None]
    r = RL.log_response_size_quantiles(spark, sf001).collect()[0]
    assert r.n == len(vals) and r.p50 <= r.p95 <= r.p99
    for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
        assert rank_ok(vals, got, q)


def within(est, exact):
    return abs(est - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approx_distinct_clients(spark, sf001):
    exact = {r.url: (r.requests, r.clients) for r in RL.log_distinct_clients_per_url(spark, sf001).collect()}
    for r in RL.log_approx_distinct_clients(spark, sf001).collect():
        assert r.requests == exact[r.url][0]
        assert within(r.clients, exact[r.url][1])


def test_approx_distinct_books(spark, sf001):
    src = RS.book_sales(spark, sf001).where(F.col("sale_date").isNotNull())
    exact = {
        (r.y, r.m): (r.rows, r.books)
        for r in src.groupBy(F.year("sale_date").alias("y"), F.month("sale_date").alias("m"))
        .agg(F.count("*").alias("rows"), F.count_distinct("book_id").alias("books"))
        .collect()
    }
    got = RS.sales_approx_distinct_books_by_month(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.rows == exact[(r.year, r.month)][0]
        assert within(r.books, exact[(r.year, r.month)][1])


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_heavy_hitters_bounds(spark, sf001, share):
    reqs = RL.requests(spark, sf001)
    exact = {r.url: r["count"] for r in reqs.groupBy("url").count().collect()}
    n = sum(exact.values())
    got = {r.url: r.requests for r in logs.url_heavy_hitters(reqs, share).collect()}
    assert {u for u, c in exact.items() if c >= share * n} <= set(got)
    assert all(exact[u] >= 0.9 * share * n for u in got)
    assert all(abs(exact[u] - c) <= 0.001 * n for u, c in got.items())


def test_heavy_hitters_with_many_distinct_values(spark):
    # Many rare values around a few frequent ones, over several partitions.
    values = [f"/rare/{i}" for i in range(20000)] + ["/hot"] * 3000 + ["/warm"] * 400 + ["/edge"] * 231
    df = spark.createDataFrame(pd.DataFrame({"url": values}).sample(frac=1.0, random_state=1)).repartition(6)
    got = {r.url: r.requests for r in logs.url_heavy_hitters(df.withColumn("x", F.lit(1)), 0.01).collect()}
    n = len(values)
    assert "/hot" in got and "/warm" in got
    assert all(abs(c - values.count(u)) <= 0.001 * n for u, c in got.items())
    assert not any(u.startswith("/rare/") for u in got)
