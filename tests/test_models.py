"""Model reports: exact fits against SQL, stable clusters, sane forecasts."""

import datetime as dt
import math

import numpy as np

from quarry.operators import logs


def check_stable(rows, k):
    pts = np.array([[r.no2, r.o3, r.pm10] for r in rows])
    lab = np.array([r.cluster for r in rows])
    assert set(lab) == set(range(k))
    means = np.array([pts[lab == c].mean(axis=0) for c in range(k)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), lab]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def brute_pagerank(edges, d=0.85, iters=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, b, w in edges:
        out.setdefault(a, {}).setdefault(b, 0.0)
        out[a][b] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[x]] for x in nodes if x not in out)
        new += d * dangling / n
        for a, targets in out.items():
            tot = sum(targets.values())
            for b, w in targets.items():
                new[idx[b]] += d * r[idx[a]] * w / tot
        r = new
    return {x: r[idx[x]] for x in nodes}


def test_transition_rank_matches_power_iteration(spark):
    site = "https://www.shop.example"
    # Made-up combined-format lines with same-site and outside referrers.
    refs = [
        ("/a", f"{site}/"), ("/b", f"{site}/a"), ("/b", f"{site}/a"), ("/c", f"{site}/b"),
        ("/a", f"{site}/c"), ("/d", f"{site}"), ("/a", "https://other.example/x"), ("/e", f"{site}/d"),
    ]
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("s.log", i + 1, t, f'10.0.0.{i} - - [01/Mar/2024:00:00:00 +0000] "GET {u} HTTP/1.1" 200 10 "{r}" "agent"')
        for i, (u, r) in enumerate(refs)
    ]
    rows.append(("s.log", 1, t, rows[0][3]))
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, line string")
    got = {r.url: r.rank for r in logs.url_transition_rank(lines, site).collect()}
    want = brute_pagerank([("/", "/a", 1), ("/a", "/b", 2), ("/b", "/c", 1), ("/c", "/a", 1), ("/", "/d", 1), ("/d", "/e", 1)])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8
