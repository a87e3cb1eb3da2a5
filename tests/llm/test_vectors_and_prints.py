"""Whitening, clustering and weighted fingerprints on small made-up rows, against brute force."""

import hashlib
from collections import Counter

import numpy as np

from quarry.llm import centroids, weighted_prints, whitening

VECTORS = "vec_id bigint, embedding array<float>, cluster string, _part int"


def vectors(spark, rows):
    """Rows with columns named like results and internal ones."""
    return spark.createDataFrame([(i, v, "own", 1) for i, v in rows], VECTORS)


def made_up(n, width, seed=1):
    rng = np.random.default_rng(seed)
    return [list(map(float, v)) for v in rng.normal(size=(n, width)) @ np.diag(np.linspace(0.05, 0.4, width)) + 0.1]


def whole(rows, scale=256):
    return np.floor(np.array(rows, np.float32).astype(float) * scale).astype(np.int64)


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(2)
    for top in (1, 300, 1 << 45):
        x = rng.integers(-top, top, (130, 5))
        x[:, 3] = 7
        sums, products = whitening.product_sums(x)
        exact = x.astype(object)
        assert (products == exact.T @ exact).all() and (sums == exact.sum(0)).all()


def test_whitening_matches_plain_covariance(spark):
    good = made_up(300, 6)
    odd = [(900, None), (901, [None] + good[0][1:]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    rows = [*enumerate(good), (500, good[0]), (None, good[1]), (3, good[3])]
    found = whitening.whiten(vectors(spark, rows + odd)).collect()
    assert len(found) == 4 * len(rows)
    x = whole(good)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for c in range(4):
        own = {r["vec_id"]: r for r in found if r["component"] == c + 1}
        got = np.array([own[i]["whitened"] for i in range(300)])
        assert min(abs(got - want[:, c]).max(), abs(got + want[:, c]).max()) < 1e-9
        assert abs(own[0]["explained"] - values[::-1][c] / values.sum()) < 1e-9
        assert own[500]["whitened"] == own[0]["whitened"] and own[0]["cluster"] == "own"
        assert all(r["deviation"] == ((300 * x[i] - x.sum(0)) ** 2).sum() for i, r in own.items() if i in range(300))
    assert {r["n"] for r in found} == {300} and found[0]["identity_error"] < 1e-9


def test_whitening_without_variance_and_of_two_widths(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    rows = [(i, v) for i, v in enumerate(made_up(40, 5) + made_up(30, 3))]
    found = whitening.whiten(vectors(spark, rows)).collect()
    assert Counter(r["n"] for r in found) == {40: 160, 30: 90}


def plain_clusters(ids, x, k, rounds):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    points = x[order[:k]]
    near = lambda: ((x[:, None] - points) ** 2).sum(2)
    for _ in range(rounds):
        label = near().argmin(1)
        points = np.array([x[label == c].sum(0) // (label == c).sum() if (label == c).any() else p for c, p in enumerate(points)])
    return near().argmin(1), near().min(1), points


def test_clusters_match_plain_k_means(spark):
    # A third of the rows is one vector, so some centroids start equal and stay empty.
    good = made_up(400, 8) + [made_up(1, 8, 5)[0]] * 200
    rows = list(enumerate(good))
    odd = [(900, None), (901, good[0][:7]), (902, [None] * 8), (903, [float("nan")] * 8)]
    found = {r["vec_id"]: r for r in centroids.cluster(vectors(spark, rows + odd), width=8, clusters=20, rounds=3).collect()}
    label, distance, points = plain_clusters(range(600), whole(good), 20, 3)
    assert len(found) == 600
    assert [found[i]["cluster"] for i in range(600)] == label.tolist()
    assert [found[i]["distance"] for i in range(600)] == distance.tolist()
    assert {r["inertia"] for r in found.values()} == {distance.sum()}
    for r in found.values():
        assert r["cluster_inertia"] == distance[label == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, points[r["cluster"]])).encode()).hexdigest()


def test_few_or_no_vectors_to_cluster(spark):
    assert centroids.cluster(vectors(spark, []), width=8).count() == 0
    few = centroids.cluster(vectors(spark, [*enumerate(made_up(3, 8)), (None, made_up(1, 8)[0])]), width=8).collect()
    assert len(few) == 4 and sum(r["distance"] for r in few) == 0


def test_bounds_never_exceed_distances_and_spare_some():
    rng = np.random.default_rng(3)
    groups = rng.integers(-900, 900, (12, 16))
    x = groups[rng.integers(0, 12, 500)] + rng.integers(-20, 20, (500, 16))
    pivots = centroids.choose_pivots(groups)
    bounds = centroids.lower_bounds(centroids.distances(x, pivots), groups, pivots)
    exact = centroids.distances(x, groups)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1, keepdims=True)).mean() > 0.5


def jaccard(a, b):
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_collisions_estimate_generalised_jaccard(spark):
    # Made-up texts of uneven words, each with a copy whose end is drawn anew.
    rng = np.random.default_rng(4)
    draw = lambda n: list(rng.choice([f"w{i}" for i in range(60)], n, p=np.arange(1, 61) / 1830))
    pairs = []
    for i in range(60):
        base = draw(200)
        pairs.append((" ".join(base), " ".join(base[: 40 * (i % 5)] + draw(200 - 40 * (i % 5)))))
    rows = [(i, side, text) for i, pair in enumerate(pairs) for side, text in enumerate(pair)] + [(99, 0, pairs[0][0].upper())]
    docs = spark.createDataFrame(rows, "doc_id int, side int, text string")
    found = {(r["doc_id"], r["side"]): np.array(r["fingerprint"]) for r in weighted_prints.fingerprints(docs, ["doc_id", "side"]).collect()}
    assert (found[99, 0] == found[0, 0]).all()
    errors = [(found[i, 0] == found[i, 1]).mean() - jaccard(*pair) for i, pair in enumerate(pairs)]
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_odd_texts_have_fingerprints(spark):
    # Made-up rows: no words at all, repeated rows, a null id, Chinese without spaces and one very long text.
    chinese = "今天天气很好我们去公园散步"
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (4, "a b"), (None, "a b"), (5, chinese), (6, chinese + "吧"), (7, "word " * 300_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, _place int")
    found = weighted_prints.fingerprints(docs, ["doc_id"], samples=64).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in rows)
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    assert prints[1] == prints[2] == prints[3] != prints[4] == prints[None]
    assert sum(a == b for a, b in zip(prints[5], prints[6])) > 40
    assert weighted_prints.fingerprints(docs.limit(0), ["doc_id"]).count() == 0
    shown = weighted_prints.fingerprints(docs, ["doc_id"]).select(weighted_prints.printed("fingerprint").alias("p"), weighted_prints.likeness("fingerprint", "fingerprint").alias("same"))
    assert {(len(r["p"]), r["same"]) for r in shown.collect()} == {(256, 1.0)}
