import numpy as np

from citylens.operators.neighbours import grid_knn


def test_grid_knn_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    # made-up points: a dense blob, a sparse tail and exact duplicates, so several rounds are needed
    X = np.r_[rng.normal(0, 0.3, size=(150, 3)), rng.normal(0, 2, size=(12, 3)), np.zeros((5, 3))].round(2)
    rows = [(int(i), float(i % 7), *map(float, x)) for i, x in enumerate(X)]
    df = spark.createDataFrame(rows, "id long, v double, a double, b double, c double")
    got = grid_knn(df, "id", ["a", "b", "c"], 5, "v").collect()
    by = {}
    for r in got:
        by.setdefault(r["id"], []).append((r["dist"], r["nb_id"]))
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    assert len(by) == len(X)
    for i in range(len(X)):
        want = sorted((D[i, j], j) for j in range(len(X)) if j != i)[:5]
        assert [j for _, j in sorted(by[i])] == [j for _, j in want]
