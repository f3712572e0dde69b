"""Similar vectors against all pairs, on vectors made up for the test."""

import numpy as np

from citypulse.llm import lattice_join


def brute(rows, least=0.9):
    """Links and component of each row by comparing all pairs."""
    ids = np.array([i for i, _ in rows])
    usable = [v is not None and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    x = np.array([v if ok else [0.0] * 64 for (_, v), ok in zip(rows, usable, strict=True)], dtype=float)
    x /= np.where(usable, np.abs(x).max(axis=1), 1)[:, None]
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    low = ids.copy()
    for _ in ids:
        low = np.minimum(low, np.where(linked, low, low.max()).min(axis=1))
    return {i: (int(n), int(c)) for i, n, c in zip(ids.tolist(), linked.sum(axis=1), low, strict=True)}


def test_every_kind_of_vector(spark, monkeypatch):
    monkeypatch.setattr(lattice_join, "BLOCK", 16)  # so that groups are cut into blocks
    rng = np.random.default_rng(4)
    rows = []
    for size in [1] * 300 + [2, 3, 5, 8, 60, 150]:
        centre = rng.normal(size=64)
        rows += [(centre + 0.22 * rng.normal(size=64)).tolist() for _ in range(size)]
    rows += [rows[0]] * 40 + [[2 * x for x in rows[1]]]
    rows += [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0] * 63 + [float("inf")], [1.0] * 3, [1e-200] * 64, [1e200] * 64]
    rows = [(i * 7919 % 100_003, v) for i, v in enumerate(rows)]
    df = spark.createDataFrame([(*r, "clash") for r in [*rows, (None, rows[0][1])]], "vec_id long, embedding array<double>, id string")
    found = {r.id: r for r in lattice_join.similar_vectors(df.repartition(7)).collect()}
    want = brute(rows)
    assert set(found) == set(want)
    links = sum(n for n, _ in want.values())
    assert 0.99 * links <= sum(r.n_links for r in found.values()) <= links
    assert all(found[i].n_links <= n and found[i].component_id == c and found[i].kept == (c == i) for i, (n, c) in want.items())
    assert lattice_join.similar_vectors(df.limit(0)).count() == 0


def test_recall_at_the_threshold():
    """Pairs with a cosine of exactly 0.9 share a cell in more than 99 of 100 cases."""
    rng = np.random.default_rng(2)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 5000, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    near = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    how = (lattice_join.TABLES, lattice_join.PROBES, lattice_join.FINENESS)
    met = (lattice_join.cell_keys(a, *how)[:, :, None] == lattice_join.cell_keys(near, *how)[:, None]).any(axis=(1, 2))
    assert met.mean() > 0.99


def test_decoding_gives_the_nearest_point():
    x = np.random.default_rng(3).normal(size=(500, 8)) * 2
    point = lattice_join.nearest_point(x)
    assert np.allclose(point * 2, np.rint(point * 2)) and np.allclose(point.sum(axis=1) % 2, 0)
    others = point[:, None] + lattice_join.ROOTS
    assert (((x - point) ** 2).sum(axis=1)[:, None] <= ((x[:, None] - others) ** 2).sum(axis=2) + 1e-9).all()
