"""Embedding links and groups against all cosines, on made-up clusters and odd vectors."""

from __future__ import annotations

import numpy as np

from kerbside.llm import vectors


def slow_groups(rows, cosine=0.9):
    """(links, least reachable id) of each id by comparing everything."""
    good = {i: np.array(v, dtype=float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = {i: [j for j, w in good.items() if j != i and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine] for i, v in good.items()}
    group = {}
    for start in sorted(i for i, _ in rows):
        todo = [start] if start not in group else []
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = start
                todo += near.get(at, [])
    return {i: (len(near.get(i, [])), group[i]) for i, _ in rows}


def made_up_vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 24))
    rows = [centres[i % 12] * rng.uniform(0.1, 9) + rng.standard_normal(24) * rng.choice([0, 0.05, 0.25]) for i in range(500)]
    rows += list(rng.standard_normal((300, 24)))
    vectors_ = [np.float32(v).tolist() for v in rows] + [np.float32(rows[0]).tolist()] * 40
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [nan] * 24, [inf] + [1.0] * 23, [1.0], [2.0], [-1.0], vectors_[0][:12], [1e30] * 24, [2e30] * 24, [1e-30] * 24]
    ids = rng.permutation(len(vectors_) + len(odd)).tolist()
    return list(zip(ids, vectors_ + odd))


def test_links_match_all_cosines(spark, monkeypatch):
    rows = made_up_vectors()
    want = slow_groups(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cells string")
    for cell_rows in (vectors.CELL_ROWS, 30):  # the second splits most cells into blocks
        monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
        got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
        assert got.keys() == want.keys()
        assert all(got[i][0] <= want[i][0] for i in want)
        assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
        assert np.mean([got[i][1] == want[i][1] for i in want]) > 0.99
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_corpus_embeddings(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    table = spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding").collect()
    x = np.array([r.embedding for r in table], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in vectors.embedding_groups(spark, source).collect()}
    assert {r.vec_id: int(n) for r, n in zip(table, links)} == {i: r.n_links for i, r in got.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
