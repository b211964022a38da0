"""Multi-index search against all inner products."""

import numpy as np

from parasol.llm.multiindex import nearest, nearest_vectors, usable


def exact(rows, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i, v in zip(ids, x):
        if i % 20 == 0:
            score = (x * v).sum(1)
            out[i] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
    return out


def test_full_share_is_exact_and_ties_go_to_small_ids(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist(), "x") for i in range(300)]
    rows += [(1000 + i, rows[0][1], "x") for i in range(80)]
    odd = [(2000, None, None), (2020, [0.0] * 8, None), (2040, [float("nan")] * 8, None), (2060, [None] + [1.0] * 7, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, ids string")
    clean = usable(table)
    got = {}
    for r in sorted(nearest(clean, clean.where("vec_id % 20 = 0"), cells=4, share=1.0).collect(), key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = exact([(i, np.float32(v)) for i, v, _ in rows], 20)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]])
    assert nearest(clean.limit(0), clean.limit(0)).count() == 0


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(2)
    for n in (5, 21, 30):
        rows = [(i, rng.normal(size=8).tolist()) for i in range(n)]
        vectors = usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        got = nearest(vectors, vectors).groupBy("query_id").count().collect()
        assert len(got) == n and {r["count"] for r in got} == {min(20, n - 1)}


def test_recall_on_given_vectors(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.vec) for r in usable(spark.read.parquet(f"{root}/embeddings.parquet")).collect()]
    want = {(q, i) for q, best in exact(rows, 20).items() for i, _ in best}
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(spark, root).collect()}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)
