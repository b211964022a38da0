"""Vector near duplicates against all cosines."""

import numpy as np
import pandas as pd
from test_simhash import roots_of

from parasol.llm.neighbours import near_duplicates


def test_links_match_all_cosines(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(600, 16))
    near = [base[i % 40] + rng.normal(size=16) * 0.12 for i in range(160)] + [base[50] + rng.normal(size=16) * 0.15 for _ in range(90)]
    x = np.float32(np.concatenate([base, near, base[:20], base[60:61].repeat(30, 0)]))
    label = rng.integers(0, 3, len(x))
    label[600:] = 1
    rows = [(i, v.tolist(), int(c), 0) for i, (v, c) in enumerate(zip(x, label))]
    odd = [(5000, None, 1, 0), (5001, [0.0] * 16, 1, 0), (5002, [float("inf")] * 16, 1, 0), (5003, x[0].tolist(), None, 0),
           (5004, [None] * 16, 1, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, copies int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    roots = roots_of(range(len(x)), list(zip(*np.nonzero(links))))
    got = {r.vec_id: r for r in near_duplicates(table).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].n_links == links[i].sum() and got[i].component_id == roots[i] for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(5000, 5005))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert near_duplicates(table.limit(0)).count() == 0


def test_tight_groups_joined_by_single_links(spark):
    rng = np.random.default_rng(3)
    a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    x = np.float32(np.concatenate([c + rng.normal(size=(40, 64)) * 0.01 for c in (a, 0.945 * a + 0.327 * b)]))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = unit @ unit.T >= 0.93
    np.fill_diagonal(links, False)
    assert 0 < links[:40, 40:].sum() < 1600
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    for got in (near_duplicates(table).collect(), near_duplicates(table, most=1000).collect()):
        assert {r.vec_id: r.n_links for r in got} == dict(enumerate(links.sum(1)))
        assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_rare_pairs_in_a_large_label(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    off = rng.normal(size=(1000, 64))
    off -= (off * x[:1000]).sum(1)[:, None] * x[:1000]
    x[-1000:] = 0.932 * x[:1000] + np.sqrt(1 - 0.932 ** 2) * off / np.linalg.norm(off, axis=1)[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": list(x), "label": 1}))
    got = near_duplicates(table).where("n_links > 0").toPandas()
    assert len(got) == 2000 and (got["n_links"] == 1).all()
    assert set(got["component_id"]) == set(range(1000))
