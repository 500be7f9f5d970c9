"""Nearest neighbours against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeflow.llm.nearest import Coded, nearest, products


@pytest.mark.parametrize("blocks", [{}, {"query_block": 7, "row_block": 60}])
def test_same_as_all_products(spark, blocks):
    pick = np.random.default_rng(4)
    data = [pick.standard_normal(24) * pick.choice([0.01, 1, 30]) for _ in range(300)]
    data += [data[0]] * 40 + [data[5] * 1e-20, data[6] * 1e20]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(1000 + 5 * i, v, None) for i, v in enumerate(odd)] + [(None, data[1].tolist(), None), (2000, [1.0, 2.0], None), (2001, [2.0, 1.0], None)]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<double>, query_id string").repartition(3)
    found = nearest(table, F.col("vec_id") % 5 == 0, 20, **blocks).orderBy("query_id", "rank").collect()
    wanted = []
    for i in range(0, len(data), 5):
        scores = [(-float(data[i] @ v), j) for j, v in enumerate(data) if j != i]
        wanted += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:20], 1)]
    wanted.append((2000, 1, 2001, 4.0))
    assert [r[:3] for r in found] == [r[:3] for r in wanted]
    assert np.allclose([r[3] for r in found], [r[3] for r in wanted], rtol=1e-12, atol=0)


def test_products_stay_within_their_bounds():
    pick = np.random.default_rng(5)
    a, b = pick.standard_normal((50, 1500)), pick.standard_normal((60, 1500)) * 7
    estimate, bound = products(Coded(a), Coded(b), slice(None), slice(None))
    assert (np.abs(a @ b.T - estimate) <= bound).all() and bound.max() < 0.05 * np.linalg.norm(a[0]) * np.linalg.norm(b[0])


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(table, F.lit(True)).collect() == []
