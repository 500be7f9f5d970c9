"""Linked vectors against all cosines."""

import numpy as np
import pytest

from chargeflow.llm.vector_join import Deal, linked_vectors


@pytest.mark.parametrize("chunk", [100_000, 90])
def test_same_as_all_cosines(spark, chunk):
    pick = np.random.default_rng(6)
    centres = pick.standard_normal((30, 24))
    data = [(centres[i % 30] + pick.standard_normal(24) * pick.choice([0.1, 0.3, 0.5])).astype(np.float32) for i in range(240)]
    data += [data[0]] * 5 + [data[1] * 1000, data[2] * 1e-30]
    unit = np.array(data, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(data))
    while (new := np.array([min([group[i], *group[near[i]]]) for i in range(len(data))])).tolist() != group.tolist():
        group = new
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0, 3.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int").repartition(3)
    found = sorted(map(tuple, linked_vectors(table, chunk=chunk).collect()))
    assert found == [(i, int(near[i].sum()), int(group[i])) for i in range(len(data))] + [(1000 + i, 0, 1000 + i) for i in range(len(odd))]
    assert linked_vectors(table.limit(0)).count() == 0


def test_a_cosine_of_exactly_the_threshold_links(spark):
    rows = [(0, [1.0] + [0.0] * 23)]
    for i in range(1, 40):
        # Of length 10, so that its first component is its cosine with the first vector.
        other = [9.0] + [0.0] * 23
        for place, size in zip((1 + i % 23, 1 + (i + 5) % 23, 1 + (i + 11) % 23), (3.0, -3.0, 1.0) if i < 24 else (1.0, 3.0, 3.0)):
            other[place] = size
        rows.append((i, other))
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("vec_id = 0").first()["n_links"] == 39


def test_only_full_cells_are_split():
    tasks = lambda held, cell: len(list(Deal(held, 100).tasks(cell, 7)))
    small, large = ({(8, 0, cell): 40 for cell in range(n)} for n in (10, 1000))
    assert tasks(small, (8, 0, 5)) == tasks(large, (8, 0, 5)) == 3
    full = large | {(8, 0, 5): 1000}
    assert tasks(full, (8, 0, 5)) == 11 + 10 + 1 and tasks(full, (8, 0, 900)) == 3


def test_rows_with_one_id_count_once(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]
