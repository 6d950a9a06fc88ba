"""Nearest neighbours against a full comparison.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import neighbours


def _search(df, k=20, queries="id % 20 = 0"):
    vectors = neighbours.usable_vectors(df, "vec_id", "embedding")
    found = neighbours.nearest(neighbours.build_index(vectors, k), vectors.where(queries), k).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.id, r.score))
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))  # lengths differ
    near = spread[0] + 0.01 * rng.normal(size=(1500, 24))  # a third of all rows stand close together
    return np.concatenate([spread, near])


def test_nine_of_ten_true_neighbours_are_found(spark, vectors):
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, v string").repartition(4)
    found = _search(df)
    assert sorted(found) == list(range(0, len(vectors), 20))
    caught = []
    for q, near in found.items():
        scores = (vectors * vectors[q]).sum(1)
        assert len(near) == 20 and q not in dict(near)
        assert [s for _, s in near] == pytest.approx([scores[i] for i, _ in near], rel=1e-12)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        scores[q] = -np.inf
        caught.append(len(set(np.argsort(-scores)[:20]) & set(dict(near))) / 20)
    assert np.mean(caught) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    rows = [
        (0, [1.0, 0.0]), (5, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 1.0]), (20, [1.0, 1.0]), (20, [0.5, 1.0]),
        (6, None), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (11, [1.0]), (None, [1.0, 1.0]),
    ]
    found = _search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found == {0: [(3, 2.0), (5, 2.0), (20, 0.5), (4, 0.0)], 20: [(3, 1.0), (4, 1.0), (5, 1.0), (0, 0.5)]}


def test_one_vector_and_no_vectors_have_no_neighbours(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert _search(one) == {} and _search(one.where(F.col("vec_id") > 0)) == {}
