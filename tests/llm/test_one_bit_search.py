import math

import numpy as np
import pytest

from sparkmine.llm.one_bit_search import nearest_neighbours, rotation, sign_products, usable_vectors


def test_products_from_bits_are_close(spark):
    rng = np.random.default_rng(1)
    signs, queries = rng.standard_normal((50, 128)) > 0, rng.standard_normal((9, 128)) / 128**0.5
    got = sign_products(np.packbits(signs, axis=1).view(np.int64), queries)
    assert np.abs(got - queries @ np.where(signs, 1, -1).T / 128**0.5).max() < 0.05
    assert np.allclose(rotation(100) @ rotation(100).T, np.eye(128))


def brute_force(vectors, queries, k):
    ids = np.array(sorted(vectors))
    whole = np.array([vectors[i] for i in ids])
    for q in queries:
        distance = np.sqrt(((whole - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        yield q, [(int(ids[i]), float(distance[i])) for i in order]


@pytest.mark.parametrize("groups", [1, 40])
def test_recall_against_brute_force(spark, groups):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((groups, 48)) * (groups > 1)
    whole = {i: centres[i % groups] + 0.3 * rng.standard_normal(48) for i in range(3000)}
    whole |= {i: whole[7] for i in range(3000, 3600)}  # many copies of one vector
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in whole.items()], "vec_id long, embedding array<double>, score string")
    vectors = usable_vectors(table)
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("id % 100 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q, want in brute_force(whole, [i for i in whole if i % 100 == 0], 10):
        found = sorted(got[q])
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert [(s, i) for _, i, s in found] == sorted((s, i) for _, i, s in found)
        assert all(s == pytest.approx(math.dist(whole[q], whole[i])) for _, i, s in found)
        hits += len({i for _, i, _ in found} & {i for i, _ in want})
    assert hits >= 0.95 * 10 * len(got) and len(got) == 36
    assert [i for _, i, _ in sorted(got[3100])] == [7, *range(3000, 3009)]


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [math.nan, 1.0]), (4, [None, 1.0]), (5, [math.inf, 1.0]), (6, [1.0, 0.0]), (6, [1.0, 0.0]), (7, [1.0]), (8, []), (None, [1.0, 1.0]), (9, [0.0, 2.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest_neighbours(vectors, vectors.where("id = 0")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 6, 0.0), (2, 7, 0.0), (3, 9, pytest.approx(5**0.5))]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []
    assert nearest_neighbours(vectors.where("id = 0"), vectors.where("id = 0")).collect() == []


def test_a_query_in_a_small_cell_still_gets_all_its_neighbours(spark):
    rows = [(i, [float(i // 40) * 1000 + (i % 40) * 1e-3, 1.0]) for i in range(400)] + [(1000, [5e6, 1.0])]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest_neighbours(vectors, vectors.where("id = 1000"), k=30).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == list(range(399, 369, -1))
