import numpy as np

from tessera.llm import vector_search as search


def plain_nearest(rows, queries, k):
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    found = {}
    for i, vector in queries:
        scores = matrix @ np.array(vector, dtype=np.float32).astype(np.float64)
        order = [j for j in np.lexsort((ids, -scores.round(12))) if ids[j] != i][:k]
        found[i] = [(int(ids[j]), scores[j]) for j in order]
    return found


def results(df):
    found = {}
    for row in df.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, item int")


def test_small_tables_are_exact_with_copies_and_ties(spark):
    """Vectors made up for the test; a third of them are equal."""
    random = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 2.0, 0.0] if i % 3 == 0 else random.normal(size=4).tolist()) for i in range(200)]
    odd = [(900, None), (901, [0.0] * 4), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan"), 1.0, 1.0, 1.0]), (904, [float("inf"), 1.0, 1.0, 1.0]), (905, [1.0]), (None, [1.0] * 4)]
    queries = [r for r in rows if r[0] % 20 == 0]
    found = results(search.search(frame(spark, rows + odd + rows[:9]), frame(spark, queries + odd), k=5, probed=1000, rows_at_once=40))
    expected = plain_nearest(rows, queries, 5)
    assert {i: [v for v, _ in x] for i, x in found.items()} == {i: [v for v, _ in x] for i, x in expected.items()}
    for i, hits in found.items():
        np.testing.assert_allclose([s for _, s in hits], [s for _, s in expected[i]], rtol=1e-12)


def test_few_and_no_vectors(spark):
    rows = frame(spark, [(1, [1.0, 0.0]), (2, [3.0, 1.0])])
    assert results(search.search(rows, rows)) == {1: [(2, 3.0)], 2: [(1, 3.0)]}
    assert search.search(rows.limit(0), rows).count() == 0
    assert search.search(rows, rows.limit(0)).count() == 0


def test_recall(spark):
    """Vectors of unequal lengths around a few directions; most of the true neighbours are found."""
    random = np.random.default_rng(2)
    middles = random.normal(size=(12, 48))
    rows = [(i, ((middles[i % 12] + random.normal(size=48)) * random.uniform(0.8, 1.2)).tolist()) for i in range(6000)]
    queries = rows[::50]
    found = results(search.search(frame(spark, rows), frame(spark, queries)))
    expected = plain_nearest(rows, queries, 20)
    hits = [len({v for v, _ in found[i]} & {v for v, _ in expected[i]}) for i, _ in queries]
    assert sum(hits) >= 0.9 * 20 * len(queries)


def test_neighbours_beyond_the_nearest_lists_are_found(spark):
    """Vectors made up for the test, without any groups, in far more lists than are looked into first."""
    random = np.random.default_rng(4)
    rows = [(i, (random.normal(size=24) * random.uniform(0.5, 2)).tolist()) for i in range(4000)]
    queries = rows[::80]
    found = results(search.search(frame(spark, rows), frame(spark, queries), k=10, rows_per_list=40, probed=4))
    expected = plain_nearest(rows, queries, 10)
    hits = [len({v for v, _ in found[i]} & {v for v, _ in expected[i]}) for i, _ in queries]
    assert sum(hits) >= 0.99 * 10 * len(queries)


def test_scan_keeps_the_nearest():
    """Vectors made up for the test, some of them equal to a query."""
    random = np.random.default_rng(3)
    rows, queries = random.normal(size=(500, 40)), random.normal(size=(30, 40))
    rows[:9] = queries[0]
    near = search.scan(rows, queries, 10, 2.1)
    far = ((rows[None] - queries[:, None]) ** 2).sum(axis=2)
    assert (near.sum(axis=1) >= 10).all() and near[0, :9].all()
    assert np.take_along_axis(near, far.argsort(axis=1)[:, :10], axis=1).mean() > 0.95
    assert search.scan(rows[:3], queries, 10, 2.1).all()


def test_queries_of_another_length_find_nothing(spark):
    rows = frame(spark, [(1, [1.0, 0.0]), (2, [3.0, 1.0])])
    assert results(search.search(rows, frame(spark, [(7, [1.0]), (8, [2.0]), (9, [0.0, 1.0])]), k=1)) == {9: [(2, 1.0)]}
