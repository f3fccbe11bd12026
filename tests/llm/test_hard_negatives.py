import math
import random

import numpy as np
import pytest

from tessera.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def plain_negatives(rows, anchors):
    """By scoring every row with every anchor in whole numbers."""
    rows = {i: ([math.floor(256 * x) for x in map(float, np.float32(v))], label) for i, v, label, _ in rows}
    found = []
    for a in anchors:
        own, label = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i, other == label) for i, (v, other) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -n) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found += [(a, positive, rank + 1, i, -p, n) for rank, (i, n) in enumerate(fits)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Vectors made up for the test: clusters, copies, a zero vector, and opposite ones whose scores are negative."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    vectors = [centres[i % 6] + draw.normal(size=8) * 0.2 for i in range(500)]
    vectors += [vectors[3]] * 20 + [np.zeros(8)] * 3 + [-centres[0]] * 2
    label = random.Random(1)
    return [(i * 3, [float(x) for x in v], label.randrange(3) if i % 5 else i % 6, 0.5) for i, v in enumerate(vectors)] + [(9001, [float(x) for x in -centres[1]], 77, 0.5),
                                                                                                                      (9002, [float(x) for x in centres[1]], 77, 0.5)]


@pytest.mark.parametrize("block, group", [(1 << 13, 1 << 10), (100, 40)])
def test_negatives_equal_plain_search(spark, rows, monkeypatch, block, group):
    monkeypatch.setattr(hard, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard, "GROUP_ANCHORS", group)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = hard.mine(frame, frame.where("vec_id % 4 = 0 or vec_id > 9000")).collect()
    expected = plain_negatives(rows, [i for i, *_ in rows if i % 4 == 0 or i > 9000])
    assert len(expected) > 500
    assert sorted(map(tuple, found)) == expected


def test_walk_stops_early(rows, monkeypatch):
    """A member near its cluster's best candidates never looks at most of the list."""
    monkeypatch.setattr(hard, "WALKED_AT_ONCE", 8)
    seen, offer = [], hard.Wish.offer
    monkeypatch.setattr(hard.Wish, "offer", lambda self, scores, ids: (seen.append(len(ids)), offer(self, scores, ids)))
    vectors = np.floor(256 * np.array([r[1] for r in rows]))
    ids, labels = np.array([r[0] for r in rows]), np.zeros(len(rows))
    found = hard.walk([(int(ids[0]), 0, [(-np.inf, np.inf)])], vectors[:1], vectors, ids, labels, True, 5)
    scores = vectors @ vectors[0]
    scores[0] = -np.inf
    assert [f[2] for f in found] == ids[np.lexsort((ids, -scores))[:5]].tolist()
    assert sum(seen) < len(rows) / 2


def test_odd_rows(spark, rows):
    bad = [(1, None, 1, 0.0), (2, [None] * 8, 1, 0.0), (4, [float("nan")] * 8, 1, 0.0), (5, [float("inf")] * 8, 1, 0.0), (7, [1.0], 1, 0.0), (8, [1.0] * 8, None, 0.0), (None, [1.0] * 8, 1, 0.0)]
    frame = spark.createDataFrame(rows + bad + rows[:9], SCHEMA)
    found = hard.mine(frame, frame.where("vec_id < 30")).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, [i for i, *_ in rows if i < 30])
    assert hard.mine(frame.where("false"), frame).count() == 0
    assert hard.mine(frame, frame.where("false")).count() == 0
