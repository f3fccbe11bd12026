import math

import numpy as np

from tessera.plans.attack import membership_attack, points, sample_weights, shopper_masks
from tessera.plans.runner import REPEATABLE


def plain_points(members, values, scale, releases, drawn):
    """Guess by guess: the densities of the samples with and without the shopper are added up and compared."""
    right = 0.0
    for release, sample in zip(releases, drawn, strict=True):
        density = [math.exp(-(release - v) ** 2 / (2 * scale)) if scale else 1.0 for v in values]
        inside, outside = (sum(d for d, m in zip(density, members, strict=True) if m == held) for held in (1, 0))
        right += 0.5 if math.isclose(inside, outside, rel_tol=1e-12) else float((inside > outside) == bool(members[sample]))
    return right / len(releases)


def test_guesses_equal_plain_ones():
    draw = np.random.default_rng(2)
    values = draw.integers(90, 110, 10).astype(float)
    members = np.array([draw.permutation([0, 1] * 5) for _ in range(20)], dtype=float)
    drawn = draw.integers(0, 10, 50)
    for scale in (0.0, 4.0, 1e4):
        releases = values[drawn] + draw.normal(size=50) * math.sqrt(scale)
        found = points(members, sample_weights(values, scale, releases), drawn)
        assert np.allclose(found, [plain_points(m, values, scale, releases, drawn) for m in members])


def test_success_stays_below_the_bound(spark, tables, tmp_path):
    rows = membership_attack(spark, tables, str(tmp_path), mis=(1 / 128, 4.0), trials=300).collect()
    assert len(rows) == 2 * 4
    for r in rows:
        assert 0.49 < r["mean_success"] <= r["worst_success"] <= r["bound"] + 0.15
    weak, strong = (np.mean([r["mean_success"] for r in rows if r["mi"] == mi]) for mi in (1 / 128, 4.0))
    assert weak < strong


def test_shoppers_are_spread_over_all_cores(spark, tables):
    masks = shopper_masks(tables, REPEATABLE)
    assert masks.count() == tables.shoppers.count()
    assert masks.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
