"""A test of the privacy promise: an attacker guesses who was in the sample behind a released count.

The attacker knows every sample and its exact count. For a release, each sample weighs as
likely as its count makes the release, and a shopper is guessed to be in the drawn sample if
the samples that hold them weigh more than the others. The promise bounds how often
such guesses can be right.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.privacy import posterior_success
from tessera.functions.rng import member_words
from tessera.operators.release import DEFAULT_TRIALS, MI_SWEEP, release_trials, with_mi
from tessera.operators.sampling import SHOPPER
from tessera.plans.private import PRIVATE_QUERIES
from tessera.plans.runner import REPEATABLE, RunSettings, materialized_stats
from tessera.sources.results import read_parquet, write_parquet
from tessera.sources.tables import Tables

SHOPPERS_AT_ONCE = 256
GUESSES = "attacked int, shoppers long, points double, best double"


def sample_weights(values: np.ndarray, scale: float, releases: np.ndarray) -> np.ndarray:
    """Weight of every sample for every release, one row each: normal densities, which add up to 1.

    Without noise all samples weigh the same, as nothing can be told from their densities.
    """
    if not scale:
        return np.full((len(releases), len(values)), 1 / len(values))
    log = -(releases[:, None] - values) ** 2 / (2 * scale)
    density = np.exp(log - log.max(axis=1, keepdims=True))
    return density / density.sum(axis=1, keepdims=True)


def points(members: np.ndarray, weights: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Share of right guesses for each row of ``members`` (one 0 or 1 for each sample); undecided ones count half.

    The guesses on each drawn sample are added up first, as they are right or wrong together.
    """
    order = np.argsort(drawn)
    inside = members @ weights[order].T
    inside -= 0.5
    lead = (inside >= 1e-12).view(np.int8) - (inside <= -1e-12).view(np.int8)
    samples, first = np.unique(drawn[order], return_index=True)
    right = np.add.reduceat(lead, first, axis=1, dtype=np.int32) * (2 * members[:, samples] - 1)
    return 0.5 + right.sum(axis=1) / len(drawn) / 2


def guesses(shoppers: DataFrame, cells: list[tuple[np.ndarray, np.ndarray]], samples: int) -> DataFrame:
    """For every attacked cell (weights and drawn samples): shoppers, their summed shares of right guesses, and the best one.

    ``shoppers`` have the mask of their samples in ``members``.
    """
    def attack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, best = 0, np.zeros(len(cells)), np.zeros(len(cells))
        for batch in batches:
            words = np.array(batch["members"].to_pylist(), dtype=np.int64).reshape(batch.num_rows, -1)
            bits = np.unpackbits(words.astype(">i8").view(np.uint8), axis=1).astype(np.float64)
            half = bits.shape[1] // 2  # complementary draws: the words of the upper half follow those of the lower
            bits = np.hstack([bits[:, :samples // 2], bits[:, half:half + samples // 2]])
            for first in range(0, len(bits), SHOPPERS_AT_ONCE):
                some = bits[first:first + SHOPPERS_AT_ONCE]
                n += len(some)
                for at, (weights, drawn) in enumerate(cells):
                    share = points(some, weights, drawn)
                    total[at] += share.sum()
                    best[at] = max(best[at], share.max())
        if n:
            yield pa.record_batch([pa.array(range(len(cells)), pa.int32()), pa.array([n] * len(cells), pa.int64()), pa.array(total), pa.array(best)],
                                  ["attacked", "shoppers", "points", "best"])

    found = shoppers.select("members").mapInArrow(attack, GUESSES)
    return found.groupBy("attacked").agg((F.sum("points") / F.sum("shoppers")).alias("mean_success"), F.max("best").alias("worst_success"))


def shopper_masks(tables: Tables, settings: RunSettings) -> DataFrame:
    """The mask of each shopper's samples. The keys are few bytes but much work, so their size doesn't decide the number of tasks."""
    tasks = 4 * tables.spark.sparkContext.defaultParallelism
    units = tables.shoppers.select(SHOPPER.key).where(F.col(SHOPPER.key).isNotNull()).repartition(tasks, SHOPPER.key).distinct()
    return units.select(member_words(F.col(SHOPPER.key), settings.seed, settings.samples, True).alias("members"))


def membership_attack(spark: SparkSession, tables: Tables, root: str, mis: Sequence[float] = MI_SWEEP, trials: int = DEFAULT_TRIALS,
                      settings: RunSettings = REPEATABLE) -> DataFrame:
    """Success of the attack on the line counts of the pricing summary, for each information bound and group.

    Half of the samples complement the others, so that each shopper is in exactly half of them. The
    releases are written with their drawn samples and attacked as written. The driver holds the weights
    of one sample for each release, whose number doesn't grow with the tables.
    """
    settings, query = replace(settings, complementary=True), PRIVATE_QUERIES["q01"]
    keys = list(query.keys)
    _, stats = materialized_stats(spark, tables, query, root, settings)
    stats = stats.where("cell = 'count_order'")
    path = f"{root}/attack-{uuid4().hex}/releases"
    write_parquet(release_trials(with_mi(stats, mis), keys, query.name, settings.seed, F.col("mi"), trials, drawn_sample=True), path)
    released = read_parquet(spark, path).groupBy("mi", *keys, "refused", "scale").agg(F.array_sort(F.collect_list(F.struct("trial", "release_num", "drawn_sample"))).alias("x"))
    rows = released.join(stats.select(*[F.col(k).alias(f"__{k}") for k in keys], "vals"), [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]).collect()
    attacked = [r for r in rows if not r["refused"]]
    cells = [(sample_weights(np.array(r["vals"]), r["scale"], np.array([x["release_num"] for x in r["x"]])), np.array([x["drawn_sample"] for x in r["x"]])) for r in attacked]
    masks = shopper_masks(tables, settings)
    number = {id(r): at for at, r in enumerate(attacked)}
    named = spark.createDataFrame([(r["mi"], *(r[k] for k in keys), number.get(id(r)), posterior_success(r["mi"])) for r in rows],
                                  f"mi double, {', '.join(f'{k} string' for k in keys)}, attacked int, bound double")
    return named.join(guesses(masks, cells, settings.samples), "attacked", "left").select("mi", *keys, "mean_success", "worst_success", "bound")
